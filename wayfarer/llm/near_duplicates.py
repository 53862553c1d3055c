"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each of its registers holds the least of the
exponential values that one random function gives to the shingles, rounded to a power of
:data:`BASE`. Sketches of two sets therefore merge by taking the greater registers, and two
registers agree about as often as the sets overlap. Documents that agree on all registers
of some band are candidates; the likelihood of all their registers together, given both
set sizes, estimates the overlap, and whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import components
from wayfarer.llm.shingles import shingle_set
from wayfarer.llm.tables import map_texts, one_text_each, staged

# The first BANDS * BAND registers find candidates; all of them estimate the overlap.
REGISTERS, BANDS, BAND = 512, 32, 4
BASE, SCALE = 1.1, 20.0

# Candidates whose estimate lies further below the threshold are not compared in full: with
# 512 registers an estimate is off by about 0.018, so this is over three times that.
MARGIN = 0.06

# Members of a bucket compared with each other at once, and shingles counted in them at once.
SIDE, WIDTH = 512, 4096

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes; all zeros for an empty one."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint8)
    mixed = shingles.view(np.uint64)
    low = ((mixed ^ (mixed >> np.uint64(32))) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at:at + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential / SCALE) / np.log(BASE)), 0, 255).astype(np.uint8)


_GRID = np.linspace(0, 1, 51)


def estimate(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each row's two sets, from registers and set sizes."""
    above, below = np.count_nonzero(one > other, axis=1), np.count_nonzero(one < other, axis=1)
    share = (n_one / (n_one + n_other))[:, None]

    def differ(x):
        return -np.log1p(-np.clip(x, 1e-12, None) * (BASE - 1) / BASE) / np.log(BASE)

    # A greater register has the smaller minimum, so it belongs to shingles the other set lacks.
    more, less = differ(share - (1 - share) * _GRID), differ((1 - share) - share * _GRID)
    possible = (share >= (1 - share) * _GRID) & ((1 - share) >= share * _GRID)
    equal = np.clip(1 - more - less, 1e-12, None)
    fit = above[:, None] * np.log(more) + below[:, None] * np.log(less) + (
        REGISTERS - above - below)[:, None] * np.log(equal)
    return _GRID[np.argmax(np.where(possible, fit, -np.inf), axis=1)]


def _sketches(docs: DataFrame, words: int, text: str, key: str) -> DataFrame:
    """``key, n, set_a, set_b, registers, bands`` of each document; two numbers name its exact set."""
    def sketch(texts: list[str]) -> dict[str, object]:
        out = {"n": [], "set_a": [], "set_b": [], "registers": [], "bands": []}
        for shingles in (shingle_set(t, words) for t in texts):
            mine = registers(shingles)
            mixed = shingles.view(np.uint64)
            out["n"].append(len(shingles))
            for name, factor in (("set_a", 0x9E3779B97F4A7C15), ("set_b", 0xC2B2AE3D27D4EB4F)):
                total = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor))
                out[name].append(int((total ^ (total >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64)))
            out["registers"].append(mine.tobytes())
            wide = mine[:BANDS * BAND].astype(np.uint64).reshape(BANDS, BAND) + np.uint64(1)
            wide[:, 0] += np.arange(BANDS, dtype=np.uint64) << np.uint64(16)
            out["bands"].append(_bands(wide))
        return out

    return map_texts(docs, lambda: sketch, "n long, set_a long, set_b long, registers binary, bands array<long>",
                     text, (key,))


def _bands(values: np.ndarray) -> np.ndarray:
    """One hash for each row."""
    hashed = np.zeros(len(values), np.uint64)
    for column in values.T:
        hashed = (hashed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    return hashed.view(np.int64)


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose registers put their similarity at ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                              for c in ("ra", "rb"))
                kept = estimate(one, other, *(batch.column(c).to_numpy() for c in ("na", "nb"))) >= least
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("rep").alias(name), F.col("registers").alias("r" + name),
                               F.col("n").alias("n" + name))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "ra", "rb", "na", "nb").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int, text: str, key: str) -> DataFrame:
    """The pairs whose whole shingle sets overlap by ``percent`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("ta").to_pylist(), batch.column("tb").to_pylist()):
                if one != last:
                    last, held = one, shingle_set(one, words)
                mine = shingle_set(other, words)
                both = len(np.intersect1d(held, mine, assume_unique=True))
                kept.append(100 * both >= percent * (len(held) + len(mine) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def side(name: str) -> DataFrame:
        return docs.select(F.col(key).alias(name), F.col(text).alias("t" + name))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "ta", "tb").mapInArrow(
        run, "a long, b long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common, from products of membership tables of bounded width."""
    value, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place, mine = (np.cumsum(shared) - 1)[place], shared[place]
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[mine]
    place = place[mine]
    order = np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), WIDTH):
        lo, hi = np.searchsorted(place, [at, at + WIDTH])
        table = np.zeros((len(sets), WIDTH), np.float32)
        table[member[lo:hi], place[lo:hi] - at] = 1
        total += table @ table.T
    return total


def _joining(pairs: np.ndarray, group: np.ndarray) -> list[int]:
    """The places of pairs that join two components not yet joined by an earlier pair."""
    above = {g: g for g in group.tolist()}

    def top(g: int) -> int:
        while above[g] != g:
            above[g] = g = above[above[g]]
        return g

    kept = []
    for at, (one, other) in enumerate(group[pairs].tolist()):
        if (one := top(one)) != (other := top(other)):
            above[one] = other
            kept.append(at)
    return kept


def _across(buckets: DataFrame, labels: DataFrame, sketches: DataFrame, texts: DataFrame, words: int,
            percent: int) -> DataFrame:
    """Links ``a, b`` of documents that share a bucket but no component yet, enough to join all that belong together.

    Buckets within one component are done. Those of any other have a largest component, whose
    members are not compared among themselves; they and the rest are dealt into squares of at
    most ``SIDE`` by ``SIDE``, each compared at once by one task: first the sketches, then the
    whole shingle sets of likely pairs. A square returns fewer links than it has members, however
    many of its pairs are alike. ``texts`` has the columns ``rep, text``.
    """
    least = percent / 100 - MARGIN
    placed = buckets.join(labels, F.col("rep") == F.col("node"), "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("component"))
    open_ = placed.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket").agg(
        F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main")).filter(
        "size > 2 and size > main.size").select(
        "bucket", F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.size")) / SIDE).cast("int").alias("rest_sides"),
        F.ceil(F.col("main.size") / SIDE).cast("int").alias("main_sides"))
    in_main, rest, every = F.col("component") == F.col("main"), F.col("rest_sides"), F.expr("rest_sides + main_sides")
    own = F.when(in_main, rest + F.pmod(F.hash("rep"), F.col("main_sides"))).otherwise(F.pmod(F.hash("rep"), rest))
    dealt = placed.join(open_, "bucket").select(
        "bucket", "rep", "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.when(in_main, rest).otherwise(every) - 1)).alias("other"))
    squares = dealt.select("bucket", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"),
                           "own", "rep", "component").join(sketches.select("rep", "n", "registers").join(texts, "rep"), "rep")
    order = ["bucket", "row", "column"]

    def compare(part: pa.RecordBatch) -> np.ndarray:
        reps, group, own, n = (part.column(c).to_numpy() for c in ("rep", "component", "own", "n"))
        sketch = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        found = []
        across = part.column("row")[0].as_py() != part.column("column")[0].as_py()
        for i in range(len(reps)):
            other = np.flatnonzero((group != group[i]) & (reps > reps[i]) & ((own != own[i]) | (not across)))
            if len(other):
                alike = np.count_nonzero(sketch[other] == sketch[i], axis=1)
                other = other[alike >= (least - 0.05) * REGISTERS]  # registers agree at least as often as sets
            if len(other):
                likely = estimate(np.broadcast_to(sketch[i], (len(other), REGISTERS)), sketch[other],
                                  np.full(len(other), n[i]), n[other]) >= least
                found += [(i, j) for j in other[likely]]
        if not found:
            return np.zeros((0, 2), np.int64)
        pairs = np.array(found)
        members, place = np.unique(pairs, return_inverse=True)
        both = _overlaps([shingle_set(t, words) for t in part.column("text").take(pa.array(members)).to_pylist()])[
            tuple(place.reshape(-1, 2).T)].astype(np.int64)
        pairs = pairs[100 * both >= percent * (n[pairs].sum(axis=1) - both)]
        return reps[pairs[_joining(pairs, group)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = batch if held is None else pa.concat_batches([held, batch])
            if not table.num_rows:
                continue
            keys = np.stack([table.column(c).to_numpy() for c in order])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for lo, hi in zip(cuts, cuts[1:]):
                pairs = compare(table.slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            held = table.slice(cuts[-1])
        if held is not None and held.num_rows:
            pairs = compare(held)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return squares.repartition(*order).sortWithinPartitions(*order).select(
        *order, "own", "rep", "component", "n", "registers", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component_id, kept``, a row for each non-null key.

    Documents are linked when their sets of distinct runs of ``words`` words overlap by
    ``percent`` of their union or more. ``component_id`` is the smallest key that links lead
    to, and ``kept`` marks the document that has it. A text of fewer words is one run. A
    null text, or one without words, is linked with nothing. Repeated keys count once, with
    their greatest text.

    Equal sets are first reduced to one representative. Within each bucket, members are
    compared with the smallest one; what that leaves in different components is compared in
    squares (see ``_across``).
    """
    each = one_text_each(docs, text, key)
    sketched = staged(_sketches(each.withColumn(key, F.col(key).cast("long")), words, text, key), "sketches")
    sets = sketched.filter("n > 0").groupBy("set_a", "set_b").agg(F.min(key).alias("rep"))
    sets = staged(sets, "distinct-sets")
    firsts = staged(sketched.join(sets.select("rep"), F.col(key) == F.col("rep"), "left_semi").select(
        F.col(key).alias("rep"), "n", "registers", "bands"), "representatives")
    buckets = firsts.select("rep", F.explode("bands").alias("bucket"))
    least = percent / 100 - MARGIN

    smallest = buckets.groupBy("bucket").agg(F.min("rep").alias("a"), F.count("*").alias("size")).filter("size > 1")
    pairs = buckets.join(smallest, "bucket").filter("rep != a").select("a", F.col("rep").alias("b")).distinct()
    likely = staged(_likely(pairs, firsts, least), "likely-pairs")
    links = staged(_verified(likely, each, words, percent, text, key), "links")
    labels = components(links)
    texts = each.select(F.col(key).cast("long").alias("rep"), F.col(text).alias("text"))
    new_links = staged(_across(buckets, labels, firsts, texts, words, percent), "links")
    if not new_links.isEmpty():
        labels = components(links.unionByName(new_links))

    of = sketched.select(key, "n", "set_a", "set_b").join(sets, ["set_a", "set_b"], "left")
    reached = F.when(F.col("n") == 0, F.col(key)).otherwise(F.coalesce("component", "rep"))
    return of.join(labels, F.col("rep") == F.col("node"), "left").select(
        key, F.col("n").alias("n_shingles"), reached.alias("component_id"), (reached == F.col(key)).alias("kept"))
