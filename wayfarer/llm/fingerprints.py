"""Document fingerprints: a Merkle tree over phrases, paragraphs and sections.

A text is a list of paragraphs (its lines), grouped into sections. A paragraph is cut into
phrases of a few words; a phrase ends after any word whose own hash says so, and a section
after any such paragraph, so an edit moves no boundary beyond its surroundings. Every
node's hash covers its children in order: equal roots mean equal texts, and where two roots
differ, walking down the branches that differ leads to the edits.

The printed fingerprint holds the whole tree: ``root;section;section...``, a section being
``hash:paragraph,paragraph...`` and a paragraph ``hash=phrases``, where each phrase takes
eight hexadecimal digits.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfarer.llm.tables import map_texts

# One word in WORDS ends a phrase and one paragraph in PARAGRAPHS a section, on average.
WORDS, PARAGRAPHS = 3, 8


def _phrases(paragraphs: list[bytes]) -> list[str]:
    """Each paragraph's phrases, eight digits apiece: sums over word hashes that depend on word order."""
    split = [p.split(b" ") if p else [] for p in paragraphs]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    total = int(counts.sum())
    if not total:
        return [""] * len(paragraphs)
    hashes = np.fromiter(map(crc32, chain.from_iterable(split)), np.uint32, total)
    begins = np.zeros(total + 1, bool)
    begins[1:] = hashes % np.uint32(WORDS) == 0
    first = np.concatenate(([0], np.cumsum(counts)))
    begins[first] = True
    starts = np.flatnonzero(begins[:-1])
    place = np.arange(total, dtype=np.uint32)
    place -= np.repeat(place[starts], np.diff(starts, append=total))
    mixed = (hashes ^ (hashes >> np.uint32(15))) * (np.uint32(0x9E3779B1) + np.uint32(2) * place)
    printed = np.add.reduceat(mixed, starts, dtype=np.uint32).astype(">u4").tobytes().hex()
    cuts = (8 * np.searchsorted(starts, first)).tolist()
    return [printed[i:j] for i, j in zip(cuts, cuts[1:])]


def fingerprint(text: str) -> str:
    """The tree of a whole text; an empty text has one empty paragraph."""
    written = text.encode("utf-8", "surrogatepass").split(b"\n")
    sections, paragraphs = [], []
    for paragraph, phrases in zip(written, _phrases(written)):
        name = xxhash.xxh3_64_hexdigest(paragraph)
        paragraphs.append(f"{name}={phrases}")
        if int(name[-4:], 16) % PARAGRAPHS == 0:
            sections.append(paragraphs)
            paragraphs = []
    if paragraphs or not sections:
        sections.append(paragraphs)
    printed = []
    for part in sections:
        printed.append(f"{xxhash.xxh3_64_hexdigest(''.join(p[:17] for p in part))}:{','.join(part)}")
    return f"{xxhash.xxh3_128_hexdigest(''.join(p[:17] for p in printed))};{';'.join(printed)}"


def _branches(tree: str) -> Iterator[tuple[str, str]]:
    """``(section, its printed paragraphs)`` in order."""
    for section in tree.split(";")[1:]:
        name, _, children = section.partition(":")
        yield name, children


def _unmatched(one: Counter, other: Counter) -> tuple[list, list]:
    return list((one - other).elements()), list((other - one).elements())


def likeness(one: str, other: str) -> float:
    """Share of phrases, counted with repeats, that two fingerprints have in common.

    1 for equal roots. Otherwise sections in both trees count as a whole, then equal
    paragraphs of the remaining sections, and only phrases of what is left are compared.
    """
    if one[:32] == other[:32]:
        return 1.0
    shared = total = 0
    left = Counter(_branches(one)), Counter(_branches(other))
    for children in (left[0] & left[1]).elements():
        shared += sum((len(p) - 17) // 8 for p in children[1].split(","))
    rest = [Counter(p for _, children in part for p in children.split(",") if p)
            for part in _unmatched(*left)]
    for paragraph in (rest[0] & rest[1]).elements():
        shared += (len(paragraph) - 17) // 8
    phrases = [Counter(p[i:i + 8] for p in part for i in range(17, len(p), 8)) for part in _unmatched(*rest)]
    shared += (phrases[0] & phrases[1]).total()
    total = shared + (phrases[0] | phrases[1]).total() - (phrases[0] & phrases[1]).total()
    return shared / total if total else 0.0


def changed_paragraphs(one: str, other: str) -> tuple[list[int], list[int]]:
    """Where two texts differ: numbers (from 0) of the paragraphs that only one of them has.

    Sections found in both trees are skipped without looking inside.
    """
    sides = [list(_branches(one)), list(_branches(other))]
    common = Counter(sides[0]) & Counter(sides[1])
    numbered = []
    for side in sides:
        left, at, found = common.copy(), 0, []
        for section in side:
            paragraphs = section[1].split(",")
            if left[section] > 0:
                left[section] -= 1
            else:
                found += [(p, at + i) for i, p in enumerate(paragraphs)]
            at += len(paragraphs)
        numbered.append(found)
    common = Counter(p for p, _ in numbered[0]) & Counter(p for p, _ in numbered[1])
    changed = []
    for side in numbered:
        left, found = common.copy(), []
        for p, at in side:
            if left[p] > 0:
                left[p] -= 1
            else:
                found.append(at)
        changed.append(found)
    return changed[0], changed[1]


def fingerprint_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, fingerprint`` of every row; a null text counts as empty. Equal texts have equal fingerprints."""
    return map_texts(docs, lambda: lambda texts: {"fingerprint": [fingerprint(t) for t in texts]},
                     "fingerprint string", text, (key,))


# Bytes of text in a key range of in_order_with_next, about.
RANGE_BYTES = 32 << 20


def _numbers(values: list[int | None]) -> Column:
    """A constant array, planned as one value however long it is."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def in_order_with_next(docs: DataFrame, compare, columns: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``columns`` from ``compare(text, next text)``, next by ascending ``key``, the last's being the first.

    Documents are dealt into key ranges, one or more a task. The first document of each
    range is also sent to the range before it, so every task has all the neighbours it
    needs; only those keys, one a range, pass through the driver. Rows with a null key come
    first; rows with an equal key follow each other by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    size = rows.agg(F.sum(F.octet_length("_text").cast("long"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES), 1)
    cuts = sorted(set(rows.stat.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.2 / parts) or []))
    held = _numbers([int(c) for c in cuts])
    rows = rows.withColumn("_range", F.when(F.col("_key").isNull(), 0).otherwise(
        F.size(F.filter(held, lambda c: c < F.col("_key")))))
    first = {r[0]: r[1] for r in rows.groupBy("_range").agg(
        F.min(F.struct(F.col("_key").isNotNull().alias("known"), "_key"))["_key"]).collect()}
    # Where the first row of each range goes again, as the successor of the range before it.
    ranges = sorted(first)
    before = {r: ranges[i - 1] for i, r in enumerate(ranges)}
    firsts, befores = (_numbers([found.get(r) for r in range(len(cuts) + 1)]) for found in (first, before))
    lead = F.when(F.get(firsts, F.col("_range")).eqNullSafe(F.col("_key")), F.get(befores, F.col("_range")).cast("int"))
    own = rows.withColumn("_after", F.lit(False))
    again = rows.withColumn("_range", lead).filter(F.col("_range").isNotNull()).withColumn("_after", F.lit(True))
    order = ["_range", "_after", F.col("_key").asc_nulls_first(), "_text"]
    dealt = own.unionByName(again).repartitionByRange(max(len(ranges), 1), "_range").sortWithinPartitions(*order)
    schema = StructType([docs.schema[key], *StructType.fromDDL(columns).fields])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in done], types)
            done.clear()
            return out
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                for row in zip(*(part.column(n).to_pylist() for n in ("_key", "_text", "_range", "_after"))):
                    if last is not None and last[2] == row[2]:
                        done.append((last[0], *compare(last[1], row[1])))
                    last = None if row[3] else row
                yield flush()
    return dealt.mapInArrow(run, schema)
