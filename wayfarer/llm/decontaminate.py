"""Benchmark passages in documents, found by latent semantic retrieval.

Words are weighted by how rare they are among all documents (TF-IDF) and projected on the
directions in which passages vary most: a randomised singular value decomposition whose
partial products are computed where the passages lie. In that space every benchmark item
is compared with the stretch of its own length from every word of every document, except
where too few of its words are there to count. Stretches that are not far off are
candidates; the longest common subsequence of their words with the item's decides, together
with whether the item's answer, its last words, is there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.llm.tables import texts_inside, use_small_batches

# Words are counted by hash, so every array below has a fixed size.
TERMS = 1 << 15
# The directions are learned from passages of so many words.
STEP = 4
# Words whose passages are multiplied at once, a multiple of STEP.
WORDS = 1 << 17
# Words before a stretch and after it that are read with it, for copies with words put in.
BEFORE, AFTER = 4, 8
# Words of an item's end that count as its answer, and the share of words that needs none.
ANSWER, SURE = 5, 0.8
# Least cosine of a candidate. Reworded copies that count go down to about 0.25.
NEAR = 0.1
# Neighbouring first words whose stretches are ruled out together, and how many such groups are
# counted at once, which bounds memory on long texts.
START, CHUNK = 8, 1 << 10

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))


# Bytes of texts read together, which fit a core's cache.
BYTES = 1 << 16
# A word's term is the end of its CRC-32: of as many zeros, with a part added for each byte and its
# place from the word's end. These are the parts for words of up to so many bytes.
SHORT = 64
_ZEROS = np.array([crc32(bytes(n)) % TERMS for n in range(SHORT + 1)], np.uint16)
_PARTS = np.array([[(crc32(bytes([b]) + bytes(n)) ^ crc32(bytes(n + 1))) % TERMS for b in range(256)]
                   for n in range(SHORT)], np.uint16)
# Of eight bytes, the last n.
_LAST = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)


def _plain(text: str) -> bytes:
    """``text`` in lower case, with spaces for all that stands between words."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN)


def words_of(text: str) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of characters beyond ASCII."""
    return _plain(text).split()


def _terms_in(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and term number of every word of :func:`_plain` text, from eight bytes of all words at a time."""
    held = np.frombuffer(b" " * SHORT + plain + b" ", np.uint8)
    letters = held != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    size = end - begin
    eights = np.ndarray(len(held) - 7, np.dtype("<u8"), held, strides=(1,))
    terms = _ZEROS[np.minimum(size, SHORT)]
    for done in range(0, SHORT, 8):
        left = np.flatnonzero(size > done) if done else slice(None)
        if done and not len(left):
            break
        each = (eights[end[left] - done - 8] & _LAST[np.minimum(size[left] - done, 8)]).astype("<u8").view(np.uint8)
        for place, part in enumerate(_PARTS[done:done + 8]):
            terms[left] ^= part.take(each[7 - place::8])
    for i in np.flatnonzero(size > SHORT):
        terms[i] = crc32(held[begin[i]:end[i]]) % TERMS
    return begin - SHORT, terms.astype(np.int64)


def term_numbers(words: list[bytes]) -> np.ndarray:
    return _terms_in(b" ".join(words))[1]


def _terms_of(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Term numbers of each text's words; short texts are read together."""
    held, size = [], 0

    def together() -> list[np.ndarray]:
        at, numbers = _terms_in(b" ".join(held))
        return np.split(numbers, np.searchsorted(at, np.cumsum([len(t) + 1 for t in held[:-1]], dtype=np.int64)))

    for text in texts:
        held.append(_plain(text))
        size += len(held[-1])
        if size >= BYTES or len(held) == BYTES // 64:
            yield from together()
            held, size = [], 0
    if held:
        yield from together()


def _summed(rows: DataFrame, partial: Callable[[Iterator[str]], np.ndarray], size: int) -> np.ndarray:
    """The sum of one array of ``size`` numbers per task, added up in slices on the cluster.

    ``partial`` turns a task's texts into its array. What is shuffled depends on the number
    of tasks only, and the driver receives one array.
    """
    slices = 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partial(t for b in batches for t in b.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(
            [x.astype("<f4").tobytes() for x in np.array_split(total.reshape(-1), slices)], pa.binary())],
            ["slice", "held"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(held.as_py(), "<f4").astype(np.float64) for held in parts.column("held"))
        return pa.table({"slice": parts.column("slice")[:1], "held": pa.array([total.astype("<f4").tobytes()])})

    schema = "slice int, held binary"
    reduced = rows.mapInArrow(run, schema).groupBy("slice").applyInArrow(add, schema).collect()
    if not reduced:
        return np.zeros(size, np.float32)
    return np.concatenate([np.frombuffer(r["held"], "<f4") for r in sorted(reduced, key=lambda r: r["slice"])])


def term_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every term over all documents."""
    def count(texts: Iterator[str]) -> np.ndarray:
        held = np.zeros(TERMS + 1)
        for numbers in _terms_of(texts):
            held[np.unique(numbers)] += 1
            held[-1] += 1
        return held

    held = _summed(docs.select(F.coalesce(text, F.lit(""))), count, TERMS + 1)
    return np.log((held[-1] + 1) / (held[:-1] + 1)).astype(np.float32) + np.float32(0.1)


def _passages(texts: Iterator[str]) -> Iterator[np.ndarray]:
    """Term numbers of many texts at a time, each filled up with ``TERMS`` to whole passages."""
    held, size = [], 0
    for numbers in _terms_of(texts):
        numbers = np.append(numbers, np.full(-len(numbers) % STEP, TERMS))
        for at in range(0, len(numbers), WORDS):
            held.append(numbers[at:at + WORDS])
            size += len(held[-1])
            if size >= WORDS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def fit_space(docs: DataFrame, rank: int = 96, text: str = "text", seed: int = 5) -> np.ndarray:
    """Each term's coordinates in a latent space of ``rank`` directions.

    Term weights and directions come from all passages of all documents. Random directions
    are multiplied by the passage-term matrix and its transpose and made orthogonal, then
    multiplied once more, which also gives how much passages vary along them. Coordinates are
    centred and scaled to equal variance; otherwise the most common words alone would decide
    a cosine.
    """
    use_small_batches(docs.sparkSession)
    weights = term_weights(docs, text)
    # Each task sends one product of 13 MB, so their number goes by the cores, not by the documents.
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text")).coalesce(tasks)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(TERMS, rank)))[0].astype(np.float32)
    for last in (False, True):
        shared = docs.sparkSession.sparkContext.broadcast(
            np.pad((weights[:, None] * basis).T, ((0, 0), (0, 1))))

        def multiply(texts: Iterator[str]) -> np.ndarray:
            out, mean = np.zeros((rank, TERMS + 1)), np.zeros((2, rank))
            for numbers in _passages(texts):
                # One direction at a time, whose coordinates fit a core's cache.
                words = np.ascontiguousarray(numbers.reshape(-1, STEP).T)
                each, weight = np.empty(words.shape, np.float32), np.empty(words.shape)
                for i, coordinates in enumerate(shared.value):
                    sums = coordinates.take(words, out=each, mode="clip").sum(axis=0)
                    weight[:] = sums
                    out[i] += np.bincount(words.reshape(-1), weight.reshape(-1), TERMS + 1)
                    mean[0, i] += sums.sum()
                mean[1] += np.count_nonzero(numbers < TERMS)
            return np.concatenate([out[:, :TERMS].T, mean])

        product = _summed(rows, multiply, (TERMS + 2) * rank).reshape(TERMS + 2, rank)
        total, count = product[-2], max(product[-1, 0], 1)
        product = product[:-2] * weights[:, None]
        if not last:
            basis = np.linalg.qr(product + 1e-6 * basis)[0].astype(np.float32)
    spread = basis.T @ product - np.outer(total, total) * STEP / count
    values, turned = np.linalg.eigh((spread + spread.T) / 2)
    scale = turned / np.sqrt(np.maximum(values, max(values.max(), 1e-9) * 1e-6))
    return ((weights[:, None] * basis - total / count) @ scale).astype(np.float32)


def _places_of(words: list[bytes]) -> dict[bytes, int]:
    """The places of each word, as the bits of one integer."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(one: list[bytes], other: list[bytes], places: dict[bytes, int] | None = None,
                       least: int = 0) -> int:
    """Length of the longest common subsequence, a row of its table held in one integer.

    ``places`` are those of the words of ``one``, if known. Where fewer than ``least`` words of
    ``other`` are among them, their number is returned, which the length cannot exceed.
    """
    held = list(filter(None, map((places or _places_of(one)).get, other)))
    if len(held) < least:
        return len(held)
    full = (1 << len(one)) - 1
    row = full
    for bits in held:
        hit = row & bits
        row = ((row + hit) | (row - hit)) & full
    return len(one) - row.bit_count()


class _Search:
    """Benchmark items in a latent space, and the search for them in texts."""

    def __init__(self, space: np.ndarray, items: list[tuple[int, str]], cosine: float, share: float):
        self.space, self.cosine, self.share = space, cosine, share
        self.items = [(i, w) for i, w in ((i, words_of(t or "")) for i, t in items) if w]
        self.word_places = [_places_of(w) for _, w in self.items]
        numbers = [term_numbers(w) for _, w in self.items]
        points = np.array([space[n].sum(axis=0) for n in numbers]).reshape(-1, space.shape[1])
        self.points = points / (np.linalg.norm(points, axis=1, keepdims=True) + 1e-9)
        # Whether a term tells an item; the last row stands for no word.
        self.tells = np.zeros((TERMS + 1, len(self.items)), np.uint8)
        self.least = np.zeros(len(self.items), np.int64)
        common = np.bincount(np.concatenate([[0], *numbers]), minlength=TERMS) / max(sum(map(len, numbers)), 1)
        for i, n in enumerate(numbers):
            missing = len(n) - self.needed(len(n))
            terms, times = np.unique(n, return_counts=True)
            order = np.argsort(common[terms] / times, kind="stable")
            least = np.cumsum(times[order]) - missing
            chance = np.cumsum(common[terms[order]]) * (len(n) + BEFORE + AFTER + START)
            best = int(np.argmax((least - chance) / np.sqrt(chance + 1)))
            self.tells[terms[order[:best + 1]], i] = 1
            self.least[i] = least[best]
        self.reach = np.array([-(-(BEFORE + START - 1 + len(n) + AFTER) // START) for n in numbers], np.int64)

    def needed(self, length: int) -> int:
        """The fewest words in order with which an item of ``length`` words can count as found."""
        return math.ceil((min(self.share, SURE) if length > 2 * ANSWER else max(self.share, SURE)) * length - 1e-9)

    def places(self, numbers: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """``(text, item, word)`` wherever a stretch from one of the next ``START`` words may hold the item.

        Of any words of an item, a stretch that counts lacks no more than it may lack in all.
        Counting those that are rare among the items therefore leaves out no stretch that counts.
        """
        blocks = np.array([-(-(BEFORE + len(n)) // START) for n in numbers])
        begins = np.concatenate([[0], np.cumsum(blocks)])
        longest = int(self.reach.max())
        padded = np.full((begins[-1] + longest) * START, TERMS)
        for n, begin in zip(numbers, begins * START):
            padded[begin + BEFORE:begin + BEFORE + len(n)] = n
        for at in range(0, begins[-1], CHUNK):
            count = min(CHUNK, begins[-1] - at)
            held = self.tells.take(padded[at * START:(at + count + longest) * START], axis=0)
            sums = np.zeros((count + longest + 1, len(self.items)), np.int32)
            np.cumsum(held.reshape(-1, START, len(self.items)).sum(axis=1, dtype=np.uint8), axis=0, out=sums[1:])
            for reach in np.unique(self.reach):
                mine = np.flatnonzero(self.reach == reach)
                block, item = np.nonzero(sums[reach:reach + count, mine] - sums[:count, mine] >= self.least[mine])
                text = np.searchsorted(begins, block + at, side="right") - 1
                yield from zip(text.tolist(), mine[item].tolist(), (START * (block + at - begins[text])).tolist())

    def near(self, numbers: np.ndarray, item: int) -> bool:
        """Whether a stretch lies close to an item in the latent space."""
        point = self.space[numbers].sum(axis=0)
        return bool(point @ self.points[item] >= self.cosine * np.linalg.norm(point))

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, int, float, float]]:
        """``(text number, item id, first word, share, answer share)`` of each item found in a text."""
        if not self.items or not texts:
            return
        numbers = list(_terms_of(texts))
        words: dict[int, list[bytes]] = {}
        best: dict[tuple[int, int], tuple] = {}
        for text, item, start in self.places(numbers):
            if text not in words:
                words[text] = words_of(texts[text])
            wanted, mine = self.items[item][1], words[text]
            size, least = len(wanted), self.needed(len(wanted))
            # What holds all stretches from these words has at least as much in common as any of them.
            whole = mine[max(0, start - BEFORE):start + START - 1 + size + AFTER]
            if common_subsequence(wanted, whole, self.word_places[item], least) < least:
                continue
            for at in range(start, min(start + START, len(mine))):
                if not self.near(numbers[text][at:at + size], item):
                    continue
                lo = max(0, at - BEFORE)
                region = mine[lo:at + size + AFTER]
                share = common_subsequence(wanted, region, self.word_places[item]) / size
                if share < self.share:
                    continue
                answer = wanted[-ANSWER:]
                held = common_subsequence(answer, region) / len(answer)
                if share >= SURE or held == 1 and size > 2 * ANSWER:
                    found = (share, held, lo)
                    best[text, item] = max(best.get((text, item), found), found)
        for (text, item), (share, held, lo) in sorted(best.items()):
            yield text, self.items[item][0], lo, share, held


def _searches(docs: DataFrame, benchmark: DataFrame, space: np.ndarray, cosine: float, share: float, text: str,
              item: str) -> Callable[[], _Search]:
    """Makes a task's search for the items of ``benchmark``, which is sent whole to every task."""
    items = sorted((r[0], r[1]) for r in benchmark.filter(F.col(item).isNotNull()).select(
        item, F.coalesce(text, F.lit(""))).distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast((space, items))
    return lambda: _Search(*shared.value, cosine, share)


def without_leaks(docs: DataFrame, benchmark: DataFrame, space: np.ndarray, cosine: float = NEAR, share: float = 0.65,
                  text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``docs`` in whose own text :func:`find_leaks` finds no item, with all their columns."""
    make = _searches(docs, benchmark, space, cosine, share, text, item)
    rows = docs.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = {leak[0] for leak in search.leaks(texts_inside(part.column(0), text))}
                yield part.filter(pa.array([i not in found for i in range(part.num_rows)]))

    return rows.mapInArrow(run, rows.schema).select("row.*")


def find_leaks(docs: DataFrame, benchmark: DataFrame, space: np.ndarray, cosine: float = NEAR, share: float = 0.65,
               text: str = "text", key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """``key, item, near_word, share, answer_share`` for every benchmark item found in a document.

    ``share`` is the part of the item's words found in order in a stretch of the document. An
    item counts as found from :data:`SURE` up, or from ``share`` up if its last words are all
    there, so a reworded copy is found by its answer. ``near_word`` is the word (from 0) from
    which the stretch was read. Clean documents have no row. Null and empty texts and items
    hold nothing; repeated rows are searched like any other.

    The benchmark is a fixed set of questions, sent whole to every task; every document is
    compared with all of it.
    """
    make = _searches(docs, benchmark, space, cosine, share, text, item)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows = list(search.leaks(part.column(1).to_pylist()))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.float64()),
                     pa.array(columns[4], pa.float64())], [key, item, "near_word", "share", "answer_share"])

    schema = StructType([docs.schema[key], *StructType.fromDDL(
        f"`{item}` long, near_word long, share double, answer_share double").fields])
    return docs.select(key, F.coalesce(text, F.lit(""))).mapInArrow(run, schema)
