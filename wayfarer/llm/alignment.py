"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut the same bytes. Offsets where tokens of both end cut a text into groups
that hold the same bytes either way, and each such offset links the two tokens that end there.

Merging the two sorted lists of offsets is a step for every token. One state vector holds the
two pointers of every stretch of text in a batch, so that a step advances all of them at
once, writes their links, and drops the stretches that are finished.

Two tokens that end together are one a suffix of the other, so vocabularies of 100,000 short
tokens allow a few hundred thousand different pairs, however large the corpus is. That is why
their counts can be held by every task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from wayfarer.llm.byte_pairs import byte_letters
from wayfarer.llm.pieces import SPACE
from wayfarer.llm.tables import map_texts, staged

# Bytes of a text that one place of the state vector covers.
STRETCH = 2048


def linked(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists of offsets that hold the same offset, in order.

    ``starts`` are rising offsets that cut both lists into stretches, the first at 0.
    """
    a, b = (np.searchsorted(ends, starts, "right") for ends in (ends_a, ends_b))
    state = np.stack([a, b, np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))])
    found_a, found_b = [], []
    while (state := state[:, (state[0] < state[2]) & (state[1] < state[3])]).size:
        at_a, at_b = ends_a[state[0]], ends_b[state[1]]
        same = at_a == at_b
        found_a.append(state[0, same]), found_b.append(state[1, same])
        state[0] += at_a <= at_b
        state[1] += at_b <= at_a
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


# How a byte-level BPE tokenizer cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligner:
    """Encodes a batch of texts with both tokenizers and aligns them."""

    def __init__(self, definition: str, model: bytes):
        spec, letters = json.loads(definition), byte_letters()
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        ordered = [*letters, *("".join(m.split(" ") if isinstance(m, str) else m) for m in merges)]
        self.ids_a = np.array([vocabulary[t] for t in ordered])  # by rank
        self.bytes_a = [bytes(letters[c] for c in t) for t in ordered]
        self.a = Encoding("ranks", pat_str=WORDS, special_tokens={}, mergeable_ranks={
            t: rank for rank, t in enumerate(self.bytes_a)})
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in texts]) for texts in (self.bytes_a, self.bytes_b))
        # Each id as text with what may follow it: the next of its group, or the group's end.
        self.shown_a = np.array([f"{i}{end}" for end in ",|" for i in self.ids_a], object)
        self.shown_b = np.array([f"{i}{end}" for end in ",;" for i in range(len(pieces))], object)

    def _ids(self, text: str) -> tuple[list[int], list[int]]:
        """Ranks of the text's tokens of A, and ids of its tokens of B."""
        if not text or SPACE in text:  # the vocabulary cannot tell that character from a space
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        whole = f" {text}".encode("utf-8", "surrogatepass")
        same = all(b"".join([known[i] for i in ids]) == whole for ids, known in ((a, self.bytes_a), (b, self.bytes_b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str]) -> dict[str, object]:
        ids = [self._ids(t) for t in texts]
        count_a, count_b = (np.array([len(pair[k]) for pair in ids]) for k in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(pair[k] for pair in ids), np.int64) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        first_a, first_b = np.cumsum(count_a) - count_a, np.cumsum(count_b) - count_b
        bounds = np.append(0, ends_a)[np.append(first_a, len(a))]  # where each text begins and the last one ends
        at_a, at_b = linked(ends_a, ends_b, np.unique(np.concatenate([bounds[:-1], np.arange(0, bounds[-1], STRETCH)])))
        # The ids of a group follow each other, first those of A: place i of A stands after the B ids of earlier groups.
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[at_a] = closes_b[at_b] = 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = self.shown_a[a + closes_a * len(self.bytes_a)]
        shown[np.arange(len(b)) + (at_a + 1)[group_b]] = self.shown_b[b + closes_b * len(self.bytes_b)]
        cuts = np.append(first_a + first_b, len(shown)).tolist()
        links = np.searchsorted(at_a, np.append(first_a, len(a)))
        return {
            "n_a": count_a, "n_b": count_b, "n_groups": np.diff(links),
            "groups": ["".join(shown[i:j].tolist())[:-1] for i, j in zip(cuts, cuts[1:])],
            "links": pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(self.ids_a[a[at_a]] << 32 | b[at_b])),
        }


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner a worker process."""
    return Aligner(definition, model)


def align_texts(docs: DataFrame, byte_pairs: str, pieces: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_a, n_b, n_groups, groups, links`` of every row.

    ``byte_pairs`` is the definition file of a byte-level BPE tokenizer (A), which encodes a
    space and the text; ``pieces`` is a SentencePiece model (B), which adds that space itself.
    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``. ``links`` holds, for each
    offset where tokens of both end, their ids as ``a << 32 | b``.

    Null and empty texts have no tokens, nor have texts whose tokens don't give the text back:
    no groups, no links and zeros. Names of special tokens are ordinary text. Repeated rows
    and rows with a null key are aligned like any other; other columns are not read.
    """
    with open(byte_pairs, encoding="utf-8") as a, open(pieces, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    return map_texts(docs, lambda: _aligner(*shared.value).align,
                     "n_a long, n_b long, n_groups long, groups string, links array<long>", text, (key,))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how many times the rows of ``aligned`` hold each link, summed in the tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])

    return aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` instead of ``links``.

    A link's count is how often the whole corpus holds it. ``n_best`` counts the links whose
    count is the highest of all links of their B id, ties included; ``count_sum`` adds up the
    counts. Rows without links have zeros.
    """
    rows = staged(aligned, "aligned-texts")
    counted = link_counts(rows).toArrow().sort_by("link")  # bounded by the vocabularies
    link, n = (counted.column(c).to_numpy() for c in ("link", "n"))
    _, piece = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(link), np.int64)
    np.maximum.at(highest, piece, n)
    shared = rows.sparkSession.sparkContext.broadcast((link, n, n == highest[piece]))
    kept = [c for c in rows.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in batches:
            lists = batch.column(len(kept))
            place = np.searchsorted(link, lists.flatten().to_numpy())
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(v))[ends]) for v in (best[place].astype(np.int64), n[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, (np.diff(ends), *sums))],
                                             [*kept, *added])

    added = ["n_links", "n_best", "count_sum"]
    schema = StructType([*rows.select(*kept).schema, *(StructField(c, LongType()) for c in added)])
    return rows.select(*kept, "links").mapInArrow(run, schema)
