"""Token ids in compact binary files: Simple-8b words in independent blocks.

Every 64-bit little-endian word holds a 4-bit selector and 60 bits of payload. The selector
says how many ids of how many bits the payload packs, from sixty of one bit to one of sixty.
An id that needs more than 60 bits is an escape: its word's payload is a position in the
file's list of large ids. Each block of :data:`BLOCK` ids starts a word of its own, and the
file lists where, so readers can decode any block alone and all blocks at once with array
operations.

File layout, all numbers little-endian 64-bit: magic, documents, ids, blocks, words, large
ids; then document ids, ids per document, the first word of each block, large ids, words.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wayfarer.llm.tables import staged
from wayfarer.session import qualified, run_dir

MAGIC = int.from_bytes(b"s8bids01", "little")
BLOCK = 1024
# Ids in one word and bits of each, by selector; the last selector is the escape.
PACKED = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15),
          (3, 20), (2, 30), (1, 60))
ESCAPE = len(PACKED)
_COUNTS = np.array([c for c, _ in PACKED] + [1])

# A file is closed once it holds this many ids, so a task's memory is bounded.
IDS_PER_FILE = 1 << 21


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, first word of each block, large ids)`` of a sequence of unsigned ids."""
    ids = np.asarray(ids, np.uint64)
    blocks = -(-len(ids) // BLOCK)
    large = np.flatnonzero(ids >= np.uint64(1 << 60))
    rows = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:len(ids)] = ids
    rows[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    bits = np.zeros(rows.shape, np.uint8)
    for b in sorted({b for _, b in PACKED}):
        bits[rows >= np.uint64(1 << b)] = b + 1
    # The most ids that fit one word from each place on: the greatest width in a window of c ids.
    widest, span = {1: bits}, 1
    while span < 32:
        prior = widest[span]
        widest[2 * span] = np.maximum(prior, np.pad(prior[:, span:], ((0, 0), (0, span))))
        span *= 2
    choice = np.full(rows.shape, ESCAPE, np.uint8)
    for selector in range(len(PACKED) - 1, -1, -1):
        count, width = PACKED[selector]
        half = 1 << (count.bit_length() - 1)
        prior = widest[half]
        shift = count - half
        most = np.maximum(prior, np.pad(prior[:, shift:], ((0, 0), (0, shift)))) if shift else prior
        choice[most <= width] = selector
    # Walk all blocks together, a word of each at a time.
    at, block, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(block):
        selector = choice[block, at]
        taken.append((block, at, selector))
        at = at + _COUNTS[selector]
        more = at < np.minimum(BLOCK, len(ids) - block * BLOCK)
        block, at = block[more], at[more]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), ids[large]
    block, at, selector = (np.concatenate(x) for x in zip(*taken))
    order = np.lexsort((at, block))
    block, at, selector = block[order], at[order], selector[order]
    words = selector.astype(np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            values = np.searchsorted(large, block[mine] * BLOCK + at[mine]).astype(np.uint64)[:, None]
            width = 60
        else:
            count, width = PACKED[s]
            values = rows[block[mine][:, None], at[mine][:, None] + np.arange(count)]
        shifts = np.uint64(4) + np.arange(values.shape[1], dtype=np.uint64) * np.uint64(width)
        words[mine] |= np.bitwise_or.reduce(values << shifts, axis=1)
    return words, np.searchsorted(block, np.arange(blocks)).astype(np.uint64), ids[large]


def unpack(words: np.ndarray, starts: np.ndarray, large: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of :func:`pack`'s result, every block decoded at once."""
    selector = (words & np.uint64(15)).astype(np.int64)
    held = _COUNTS[selector]
    before = np.cumsum(held) - held
    # Places count from each block's own start; what a block's last word pads runs over its end.
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts.astype(np.int64), len(words))))
    place = before - before[starts.astype(np.int64)][block] + block * BLOCK
    out = np.zeros(len(starts) * BLOCK + 60, np.uint64)
    order = np.argsort(selector, kind="stable")
    for s in np.unique(selector):
        lo, hi = np.searchsorted(selector[order], [s, s + 1])
        mine = order[lo:hi]
        if s == ESCAPE:
            out[place[mine]] = large[(words[mine] >> np.uint64(4)).astype(np.int64)]
            continue
        n, width = PACKED[s]
        shifts = np.uint64(4) + np.arange(n, dtype=np.uint64) * np.uint64(width)
        values = (words[mine][:, None] >> shifts) & np.uint64((1 << width) - 1)
        places = place[mine][:, None] + np.arange(n)
        inside = places < ((block[mine] + 1) * BLOCK)[:, None]
        out[places[inside]] = values[inside]
    return out[:count]


def to_bytes(doc_ids: Sequence[int], lengths: Sequence[int], ids: np.ndarray) -> bytes:
    words, starts, large = pack(ids)
    head = np.array([MAGIC, len(doc_ids), len(ids), len(starts), len(words), len(large)], "<u8")
    return b"".join([head.tobytes(), np.asarray(doc_ids, "<i8").tobytes(), np.asarray(lengths, "<i8").tobytes(),
                     *(x.astype("<u8").tobytes() for x in (starts, large, words))])


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document ids, ids per document, all ids)`` of one file."""
    magic, docs, count, blocks, words, large = map(int, np.frombuffer(data, "<u8", 6))
    if magic != MAGIC:
        raise ValueError("not a token file")
    cuts = np.cumsum([6, docs, docs, blocks, large, words])
    doc_ids, lengths = (np.frombuffer(data, "<i8", docs, 8 * int(c)) for c in cuts[:2])
    starts, big, packed = (np.frombuffer(data, "<u8", n, 8 * int(c))
                           for n, c in zip((blocks, large, words), cuts[2:5]))
    return doc_ids, lengths, unpack(packed, starts, big, count)


class TextEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer never joins characters across a single space between two others, so
    a text is cut there and the ids of the first ``most`` words met are kept.
    """

    # A space that does not stand alone between two other characters.
    _UNEVEN = re.compile(r" (?:\s|\Z|(?<=\s ))|\A ")
    _BREAK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, definition: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.most, self.known = most, {}

    def encode(self, text: str) -> np.ndarray:
        first, *words = self._BREAK.split(text) if self._UNEVEN.search(text) else text.split(" ")
        known = self.known  # ids of a space and the word after it
        made = {}
        if new := list({w for w in words if w not in known}):
            made = dict(zip(new, self._ids([" " + w for w in new])))
            if len(known) < self.most:
                known.update(made)
        return np.frombuffer(b"".join([*self._ids([first]), *[known.get(w) or made[w] for w in words]]), "<u4")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder a worker process, so that later tasks find the words of earlier ones."""
    return TextEncoder(definition)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path, and the path in it."""
    scheme, host, path, *_ = urlsplit(uri)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}{path}")


@dataclass
class TokenFiles:
    """Written files, in order: one row each of ``part, file_no, path, n_docs, n_ids``."""

    listed: DataFrame

    def starts(self) -> DataFrame:
        """The files with ``start``, the number of ids in all files before each (one row a file)."""
        before = W.orderBy("part", "file_no").rowsBetween(W.unboundedPreceding, -1)
        return self.listed.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def documents(self) -> DataFrame:
        """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    store, path = _store(row["path"])
                    with store.open_input_stream(path) as f:
                        doc_ids, lengths, ids = from_bytes(f.read())
                    ends = np.cumsum(lengths)
                    data = memoryview(ids.astype("<u4").tobytes())
                    sums = [crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(ends - lengths + row["start"]), pa.array(lengths),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

        files = max(self.listed.count(), 1)
        return self.starts().select("path", "start").repartition(files).mapInArrow(
            run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text",
                      key: str = "doc_id") -> TokenFiles:
    """Encode each whole text, append ``end_id`` and write the ids by ascending ``key``.

    ``tokenizer`` is the definition file of a byte-level BPE tokenizer, read here and sent to
    the tasks; names of special tokens within a text give their ids. A null text is
    empty and gives ``end_id`` alone; repeated rows are written as often as they come, equal
    keys side by side by text. Rows with a null key cannot be placed and raise an error in
    the task that meets them. Files lie below the cluster's shared folder. A repeated task
    writes new files; only those that the finished tasks report are listed.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    folder = qualified(spark, run_dir(spark, "token-files"))
    store, path = _store(folder)
    store.create_dir(path)
    rows = docs.select(F.col(key).cast("long").alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    dealt = rows.repartitionByRange("_key").sortWithinPartitions("_key", "_text").withColumn(
        "_part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), np.array([end_id], "<u4")
        keys, lengths, ids, number = [], [], [], 0
        part = 0

        def close() -> pa.RecordBatch:
            nonlocal number
            name = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.s8b"
            target, where = _store(name)
            with target.open_output_stream(where) as f:
                f.write(to_bytes(keys, lengths, np.concatenate(ids)))
            out = pa.RecordBatch.from_pylist([{"part": part, "file_no": number, "path": name,
                                               "n_docs": len(keys), "n_ids": sum(lengths)}])
            number += 1
            keys.clear(), lengths.clear(), ids.clear()
            return out

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                for k, t, part in zip(*(c.to_pylist() for c in some.columns)):
                    made = encoder.encode(t)
                    keys.append(k), lengths.append(len(made) + 1), ids.extend((made, end))
                    held += lengths[-1]
                    if held >= IDS_PER_FILE:
                        yield close()
                        held = 0
        if keys:
            yield close()

    return TokenFiles(staged(dealt.mapInArrow(
        run, "part long, file_no long, path string, n_docs long, n_ids long"), "token-file-list"))
