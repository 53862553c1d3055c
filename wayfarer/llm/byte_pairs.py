"""Byte-level BPE encoding and decoding as streaming transducers of constant memory.

Encoding never needs a whole text. A text is cut where later characters can't change what
comes before, and a run of letters, digits, signs or spaces that goes on and on is encoded
through a window. The window's size follows from the merge list: two texts that begin alike
can only differ in their tokens within :func:`lookahead` bytes of the place where they part,
so a token that ends before that is final and leaves the window.

Decoding is a state machine from bytes to text that holds no more than the bytes of one
unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from wayfarer.llm.tables import map_texts

# Characters taken from a text at once, and ids decoded at once.
BLOCK = 1 << 16

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the place where two texts part their tokens can differ.

    Compare the merges of both texts in order of rank. Their tokens agree up to some
    boundary, which a merge moves back by its left part if it joins the tokens on both sides
    in one text only. The token after the boundary begins with the left part of the merge that
    moved it before, and ranks only rise. The answer is the longest such chain.
    """
    moved: dict[bytes, int] = {}
    for left, right in merges:
        before = max(moved.get(right[:i], 0) for i in range(1, len(right) + 1))
        moved[left] = max(moved.get(left, 0), before + len(left))
    return max(moved.values(), default=0)


def _ranges(points: list[int]) -> str:
    """Sorted code points as the inside of a character class."""
    if not points:
        return ""
    at = np.array(points)
    cuts = np.flatnonzero(np.diff(at) > 1)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(at[[0, *(cuts + 1)]], at[[*cuts, len(at) - 1]]))


def split_patterns(tokenizer) -> list[str]:
    """Patterns that cut a text into words, with the letters and digits that the tokenizer knows.

    The first is for texts whose characters all lie below U+10000, which ``re`` looks up much
    faster; the second is for any text. Unicode versions differ, so letters and digits that are newer than Python's own tables are
    shown to the tokenizer: a letter joins the ``a`` before it, a digit the ``1``.
    """
    newest = regex.compile(r"[\p{L}\p{N}]")
    kinds: dict[str, list[int]] = {"L": [], "N": []}
    unknown = []
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))
        if kind == "Cn" and newest.match(chr(point)):
            unknown.append(point)
        elif kind[0] in kinds:
            kinds[kind[0]].append(point)
    for kind, sample in (("L", "a"), ("N", "1")):
        shown = "".join(f"\n{sample}{chr(p)}" for p in unknown)
        ends = {end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(shown)}
        # Line breaks, samples and characters stand in threes; a cut after the sample parts the two.
        kinds[kind] += [p for i, p in enumerate(unknown) if 3 * i + 2 not in ends]
    patterns = []
    for end in (0x10000, 0x110000):
        letters, digits = (_ranges(sorted(p for p in kinds[k] if p < end)) for k in "LN")
        patterns.append(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{_SPACES}{letters}{digits}]+"
                        f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
    return patterns


class BytePairs:
    """Encoder and decoder of one byte-level BPE tokenizer, read from its definition file's text.

    Ids equal the tokenizers library's. With ``special=False`` names of special tokens are
    ordinary text. The last words met, at most ``most``, are remembered.
    """

    # A single space between other characters, where a word always begins.
    _BREAK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, definition: str, patterns: Sequence[str], special: bool = True, most: int = 500_000):
        spec = json.loads(definition)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.rank, self.made = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.rank[vocabulary[a] << 32 | vocabulary[b]] = rank
            self.made.append(vocabulary[a + b])
        self.of_byte = [0] * 256
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(letters[c] for c in token)
            if len(token) == 1:
                self.of_byte[letters[token]] = i
        for name, i in added.items():
            self.bytes[i] = name.encode()
        self.names = added if special else {}
        self.special = re.compile("({})".format("|".join(map(re.escape, sorted(self.names, key=len, reverse=True)))))
        self.ahead = lookahead([(self.bytes[vocabulary[a]], self.bytes[vocabulary[b]]) for a, b in pairs])
        self.held = 3 + max(map(len, self.names), default=0)  # characters that a later one may still change
        self.patterns = [re.compile(p) for p in patterns]
        self.known: dict[str, bytes] = {}
        self.most = most

    def merged(self, word: bytes) -> list[int]:
        """Ids of a short word: the best-ranked pair is joined first, the leftmost of equals."""
        ids, rank = [self.of_byte[b] for b in word], self.rank.get
        ranks = [rank(a << 32 | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            at = ranks.index(best)
            ids[at:at + 2] = [self.made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(ids[at - 1] << 32 | ids[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank(ids[at] << 32 | ids[at + 1], _NEVER)
        return ids

    def word(self, word: bytes) -> Iterator[int]:
        """Ids of one word of any length, each as soon as no later byte can change it."""
        window = 3 * self.ahead + 1
        at = 0
        while len(word) - at > window:
            final = at + window - self.ahead
            for i in self.merged(word[at:at + window]):
                if at + len(self.bytes[i]) > final:
                    break
                yield i
                at += len(self.bytes[i])
        yield from self.merged(word[at:])

    def _pattern(self, text: str) -> re.Pattern:
        return self.patterns[len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)]

    def _whole(self, text: str) -> list[bytes]:
        """Ids of a text without special tokens whose end is an end for good."""
        words, known = self._pattern(text).findall(text), self.known
        new = {w for w in words if w not in known}
        if len(known) + len(new) > self.most:
            known.clear()
            new = set(words)
        for w in new:
            known[w] = np.fromiter(self.word(w.encode("utf-8", "surrogatepass")), "<u4").tobytes()
        return [known[w] for w in words]

    def _settled(self, text: str) -> int:
        """Up to where a text can be encoded whatever follows it."""
        sure = len(text) - self.held
        at = text.rfind(" ", 1, max(sure, 0))
        while at > 0 and not self._BREAK.match(text, at):
            at = text.rfind(" ", 1, at)
        if at > 0:
            return at
        at = 0
        for found in self._pattern(text).finditer(text):
            if found.end() > sure:
                break
            if not (found.start() and text[found.start() - 1].isspace() and found[0].isspace()):
                at = found.end()  # but not after the last of several spaces, which would join the others
            elif not at:
                at = found.start()
        if at:
            return at
        # One long word so far: it may be parted after a final token that ends a character.
        data = text.encode("utf-8", "surrogatepass")
        size, last = 0, 0
        for i in self.word(data):
            size += len(self.bytes[i])
            if size > len(data) - self.ahead - 4 * self.held:
                break
            if data[size] & 0xC0 != 0x80:
                last = size
        return len(data[:last].decode("utf-8", "surrogatepass"))

    def stream(self, blocks: Iterable[str]) -> Iterator[bytes]:
        """Ids, as little-endian unsigned 32-bit integers, of a text that arrives in blocks."""
        text = ""
        for block in blocks:
            text += block
            if self.names:
                *before, text = self.special.split(text)
                for part, name in zip(before[::2], before[1::2]):
                    yield from self._whole(part)
                    yield np.array([self.names[name]], "<u4").tobytes()
            if len(text) >= BLOCK // 2:
                settled = self._settled(text)
                yield from self._whole(text[:settled])
                text = text[settled:]
        yield from self._whole(text)

    def encode(self, text: str) -> bytes:
        return b"".join(self.stream(text[at:at + BLOCK] for at in range(0, len(text), BLOCK)))

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of ids, block by block; bytes that are no UTF-8 become U+FFFD."""
        machine, known = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for at in range(0, len(ids), BLOCK):
            yield machine.decode(b"".join([known[i] for i in ids[at:at + BLOCK].tolist()]))
        yield machine.decode(b"", True)


@lru_cache(maxsize=4)
def _patterns_of(definition: str) -> tuple[str, ...]:
    from tokenizers import Tokenizer

    return tuple(split_patterns(Tokenizer.from_str(definition)))


def read_definition(tokenizer: str) -> tuple[str, tuple[str, ...]]:
    """A tokenizer's definition file and its :func:`split_patterns`, made once and sent to the tasks."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    return definition, _patterns_of(definition)


@lru_cache(maxsize=1)
def shared_codec(definition: str, patterns: Sequence[str], special: bool) -> BytePairs:
    """One codec a worker process, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BytePairs(definition, patterns, special)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id",
                 special: bool = True) -> DataFrame:
    """``key, n_tokens, ids`` of every row, ``ids`` as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the definition file of a byte-level BPE tokenizer, read here and sent to
    the tasks. A null text is empty and has no ids; repeated rows and rows with a null key are
    encoded like any other. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def make():
        codec = shared_codec(*shared.value, special)

        def encode(texts: list[str]) -> dict[str, object]:
            ids = [codec.encode(t) for t in texts]
            return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}
        return encode

    return map_texts(docs, make, "n_tokens long, ids binary", text, (key,))


def decode_texts(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    names, place = [*encoded.columns, "decoded"], encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(*shared.value, True)
        for batch in batches:
            texts = ["".join(codec.decode(np.frombuffer(i.as_py() or b"", "<u4"))) for i in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
