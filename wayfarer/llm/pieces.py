"""SentencePiece encoding and decoding by a streaming Viterbi pass.

The pass walks over a text and keeps, for every position, the one piece that ends the best
encoding of the text so far. In a byte-pair vocabulary a piece may follow another only if
merging both from single characters gives the two back, which leaves exactly one such
piece for each position: the one that the merge rules themselves would give.

No piece is longer than the vocabulary's longest, so only that many positions can still
begin a piece. As soon as the paths leading back from all of them meet in one boundary,
the ids before it are final and leave the window. Paths meet at every space, and wherever
two characters stand together that no piece holds side by side; what lies between is
therefore encoded once and remembered.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from wayfarer.llm.tables import map_texts

SPACE = "▁"  # how a vocabulary writes a space


class PieceCodec:
    """Encoder and decoder of one byte-pair SentencePiece model with byte fallback.

    Ids equal the SentencePiece library's, except that a U+2581 in a text is written as
    bytes instead of being taken for a space, so every text decodes to itself.
    """

    def __init__(self, model: bytes, most_words: int = 200_000, most_parts: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        count = reader.get_piece_size()
        plain = [i for i in range(count) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        self.ids = {reader.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.ranks = {p: reader.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(reader.id_to_piece(i)[3:5], 16): i for i in range(count) if reader.is_byte(i)}
        self.codes = {p: np.array([i], "<i4").tobytes() for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # The longest piece by its last three characters, and all pairs of neighbours within pieces.
        self.reach = {}
        for p in self.ids:
            if len(p) > 2:
                self.reach[p[-3:]] = max(self.reach.get(p[-3:], 0), len(p))
        self.joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.texts = [b""] * count
        for p, i in self.ids.items():
            self.texts[i] = p.encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        # The longest run of spaces that the rules merge into one piece.
        self.run = max(n for n in range(1, self.longest + 1) if len(self.merged(" " * n)) == 1)
        self.words, self.parts, self.most_words, self.most_parts = {}, {}, most_words, most_parts
        self.whole = {p for p in self.ids if self.merged(p) == [p]}
        self.pairs = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the merge rules: the best-ranked pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.ranks.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        """Whether merging the two from single characters gives exactly them; remembered."""
        if len(self.pairs) > 300_000:
            self.pairs.clear()
        held = self.merged(before + piece) == [before, piece]
        self.pairs[before, piece] = held
        return held

    def viterbi(self, text: str):
        """Yield the pieces of a text in order, each as soon as no later character can change it."""
        whole, pairs, reach, longest, size = self.whole, self.pairs, self.reach, self.longest, len(text)
        last, back, done = {0: ""}, {}, 0  # by position: the piece that ends there, and where it starts
        for end in range(1, size + 1):
            for start in range(max(done, end - reach.get(text[max(end - 3, 0):end], 2)), end):
                piece = text[start:end]
                if piece in whole:
                    before = last[start]
                    held = pairs.get((before, piece)) if before else True
                    if held or held is None and self._follows(before, piece):
                        break
            else:
                piece = text[start:end]  # a character outside the vocabulary
            last[end], back[end] = piece, start
            if end < size and end - done <= 4 * longest:
                continue
            live = {end} if end == size else set(range(end - longest + 1, end + 1))
            while len(live) > 1:  # follow the paths back until they meet
                live.add(back[latest := max(live)])
                live.discard(latest)
            boundary = at = live.pop()
            path = []
            while at > done:
                path.append(last[at])
                at = back[at]
            yield from reversed(path)
            if end < size:
                for at in range(done, boundary):
                    last.pop(at), back.pop(at + 1)
                done = boundary

    def _word(self, word: str) -> bytes:
        """Ids of a space and the word after it."""
        text, joined, parts = " " + word, self.joined, self.parts
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined]
        out = []
        for part in [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])]:
            ids = parts.get(part)
            if ids is None:
                ids = b"".join([self.codes.get(p) or self._as_bytes(p) for p in self.viterbi(part)])
                if len(parts) < self.most_parts:
                    parts[part] = ids
            out.append(ids)
        return b"".join(out)

    def _as_bytes(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode("utf-8", "surrogatepass")], "<i4").tobytes()

    def _spaces(self, count: int) -> bytes:
        full, rest = divmod(count, self.run)
        return np.array([self.ids[" " * self.run]] * full + [self.ids[p] for p in self.merged(" " * rest)],
                        "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, which is read as if a space stood before it; an empty text has none."""
        if not text:
            return np.zeros(0, "<i4")
        words = text.split(" ")
        known = self.words
        if new := {w for w in words if w not in known}:
            made = {w: self._word(w) for w in new}
            if len(known) < self.most_words:
                known.update(made)
            else:
                known = {w: made[w] if w in made else known[w] for w in set(words)}
        if "" not in words:
            return np.frombuffer(b"".join([known[w] for w in words]), "<i4")
        out, spaces, bare = [], 0, self._spaces(1)
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = known[word]
            if spaces and ids[:4] == bare:
                spaces, ids = spaces + 1, ids[4:]
            out += (self._spaces(spaces), ids)
            spaces = 0
        return np.frombuffer(b"".join([*out, self._spaces(spaces)]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.texts[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec a worker process, so that later tasks find the words of earlier ones."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, ids, n_pieces, decoded_equal`` of every row, encoded from its whole text.

    ``model`` is the path of a SentencePiece model, read here and sent to the tasks.
    ``decoded_equal`` tells whether decoding the ids gave the text back. A null text is
    empty and has no ids; repeated rows are encoded like any other.
    """
    with open(model, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        codec = _codec(shared.value)

        def encode(texts: list[str]) -> dict[str, object]:
            ids = [codec.encode(t) for t in texts]
            counts = [len(i) for i in ids]
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
                    "n_pieces": counts, "decoded_equal": [codec.decode(i) == t for i, t in zip(ids, texts)]}
        return encode

    return map_texts(docs, make, "ids array<int>, n_pieces long, decoded_equal boolean", text, (key,))


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``key, text`` of every row from its ids; null ids give an empty text."""
    with open(model, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            texts = [codec.decode(np.array(i or [], np.int64)) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    return encoded.select(key, ids).mapInArrow(
        run, StructType([encoded.schema[key], StructField("text", StringType())]))
