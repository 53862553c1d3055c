"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of its character n-grams' embeddings; a linear layer turns the
average into one score per language. Embeddings and layer are trained together by
stochastic gradient descent on random stretches of labelled texts, so that short texts
are learned too. A temperature fitted on texts kept out of the training makes the
winning probability a confidence. Confidence only compares the known languages, so a
text in none of them can win one with certainty. Whether a text is rejected is therefore
decided by how rare its n-grams are in all known languages, against the kept-out texts.

Because averaging and the layer are both linear, prediction needs only each n-gram's
product with the layer and its rarity: a small table that every task reads.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.ngrams import buckets, has_letter, letters
from wayfarer.llm.tables import bounded_sample, map_texts

UNKNOWN = "und"
SIZES, BITS, WIDTH = (2, 3, 4), 16, 16
# N-grams from which on the mean rarity of a text varies little with its length.
STEADY = 1000
# How far the mean negative log frequency may exceed the usual one: n-grams over three times as rare.
STRANGE = 1.2


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # of each n-gram bucket: its score in each language, then its rarity
    offset: np.ndarray
    temperature: float
    usual: float  # mean rarity of a text in a known language
    most: float  # texts that are stranger are rejected

    def scores(self, points: np.ndarray) -> tuple[np.ndarray, float]:
        """Confidence in each language, and strangeness to all of them, over the whole text.

        Strangeness is how far the mean rarity of the n-grams exceeds the usual one. It counts
        for less in short texts, whose mean varies more.
        """
        total, count = np.zeros(len(self.languages) + 1), 0
        for found in buckets(points, SIZES, BITS):
            total += np.take(self.table, found, axis=0).sum(axis=0, dtype=np.float64)
            count += len(found)
        mean = total / max(count, 1)
        return (_softmax((mean[:-1] + self.offset) / self.temperature),
                float(mean[-1] - self.usual) * (count / (count + STEADY)) ** 0.5)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  most_rows: int = 3000, epochs: int = 3, seed: int = 11) -> LanguageModel | None:
    """Fit on about ``most_rows`` rows with text and language, as many of each, chosen by a hash of ``key``.

    Rows without a text, a letter or a language teach nothing; without any other row there
    is no model (``None``).
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(key, text, lang)
    rows = [(letters(t), g) for t, g in sorted(
        (r[1], r[2]) for r in bounded_sample(usable, key, most_rows, lang).collect())]
    rows = [(p, g) for p, g in rows if has_letter(p)]
    if not rows:
        return None
    languages = sorted({g for _, g in rows})
    at = {g: i for i, g in enumerate(languages)}
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    kept_out, taught = order[: len(rows) // 5], order[len(rows) // 5:]
    embedding = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    layer, offset = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = max(1, epochs * max(len(taught), 1500)), 0
    while done < steps and len(taught):
        for i in rng.permutation(taught):
            rate = 0.5 * (1 - done / steps) + 0.01
            done += 1
            found = next(buckets(_stretch(rows[i][0], rng), SIZES, BITS), None)
            if found is None:
                continue
            mean = embedding[found].mean(axis=0)
            wrong = _softmax(mean @ layer + offset)
            wrong[at[rows[i][1]]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            offset -= 0.1 * rate * wrong
            embedding[found] -= np.float32(rate) * back
    rarity = _rarity([rows[i] for i in (taught if len(taught) else order)], at)
    model = LanguageModel(languages, np.column_stack([embedding @ layer, rarity]), offset, 1.0, 0.0, np.inf)
    return _calibrated(model, [rows[i] for i in (kept_out if len(kept_out) else order)], at, rng)


def _stretch(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random part of a text, short ones as likely as long ones."""
    n = int(min(len(points), np.exp(rng.uniform(np.log(8), np.log(800)))))
    start = rng.integers(0, len(points) - n + 1)
    return points[start:start + n]


def _rarity(rows: list, at: dict[str, int]) -> np.ndarray:
    """How rare each n-gram bucket is in the language where it is least so.

    That is its negative log frequency, less the mean over the language's own n-grams. A text in
    several known languages is therefore no stranger than one in a single language.
    """
    seen = np.zeros((len(at), 1 << BITS))
    for points, language in rows:
        for found in buckets(points, SIZES, BITS):
            seen[at[language]] += np.bincount(found, minlength=1 << BITS)
    least = np.full(1 << BITS, np.inf)
    for share in (seen + 0.1) / (seen + 0.1).sum(axis=1, keepdims=True):
        rare = -np.log(share)
        least = np.minimum(least, rare - share @ rare)
    return least.astype(np.float32)


def _calibrated(model: LanguageModel, rows: list, at: dict[str, int], rng: np.random.Generator) -> LanguageModel:
    """Set the temperature of least loss on stretches; set the usual rarity and the rejection level on whole texts.

    The level is :data:`STRANGE`, or higher if more than a few of these texts are stranger.
    """
    parts = [_stretch(p, rng) for p, _ in rows]
    raw = np.array([np.log(model.scores(p)[0] + 1e-30) for p in parts])
    true = np.array([at[g] for _, g in rows])
    each = np.arange(len(rows))
    grid = np.geomspace(0.05, 5, 40)
    loss = [-np.log(_softmax(raw / t)[each, true] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    whole = [p for p, _ in rows]
    model.usual = float(np.median([model.table[np.concatenate(list(buckets(p, SIZES, BITS))), -1].mean() for p in whole]))
    model.most = max(STRANGE, float(np.quantile([model.scores(p)[1] for p in whole], 0.995)))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score, rejected`` of every row, predicted from its whole text.

    A text unlike all known languages is rejected. A null text, or one without a letter, is
    ``und`` with score 0 and rejected; so is every text when there is no model. Repeated rows
    are predicted like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def predict(texts: list[str]) -> dict[str, list]:
            names, scores, rejected = [], [], []
            for points in map(letters, texts):
                if known is None or not has_letter(points):
                    names.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                each, strange = known.scores(points)
                best = int(each.argmax())
                names.append(known.languages[best])
                scores.append(float(each[best]))
                rejected.append(strange > known.most)
            return {"lang_pred": names, "score": scores, "rejected": rejected}
        return predict

    return map_texts(docs, make, "lang_pred string, score double, rejected boolean", text, (key,))
