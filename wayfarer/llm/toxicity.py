"""Toxicity scores: a character n-gram classifier on features scaled by log-count ratios.

For each hashed character n-gram, the share of toxic texts that hold it is compared with
the share of other texts. The logarithm of that ratio, as naive Bayes would weigh the
n-gram, scales its feature; a logistic regression learns on the scaled features. N-grams
whose ratio could be chance are left out, so thousands of harmless n-grams of a long text
cannot add up to a high score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.ngrams import buckets, letters
from wayfarer.llm.tables import bounded_sample, map_texts

SIZES, BITS = (3, 4, 5, 6), 20


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each n-gram bucket, 0 for those left out
    offset: float

    def score(self, text: str) -> float:
        held = [found[self.weights[found] != 0] for found in buckets(letters(text), SIZES, BITS)]
        total = self.weights[np.unique(np.concatenate(held))].sum(dtype=np.float64) if held else 0.0
        return float(1 / (1 + np.exp(-np.clip(total + self.offset, -40, 40))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", most_rows: int = 8000, certainty: float = 5.0,
                 most_features: int = 3000) -> ToxicityModel:
    """Fit on about ``most_rows`` labelled rows of ``docs``, chosen by a hash of ``key``.

    ``certainty`` is how many standard errors an n-gram's toxic share must lie above the
    share of toxic texts to become a feature, by its likelihood ratio; the ``most_features`` surest are used. Rows with a null label are left out. Without labelled rows of
    both kinds the model gives every text the same score, the share of toxic labels.
    """
    chosen = bounded_sample(labels.filter(F.col(label).isNotNull()).select(key, label).dropDuplicates([key]),
                            key, most_rows)
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
    rows = sorted((r[1], r[2]) for r in texts.join(F.broadcast(chosen), key).select(key, "_text", label).collect())
    toxic = np.array([float(y) for _, y in rows])
    n1, n0 = toxic.sum(), len(toxic) - toxic.sum()
    weights, prior = np.zeros(1 << BITS, np.float32), (n1 + 0.5) / (n1 + n0 + 10)
    if not n1 or not n0:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))

    held = [np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)]
    for t, y in rows:
        seen = np.zeros(1 << BITS, bool)
        for found in buckets(letters(t), SIZES, BITS):
            seen[found] = True
        held[int(y)] += seen
    share1, share0 = (held[1] + 0.5) / (n1 + 1), (held[0] + 0.5) / (n0 + 1)
    ratio = np.log(share1 / share0)
    sure = np.sign(ratio) * np.sqrt(2 * sum(
        h * np.log(np.maximum(h, 1) / np.maximum((held[0] + held[1]) * share, 1e-9))
        for h, share in ((held[1], n1 / len(rows)), (held[0], n0 / len(rows)))).clip(0))
    features = np.argsort(-sure, kind="stable")[:most_features]
    features = features[sure[features] > certainty]
    place = np.full(1 << BITS, -1)
    place[features] = np.arange(len(features))

    x = np.zeros((len(rows), len(features)), np.float32)
    for i, (t, _) in enumerate(rows):
        for found in buckets(letters(t), SIZES, BITS):
            at = place[found]
            x[i, at[at >= 0]] = 1
    # N-grams of one word occur in the same texts; they are learned as one and share its weight.
    marks = np.random.default_rng(1).normal(size=len(rows)) @ x
    _, first, group, alike = np.unique(marks.round(6), return_index=True, return_inverse=True, return_counts=True)
    scale = ratio[features[first]]
    slope, offset = _logistic(x[:, first] * scale, toxic)
    weights[features] = (slope * scale / alike)[group]
    return ToxicityModel(weights, offset)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum and an L2 penalty."""
    slope, offset = np.zeros(x.shape[1], np.float32), float(np.log(y.mean() / (1 - y.mean())))
    speed, drift = np.zeros_like(slope), 0.0
    rate = 4 / (1 + float((x * x).sum(axis=1).mean() if x.size else 0))
    for _ in range(steps):
        off = 1 / (1 + np.exp(-np.clip(x @ slope + offset, -40, 40))) - y
        speed = 0.9 * speed - rate * (x.T @ off / len(y) + penalty * slope).astype(np.float32)
        drift = 0.9 * drift - 0.5 * float(off.mean())
        slope, offset = slope + speed, offset + drift
    return slope, offset


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """``key, score, predicted`` of every row from its whole text; ``predicted`` is 1 from ``threshold`` up.

    A null or empty text gets the score of a text without any feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def score(texts: list[str]) -> dict[str, list]:
            scores = [known.score(t) for t in texts]
            return {"score": scores, "predicted": [int(s >= threshold) for s in scores]}
        return score

    return map_texts(docs, make, "score double, predicted int", text, (key,))
