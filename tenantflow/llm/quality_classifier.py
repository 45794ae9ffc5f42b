"""Quality classifier learnt from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the network minimises the non-negative unbiased risk. The
risk of calling an unlabelled text bad is corrected by what good texts contribute to it, given
the share of good texts (the class prior), and never falls below zero.

Texts are described by a few numbers on their characters, words and lines, taken from the
whole text. Null and empty texts get a score too. Repeated rows get equal scores. Without any
trusted text every score is the class prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import small_batches
from tenantflow.llm.text_arrays import find_words, text_blocks

MARKS = b"#*$%&|<>!"
_KINDS = np.zeros((256, 6), np.float32)   # lower case, upper case, digits, marks, other punctuation, non-ASCII
_KINDS[97:123, 0] = 1
_KINDS[65:91, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[list(MARKS), 3] = 1
_KINDS[list(b".,;:?-()'\"/[]{}=+_@~^`\\"), 4] = 1
_KINDS[128:, 5] = 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text."""
    parts = []
    for _, data, offsets in text_blocks(column):
        n = len(offsets) - 1
        size = np.diff(offsets)
        kinds = np.zeros((n, _KINDS.shape[1]), np.float64)
        for k in range(_KINDS.shape[1]):
            total = np.concatenate([[0], np.cumsum(_KINDS[data, k], dtype=np.float64)])
            kinds[:, k] = total[offsets[1:]] - total[offsets[:-1]]
        w = find_words(data, offsets)
        words = np.diff(w.first[:n + 1]) if n else np.zeros(0)
        order = np.lexsort((w.hash, w.text))
        same = (w.hash[order][1:] == w.hash[order][:-1]) & (w.text[order][1:] == w.text[order][:-1])
        repeated = np.bincount(w.text[order][1:][same], minlength=n)
        # A word equal to the one before it, and words that carry capitals or marks only.
        twice = np.bincount(w.text[1:][(w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])], minlength=n)
        upper = np.concatenate([[0], np.cumsum(_KINDS[data, 1], dtype=np.int64)])
        loud = np.bincount(w.text[upper[w.end] - upper[w.start] >= 2], minlength=n)
        marks = np.concatenate([[0], np.cumsum(_KINDS[data, 3], dtype=np.int64)])
        marked = np.bincount(w.text[marks[w.end] > marks[w.start]], minlength=n)
        lines = np.bincount(np.searchsorted(offsets, np.flatnonzero(data == 10), "right") - 1, minlength=n)
        per_word = np.stack([repeated, twice, loud, marked], 1) / np.maximum(words, 1)[:, None]
        parts.append(np.column_stack([
            kinds / np.maximum(size, 1)[:, None], per_word, np.sqrt(per_word[:, 1:]), size / np.maximum(words, 1) / 10,
            np.log1p(words) / 10, np.log1p(lines) / 10, words < 5]))
    return np.concatenate(parts).astype(np.float32) if parts else np.zeros((0, 17), np.float32)


@dataclass
class QualityModel:
    """A small network over the standardised text features; ``predict`` gives the chance of a good text."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(features), self.prior)
        a, b, c, d = self.layers
        hidden = np.maximum(np.clip((features - self.mean) / self.scale, -8, 8) @ a + b, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30)[:, 0]))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60,
        seed: int = 7) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss (Adam, mini-batches)."""
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(1), np.ones(1), [], prior)
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8).astype(np.float64) for x in (positive, unlabelled))
    k = p.shape[1]
    w = [rng.normal(0, (2 / k) ** 0.5, (k, hidden)), np.zeros(hidden), rng.normal(0, 0.1, (hidden, 1)), np.zeros(1)]
    m, v, step = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w], 0
    size = 512
    for _ in range(epochs):
        for start in range(0, len(u), size):
            bu, bp = u[rng.integers(0, len(u), size)], p[rng.integers(0, len(p), size)]
            x = np.concatenate([bp, bu])
            h = np.maximum(x @ w[0] + w[1], 0)
            s = 1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30)[:, 0]))
            sp, su = s[:len(bp)], s[len(bp):]
            # Loss of "bad" on score s is -log(1 - s), of "good" -log(s); slopes on the logit: s and s - 1.
            negative = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
            gp, gu = prior * (sp - 1) / len(bp), np.zeros(len(bu))
            if negative >= 0:
                gp, gu = gp - prior * sp / len(bp), su / len(bu)
            else:  # the corrected risk fell below zero: step back from overfitting
                gp, gu = prior * sp / len(bp), -su / len(bu)
            g = np.concatenate([gp, gu])[:, None]
            gh = (g @ w[2].T) * (h > 0)
            step += 1
            for i, grad in enumerate((x.T @ gh + 1e-4 * w[0], gh.sum(0), h.T @ g + 1e-4 * w[2], g.sum(0))):
                m[i] = 0.9 * m[i] + 0.1 * grad
                v[i] = 0.999 * v[i] + 0.001 * grad * grad
                w[i] = w[i] - 0.003 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, w, prior)


def _features(docs: DataFrame) -> np.ndarray:
    def run(batches):
        for batch in batches:
            yield pa.record_batch({"f": pa.array(list(text_features(batch.column(0))), pa.list_(pa.float32()))})
    rows = docs.select("text").mapInArrow(run, "f array<float>").collect()
    return np.array([r.f for r in rows], np.float32)


def train(docs: DataFrame, labels: DataFrame, max_positive: int = 12_000, max_unlabelled: int = 12_000) -> QualityModel:
    """Fit on a bounded sample: labels (``doc_id``, ``quality``) give the trusted good texts.

    Texts of any row may serve as unlabelled ones. The class prior is the share of good texts among
    the labelled ones. ``max_positive`` and ``max_unlabelled`` bound what reaches the driver.
    """
    small_batches(docs.sparkSession)
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    n, good = known.agg(F.count("*"), F.sum("quality")).first()
    prior = min(0.98, max(0.02, good / n)) if n else 0.5
    # Ids are drawn by hash, so the sample is the same in every run.
    draw = lambda df, most, size: df.where(F.abs(F.xxhash64("doc_id", F.lit(11))) % 1_000_000 < int(min(1.0, most / max(size, 1)) * 1_000_000))
    trusted = draw(known.where("quality = 1"), max_positive, good or 0).select("doc_id")
    positive = _features(docs.join(F.broadcast(trusted), "doc_id", "left_semi"))
    unlabelled = _features(draw(docs, max_unlabelled, docs.count()))
    return fit(positive, unlabelled, prior)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on)."""
    small_batches(docs.sparkSession)

    def run(batches):
        for batch in batches:
            chance = model.predict(text_features(batch.column(1)))
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(chance, pa.float64())})

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with all their columns."""
    small_batches(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            good = model.predict(text_features(batch.column(at))) >= threshold
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
