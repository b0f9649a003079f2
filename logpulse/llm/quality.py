"""Text quality from positive and unlabelled texts.

Somebody vouches for some good texts; nobody labels bad ones. The rest of the crawl
is a mixture of both, and the share of good texts in it, the class prior, is
estimated from the data. The classifier minimises the non-negative unbiased risk:
good texts count as positives, all texts as negatives, and the part of that which
good texts must have caused is taken off again, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.folds import held_out, sample_ids, texts_of
from logpulse.llm.frames import type_of

#: Trusted and unlabelled texts to learn from, each.
MOST_LEARNED = 4000
THRESHOLD = 0.5
_MARKS = b"|%$#&*!<>{}[]=_~^@\\/+"


def features(text: str) -> list[float]:
    """What a text looks like, whatever its language: shares of letters, marks, repeats and its words' lengths."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    upper = counts[65:91].sum()
    letters = max(1, upper + counts[97:123].sum())
    return [
        upper / letters,
        counts[48:58].sum() / size,
        *(counts[mark] / n for mark in _MARKS),
        (counts[44] + counts[46]) / n,
        counts[10] / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n,
        len(text) / n / 10,
        1.0 if len(words) < 5 else 0.0,
    ]


@dataclass
class QualityModel:
    """A logistic model over scaled features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((_bent(rows) - self.center) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -500, 500)))


def _bent(rows: np.ndarray) -> np.ndarray:
    """Shares near zero matter most: a few marks more or less say more there."""
    return np.sqrt(np.maximum(rows, 0))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.2) -> float:
    """Share of positives in the unlabelled rows, from scores of both.

    Among the best-scored rows hardly any is negative, so the unlabelled rows
    found there, as a share of all, come close to the prior times the positives' share.
    """
    cuts = np.quantile(positive, np.linspace(0, 1 - least, 40))
    ratios = [(unlabelled >= c).mean() / max(1e-9, (positive >= c).mean()) for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def train(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 600) -> QualityModel:
    """Fit to features of trusted and unlabelled texts."""
    p, u = _bent(positive), _bent(unlabelled)
    center, scale = u.mean(0), u.std(0) + 0.02
    p, u = (np.clip((x - center) / scale, -8, 8) for x in (p, u))
    # First tell trusted from unlabelled texts; these scores give the prior.
    weights, bias = _descend(p, u, None, steps // 3)
    prior = estimate_prior(p @ weights, u @ weights)
    weights, bias = _descend(p, u, prior, steps)
    return QualityModel(center, scale, weights, bias, prior)


def _descend(p: np.ndarray, u: np.ndarray, prior: float | None, steps: int) -> tuple[np.ndarray, float]:
    """Gradient descent (Adam) on the non-negative risk, or without a prior on the plain logistic one."""
    w = np.zeros(p.shape[1] + 1)
    p, u = (np.column_stack((x, np.ones(len(x)))) for x in (p, u))
    mean = square = np.zeros_like(w)
    share = 0.5 if prior is None else prior
    for step in range(1, steps + 1):
        good, any_ = (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) for x in (p, u))
        as_positive = p.T @ (good - 1) / len(p)
        as_negative = u.T @ any_ / len(u)
        if prior is None:
            slope = (as_positive + as_negative) / 2
        else:
            taken_off = p.T @ good / len(p) * share
            risk = -np.log(1 - any_ + 1e-12).mean() + share * np.log(1 - good + 1e-12).mean()
            # Below zero the model only fits noise of the sample; then go back up.
            slope = share * as_positive + as_negative - taken_off if risk >= 0 else taken_off - as_negative
        slope[:-1] += 1e-3 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score_quality(docs: DataFrame, labels: DataFrame, most_learned: int = MOST_LEARNED, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every whole text: ``doc_id, held_out, score, predicted``.

    Trusts at most ``most_learned`` texts that ``labels`` (``doc_id, quality``)
    marks good outside the held-out third, and compares them with as many texts
    of ``docs`` whatever their labels. Only the text is looked at. A null text
    counts as empty, and an empty text is scored like any other; without trusted
    texts every score is 0. One row per row of ``docs``, whose other columns are ignored.
    """
    trusted = sample_ids(labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))), most_learned)
    good, crawl = (
        np.array([features(t or "") for t in texts_of(docs, ids).select("text").toArrow()["text"].to_pylist()])
        for ids in (trusted, sample_ids(docs, most_learned))
    )
    shared = docs.sparkSession.sparkContext.broadcast(train(good, crawl) if len(good) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t or "") for t in batch.column("text").to_pylist()])
            scores = shared.value.score(rows) if shared.value and len(rows) else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {type_of(docs, 'doc_id')}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
