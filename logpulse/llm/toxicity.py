"""Toxicity from bags of subwords.

Every word is a bag of character n-grams, each with its own small vector, so a
misspelling that was never seen shares most vectors with the word it comes from.
The vectors of a short passage are averaged and go into a linear softmax; vectors
and softmax are trained together. One insult makes a long text toxic, so a text
counts as its most toxic passage, in training as in scoring.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.folds import held_out, sample_ids, texts_of
from logpulse.llm.frames import type_of
from logpulse.llm.worker import keep_in_worker

BUCKETS = 1 << 17
LENGTHS = (3, 4, 5)
#: Texts that must hold an n-gram before it gets a vector.
LEAST_TEXTS = 3
#: Pull of the vectors towards zero.
SHRINK = 2e-4
#: Words of a passage.
PASSAGE = 2
#: Labelled texts to learn from, of either label.
MOST_LEARNED = 1500
CACHED_WORDS = 500_000
#: From this score on a text is called toxic.
THRESHOLD = 0.7
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def subwords(word: str) -> list[int]:
    """Buckets of a word's character n-grams, with its ends marked."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[i : i + n].encode()) % BUCKETS for n in LENGTHS for i in range(max(1, len(marked) - n + 1))]


@dataclass
class SubwordModel:
    """Vectors by bucket and the softmax over their average."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def leanings(self) -> np.ndarray:
        """What each n-gram adds to the difference of the two outputs: all that scoring needs."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


def _passages(scores: np.ndarray) -> np.ndarray:
    """Mean score of every passage of a text; a short text is one passage."""
    if len(scores) <= PASSAGE:
        return np.array([scores.mean() if len(scores) else 0.0])
    total = np.concatenate(([0.0], np.cumsum(scores)))
    return (total[PASSAGE:] - total[:-PASSAGE]) / PASSAGE


def _odds(docs: list[np.ndarray], grams: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram's texts are toxic, as a logarithm; 0 where too few texts tell."""
    texts = np.zeros((2, BUCKETS))
    for doc, label in zip(docs, labels):
        if len(doc):
            texts[label, np.unique(np.concatenate([grams[w] for w in np.unique(doc)]))] += 1
    odds = np.log((texts[1] + 0.5) / (labels.sum() + 1)) - np.log((texts[0] + 0.5) / (len(labels) - labels.sum() + 1))
    return np.where(texts.sum(0) >= LEAST_TEXTS, odds, 0.0)


def train(texts: list[str], labels: list[int], dims: int = 4, rounds: int = 5, steps: int = 25, seed: int = 5) -> SubwordModel:
    """Fit vectors and softmax to labelled texts.

    Each round picks every text's most toxic passage by the model so far, at first
    by the n-grams' odds, and fits the model to those passages. Passages of texts
    that are not toxic stay for all later rounds. N-grams of very few texts keep a
    vector of zeros, as do those never seen.
    """
    rng = np.random.default_rng(seed)
    y = np.array(labels, np.int64)
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int64) for t in texts]
    grams = [np.array(subwords(w), np.int64) for w in number]
    if not grams:
        return SubwordModel(np.zeros((BUCKETS, dims)), np.zeros((dims, 2)), np.zeros(2))
    lengths = np.array([len(g) for g in grams])
    starts = np.cumsum(lengths) - lengths
    flat = np.concatenate(grams)
    leaning = _odds(docs, grams, y)
    told = leaning != 0
    model = SubwordModel(rng.normal(0, 0.1, (BUCKETS, dims)) * told[:, None], rng.normal(0, 0.5, (dims, 2)), np.zeros(2))
    moments = {k: (np.zeros_like(getattr(model, k)), np.zeros_like(getattr(model, k))) for k in ("vectors", "weights", "bias")}
    kept: list[tuple[np.ndarray, int]] = []
    for turn in range(rounds):
        word = np.add.reduceat(leaning[flat], starts) / lengths
        picked = []
        for doc, label in zip(docs, y):
            at = int(_passages(word[doc]).argmax())
            picked.append((doc[at : at + PASSAGE], label))
        kept += [p for p in picked if not p[1]]
        _fit(model, moments, kept + [p for p in picked if p[1]], (flat, starts, lengths), told, turn * steps, steps)
        leaning = model.leanings()
    return model


def _fit(model: SubwordModel, moments: dict, picked: list, grams: tuple, told: np.ndarray, done: int, steps: int) -> None:
    """Some steps of gradient descent (Adam) over passages; both labels weigh the same in sum."""
    flat, starts, lengths = grams
    bags, labels = [p for p, _ in picked], np.array([label for _, label in picked])
    y = np.eye(2)[labels]
    weight = (0.5 / np.maximum(1, y.sum(0)))[labels][:, None]
    words = np.concatenate(bags)
    bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    n = lengths[words]
    ids = flat[np.repeat(starts[words] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    # Every word of a passage counts the same, however many n-grams it has.
    share = np.repeat(1 / n / np.bincount(bag, minlength=len(bags))[bag], n)
    bag = np.repeat(bag, n)
    ids, share, bag = ids[told[ids]], share[told[ids]], bag[told[ids]]
    used, ids = np.unique(ids, return_inverse=True)
    for step in range(done + 1, done + steps + 1):
        own = model.vectors[used]
        hidden = np.stack([np.bincount(bag, share * v[ids], len(bags)) for v in own.T], axis=1)
        out = hidden @ model.weights + model.bias
        out = np.exp(out - out.max(1, keepdims=True))
        error = (out / out.sum(1, keepdims=True) - y) * weight
        back = error @ model.weights.T
        slope = np.stack([np.bincount(ids, share * b[bag], len(used)) for b in back.T], axis=1) + SHRINK * own
        for name, rows, gradient in (("vectors", used, slope), ("weights", slice(None), hidden.T @ error), ("bias", slice(None), error.sum(0))):
            mean, square = moments[name]
            mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
            square[rows] = 0.99 * square[rows] + 0.01 * gradient**2
            getattr(model, name)[rows] -= 0.1 * (mean[rows] / (1 - 0.9**step)) / (np.sqrt(square[rows] / (1 - 0.99**step)) + 1e-6)


class _Leaning(dict):
    """Words' mean leaning, by word."""

    def __init__(self, leanings: np.ndarray):
        super().__init__()
        self.leanings = leanings.tolist()

    def __missing__(self, word: str) -> float:
        own = [self.leanings[i] for i in subwords(word)]
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = sum(own) / len(own)
        return value


class Scorer:
    """Scores whole texts with a trained model."""

    def __init__(self, leanings: np.ndarray, bias: float):
        self.words, self.bias = _Leaning(leanings), bias

    def score(self, text: str) -> float:
        scores = np.array([self.words[w] for w in words_of(text)])
        return float(1 / (1 + np.exp(-np.clip(_passages(scores).max() + self.bias, -500, 500))))


def _trained(docs: DataFrame, labels: DataFrame, most_learned: int) -> Broadcast:
    """Name, leanings and bias of a model learned from labelled texts, or None without texts of both kinds."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    clean, toxic = (
        [t or "" for t in texts_of(docs, sample_ids(known.where(F.col("toxic") == label), most_learned * (2 - label))).select("text").toArrow()["text"].to_pylist()]
        for label in (0, 1)
    )
    if not clean or not toxic:
        return docs.sparkSession.sparkContext.broadcast(None)
    model = train(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    leanings, bias = model.leanings().astype(np.float32), float(model.bias[1] - model.bias[0])
    name = hashlib.sha256(leanings.tobytes() + np.float64(bias).tobytes()).digest()
    return docs.sparkSession.sparkContext.broadcast((name, leanings, bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_learned: int = MOST_LEARNED, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, held_out, score, predicted``.

    Learns from at most ``most_learned`` toxic and twice as many other texts that
    ``labels`` (``doc_id, toxic``) covers outside the held-out third. Only the text
    is looked at. Null and empty texts get the score of a text without any sign;
    without labels of both kinds every score is 0. One row per row of ``docs``,
    whose other columns are ignored.
    """
    shared = _trained(docs, labels, most_learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(shared, batch), pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {type_of(docs, 'doc_id')}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, most_learned: int = MOST_LEARNED, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; all columns and repeated rows kept."""
    scorer = _trained(docs, labels, most_learned)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([s < threshold for s in _scores(scorer, batch)], pa.bool_()))

    return docs.mapInArrow(pick, docs.schema)


def _scores(shared: Broadcast, batch: pa.RecordBatch) -> list[float]:
    """Scores of a batch; a worker process keeps the scorer of the last model, with the words it has met."""
    if shared.value is None:
        return [0.0] * batch.num_rows
    name, leanings, bias = shared.value
    scorer = keep_in_worker(("toxicity", name), lambda: Scorer(leanings, bias))
    return [scorer.score(t or "") for t in batch.column("text").to_pylist()]
