"""Quality scores from subword embeddings, learned from labelled documents.

Every word, every run of three characters in a word and every two neighbouring words have
a vector each, found by a hash. A document is the average of its vectors, and a softmax over
two outputs gives the probability that its label is 1. Two equal neighbours share one vector,
whatever the word, so that endless repeats look alike in any language.

Training is plain stochastic gradient descent in one task, over at most ``MOST_LABELLED``
documents chosen by a hash of their id; a lost task gives the same weights again. Only the
weights (a few megabytes) reach the driver. Scoring reads every text whole: since the weights
stand still, a word adds one number, which tasks remember.

Odd input: null and empty texts have no vectors, so only the output's bias decides; ids
with contradictory labels are not learned from; without any labels all scores are 0.5;
repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import read_table
from zonal.session import stored

MOST_LABELLED = 8_000
VECTORS, WIDTH = 1 << 17, 8
REPEAT = 0  # the vector of two equal neighbours
EPOCHS, RATE = 3, 0.2
# Distinct words that a task remembers, and words of documents that it scores at once.
REMEMBERED, SCORED_AT_ONCE = 300_000, 1_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    vectors: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIME
    return x ^ (x >> np.uint64(29))


def _places(hashes: np.ndarray) -> np.ndarray:
    return 1 + (hashes % np.uint64(VECTORS - 1)).astype(np.int64)


class Words(dict):
    """Numbers words as they come and knows the vectors of each."""

    def __init__(self):
        super().__init__()
        self._new: list[str] = []
        self.hashes = np.empty(0, np.uint64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self._new.append(word)
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        words = text.split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def learn_new(self) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the words that came since the last call, one after another, and their number in each."""
        if not self._new:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        letters = np.frombuffer("".join(f"<{w}>" for w in self._new).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, self._new), np.int64, len(self._new)) + 2
        begin = np.cumsum(sizes) - sizes
        # A word's hash is the sum over its letters, each mixed with its place.
        place = np.arange(len(letters)) - np.repeat(begin, sizes)
        own = _mixed(np.add.reduceat(_mixed(letters + (place.astype(np.uint64) << np.uint64(24)) + _PRIME), begin))
        runs = np.zeros(len(letters), np.uint64)
        for k in range(3):
            runs[:-2] = _mixed(runs[:-2] + letters[k:len(letters) - 2 + k])
        # The last two letters of a word begin no run; one of their places holds the word itself.
        runs[begin + sizes - 2] = own
        inside = np.ones(len(letters), bool)
        inside[begin + sizes - 1] = False
        self.hashes = np.concatenate([self.hashes, own])
        self._new = []
        return _places(runs[inside]), sizes - 1

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """Vectors of all neighbouring words."""
        hashes = self.hashes[numbers]
        found = _places(_mixed(hashes[:-1] + _mixed(hashes[1:])))
        return np.where(hashes[:-1] == hashes[1:], REPEAT, found)


def _probabilities(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Weights learned from texts and their labels (0 or 1), one document at a time."""
    words, docs, own = Words(), [], []
    for text in texts:
        numbers = words.numbers(text)
        places, size = words.learn_new()
        own += np.split(places, np.cumsum(size)[:-1]) if len(size) else []
        once, times = np.unique(numbers, return_counts=True)
        parts = [own[k] for k in once.tolist()] + [words.pairs(numbers)]
        weight = np.r_[np.repeat(times, [len(p) for p in parts[:-1]]), np.ones(len(parts[-1]))]
        place, at = np.unique(np.concatenate(parts), return_inverse=True)
        weight = np.bincount(at, weight, len(place)) / max(1, weight.sum())
        docs.append((place.astype(np.int32), weight.astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (VECTORS, WIDTH)).astype(np.float32)
    outputs, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(docs)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(docs)).tolist():
            rate, (place, weight) = RATE * (1 - done / steps), docs[k]
            average = weight @ vectors[place]
            off = _probabilities(average @ outputs + bias)
            off[labels[k]] -= 1
            if len(place):
                # Divided by the weights' squares, so the average moves alike in short and long documents.
                vectors[place] -= np.outer(weight * (rate / (weight @ weight)), outputs @ off).astype(np.float32)
            outputs -= rate * np.outer(average, off)
            bias -= rate * off
            done += 1
    return Model(vectors, outputs, bias)


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        labels += batch.column("label").to_pylist()
    if texts:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part.astype(np.float32).tobytes()], pa.binary()) for part in fit(texts, labels)],
            names=list(Model._fields))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Learn from at most ``most`` of the documents (doc_id, text) that have a label (doc_id, label)."""
    order = F.xxhash64("doc_id")
    clear = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("other")).where("label = other")
    chosen = clear.select("doc_id", "label").orderBy(order, "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").limit(most)
    fitted = stored(rows.repartition(1).sortWithinPartitions(order, "text").select("text", "label").mapInArrow(
        _fit_task, "vectors binary, outputs binary, bias binary"), "quality-model").first()
    if fitted is None:
        return Model(*(np.zeros(shape, np.float32) for shape in ((VECTORS, WIDTH), (WIDTH, 2), 2)))
    vectors, outputs, bias = (np.frombuffer(part, np.float32) for part in fitted)
    return Model(vectors.reshape(VECTORS, WIDTH), outputs.reshape(WIDTH, 2), bias)


def _score_task(worth: np.ndarray, bias: float):
    """worth: what each vector adds to the log-odds of label 1."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own, sizes = Words(), np.empty(0), np.empty(0, np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            odds: list[float] = []

            def settle() -> None:
                nonlocal own, sizes
                places, size = words.learn_new()
                if len(size):
                    own = np.r_[own, np.add.reduceat(worth[places], np.cumsum(size) - size)]
                    sizes = np.r_[sizes, size]
                for numbers in held:
                    total = own[numbers].sum() + worth[words.pairs(numbers)].sum() if len(numbers) else 0.0
                    odds.append(bias + total / max(1, sizes[numbers].sum() + len(numbers) - 1))
                held.clear()

            waiting = 0
            for text in batch.column("text"):
                held.append(words.numbers(text.as_py()))
                waiting += len(held[-1])
                if waiting >= SCORED_AT_ONCE or len(words) >= REMEMBERED:
                    settle()
                    waiting = 0
                    if len(words) >= REMEMBERED:
                        words, own, sizes = Words(), np.empty(0), np.empty(0, np.int64)
            settle()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())],
                names=["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Probability that the label of each document is 1: doc_id, score."""
    # The softmax of two outputs depends on their difference only.
    toward = (model.outputs[:, 1] - model.outputs[:, 0]).astype(np.float64)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _score_task(model.vectors @ toward, float(model.bias[1] - model.bias[0])), "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from ``labels`` of documents that are not held out, and score every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
