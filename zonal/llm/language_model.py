"""Document scores from a masked language model with a bidirectional window.

Words are hashed to ``CODES`` codes. The network sees the three words on either
side of a position, but not the word itself, and predicts its code: the sum of
the neighbours' vectors, each weighted by its place, goes through a tanh layer
to two softmaxes, one for each half of the code. The probability of a word is
that of its code times the word's share of all words with that code. A document's
score is the sum of the log-probabilities of all its words (its pseudo-log-likelihood).

Shares come from a count of every distinct word, a table that grows with the
corpus. It names words by 64-bit hashes; a code is the hash modulo ``CODES``. Tasks hold
the words that make up more than one in ``COMMON`` of all words (there are fewer than
``COMMON`` of them); all others are joined by hash. A word that was never counted shares
one extra occurrence of its code with all other new words.

Training covers every document. Each task goes through its own partition in runs of
neighbouring words. The rounds take turns at the runs, so that together they predict every
word of every document once. Weights are averaged in slices by a shuffle, and the
next round starts from the average. Only one set of weights reaches the driver.
A lost task starts again from the same weights and gives the same result.

Odd input: null texts and texts without words have score 0 and no words.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.batches import small_batches
from zonal.llm.tables import read_table
from zonal.session import stored

HALF = 64
CODES = HALF * HALF
WIDTH = 32
PLACES = (-3, -2, -1, 1, 2, 3)
EDGE = max(PLACES)
RUN = 2048
ROUNDS = 2
RATE = 0.1
SLICES = 16
COMMON = 500_000
# Distinct words that a task remembers, and places of the texts that it works on at once.
REMEMBERED = 300_000
HELD = 12 * RUN
# Name and shape of each array of weights; code CODES stands for the space around a text.
SHAPES = {"vectors": (CODES + 1, WIDTH), "places": (len(PLACES), WIDTH), "first": (WIDTH, HALF),
          "first_bias": (HALF,), "known": (HALF, WIDTH), "second": (WIDTH, HALF), "second_bias": (HALF,)}

SLICE = "slice int, seen bigint, weights binary"
WORD = "word bigint, n bigint"
TRAINED = pa.schema({"slice": pa.int32(), "seen": pa.int64(), "weights": pa.binary(),
                     "word": pa.int64(), "n": pa.int64()})
# One row per document, and one per rare word in it. A document has its row number for a word,
# to spread the join; it counts no times, so a word that it should meet adds nothing.
SCORED = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "n_words": pa.int64(), "score": pa.float64(),
                    "word": pa.int64(), "times": pa.int64()})


class Model(NamedTuple):
    """Weights of the network, and the table of all words: word (its hash), n."""

    weights: dict[str, np.ndarray]
    words: DataFrame


class _Lexicon(dict):
    """Numbers words in the order in which they come, and keeps their hashes."""

    def __init__(self):
        super().__init__()
        self._hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self._hashes.append(xxhash.xxh3_64_intdigest(word))
        return number

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = text.split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashes(self, start: int = 0) -> np.ndarray:
        return np.frombuffer(self._hashes, np.uint64)[start:].copy() if self else np.zeros(0, np.uint64)

    def coded(self, texts: list[np.ndarray]) -> np.ndarray:
        """Codes of the words of all texts, each with ``EDGE`` blank places on either side."""
        of_word = np.append((self.hashes() % CODES).astype(np.int64), CODES)
        blank = np.full(EDGE, -1)  # the last code
        return of_word[np.concatenate([part for text in texts for part in (blank, text, blank)])]


def first_weights(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
    weights["places"] += 1
    return weights


def _forward(w: dict, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Vectors, hidden layers, halves of the codes and their logits (half, value, place) for a run of places.

    The run comes with ``EDGE`` places more on either side. Blank places get logits too, which mean nothing.
    """
    n = len(codes) - 2 * EDGE
    around = w["vectors"].take(codes, 0)
    hidden = np.zeros((n, WIDTH), np.float32)
    for k, place in enumerate(PLACES):
        hidden += around[EDGE + place:][:n] * w["places"][k]
    np.tanh(hidden, out=hidden)
    high, low = np.divmod(np.minimum(codes[EDGE:-EDGE], CODES - 1), HALF)
    # The second half of a code is predicted with the first half known.
    informed = hidden + w["known"].take(high, 0)
    logits = np.empty((2, HALF, n), np.float32)
    np.matmul(w["first"].T, hidden.T, out=logits[0])
    np.matmul(w["second"].T, informed.T, out=logits[1])
    logits += np.stack([w["first_bias"], w["second_bias"]])[:, :, None]
    logits -= logits.max(axis=1, keepdims=True)
    return around, hidden, informed, high, low, logits


def log_probabilities(w: dict, codes: np.ndarray) -> np.ndarray:
    """Log-probability of each word of a run, given its neighbours; blank places are left out."""
    *_, high, low, logits = _forward(w, codes)
    at = np.arange(len(high))
    chosen = logits[0, high, at] + logits[1, low, at]
    found = chosen - np.log(np.exp(logits, out=logits).sum(axis=1)).sum(axis=0)
    return found[codes[EDGE:-EDGE] < CODES]


def _sums(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur, in order, and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], np.add.reduceat(rows[order], starts, axis=0)


def train_step(w: dict, sums: dict, codes: np.ndarray) -> int:
    """One step of adaptive gradient descent on all words of a run; returns their number."""
    real = codes[EDGE:-EDGE] < CODES
    if not real.any():
        return 0
    around, hidden, informed, high, low, off = _forward(w, codes)
    n, at = len(high), np.arange(len(high))
    np.exp(off, out=off)
    off /= off.sum(axis=1, keepdims=True)
    off[0, high, at] -= 1
    off[1, low, at] -= 1
    off *= real
    back2 = off[1].T @ w["second"].T
    back = (off[0].T @ w["first"].T + back2) * (1 - hidden ** 2)
    near, places = np.zeros_like(around), np.empty_like(w["places"])
    for k, place in enumerate(PLACES):
        part = slice(EDGE + place, EDGE + place + n)
        places[k] = np.einsum("ij,ij->j", around[part], back)
        near[part] += back * w["places"][k]
    # Only codes that the run holds have a gradient for their vectors.
    every = slice(None)
    grad = {"first": (every, (off[0] @ hidden).T), "first_bias": (every, off[0].sum(axis=1)),
            "second": (every, (off[1] @ informed).T), "second_bias": (every, off[1].sum(axis=1)),
            "known": _sums(back2, high), "vectors": _sums(near, codes), "places": (every, places)}
    seen = int(real.sum())
    for name, (rows, g) in grad.items():
        g = g / seen
        squares = sums[name][rows] + g * g
        sums[name][rows] = squares
        w[name][rows] -= RATE * g / (np.sqrt(squares) + 1e-6)
    return seen


def _flat(w: dict) -> np.ndarray:
    return np.concatenate([w[name].ravel() for name in SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])[:-1]
    return {name: part.reshape(shape).copy()
            for (name, shape), part in zip(SHAPES.items(), np.split(flat.astype(np.float32), ends))}


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.large_binary())):
            yield key.as_py(), text.as_py()


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of the schema; columns that are not given are null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
        schema=schema)


def _train_partition(start: np.ndarray, turn: int, turns: int):
    """Weights after training on a partition, in slices; the first of ``turns`` rounds also counts its words."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, seen, held, size = _shaped(start), 0, [], 0
        sums = {name: np.full(shape, 1e-4, np.float32) for name, shape in SHAPES.items()}
        lexicon, counts = _Lexicon(), np.zeros(0, np.int64)

        def learn() -> int:
            codes = lexicon.coded(held)
            places = len(codes) - 2 * EDGE
            run = max(1, min(RUN, -(-places // turns)))
            return sum(train_step(w, sums, codes[k:k + run + 2 * EDGE])
                       for k in range(turn * run, places, turns * run))

        def counted() -> np.ndarray:
            found = np.bincount(np.concatenate(held), minlength=len(lexicon))
            found[:len(counts)] += counts
            return found

        for _, text in _texts(batches):
            held.append(lexicon.numbers(text))
            size += len(held[-1]) + 2 * EDGE
            if size >= HELD:
                seen += learn()
                counts = counted()
                held, size = [], 0
                if len(lexicon) >= REMEMBERED:
                    if turn == 0:
                        yield _word_rows(lexicon, counts)
                    lexicon, counts = _Lexicon(), np.zeros(0, np.int64)
        if held:
            seen += learn()
            counts = counted()
        if turn == 0 and len(lexicon):
            yield _word_rows(lexicon, counts)
        if seen:
            parts = np.array_split(_flat(w).astype(np.float64) * seen, SLICES)
            yield _rows(TRAINED, slice=range(SLICES), seen=[seen] * SLICES, weights=[p.tobytes() for p in parts])
    return train


def _word_rows(lexicon: _Lexicon, counts: np.ndarray) -> pa.RecordBatch:
    return _rows(TRAINED, word=lexicon.hashes().view(np.int64), n=counts)


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of each slice over all tasks, one row at a time."""
    total: dict[int, list] = {}
    for batch in batches:
        for k, seen, part in zip(*(batch.column(c).to_pylist() for c in ("slice", "seen", "weights"))):
            have = total.setdefault(k, [0, 0.0])
            have[0] += seen
            have[1] = have[1] + np.frombuffer(part)
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array([s for s, _ in total.values()], pa.int64()),
             pa.array([p.tobytes() for _, p in total.values()], pa.binary())], names=["slice", "seen", "weights"])


def train_model(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """A network trained on all documents (doc_id, text), and the count of their words."""
    flat, words = _flat(first_weights()), None
    for turn in range(rounds):
        trained = docs.select("doc_id", "text").mapInArrow(_train_partition(flat, turn, rounds), f"{SLICE}, {WORD}")
        if turn == 0:
            trained = stored(trained, "language-model")
            words = stored(trained.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")),
                           "language-model-words")
        slices = trained.where("slice is not null").select("slice", "seen", "weights")
        rows = slices.repartition(SLICES, "slice").mapInArrow(_add_slices, SLICE).collect()
        if not rows:  # no words at all
            break
        flat = np.concatenate([np.frombuffer(r["weights"]) / r["seen"] for r in sorted(rows)])
    return Model(_shaped(flat), words)


def _score_partition(weights: dict[str, np.ndarray], log_total: np.ndarray, common: np.ndarray, log_n: np.ndarray):
    """Scores of documents; what the counts of rare words add to them is left to the join.

    ``common`` holds the sorted hashes of common words, ``log_n`` the logarithms of their counts.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, share, rare = _Lexicon(), np.zeros(0), np.zeros(0, bool)
        row, keys, held, size = TaskContext.get().partitionId() << 33, [], [], 0

        def look_up() -> tuple[np.ndarray, np.ndarray]:
            """Share and rarity of all words in the lexicon."""
            new = lexicon.hashes(len(share))
            at = np.searchsorted(common, new)
            found = at < len(common)
            found[found] = common[at[found]] == new[found]
            own = -log_total[new % CODES]
            own[found] += log_n[at[found]]
            return np.append(share, own), np.append(rare, ~found)

        def scored() -> Iterator[pa.RecordBatch]:
            sizes, numbers, codes = [len(text) for text in held], np.concatenate(held), lexicon.coded(held)
            values = [log_probabilities(weights, codes[k:k + RUN + 2 * EDGE])
                      for k in range(0, len(codes) - 2 * EDGE, RUN)]
            document = np.repeat(np.arange(len(held)), sizes)
            if len(numbers):
                totals = np.bincount(document, np.concatenate(values) + share[numbers], len(held))
            else:
                totals = np.zeros(len(held))
            rows = row + np.arange(len(held))
            yield _rows(SCORED, row=rows, doc_id=keys, n_words=sizes, score=totals, word=rows)
            joined = rare[numbers]
            if joined.any():
                pairs, times = np.unique(document[joined] * len(lexicon) + numbers[joined], return_counts=True)
                document, number = np.divmod(pairs, len(lexicon))
                yield _rows(SCORED, row=row + document, times=times, word=lexicon.hashes().view(np.int64)[number])

        for key, text in _texts(batches):
            keys.append(key)
            held.append(lexicon.numbers(text))
            size += len(held[-1]) + 2 * EDGE
            if size >= HELD:
                share, rare = look_up()
                yield from scored()
                row, keys, held, size = row + len(held), [], [], 0
                if len(lexicon) >= REMEMBERED:
                    lexicon, share, rare = _Lexicon(), np.zeros(0), np.zeros(0, bool)
        if held:
            share, rare = look_up()
            yield from scored()
    return score


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Pseudo-log-likelihood of every document: doc_id, n_words, log_likelihood, per_word."""
    totals = np.ones(CODES)  # one occurrence for words that were never counted
    for code, n in model.words.groupBy(F.pmod("word", F.lit(CODES))).agg(F.sum("n")).collect():
        totals[code] += n
    least = (totals.sum() - CODES) / COMMON
    common = model.words.where(F.col("n") > least).select("word", "n").toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    scored = docs.select("doc_id", "text").mapInArrow(
        _score_partition(model.weights, np.log(totals), hashes[order], np.log(common["n"].to_numpy(float))[order]),
        "row bigint, doc_id bigint, n_words bigint, score double, word bigint, times bigint")
    # Words counted once add log 1 = 0, as do words that were never counted.
    rare = model.words.where((F.col("n") > 1) & (F.col("n") <= least)).select("word", "n")
    whole = scored.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        (F.sum("score") + F.coalesce(F.sum(F.col("times") * F.log("n")), F.lit(0.0))).alias("log_likelihood"))
    return whole.select("doc_id", "n_words", "log_likelihood", F.when(
        F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all rows of ``documents`` and score every one of them."""
    small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_model(docs))
