"""Quality rules: base limits, then robust multivariate outliers per language and source.

Every text gets a few counts (words, symbols, repeated lines, repeated word
triples). Their ratios, on a log scale, form one vector per document. For each
language and source, a minimum-covariance-determinant estimate finds the centre
and spread of the most concentrated half of the documents, and documents whose
Mahalanobis distance from it is too large are rejected.

The estimate is refined in passes over a small table of vectors; each pass is a
grouped aggregation, so a source with a third of all documents is no problem.
Every document takes part; nothing is sampled.

Odd input: a null text counts as empty and fails the base rule. A null language
or source is a value like any other. Groups with fewer than ``MIN_GROUP``
documents are measured against their language as a whole, and where that is
small too, against the documents of all languages, however few there are.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from zonal.llm.tables import read_table
from zonal.session import stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 100
C_STEPS = 6
# Origins that stand for a whole language and for all languages (with a null language).
LANGUAGE, EVERYTHING = "*", "**"
# Chi-squared values for four dimensions: the median, the 97.5 % point for the final
# reweighting and the rejection limit (one clean document in 100,000 for normal data).
CHI2_MEDIAN, CHI2_REWEIGHT, CHI2_REJECT = 3.357, 11.14, 28.47
# Smallest standard deviation credited to each feature, so that a statistic that is
# constant among clean documents (no symbols at all) does not reject the first exception.
SPREAD_FLOOR = (0.12, 0.35, 1.2, 0.8)
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
STATS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
STATS_TYPE = StructType([StructField(name, LongType()) for name in STATS])

_SPACE = b" \t\n\v\f\r"
_NOT_WORD_START = _SPACE + bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    # Each word becomes the position of its first occurrence, so codes are exact and below n.
    first: dict[bytes, int] = {}
    code = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    if len(first) == n:
        return 0
    pair = code[:-2] * n + code[1:-1]
    if n >= 2_000_000:  # three codes no longer fit in 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    triple = pair * n + code[2:]
    order = np.argsort(triple, kind="stable")
    ordered = triple[order]
    same = ordered[1:] == ordered[:-1]
    again = np.zeros(n - 2, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """The counts named in ``STATS`` for one UTF-8 text."""
    if not text:
        return (0,) * 6
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            # Every code point has one byte that is not a continuation byte.
            len(text.translate(None, _NOT_WORD_START)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(STATS_TYPE)
def text_statistics(text: pa.Array) -> pa.Array:
    """Counts of each whole text, as a struct."""
    rows = [count_text(t.as_buffer().to_pybytes() if t.is_valid else None)
            for t in text.cast(pa.large_binary())]
    columns = np.array(rows, np.int64).reshape(-1, len(STATS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATS))


def base_failed(stats: Column) -> Column:
    """True for texts that are too short or mostly repetition."""
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def features(stats: Column) -> list[Column]:
    """The transformed statistics: mean word length and three percentages, on a log scale."""
    def percent(part: str, whole: str) -> Column:
        return F.log1p(100.0 * stats[part] / F.greatest(stats[whole], F.lit(1)))
    return [F.log(F.greatest(stats["word_chars"], F.lit(1)) / F.greatest(stats["n_words"], F.lit(1))),
            percent("n_symbols", "word_chars"), percent("n_dup_lines", "n_lines"),
            percent("n_repeat_words", "n_words")]


def distance(center: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of the feature columns from an estimate."""
    d = len(FEATURES)
    off = [F.col(name) - center[i] for i, name in enumerate(FEATURES)]
    total = F.lit(0.0)
    for i in range(d):
        for j in range(i, d):
            total = total + (1.0 if i == j else 2.0) * inverse[i * d + j] * off[i] * off[j]
    return total


def _moments(rows: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the features of each group, in one aggregation."""
    d = len(FEATURES)
    return rows.groupBy("lang", "origin").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(f) for f in FEATURES]).alias("sums"),
        F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j]))
                  for i in range(d) for j in range(d)]).alias("products"))


def _estimates(moments: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse covariance of each group, from its moments."""
    floor = np.diag(np.square(SPREAD_FLOOR))

    def invert(batches):
        for rows in batches:
            center, inverse = [], []
            for n, sums, products in zip(rows["n"], rows["sums"], rows["products"]):
                mean = np.asarray(sums) / n
                cov = np.asarray(products).reshape(len(mean), -1) / n - np.outer(mean, mean)
                center.append(mean)
                inverse.append(np.linalg.inv(scale * cov + floor).ravel())
            yield pd.DataFrame({"lang": rows["lang"], "origin": rows["origin"],
                                "center": center, "inverse": inverse})

    return moments.mapInPandas(
        invert, "lang string, origin string, center array<double>, inverse array<double>")


def _with_estimate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    e = estimates.withColumnsRenamed({"lang": "_lang", "origin": "_origin"})
    return rows.join(e, rows["lang"].eqNullSafe(e["_lang"]) & (rows["origin"] == e["_origin"]),
                     "left").drop("_lang", "_origin")


def _grouped(vectors: DataFrame) -> DataFrame:
    """Vectors under their source, where it is large enough, under their language and under all."""
    sizes = vectors.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.where(F.col("size") >= MIN_GROUP).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"))
    own = vectors.join(sizes, vectors["lang"].eqNullSafe(sizes["_lang"])
                       & vectors["source"].eqNullSafe(sizes["_source"]), "left_semi")
    origin = F.concat(F.lit("="), F.coalesce("source", F.lit("")))
    return (own.withColumn("origin", origin)
            .unionByName(vectors.withColumn("origin", F.lit(LANGUAGE)))
            .unionByName(vectors.withColumns({"origin": F.lit(EVERYTHING), "lang": F.lit(None).cast("string")}))
            .drop("source"))


def fit_estimates(docs_stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each language and source.

    ``docs_stats`` has lang, source and stats. Returns lang, origin ('=' and the
    source, '*' for the whole language or '**' for all languages), center and inverse.
    """
    usable = docs_stats.where(~base_failed(F.col("stats")))
    vectors = usable.select("lang", "source", *[
        f.alias(name) for name, f in zip(FEATURES, features(F.col("stats")))])
    rows = stored(_grouped(vectors), "quality-vectors")

    # The first centre is the median of each feature, which half of the rows cannot move.
    start = rows.groupBy("lang", "origin").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.percentile_approx(f, 0.5) for f in FEATURES]).alias("center"))
    start = start.where((F.col("size") >= MIN_GROUP) | (F.col("origin") == EVERYTHING)).drop("size")
    flat = np.diag(1 / np.square(SPREAD_FLOOR)).ravel()
    estimates = stored(start.withColumn("inverse", F.array(*[F.lit(float(x)) for x in flat])),
                       "quality-estimates")
    for step in range(C_STEPS + 1):
        measured = _with_estimate(rows, estimates).withColumn(
            "far", distance(F.col("center"), F.col("inverse"))).drop("center", "inverse")
        if step < C_STEPS:  # keep the half that lies closest, and estimate again from it
            limit = measured.groupBy("lang", "origin").agg(F.percentile_approx("far", 0.5).alias("limit"))
            limit = limit.withColumnsRenamed({"lang": "_lang", "origin": "_origin"})
            near = measured.join(limit, measured["lang"].eqNullSafe(limit["_lang"])
                                 & (measured["origin"] == limit["_origin"])
                                 & (measured["far"] <= limit["limit"]))
            # The spread of the closest half of normal data, scaled up to that of all of it.
            scale = 0.5 / 0.1559 if step else 1.0
        else:
            near, scale = measured.where(F.col("far") <= CHI2_REWEIGHT), 1.0
        estimates = stored(_estimates(_moments(near), scale), "quality-estimates")
    return estimates


def with_verdict(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add base_failed, distance and kept to rows with lang, source and stats."""
    def renamed(rows: DataFrame, tag: str) -> DataFrame:
        return rows.toDF(*[f"_{tag}_{c}" for c in rows.columns])
    own = renamed(estimates.where(F.col("origin").startswith("=")), "own")
    whole = renamed(estimates.where(F.col("origin") == LANGUAGE), "all")
    every = renamed(estimates.where(F.col("origin") == EVERYTHING), "any")  # one row, or none
    origin = F.concat(F.lit("="), F.coalesce(docs["source"], F.lit("")))
    rows = (docs.join(own, docs["lang"].eqNullSafe(own["_own_lang"]) & (origin == own["_own_origin"]), "left")
            .join(whole, docs["lang"].eqNullSafe(whole["_all_lang"]), "left")
            .join(F.broadcast(every), F.lit(True), "left"))
    rows = rows.withColumns(dict(zip(FEATURES, features(F.col("stats")))))
    rows = rows.withColumns({
        "base_failed": base_failed(F.col("stats")),
        "distance": distance(F.coalesce("_own_center", "_all_center", "_any_center"),
                             F.coalesce("_own_inverse", "_all_inverse", "_any_inverse"))})
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_REJECT)
    return rows.withColumn("kept", kept).drop(*FEATURES, *own.columns, *whole.columns, *every.columns)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: doc_id, stats, base_failed, distance, kept."""
    counted = stored(docs.select("doc_id", "lang", "source", text_statistics("text").alias("stats")),
                     "quality-stats")
    return with_verdict(counted, fit_estimates(counted)).drop("lang", "source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rule and are no outliers, with their own columns.

    Statistics are counted again for the final filter, so texts are neither
    stored nor shuffled, and rows that share a doc_id are judged one by one.
    """
    counted = stored(docs.select("lang", "source", text_statistics("text").alias("stats")),
                     "quality-stats")
    inner = docs.select(F.struct(*docs.columns).alias("doc"), "lang", "source",
                        text_statistics("text").alias("stats"))
    return with_verdict(inner, fit_estimates(counted)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every row of ``documents``."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", *[F.col(f"stats.{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "distance")
