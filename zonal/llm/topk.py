"""Exact top-k search by inner product, with MaxScore pruning.

The components of a vector are weights of terms. Every task turns its rows into
postings by term, shard by shard. For each query, terms are ordered by the most
they can add to a score. The weakest terms that together cannot lift an item to
the k-th best score are non-essential: only the postings of the others are
traversed, and the weak terms are looked up for items that stay competitive.
The best of every task are merged into the final ranks.

Queries pass through in blocks of ``BLOCK`` vectors. The matches of a block are
written before the next one is read, so neither a task's memory nor the driver's
grows with the number of queries.

Odd input: null vectors and vectors with a null or non-finite component take no
part. An item never answers a query of the same id. Rows that repeat an id are
items of their own; as queries, one of them counts. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.tables import read_table
from zonal.session import scratch_path

BLOCK = 2048
SCALE = 1024


class Postings:
    """Items of a shard by term: for each term, positions of items and their weights."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, weights: np.ndarray):
        self.ids = ids
        size = np.diff(starts)
        item = np.repeat(np.arange(len(ids)), size)
        term = np.arange(len(weights)) - np.repeat(starts[:-1], size)
        used = weights != 0
        item, term, weights = item[used], term[used], weights[used]
        order = np.argsort(term, kind="stable")
        item, weights = item[order], weights[order]
        ends = np.r_[0, np.cumsum(np.bincount(term, minlength=0))]
        self.lists = [(item[a:b], weights[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        self.range = [(w.min(), w.max()) if len(w) else (0, 0) for _, w in self.lists]

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all items that score ``least`` or more."""
        terms = [t for t in np.flatnonzero(query) if t < len(self.lists) and len(self.lists[t][0])]
        most = np.array([max(0, query[t] * self.range[t][0], query[t] * self.range[t][1]) for t in terms])
        order = np.argsort(most, kind="stable")
        # The weakest terms whose bounds add up to less than the score to beat.
        weak = int(np.searchsorted(np.cumsum(most[order]), least)) if least > 0 else 0
        score = np.zeros(len(self.ids), np.int64)
        seen = np.full(len(self.ids), least <= 0)
        for k in order[weak:]:
            items, weights = self.lists[terms[k]]
            if len(items) == len(score):
                score += query[terms[k]] * weights
                seen[:] = True
            else:
                score[items] += query[terms[k]] * weights
                seen[items] = True
        rest = most[order[:weak]].sum()
        items = np.flatnonzero(seen & (score + rest >= least))
        for k in order[:weak][::-1]:
            if not len(items):
                break
            own, weights = self.lists[terms[k]]
            at = np.minimum(np.searchsorted(own, items), len(own) - 1)
            score[items] += query[terms[k]] * np.where(own[at] == items, weights[at], 0)
            rest -= most[k]
            items = items[score[items] + rest >= least]
        return items, score[items]


def _searcher(query_ids: list[int], queries: list[np.ndarray], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            vectors = batch.column("weights")
            shard = Postings(batch.column("id").to_numpy(), vectors.offsets.to_numpy() - vectors.offsets[0].as_py(),
                             vectors.flatten().to_numpy())
            for q, query in enumerate(queries):
                ids, scores = best[q]
                items, found = shard.search(query, scores[-1] if len(scores) == k else -np.inf)
                other = shard.ids[items] != query_ids[q]
                ids = np.r_[ids, shard.ids[items[other]]]
                scores = np.r_[scores, found[other]]
                if len(scores) > 4 * k:
                    high = scores >= np.partition(scores, -k)[-k]
                    ids, scores = ids[high], scores[high]
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        counts = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array(query_ids, np.int64), counts)),
            pa.array(np.concatenate([ids for ids, _ in best])),
            pa.array(np.concatenate([scores for _, scores in best]))], names=["query_id", "id", "score"])
    return search


def top_k(items: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best items of each query: query_id, rank (from 1), id, score.

    Both tables have id and weights (array<bigint>); position in the array is the term.
    """
    spark, path = items.sparkSession, scratch_path(items.sparkSession, "best-matches")
    kind = "query_id bigint, id bigint, score bigint"

    def search(block: list) -> None:
        ids, vectors = [row["id"] for row in block], [np.array(row["weights"], np.int64) for row in block]
        found = items.select("id", "weights").mapInArrow(_searcher(ids, vectors, k), kind)
        found.write.mode("append").parquet(path)

    rows = queries.groupBy("id").agg(F.min("weights").alias("weights")).toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        search(block)
    spark.createDataFrame([], kind).write.mode("append").parquet(path)  # without queries, an empty result
    found = spark.read.schema(kind).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def integer_weights(vector: Column) -> Column:
    """Components scaled by 1024 and rounded down."""
    return F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches in ``embeddings`` for every vector whose vec_id is divisible by 100."""
    rows = read_table(spark, data_dir, "embeddings").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                               & (F.abs(x) < float("inf"))))
    items = rows.select(F.col("vec_id").alias("id"), integer_weights(F.col("embedding")).alias("weights"))
    return top_k(items, items.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
