"""Shards of nearly equal size, by sampled splitters.

1. Records get a two-part key: a hash of the text, then one of the record.
   Every record is drawn with a probability in proportion to its size.
2. Quantiles of the drawn keys cut the key space into many small ranges.
   Records of equal text fall into one range, unless they fill several.
3. The exact size of every range is counted, and overfull ones are subdivided.
   Ranges are laid out in order, and each shard takes its share of bytes.

Only the sample and one row per range reach the driver; both have fixed bounds.
Texts are read once, for their size and hashes; all other steps use those.

Odd input: a null text has size 1 and equals other null texts, not empty ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from zonal.llm.tables import read_table
from zonal.session import stored

SHARDS = 16
RANGES = 4096
SAMPLE = 8 * RANGES


def _splitters(keys: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys at the quantiles of a size-weighted sample, as two sorted arrays."""
    share = F.col("size") * (SAMPLE / total)
    luck = F.pmod(F.xxhash64("group", "record", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    rows = keys.where(luck < share).select("group", "record", F.greatest(share, F.lit(1.0))).collect()
    group, record = (np.array([r[k] for r in rows], np.int64) for k in (0, 1))
    order = np.lexsort((record, group))
    weight = np.cumsum(np.array([r[2] for r in rows])[order])
    if not len(weight):
        return group, record
    at = np.unique(np.searchsorted(weight, weight[-1] * np.arange(1, RANGES) / RANGES))
    group, record = group[order][at], record[order][at]
    # A text that does not fill a range of its own is not cut apart.
    alone = np.ones(len(group), bool)
    alone[1:] &= group[1:] != group[:-1]
    alone[:-1] &= group[1:] != group[:-1]
    record[alone] = np.iinfo(np.int64).min
    return group, record


def _range_of(group: np.ndarray, record: np.ndarray):
    @F.arrow_udf(IntegerType())
    def find(groups: pa.Array, records: pa.Array) -> pa.Array:
        g, r = groups.to_numpy(), records.to_numpy()
        first, last = np.searchsorted(group, g, "left"), np.searchsorted(group, g, "right")
        for one in np.unique(g[last > first]):
            own = g == one
            a, b = first[own][0], last[own][0]
            first[own] = a + np.searchsorted(record[a:b], r[own], "right")
        return pa.array(first, pa.int32())
    return find


def shard_records(keys: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to rows with size, group and record."""
    total = keys.agg(F.sum("size")).first()[0] or 1
    group, record = _splitters(keys, total)
    ranged = keys.withColumn("range", _range_of(group, record)("group", "record"))

    # Ranges that hold much more than their share are subdivided: by text, or inside one text by record.
    sizes = {r["range"]: r["n"] for r in ranged.groupBy("range").agg(F.sum("size").alias("n")).collect()}
    parts = [(k, max(1, round(sizes.get(k, 0) * RANGES / total)),
              0 < k < len(group) and bool(group[k] == group[k - 1])) for k in range(len(group) + 1)]
    spark = keys.sparkSession
    plan = F.broadcast(spark.createDataFrame(parts, "range int, parts int, one_text boolean"))
    by = F.when(F.col("one_text"), F.xxhash64("record")).otherwise(F.xxhash64("group"))
    divided = ranged.join(plan, "range").withColumn("part", F.pmod(by, F.col("parts")).cast("int"))

    counted = sorted(divided.groupBy("range", "part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
    placed, before, filled = [], 0, [0] * shards
    for unit in counted:
        shard = min(shards - 1, int((before + unit["bytes"] / 2) * shards / total))
        placed.append((unit["range"], unit["part"], shard, filled[shard]))
        filled[shard] += unit["rows"]
        before += unit["bytes"]
    places = F.broadcast(spark.createDataFrame(placed, "range int, part int, shard int, first bigint"))
    order = Window.partitionBy("range", "part").orderBy("group", "record")
    return (divided.withColumn("place", F.row_number().over(order)).join(places, ["range", "part"])
            .withColumn("slot", F.col("first") + F.col("place") - 1)
            .drop("range", "part", "parts", "one_text", "place", "first"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with nearly equal bytes in each shard."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keys = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.col("text").isNull(), "text").alias("group"),
        F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("record")), "shard-keys")
    return shard_records(keys).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
