"""Durable state as a log of batches: every batch is added once and never rewritten.

A batch may hold several tables. The one written last commits it, so what a
stopped run leaves behind is never read, and running it again adds the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_batch() -> str:
    return f"b-{uuid.uuid4().hex}"


def write_part(folder: str, name: str, batch: str, rows: DataFrame) -> DataFrame:
    """Write the rows that a batch has of one table, and read them back."""
    path = f"{folder}/{name}/batch={batch}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_batch(folder: str, tables: dict[str, DataFrame]) -> None:
    """Write one batch; the last of ``tables`` commits it."""
    batch = new_batch()
    for name, rows in tables.items():
        write_part(folder, name, batch, rows)


def has_batches(spark: SparkSession, folder: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_batches(spark: SparkSession, folder: str, name: str, committed_by: str) -> DataFrame:
    """Rows of table ``name`` of all batches that ``committed_by`` has rows of."""
    rows = spark.read.parquet(f"{folder}/{name}")
    if name != committed_by:
        done = spark.read.parquet(f"{folder}/{committed_by}").select("batch").distinct()
        rows = rows.join(F.broadcast(done), "batch", "left_semi")
    return rows.drop("batch")
