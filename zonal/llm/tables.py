"""Readers for the text and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, with all its columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
