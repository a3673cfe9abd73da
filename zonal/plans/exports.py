"""Jobs over the outcome export folder: listing, decoding, loading, reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.operators import ingest
from zonal.sources import exports as folder
from zonal.sources import read_exports


def export_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.export_versions(read_exports(spark, data_dir))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.export_manifest(read_exports(spark, data_dir))


def export_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.export_encoding(read_exports(spark, data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.export_lines(read_exports(spark, data_dir)).select(
        "file_name", "line", "is_header", "fields")


def table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.table_names(read_exports(spark, data_dir))


def column_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.column_name_cleaning(read_exports(spark, data_dir))


def ingest_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_row_audit(read_exports(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_rejects(read_exports(spark, data_dir))


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.export_type_inference(read_exports(spark, data_dir)).select(
        "table_name", "column_name", "data_type", "nulls")


def ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_status(read_exports(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.catalog_summary(read_exports(spark, data_dir))


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outcome_rows(read_exports(spark, data_dir)).drop("line")


def outcome_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outcome_checks(read_exports(spark, data_dir))


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.release_changes(read_exports(spark, data_dir))
