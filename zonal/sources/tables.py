"""Parquet readers for the four input tables of a zonal study.

Each reader selects only the declared columns, so Catalyst can prune the
Parquet scan and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RASTER_FILE_COLUMNS = ["path", "layer", "bands", "height", "width", "transform",
                       "crs", "nodata", "sample_type", "registered"]
RASTER_PIXEL_COLUMNS = ["path", "band", "row", "col", "value"]
ZONE_COLUMNS = ["GEOID", "NAME", "STATEFP", "rings", "crs"]
EXPORT_COLUMNS = ["path", "modified", "content"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def read_raster_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per registered raster file: layer, size, affine transform, CRS, NoData."""
    return _read(spark, base_dir, "raster_files", RASTER_FILE_COLUMNS)


def read_raster_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered pixel of one band (repeats and orphans included)."""
    return _read(spark, base_dir, "raster_pixels", RASTER_PIXEL_COLUMNS)


def read_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per zone polygon with its rings of (x, y) vertices."""
    return _read(spark, base_dir, "zones", ZONE_COLUMNS)


def read_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered version of a file of the outcome export folder."""
    return _read(spark, base_dir, "exports", EXPORT_COLUMNS)
