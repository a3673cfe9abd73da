"""Streaming jobs run over the stored tables until caught up, then read back.

State (checkpoints, logs, outputs) goes to a fresh folder under the shared
checkpoint directory for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.session import scratch_path
from zonal.sources import read_raster_files, read_zones, table_path
from zonal.sources.batch_log import read_batches
from zonal.streaming import exports as export_stream
from zonal.streaming import pixels as pixel_stream


def _source(data_dir: str, name: str) -> str:
    # A glob matching the one stored file lets the file stream source read it.
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def stream_raster_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-points")
    pixel_stream.run_points_stream(spark, _source(data_dir, "raster_pixels"),
                                   read_raster_files(spark, data_dir), run, f"{run}/checkpoint")
    return read_batches(spark, run, "points", "points").select("longitude", "latitude", "well_type", "category")


def stream_zone_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-zone-counts")
    pixel_stream.run_zone_counts_stream(spark, _source(data_dir, "raster_pixels"),
                                        read_raster_files(spark, data_dir), read_zones(spark, data_dir),
                                        f"{run}/counts", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/counts")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-exports")
    export_stream.run_export_stream(spark, _source(data_dir, "exports"), f"{run}/state", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/state/status")
