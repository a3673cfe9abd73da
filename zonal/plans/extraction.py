"""Extraction of points in steps, which a later run goes on from.

The registered raster files are dealt to steps in path order. Each step writes the points
of its files and then records the files as finished. A run that starts again skips
finished files and replaces whatever a stopped step left of the others, since a step
overwrites the partitions of its own files only. So each file's points are there once.

A folder holds ``points``, partitioned by file, and ``files``, the record. Pixels of a
file must all have arrived before its step; files registered later are taken by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.metrics import write_counted
from zonal.functions.ordering import global_position
from zonal.functions.sizing import join_small
from zonal.operators import raster
from zonal.session import scratch_path, stored
from zonal.sources import read_raster_files, read_raster_pixels
from zonal.sources.batch_log import append_batch, has_batches, read_batches

STEP_PIXELS = 20_000_000_000
POINT_COLUMNS = ("longitude", "latitude", "well_type", "category")


def finished_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file) of every finished raster file; ``file`` names its partition of the points."""
    if not has_batches(spark, folder, "files"):
        return spark.createDataFrame([], "path string, file string")
    return read_batches(spark, folder, "files", "files")


def in_steps(files: DataFrame, step_pixels: int) -> DataFrame:
    """Add ``step`` (from 0): as many steps as the pixels of all files need, with equally many files."""
    pixels, n = files.agg(F.sum(F.col("height").cast("bigint") * F.col("width")), F.count("path")).first()
    steps = min(n, -(-(pixels or 0) // step_pixels)) or 1
    placed = global_position(files, [F.col("path")])
    return placed.withColumn("step", F.expr(f"cast((position - 1) * {steps} div {max(n, 1)} as int)")).drop("position")


def _write_step(files: DataFrame, pixels: DataFrame, folder: str) -> dict[str, int]:
    # Paths are sorted by step, so a range of them lets the scan skip most of the pixels.
    first, last = files.agg(F.min("path"), F.max("path")).first()
    points = raster.pixel_points(files, pixels.where(F.col("path").between(first, last)))
    points = points.select(*POINT_COLUMNS, F.sha1("path").alias("file")).hint("rebalance", "file")
    groups = {f"{layer} {k}": (F.col("well_type") == layer) & (F.col("category") == k)
              for layer in raster.LAYERS for k in raster.CLASSES}
    counts = write_counted(points, groups, lambda df: df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("file").parquet(f"{folder}/points"))
    known = sum(n for name, n in counts.items() if name != "rows")
    if known != counts["rows"]:
        raise ValueError(f"{counts['rows'] - known} pixels between {first} and {last} have a layer or class "
                         "that is not declared; their files are not recorded as finished")
    append_batch(folder, {"files": files.select("path", F.sha1("path").alias("file"))})
    return counts


def extract_in_steps(spark: SparkSession, data_dir: str, folder: str, step_pixels: int = STEP_PIXELS,
                     most_steps: int | None = None) -> DataFrame:
    """Extract the files that ``folder`` lacks; return this run's points by well_type and category.

    ``most_steps`` ends the run early, to fit a time window.
    """
    files = read_raster_files(spark, data_dir)
    raster.require_layers(files)
    pending = join_small(files, finished_files(spark, folder).select("path"), "path", "left_anti")
    steps = in_steps(pending, step_pixels).persist()
    total: dict[str, int] = {}
    try:
        numbers = [r["step"] for r in steps.select("step").distinct().orderBy("step").collect()]
        for step in numbers[:most_steps]:
            counts = _write_step(steps.where(F.col("step") == step).drop("step"),
                                 read_raster_pixels(spark, data_dir), folder)
            total = {name: n + total.get(name, 0) for name, n in counts.items()}
    finally:
        steps.unpersist()
    return spark.createDataFrame(
        [(layer, k, total.get(f"{layer} {k}", 0)) for layer in raster.LAYERS for k in raster.CLASSES],
        "well_type string, category int, points bigint")


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """The points of all finished files, with their path."""
    schema = "longitude double, latitude double, well_type string, category int, file string"
    done = finished_files(spark, folder)
    if not has_batches(spark, folder, "points"):
        return spark.createDataFrame([], schema.replace("file", "path"))
    points = spark.read.schema(schema).parquet(f"{folder}/points")
    return join_small(points, done, "file").select("path", *POINT_COLUMNS)


def extracted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per registered file after a run that was ended half-way and one that went on: path, run, points."""
    folder = scratch_path(spark, "extraction")
    pixels = read_raster_files(spark, data_dir).agg(
        F.sum(F.col("height").cast("bigint") * F.col("width"))).first()[0]
    extract_in_steps(spark, data_dir, folder, step_pixels=max(1, (pixels or 0) // 4), most_steps=2)
    early = stored(finished_files(spark, folder).select("path", F.lit(1).alias("run")), "finished-early")
    extract_in_steps(spark, data_dir, folder)
    counts = read_points(spark, folder).groupBy("path").agg(F.count(F.lit(1)).alias("points"))
    return finished_files(spark, folder).select("path").join(early, "path", "left").join(counts, "path", "left").select(
        "path", F.coalesce("run", F.lit(2)).alias("run"), F.coalesce("points", F.lit(0)).cast("bigint").alias("points"))
