"""Pixel strips as a stream: points and per-zone class counts kept current.

Pixels are read from a landing location (folder or glob) with Structured
Streaming. Each micro-batch is extracted as the batch job would, and leaves out
the pixels that earlier batches brought. Those are known by their key (path, row,
col), which is stored with what was made of them, so repeats and late copies add
nothing, and a batch that is run again after a stop adds only what it still lacks.
What is remembered lies in files and takes no memory, however many pixels arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from zonal.functions.sizing import join_small
from zonal.operators import raster, spatial
from zonal.sources.batch_log import append_batch, has_batches, new_batch, read_batches, write_part

PIXEL_SCHEMA = StructType([
    StructField("path", StringType()), StructField("band", IntegerType()),
    StructField("row", IntegerType()), StructField("col", IntegerType()),
    StructField("value", DoubleType())])


def pixel_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PIXEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def new_points(pixels: DataFrame, files: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Points of the valid pixels of a batch that are not in ``seen`` (path, row, col)."""
    points = raster.pixel_points(files, pixels)
    if seen is None:
        return points
    # Only files that the batch has pixels of can hold a repeat.
    near = join_small(seen.select("path", "row", "col"), pixels.select("path").distinct(), ["path"], "left_semi",
                      raster.FILE_BROADCAST_ROWS)
    return points.join(near, ["path", "row", "col"], "left_anti")


def _run(pixels: DataFrame, apply, checkpoint: str) -> None:
    query = (pixels.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_points_stream(spark: SparkSession, source: str, files: DataFrame, output: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every new valid pixel's point, with its key, to the table ``points`` in ``output``; stops when caught up."""
    def append(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        seen = read_batches(session, output, "points", "points") if has_batches(session, output, "points") else None
        append_batch(output, {"points": new_points(batch, files, seen)})

    _run(pixel_stream(spark, source, max_files_per_trigger), append, checkpoint)


def run_zone_counts_stream(spark: SparkSession, source: str, files: DataFrame, zones: DataFrame,
                           output: str, checkpoint: str, cell_size: float | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep (county_code, well_type, category) cell counts current as pixels arrive.

    Every micro-batch adds its new pixels, with their zones, and the counts of these
    to a log under the checkpoint folder, and rewrites the small counts table (one row
    per zone, layer and class) from all counts there.
    """
    index, small, g = spatial.prepare_index(zones, cell_size)
    log = f"{checkpoint}/counted"

    def count(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        seen = read_batches(session, log, "pixels", "counts") if has_batches(session, log, "counts") else None
        points = new_points(batch, files, seen)
        matched = spatial.point_zone_matches(points, index, "longitude", "latitude", g, broadcast=small)
        name = new_batch()
        pixels = write_part(log, "pixels", name, matched.select(
            "path", "row", "col", "well_type", "category", F.col("matches.GEOID").alias("zones")))
        write_part(log, "counts", name, pixels.select(F.explode("zones").alias("county_code"), "well_type", "category")
                   .groupBy("county_code", "well_type", "category").agg(F.count(F.lit(1)).alias("cells")))
        read_batches(session, log, "counts", "counts").groupBy("county_code", "well_type", "category").agg(
            F.sum("cells").alias("cells")).write.mode("overwrite").parquet(output)

    _run(pixel_stream(spark, source, max_files_per_trigger), count, checkpoint)
