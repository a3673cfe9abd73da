"""Incremental upkeep: fold new raster files into the zone summary, and new
export versions into the loaded tables, without redoing finished work.

Both jobs keep their state in a folder that outlives them, as a log of batches.
Zone counts are additive, so a batch of new raster files adds its own counts,
which touch only the zones it covers. A new version of an export adds its rows,
and its file is read from the newest version from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.sizing import join_small
from zonal.operators import ingest, raster, spatial, summary
from zonal.session import scratch_path
from zonal.sources import read_exports, read_raster_files, read_raster_pixels, read_zones
from zonal.sources.batch_log import append_batch, has_batches, read_batches
from zonal.sources.exports import FOLDER_PREFIX, selected_files

SUMMARY_KEY_COUNTS = ["county_code", "county_name", "total_grid_cells", "domestic_cells", "public_cells",
                      "cells_cat_1", "cells_cat_2", "cells_cat_3", "cells_cat_4", "dominant_category"]


def zone_counts(files: DataFrame, pixels: DataFrame, zones: DataFrame,
                cell_size: float | None = None) -> DataFrame:
    """Long-form (county_code, well_type, category, cells) of the given files' valid pixels."""
    points = raster.raster_to_points(files, pixels, ordered=False)
    assigned = spatial.assign_zones(points, zones, cell_size)
    return summary.zone_layer_class_counts(assigned)


def zone_names(zones: DataFrame) -> DataFrame:
    return zones.where(F.col("NAME").isNotNull()).select(
        F.col("GEOID").alias("county_code"), F.col("NAME").alias("county_name"))


def median_time(df: DataFrame, column: str) -> dt.datetime:
    """The approximate median of a timestamp column (a one-row aggregate)."""
    micros = df.agg(F.percentile_approx(F.unix_micros(F.col(column)), 0.5).alias("m")).first()["m"]
    return dt.datetime.fromtimestamp((micros or 0) / 1e6, tz=dt.timezone.utc)


def count_new_files(files: DataFrame, pixels: DataFrame, zones: DataFrame, state_dir: str) -> DataFrame:
    """Count the files that ``state_dir`` does not hold yet, and return the summed counts of all."""
    spark = files.sparkSession
    if has_batches(spark, state_dir, "files"):
        files = files.join(read_batches(spark, state_dir, "files", "files"), "path", "left_anti")
    if not files.isEmpty():
        append_batch(state_dir, {"counts": zone_counts(files, pixels, zones), "files": files.select("path")})
    elif not has_batches(spark, state_dir, "files"):
        return spark.createDataFrame([], "county_code string, well_type string, category int, cells bigint")
    return (read_batches(spark, state_dir, "counts", "files").groupBy("county_code", "well_type", "category")
            .agg(F.sum("cells").cast("bigint").alias("cells")))


def zonal_summary_merge(spark: SparkSession, data_dir: str, t: dt.datetime | None = None,
                        state_dir: str | None = None) -> DataFrame:
    """Summary counts after counting files registered up to ``t`` and then folding in the rest.

    With a ``state_dir`` of an earlier run, only files that it lacks are read.
    """
    files, pixels, zones = (read_raster_files(spark, data_dir), read_raster_pixels(spark, data_dir),
                            read_zones(spark, data_dir))
    t = t or median_time(files, "registered")
    state_dir = state_dir or scratch_path(spark, "summary-state")
    count_new_files(files.where(F.col("registered") <= F.lit(t)), pixels, zones, state_dir)
    counts = count_new_files(files, pixels, zones, state_dir)
    return summary.summary_from_counts(counts, zone_names(zones)).select(*SUMMARY_KEY_COUNTS)


def load_new_versions(exports: DataFrame, state_dir: str) -> DataFrame:
    """Load the newest version of each file unless ``state_dir`` has it; return the status of all files.

    The state holds, per loaded version, its report, its columns with their
    types, and its rows, so that each table is there without its file.
    """
    spark = exports.sparkSession
    # Files that the loader never takes would otherwise count as new each time.
    newest = selected_files(exports).select(F.concat(F.lit(FOLDER_PREFIX), "file_name").alias("path"), "modified")
    if has_batches(spark, state_dir, "files"):
        seen = read_batches(spark, state_dir, "files", "files").groupBy(
            F.concat(F.lit(FOLDER_PREFIX), "file_name").alias("path")).agg(F.max("modified").alias("seen"))
        newest = newest.join(seen, "path", "left").where(
            F.col("seen").isNull() | (F.col("modified") > F.col("seen"))).drop("seen")
        if newest.isEmpty():
            return ingest.status_of(read_batches(spark, state_dir, "files", "files"))
    folder = ingest.ExportFolder(join_small(exports, newest, ["path", "modified"], "left_semi"))
    version = folder.reports.where("readable").select("file_name", "modified")
    append_batch(state_dir, {
        "rows": folder.rows.where("kept").join(version, "file_name").select(
            "file_name", "modified", "line", "fields"),
        "columns": ingest.column_types(folder).join(version, "file_name"),
        "files": folder.reports})
    return ingest.status_of(read_batches(spark, state_dir, "files", "files"))


def ingest_incremental(spark: SparkSession, data_dir: str, t: dt.datetime | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Status rows after loading the folder as of ``t`` and then every later version.

    With a ``state_dir`` of an earlier run, only versions that it lacks are parsed.
    """
    exports = read_exports(spark, data_dir)
    t = t or median_time(exports, "modified")
    state_dir = state_dir or scratch_path(spark, "export-state")
    load_new_versions(exports.where(F.col("modified") <= F.lit(t)), state_dir)
    return load_new_versions(exports, state_dir)
