"""Write jobs: each step of the study as a job that replaces its output table.

Outputs are written with overwrite, so rerunning a step after a stop gives
the same table. Each job returns small report DataFrames for the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.metrics import write_counted
from zonal.operators import ingest, raster, spatial, summary
from zonal.plans import database as study_tables
from zonal.sources import read_exports, read_raster_files, read_raster_pixels, read_zones


def _write(df: DataFrame, path: str, fmt: str) -> None:
    """Replace the table at ``path``: Parquet, or CSV with a header and empty fields for NULL."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported output format: {fmt}")


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


def extract_points(spark: SparkSession, data_dir: str, output: str,
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """Validate the rasters, write the sorted point table, report points per layer and class."""
    files, pixels = read_raster_files(spark, data_dir), read_raster_pixels(spark, data_dir)
    raster.require_layers(files)
    raster.require_clean_inputs(raster.raster_checks(files, pixels))
    layer, category = F.col("well_type"), F.col("category")
    counts = write_counted(
        raster.raster_to_points(files, pixels, ordered=True),
        {name: layer == name for name in raster.LAYERS} | {str(k): category == k for k in raster.CLASSES},
        lambda df: _write(df, output, fmt))
    return {
        "per_layer": spark.createDataFrame([(name, counts[name]) for name in raster.LAYERS],
                                           "well_type string, points bigint"),
        "per_class": spark.createDataFrame([(k, counts[str(k)]) for k in raster.CLASSES if counts[str(k)]],
                                           "category int, cells bigint"),
        "orphans": raster.orphan_pixels(files, pixels),
    }


def assign_points(spark: SparkSession, data_dir: str, points_path: str, output: str,
                  cell_size: float | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Label the stored points with their zones (unmatched kept) and report the match."""
    points = _read(spark, points_path, fmt)
    assigned = spatial.assign_zones(points, read_zones(spark, data_dir), cell_size)
    labelled_cols = ["longitude", "latitude", "well_type", "county_code", "county_name", "category"]
    counts = write_counted(assigned.select(*labelled_cols), {"matched": F.col("county_code").isNotNull()},
                           lambda df: _write(df, output, fmt))
    labelled = _read(spark, output, fmt)
    if fmt == "csv":
        # Codes are text with leading zeros; CSV inference would read them as numbers.
        labelled = spark.read.option("header", True).schema(
            "longitude double, latitude double, well_type string, county_code string, "
            "county_name string, category int").csv(output)
    matched = spark.createDataFrame([(counts["rows"], counts["matched"])], "total bigint, matched bigint")
    return {"match_rate": summary.match_percentages(matched), "top_names": summary.top_zone_names(labelled)}


def summarise_zones(spark: SparkSession, labelled_path: str, output: str,
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write the 35-column zone summary and report totals, checks and the largest zones."""
    if fmt == "csv":
        labelled = spark.read.option("header", True).schema(
            "longitude double, latitude double, well_type string, county_code string, "
            "county_name string, category int").csv(labelled_path)
    else:
        labelled = spark.read.parquet(labelled_path)
    dropped = labelled.where(F.col("county_code").isNull() | F.col("county_name").isNull()).agg(
        F.count(F.lit(1)).alias("cells_without_zone"))
    _write(summary.zonal_summary(labelled), output, fmt)
    table = _read(spark, output, fmt)
    return {"dropped": dropped, "totals": summary.summary_totals(table),
            "checks": summary.summary_checks(table), "top_zones": summary.top_zones(table)}


def load_folder(spark: SparkSession, data_dir: str, output_dir: str,
                database: str = study_tables.DATABASE) -> dict[str, DataFrame]:
    """Write one clean table per loaded export file, to be read by name from ``database``.

    The database starts without tables. A table that cannot be written is
    logged, missing from the catalog report, and never stops the others.
    """
    folder = ingest.ExportFolder(read_exports(spark, data_dir))
    study_tables.start_clean(spark, database, output_dir)
    written = study_tables.load_exports(folder, database, output_dir)
    return {"status": folder.status,
            "catalog": ingest.catalog_summary(folder).where(F.col("table_name").isin(written))}
