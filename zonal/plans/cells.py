"""The cell flow: raster pixels -> points -> zone assignment -> zone summary.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators import nearest, raster, spatial, summary
from zonal.sources import read_raster_files, read_raster_pixels, read_zones


def _inputs(spark: SparkSession, data_dir: str):
    return read_raster_files(spark, data_dir), read_raster_pixels(spark, data_dir)


def raster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.raster_scan(*_inputs(spark, data_dir))


def pixel_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.pixel_centers(*_inputs(spark, data_dir))


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.reproject_points(*_inputs(spark, data_dir))


def raster_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.raster_inventory(*_inputs(spark, data_dir))


def raster_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.raster_checks(*_inputs(spark, data_dir))


def pixel_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.pixel_duplicates(read_raster_pixels(spark, data_dir))


def orphan_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.orphan_pixels(*_inputs(spark, data_dir))


def raster_to_points(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    files, pixels = _inputs(spark, data_dir)
    raster.require_layers(files)
    return raster.raster_to_points(files, pixels, ordered=ordered)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.category_value_counts(raster_to_points(spark, data_dir, ordered=False))


def assign_zones(spark: SparkSession, data_dir: str,
                 cell_size: float = spatial.DEFAULT_CELL_SIZE) -> DataFrame:
    points = raster_to_points(spark, data_dir, ordered=False)
    assigned = spatial.assign_zones(points, read_zones(spark, data_dir), cell_size)
    return assigned.select("longitude", "latitude", "well_type", "county_code", "county_name",
                           "category")


def spatial_join(spark: SparkSession, data_dir: str,
                 cell_size: float = spatial.DEFAULT_CELL_SIZE) -> DataFrame:
    files, pixels = _inputs(spark, data_dir)
    points = raster.pixel_points(files, pixels)
    joined = spatial.spatial_join(points, read_zones(spark, data_dir), cell_size)
    return joined.select("path", "row", "col", "GEOID")


def zone_geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_geometry_profile(read_zones(spark, data_dir))


def zone_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_checks(read_zones(spark, data_dir))


def zonal_summary(spark: SparkSession, data_dir: str, ordered: bool = True) -> DataFrame:
    """The zone summary; blocks of pixels, or else short runs, that meet no border are assigned as one."""
    files, pixels = _inputs(spark, data_dir)
    raster.require_layers(files)
    zones = read_zones(spark, data_dir)
    blocks = spatial.with_uniform(raster.block_runs(raster.pixel_blocks(files, pixels)), zones)
    runs = spatial.with_uniform(raster.cut_runs(blocks), zones)
    cells = summary.class_rows(spatial.assign_zones(raster.run_points(runs), zones))
    return summary.zonal_summary(cells, ordered=ordered, weight=F.col("cells"))


def zone_layer_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.zone_layer_class_counts(assign_zones(spark, data_dir))


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.match_rate(assign_zones(spark, data_dir))


def unmatched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.unmatched_points(assign_zones(spark, data_dir))


def top_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_zone_names(assign_zones(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_zones(zonal_summary(spark, data_dir, ordered=False))


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_totals(zonal_summary(spark, data_dir, ordered=False))


def summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_checks(zonal_summary(spark, data_dir, ordered=False))


def dominant_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.dominant_class_distribution(zonal_summary(spark, data_dir, ordered=False))


def table_page(spark: SparkSession, data_dir: str, page: int = 1, name_filter: str = "") -> DataFrame:
    return summary.table_page(zonal_summary(spark, data_dir, ordered=False), page, name_filter)


def summary_layer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.layer_agreement(zonal_summary(spark, data_dir, ordered=False))


def layer_cell_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.layer_cell_agreement(*_inputs(spark, data_dir))


def zone_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, rated cells and mean confidence per zone, well layer and class."""
    cells = spatial.spatial_join(raster.rated_points(*_inputs(spark, data_dir)), read_zones(spark, data_dir))
    return cells.groupBy(F.col("GEOID").alias("county_code"), "well_type", "category").agg(
        F.count(F.lit(1)).alias("cells"), F.count("confidence").alias("rated_cells"),
        F.avg("confidence").alias("mean_confidence"))


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest zone of every valid pixel that lies in none."""
    zones = read_zones(spark, data_dir)
    assigned = spatial.assign_zones(raster.pixel_points(*_inputs(spark, data_dir)), zones)
    outside = assigned.where("county_code IS NULL").drop("county_code", "county_name")
    return nearest.nearest_zone(outside, zones).select(
        "path", "row", "col", "well_type", "category", "county_code", "distance_deg")


def zone_boundary_cells(spark: SparkSession, data_dir: str, cell_size: float = 0.125) -> DataFrame:
    return nearest.zone_boundary_cells(read_zones(spark, data_dir), cell_size)


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each step of the cell flow; stages that no row reaches are reported too.

    One pass over the points serves all steps after the extraction: a point's
    matches tell how many rows the assignment and the summary make of it. The
    delivered rows are counted apart, from two columns of the pixel table.
    """
    files, pixels = _inputs(spark, data_dir)
    delivered = raster.band1(pixels).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    delivered = delivered.join(files.select("path", F.col("layer").alias("well_type")), "path")
    points = spatial.with_matches(raster_to_points(spark, data_dir, ordered=False), read_zones(spark, data_dir))
    named = F.size(F.filter("matches", lambda m: m["GEOID"].isNotNull() & m["NAME"].isNotNull()))
    zero = F.lit(0).cast("bigint")
    counts = delivered.select("well_type", "n", zero.alias("points"), zero.alias("assigned"), zero.alias("kept")).union(
        points.groupBy("well_type").agg(
            zero, F.count(F.lit(1)), F.sum(F.greatest(F.size("matches"), F.lit(1))), F.sum(named)))

    def of_layer(column: str, layer: str) -> Column:
        return F.sum(F.when(F.col("well_type") == layer, F.col(column)))

    stages = {"extract_domestic": (of_layer("n", "domestic"), of_layer("points", "domestic")),
              "extract_public": (of_layer("n", "public"), of_layer("points", "public")),
              "assign": (F.sum("points"), F.sum("assigned")),
              "aggregate": (F.sum("assigned"), F.sum("kept"))}
    rows = [F.struct(F.lit(stage).alias("stage"), F.coalesce(i, zero).alias("rows_in"), F.coalesce(o, zero).alias("rows_out"))
            for stage, (i, o) in stages.items()]
    return counts.agg(F.array(*rows).alias("stages")).select(F.inline("stages")).withColumn(
        "removed", F.col("rows_in") - F.col("rows_out"))
