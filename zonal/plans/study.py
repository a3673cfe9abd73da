"""The outcome study: zone summary joined to every loaded outcome table, then fitted.

The zone summary and the outcome rows are each built once per call and
shared by every outcome; one grouped fit serves all outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators import distribution, ingest, outcomes, regression, spatial
from zonal.plans import cells
from zonal.session import shared_dir, stored
from zonal.sources import read_exports, read_zones


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.outcome_rows(read_exports(spark, data_dir))


def zone_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = cells.zonal_summary(spark, data_dir, ordered=False)
    return outcomes.zone_outcomes(summary, outcome_rows(spark, data_dir))


def zone_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_outcome_rows(spark, data_dir).drop("line")


def _inputs(spark: SparkSession, data_dir: str, rows: DataFrame | None = None, *extra: str) -> DataFrame:
    """Complete fit rows, checkpointed once (one row per zone and outcome).

    Every fit statistic reads these rows several times; the checkpoint keeps
    the cell flow behind them from running again for each read.
    """
    shared_dir(spark)
    summary = cells.zonal_summary(spark, data_dir, ordered=False)
    rows = outcomes.matched_rows(summary, rows or outcome_rows(spark, data_dir))
    return outcomes.regression_inputs(rows, *extra).checkpoint(eager=True)


def regression_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir).drop("line")


def outcome_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    # The audit reads the summary twice, which would run the cell flow twice.
    summary = stored(cells.zonal_summary(spark, data_dir, ordered=False), "zone-summary")
    return outcomes.outcome_match_audit(summary, outcome_rows(spark, data_dir))


def wls_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.wls_fit(_inputs(spark, data_dir))


def wls_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.wls_coefficients(_inputs(spark, data_dir))


def wls_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.wls_fit_statistics(_inputs(spark, data_dir))


def wls_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.wls_diagnostics(_inputs(spark, data_dir))


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether residuals of neighbouring zones are alike, per outcome."""
    return regression.residual_autocorrelation(
        _inputs(spark, data_dir), spatial.zone_neighbours(read_zones(spark, data_dir)))


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.trend_line(_inputs(spark, data_dir))


def slope_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.slope_direction(regression.wls_fit(_inputs(spark, data_dir)))


def outcome_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outcome table, also for those without a usable row."""
    folder = ingest.ExportFolder(read_exports(spark, data_dir))
    rows = stored(ingest.outcome_rows(folder), "outcome-rows")
    study = regression.outcome_study(_inputs(spark, data_dir, rows))
    # A table may have been loaded without any row.
    tables = ingest.outcome_files(folder).select(F.col("table_name").alias("outcome")).distinct()
    return tables.join(study, ["outcome"], "left").fillna(0, ["n"])


def outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.outcome_correlation(_inputs(spark, data_dir, None, "avg_category"))


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.rate_by_class(_inputs(spark, data_dir))


def weighted_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.weighted_scatter(_inputs(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.correlation_matrix(cells.zonal_summary(spark, data_dir, ordered=False))


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.rate_histogram(outcome_rows(spark, data_dir))


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.rate_density(outcome_rows(spark, data_dir))


def rate_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.rate_quartiles_approx(outcome_rows(spark, data_dir))
