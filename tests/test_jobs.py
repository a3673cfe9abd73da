"""End-to-end jobs over the small and the odd tables: streams equal batches, invariants hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonal.plans import cells, exports, incremental, streams, study


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_summary_invariants(spark, sf001):
    d = sf001
    s = cells.zonal_summary(spark, d, ordered=False)
    checks = {r["rule"]: r["violations"] for r in cells.summary.summary_checks(s).collect()}
    assert checks["layer_totals"] == checks["class_totals"] == checks["share_totals"] == checks["zero_total"] == 0
    audit = {r["stage"]: r for r in cells.stage_row_audit(spark, d).collect()}
    total = cells.summary_totals(spark, d).first()["total_cells"]
    assert audit["aggregate"]["rows_out"] == total


def test_streams_equal_batches(spark, sf001):
    batch_points = cells.raster_to_points(spark, sf001, ordered=False)
    assert same_rows(streams.stream_raster_to_points(spark, sf001), batch_points)
    assert same_rows(streams.stream_zone_class_counts(spark, sf001),
                     cells.zone_layer_class_counts(spark, sf001))
    assert same_rows(streams.stream_export_ingest(spark, sf001), exports.ingest_folder(spark, sf001))


def test_odd_tables_fail_clearly_on_undeclared_class(spark, odd):
    # The odd tables hold pixels of value 255 in files whose NoData is another value.
    checks = {r["rule"]: r["violations"] for r in cells.raster_checks(spark, odd).collect()}
    assert checks["bad_class"] > 0 and checks["repeated_rows"] > 0 and checks["orphan_rows"] > 0
    with pytest.raises(Exception, match="class outside 1-4"):
        cells.zonal_summary(spark, odd).collect()
    points = cells.raster_to_points(spark, odd, ordered=False)
    assert points.where(~F.col("category").isin(1, 2, 3, 4)).count() > 0
    rate = cells.match_rate(spark, odd).first()
    assert rate["total"] == rate["matched"] + rate["unmatched"]


def test_incremental_equals_rebuild(spark, sf001, odd):
    d = sf001
    full = cells.zonal_summary(spark, d).select(*incremental.SUMMARY_KEY_COUNTS)
    assert same_rows(incremental.zonal_summary_merge(spark, d), full)
    assert same_rows(incremental.ingest_incremental(spark, d), exports.ingest_folder(spark, d))
    assert same_rows(incremental.ingest_incremental(spark, odd), exports.ingest_folder(spark, odd))


def test_merge_from_a_time_before_all_files(spark, sf001):
    early = incremental.zonal_summary_merge(spark, sf001, dt.datetime(1990, 1, 1))
    assert same_rows(early, cells.zonal_summary(spark, sf001).select(*incremental.SUMMARY_KEY_COUNTS))


def test_files_that_are_never_loaded_add_no_batch(spark, odd, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    first = incremental.ingest_incremental(spark, odd, state_dir=state)

    def fail(*_):
        raise AssertionError("nothing is new")
    monkeypatch.setattr(incremental, "append_batch", fail)
    assert same_rows(first, incremental.ingest_incremental(spark, odd, state_dir=state))


def test_study_lists_tables_without_rows(spark, sf001, tmp_path):
    for name in ("raster_files", "raster_pixels", "zones"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    empty = spark.createDataFrame([("exports/nothing_yet.csv", dt.datetime(2024, 1, 1),
                                    b"County,County Code,Deaths,Population,Crude Rate\n")],
                                  "path string, modified timestamp, content binary")
    spark.read.parquet(f"{sf001}/exports.parquet").union(empty).write.parquet(str(tmp_path / "exports.parquet"))
    found = {r["outcome"]: r["n"] for r in study.outcome_study(spark, str(tmp_path)).collect()}
    assert found["nothing_yet"] == 0 and len(found) > 1


def test_study_runs(spark, sf001):
    fit = study.outcome_study(spark, sf001).collect()
    assert fit and all(r["n"] >= 1 for r in fit)
    inputs = study.regression_inputs(spark, sf001)
    assert inputs.where(F.col("y").isNull() | F.col("w").isNull()).count() == 0
