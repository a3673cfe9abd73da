"""The extraction in steps: stopped runs go on, and no file is lost or repeated."""

import pytest
from pyspark.sql import functions as F

from zonal.operators import raster
from zonal.plans import cells, extraction
from zonal.sources import read_raster_files, read_raster_pixels


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def every_point(spark, sf001):
    return raster.pixel_points(read_raster_files(spark, sf001), read_raster_pixels(spark, sf001)).select(
        "path", *extraction.POINT_COLUMNS).cache()


def test_stopped_run_goes_on(spark, sf001, tmp_path, monkeypatch, every_point):
    folder, half = str(tmp_path / "points"), 1_000
    extraction.extract_in_steps(spark, sf001, folder, half, most_steps=2)
    first = {r["path"] for r in extraction.finished_files(spark, folder).collect()}
    assert 0 < len(first) < every_point.select("path").distinct().count()

    # This run stops after it has written points, before it can record their files.
    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(extraction, "append_batch", stop)
        with pytest.raises(KeyboardInterrupt):
            extraction.extract_in_steps(spark, sf001, folder, half)
    assert {r["path"] for r in extraction.read_points(spark, folder).select("path").distinct().collect()} <= first

    before = spark.read.parquet(f"{folder}/points").inputFiles()
    report = extraction.extract_in_steps(spark, sf001, folder)
    assert same_rows(extraction.read_points(spark, folder), every_point)
    rest = every_point.where(~F.col("path").isin(*first))
    assert same_rows(report.where("points > 0"), rest.groupBy("well_type", "category").agg(
        F.count(F.lit(1)).alias("points")))
    kept = extraction.finished_files(spark, folder).where(F.col("path").isin(*first)).select("file").collect()
    after = set(spark.read.parquet(f"{folder}/points").inputFiles())
    assert all(f in after for f in before if any(f"file={r['file']}" in f for r in kept))
    assert extraction.extract_in_steps(spark, sf001, folder).agg(F.sum("points")).first()[0] == 0


def test_query_counts_every_file_once(spark, sf001, every_point):
    found = extraction.extracted_files(spark, sf001)
    counts = every_point.groupBy("path").agg(F.count(F.lit(1)).alias("points"))
    assert same_rows(found.where("points > 0").select("path", "points"), counts)
    assert found.count() == read_raster_files(spark, sf001).count()
    assert {r["run"] for r in found.select("run").distinct().collect()} == {1, 2}


def test_undeclared_class_is_not_recorded(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="not declared"):
        extraction.extract_in_steps(spark, odd, str(tmp_path / "points"))
    assert extraction.finished_files(spark, str(tmp_path / "points")).count() == 0
    assert cells.raster_to_points(spark, odd, ordered=False).count() > 0
