"""Checks, changes, correlations and increments over small tables made up for the tests."""

import datetime as dt
import math
import re
import tempfile

import numpy as np
import pytest

from zonal.functions import crs
from zonal.operators import distribution, ingest, raster, summary
from zonal.plans import cells, incremental, study
from pyspark.sql import functions as F

T0 = dt.datetime(2025, 1, 1)
HEADER = '"Notes"\t"County"\t"County Code"\t"Deaths"\t"Population"\t"Crude Rate"'


def export(*rows, total=None):
    lines = [HEADER] + [f'""\t"Zone"\t"{code}"\t{deaths}\t{people}\t{rate}' for code, deaths, people, rate in rows]
    if total is not None:
        lines.append(f'" total "\t\t\t{total}\t\t')
    return "\r\n".join(lines + ['"---"']).encode()


def folder(spark, *versions):
    return spark.createDataFrame([(f"exports/{name}", T0 + dt.timedelta(days=day), content)
                                  for name, day, content in versions],
                                 "path string, modified timestamp, content binary")


FIRST = export(("01001", 30, 100000, "30.0"), ("01001", 25, 100000, "26.0"), ("01003", "Suppressed", 500, "Suppressed"),
               ("01005", 10, 50000, "20.0"), total=80)
SECOND = export(("01001", "30.0", 100000, "30"), ("01003", 12, 500, "Suppressed"), ("01007", 40, 100000, "40.0"))


def test_outcome_checks(spark):
    exports = folder(spark, ("a.xls", 0, FIRST), ("none.xls", 0, export()))
    found = {(r["outcome"], r["rule"]): r["violations"] for r in ingest.outcome_checks(exports).collect()}
    assert len(found) == 10 and sum(v for (name, _), v in found.items() if name == "none") == 0
    # 65 deaths and one suppressed count allow totals from 65 to 74.
    assert {rule: v for (name, rule), v in found.items() if name == "a"} == {
        "repeated_code": 1, "no_population": 0, "rate_mismatch": 1, "unflagged_rate": 1, "total_deaths": 1}


def test_release_changes(spark):
    exports = folder(spark, ("a.xls", 0, FIRST), ("a.xls", 1, b""), ("a.xls", 2, SECOND), ("a.xls", 3, SECOND),
                     ("b.xls", 0, FIRST))
    found = {(r["county_code"], r["occurrence"]): r for r in ingest.release_changes(exports).collect()}
    assert {k: r["change"] for k, r in found.items()} == {
        (1001.0, 2): "removed", (1003.0, 1): "changed", (1005.0, 1): "removed", (1007.0, 1): "added"}
    one = found[1003.0, 1]
    assert (one["old_deaths"], one["new_deaths"], one["modified"]) == ("Suppressed", "12", T0 + dt.timedelta(days=2))


def test_only_new_versions_are_loaded(spark):
    state = tempfile.mkdtemp(prefix="zonal-state-")
    early = folder(spark, ("a.xls", 0, FIRST), ("b.xls", 0, FIRST))
    late = folder(spark, ("a.xls", 0, FIRST), ("b.xls", 0, FIRST), ("b.xls", 1, SECOND), ("c.xls", 0, SECOND))

    def rows_by_batch():
        return sorted(sorted(r["names"]) for r in spark.read.parquet(f"{state}/rows").groupBy("batch").agg(
            F.collect_set("file_name").alias("names")).collect())

    incremental.load_new_versions(early, state)
    status = incremental.load_new_versions(late, state)
    assert rows_by_batch() == [["a.xls", "b.xls"], ["b.xls", "c.xls"]]
    expected = ingest.ingest_status(late).collect()
    assert sorted(status.collect()) == sorted(expected)
    assert sorted(incremental.load_new_versions(late, state).collect()) == sorted(expected)
    assert len(rows_by_batch()) == 2


def test_column_correlations(spark):
    a, b = [1.0, 2.0, 4.0, None, 3.0], [2.0, 1.0, 5.0, 9.0, None]
    table = spark.createDataFrame([(x, y, 7, None) for x, y in zip(a, b)], "a double, b double, c int, d bigint")
    found = {(r["col_a"], r["col_b"]): (r["n"], r["corr"])
             for r in distribution.column_correlations(table, ["a", "b", "c", "d"]).collect()}
    assert len(found) == 16 and found["a", "b"] == found["b", "a"]
    assert found["a", "b"] == (3, pytest.approx(np.corrcoef(a[:3], b[:3])[0, 1]))
    assert found["b", "b"] == (4, 1.0) and found["c", "c"] == (5, None) and found["a", "d"] == (0, None)


def test_layer_agreement(spark):
    rows = [(1.0, "A", 5, 5, 2, 2), (2.0, "B", 5, 5, 2, 3), (3.0, "C", 0, 5, 1, 1)]
    table = spark.createDataFrame(rows, "county_code double, county_name string, domestic_cells int, public_cells int, "
                                        "dom_dominant_category int, pub_dominant_category int")
    found = {r["county_name"]: r for r in summary.layer_agreement(table).collect()}
    assert [found[k]["agree"] for k in "ABC"] == [True, False, None]
    assert found["C"]["dom_dominant_category"] is None and {r["differing_share"] for r in found.values()} == {0.5}


FILES = "path string, layer string, height int, width int, transform array<double>, crs string, nodata double, sample_type string"
PIXELS = "path string, band int, row int, col int, value double"


def test_cells_of_both_layers_and_confidence(spark):
    files = spark.createDataFrame([
        ("d", "domestic", 2, 2, [1.0, 0.0, -100.0, 0.0, -1.0, 40.0], "EPSG:4326", 255.0, "uint8"),
        ("p", "public", 1, 1, [100000.0, 0.0, -350000.0, 0.0, -150000.0, 1950000.0], "EPSG:5070", None, "float32")], FILES)
    pixels = spark.createDataFrame(
        [("d", 1, r, c, float(1 + r)) for r in range(2) for c in range(2)] + [("d", 1, 0, 0, 1.0), ("p", 1, 0, 0, 3.0)]
        + [("d", 2, 0, 0, 80.0), ("d", 2, 0, 1, 255.0), ("p", 2, 0, 0, 0.5)], PIXELS)
    # The public pixel covers the centre at 99.5 W, 39.5 N: about 300 km west of the meridian.
    x, y = crs.lonlat_to_albers(F.lit(-99.5), F.lit(39.5))
    x, y = spark.range(1).select(x, y).first()
    assert -350000 < x < -250000 and 1800000 < y < 1950000
    found = {(r[0], r[1]): r[2] for r in raster.layer_cell_agreement(files, pixels).collect()}
    assert found == {(1, 3): 1, (1, None): 1, (2, None): 2}
    rated = sorted(r["confidence"] or 0 for r in raster.rated_points(files, pixels).collect())
    assert rated == [0, 0, 0, 0.5, 0.8]


def test_coordinate_systems(spark):
    places = [("EPSG:4269", -99.5, 39.5), (None, -99.5, 39.5), ("EPSG:3857", *[
        6378137 * v for v in (math.radians(-99.5), math.asinh(math.tan(math.radians(39.5))))]),
        # The meridian of a UTM zone keeps its easting; 4427757.2188 m north is 40 degrees.
        ("EPSG:32614", 500000.0, 4427757.2188), ("EPSG:32714", 500000.0, 10000000 - 4427757.2188)]
    table = spark.createDataFrame(places, "crs string, x double, y double")
    lon, lat = crs.to_lonlat(F.col("crs"), F.col("x"), F.col("y"))
    found = [tuple(r) for r in table.select(lon, lat).collect()]
    expected = [(-99.5, 39.5)] * 3 + [(-99.0, 40.0), (-99.0, -40.0)]
    assert np.allclose(found, expected, atol=1e-8)
    back = crs.albers_to_lonlat(*crs.lonlat_to_albers(F.lit(-80.25), F.lit(31.5)))
    assert tuple(spark.range(1).select(*back).first()) == pytest.approx((-80.25, 31.5), abs=1e-9)
    with pytest.raises(Exception, match="unsupported coordinate system: EPSG:27700"):
        spark.createDataFrame([("EPSG:27700", 1.0, 2.0)], "crs string, x double, y double").select(lon).collect()


SUMMARY = "county_code double, county_name string, dominant_category int, avg_category double"
OUTCOMES = "outcome string, County_Code double, Population double, Crude_Rate double, rate_text string, line int"


def study_tables(spark):
    zones = spark.createDataFrame([(1001.0, "A", 1, 1.2), (1003.0, "B", 3, 2.5), (1005.0, "C", None, None),
                                   (1007.0, "D", 2, 2.0)], SUMMARY)
    rows = spark.createDataFrame([
        ("o", 1001.0, 100.0, 30.0, "30", 1), ("o", 1001.0, 300.0, 26.0, "26", 2), ("o", 1003.0, 500.0, None, "Suppressed", 3),
        ("o", 1005.0, 50.0, 20.0, "20", 4), ("o", 9999.0, 10.0, 5.0, "5", 5), ("o", None, 10.0, 5.0, "5", 6),
        ("p", 1007.0, 200.0, 7.0, "7", 1)], OUTCOMES)
    return zones, rows


def test_scatter_sizes(spark):
    inputs = spark.createDataFrame([("o", 1.0, 1.0, 9.0, 100.0), ("o", 2.0, 2.0, 8.0, 200.0), ("o", 3.0, 4.0, 7.0, 500.0),
                                    ("p", 1.0, 1.0, 5.0, 70.0)], "outcome string, county_code double, x double, y double, w double")
    found = sorted(map(tuple, distribution.weighted_scatter(inputs).collect()))
    assert found == [("o", 1.0, 1.0, 9.0, 20.0), ("o", 2.0, 2.0, 8.0, 65.0), ("o", 3.0, 4.0, 7.0, 200.0),
                     ("p", 1.0, 1.0, 5.0, 20.0)]


def test_match_audit_extracts_the_cells_once(spark, sf001):
    # The result reads the stored summary, not the pixels for each use of it.
    files = study.outcome_match_audit(spark, sf001).inputFiles()
    assert files and not any("raster_pixels" in name for name in files)


def test_raster_checks_shuffle_compact_keys(spark, sf001):
    plan = cells.raster_checks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*file_key", plan)
