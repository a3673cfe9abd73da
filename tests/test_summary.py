"""Zone summary from labelled cells: ties, empty layers, rounding, checks and rankings."""

import re

import pytest

from zonal.operators import raster, spatial, summary
from zonal.plans import cells as cell_flow

SCHEMA = "longitude double, latitude double, well_type string, county_code string, county_name string, category int"


def cells(code, name, layer, counts):
    rows = []
    for k, n in zip((1, 2, 3, 4), counts):
        rows += [(0.0, 0.0, layer, code, name, k)] * n
    return rows


@pytest.fixture(scope="module")
def assigned(spark):
    rows = (cells("01001", "Alpha", "domestic", (2, 2, 0, 0)) + cells("01001", "Alpha", "public", (0, 1, 3, 0))
            + cells("01003", "Beta", "public", (0, 0, 0, 2))
            + cells("01005", "Gamma", "domestic", (197, 3, 0, 0)))
    # Cells without a zone, with an empty code or without a name must not change the result.
    rows += [(1.0, 1.0, "domestic", None, None, 1), (1.0, 1.0, "public", "", "X", 2),
             (1.0, 1.0, "public", "01001", None, 3)]
    return rows


def test_fixture_summary(spark, assigned):
    out = {r["county_code"]: r for r in summary.zonal_summary(spark.createDataFrame(assigned, SCHEMA)).collect()}
    assert sorted(out) == [1001.0, 1003.0, 1005.0]
    a, b, g = out[1001.0], out[1003.0], out[1005.0]
    assert [a[f"pct_cat_{k}"] for k in (1, 2, 3, 4)] == [25.0, 37.5, 37.5, 0.0]
    assert (a["avg_category"], a["dom_avg_category"], a["pub_avg_category"]) == (2.12, 1.5, 2.75)
    assert (a["dominant_category"], a["dom_dominant_category"], a["pub_dominant_category"]) == (2, 1, 3)
    assert (b["avg_category"], b["dom_avg_category"], b["pub_avg_category"]) == (4.0, None, 4.0)
    assert (b["dominant_category"], b["dom_dominant_category"], b["pub_dominant_category"]) == (4, 1, 4)
    assert b["dom_pct_cat_1"] is None and b["cells_cat_4"] == 2
    assert [g[f"pct_cat_{k}"] for k in (1, 2)] == [98.5, 1.5]
    assert (g["avg_category"], g["pub_avg_category"], g["pub_dominant_category"]) == (1.01, None, 1)
    assert list(out[1001.0].asDict()) == summary.summary_columns()


def test_single_zone_keeps_class_positions(spark, assigned):
    rows = [r for r in assigned if r[3] == "01003"]
    out = summary.zonal_summary(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out["cells_cat_1"], out["cells_cat_4"], out["pub_cells_cat_4"]) == (0, 2, 2)


def test_undeclared_class_fails(spark):
    df = spark.createDataFrame([(0.0, 0.0, "domestic", "01001", "A", 7)], SCHEMA)
    with pytest.raises(Exception, match="class outside"):
        summary.zonal_summary(df).collect()


def test_checks_totals_rankings(spark, assigned):
    s = summary.zonal_summary(spark.createDataFrame(assigned, SCHEMA), ordered=False)
    checks = {r["rule"]: r["violations"] for r in summary.summary_checks(s).collect()}
    assert checks == {"layer_totals": 0, "class_totals": 0, "share_totals": 0, "zero_total": 0,
                      "empty_layer": 2}
    t = summary.summary_totals(s).first()
    assert (t["zones"], t["total_cells"]) == (3, 210) and t["mean_cells"] == pytest.approx(210 / 3)
    top = summary.top_zones(s, 2).collect()
    assert [(r["rank"], r["county_code"]) for r in top] == [(1, 1005.0), (2, 1001.0)]
    dist = {r["dominant_category"]: (r["zones"], r["pct"]) for r in summary.dominant_class_distribution(s).collect()}
    assert dist == {1: (1, 33.3), 2: (1, 33.3), 4: (1, 33.3)}
    page = summary.table_page(s, 1, "a").collect()
    assert [r["position"] for r in page] == [1, 2, 3]
    assert summary.table_page(s, 2, "").count() == 0


def test_match_rate_and_names(spark, assigned):
    df = spark.createDataFrame(assigned, SCHEMA)
    m = summary.match_rate(df).first()
    assert (m["total"], m["matched"], m["unmatched"]) == (len(assigned), len(assigned) - 1, 1)
    names = summary.top_zone_names(df).collect()
    assert names[0]["county_name"] == "Gamma" and names[0]["rank"] == 1


def test_runs_of_pixels_give_the_summary_of_single_points(spark, sf001):
    assert cell_flow.zonal_summary(spark, sf001).collect() == summary.zonal_summary(
        cell_flow.assign_zones(spark, sf001)).collect()


def test_blocks_hold_each_pixel_once(spark):
    files = spark.createDataFrame(
        [("a.tif", "domestic", 2, 130, [0.1, 0.0, 0.0, 0.0, -0.1, 0.0], None, 255.0)],
        "path string, layer string, height int, width int, transform array<double>, crs string, nodata double")
    values = {0: 1.0, 1: 4.0, 63: 2.0, 64: 2.0, 65: 9.0, 66: 255.0, 67: float("nan")}
    pixels = spark.createDataFrame([("a.tif", 1, 0, col, v) for col, v in values.items()] * 2,
                                   "path string, band int, row int, col int, value double")
    blocks = raster.pixel_blocks(files, pixels).orderBy("block").select("block", *raster.BLOCK_CLASSES).collect()
    assert [tuple(b) for b in blocks] == [(0, 0, 1, -(1 << 63), 0, 2), (1, 2, 0, 1, 0, 0)]


def row_of_pixels(spark, cols, size):
    """A registered file with one row of pixels of class 1, from longitude 0 on."""
    files = spark.createDataFrame(
        [("a.tif", "domestic", 1, cols, [size, 0.0, 0.0, 0.0, -size, 0.0], None, 255.0)],
        "path string, layer string, height int, width int, transform array<double>, crs string, nodata double")
    pixels = spark.range(cols).selectExpr("'a.tif' AS path", "1 AS band", "0 AS row", "int(id) AS col", "1.0D AS value")
    return files, pixels


def test_blocks_are_spread_by_number(spark):
    plan = raster.pixel_blocks(*row_of_pixels(spark, 128, 0.001))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_blocks_away_from_borders_stay_whole(spark):
    ring = [(-1.0, -1.0), (0.1, -1.0), (0.1, 1.0), (-1.0, 1.0), (-1.0, -1.0)]
    zones = spark.createDataFrame([("01001", "Alpha", "01", [ring], None)], (
        "GEOID string, NAME string, STATEFP string, rings array<array<struct<x: double, y: double>>>, crs string"))
    blocks = raster.block_runs(raster.pixel_blocks(*row_of_pixels(spark, 128, 0.001)))
    runs = spatial.with_uniform(raster.cut_runs(spatial.with_uniform(blocks, zones)), zones)
    points = spatial.assign_zones(raster.run_points(runs), zones).collect()
    # The border runs through the second block, between its pixels 35 and 36.
    assert sorted(p["class_1"] for p in points) == [1] * 8 + [8] * 7 + [64]
    assert sum(p["class_1"] for p in points if p["county_code"] == "01001") == 100


def test_steps_that_place_runs_are_small_enough_to_compile(spark):
    ring = [(-1.0, -1.0), (0.1, -1.0), (0.1, 1.0), (-1.0, 1.0), (-1.0, -1.0)]
    zones = spark.createDataFrame([("01001", "Alpha", "01", [ring], None)], (
        "GEOID string, NAME string, STATEFP string, rings array<array<struct<x: double, y: double>>>, crs string"))
    blocks = raster.block_runs(raster.pixel_blocks(*row_of_pixels(spark, 128, 0.001)))
    runs = spatial.with_uniform(raster.cut_runs(spatial.with_uniform(blocks, zones)), zones)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it ran
    try:
        plan = runs.select("*")._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000  # the JVM interprets larger methods
