"""Raster pixels to points: the small grid fixture, NoData rules and the Albers inverse."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from zonal.functions.crs import AlbersParams, albers_to_lonlat
from zonal.operators import raster

FILE_SCHEMA = ("path string, layer string, bands int, height int, width int, transform array<double>, "
               "crs string, nodata double, sample_type string, registered timestamp")
PIXEL_SCHEMA = "path string, band int, row int, col int, value double"
GRID = [[1, 2, 255, 4], [1, 1, 3, 255], [255, 2, 3, 4]]
T = [0.5, 0.0, -100.0, 0.0, -0.5, 40.0]
WHEN = dt.datetime(2025, 1, 1)


def files_df(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


def grid_pixels(path, grid, nan_for=None):
    out = []
    for r, line in enumerate(grid):
        for c, v in enumerate(line):
            value = float("nan") if (nan_for is not None and v == nan_for) else float(v)
            out.append((path, 1, r, c, value))
    return out


@pytest.fixture(scope="module")
def inputs(spark):
    files = files_df(spark, [
        ("a.tif", "domestic", 1, 3, 4, T, "EPSG:4326", 255.0, "uint8", WHEN),
        ("b.tif", "public", 1, 3, 4, T, None, None, "float32", WHEN),
    ])
    pix = grid_pixels("a.tif", GRID) + grid_pixels("b.tif", GRID, nan_for=255)
    pix += grid_pixels("a.tif", GRID)[:3]            # a strip delivered twice
    pix += [("ghost.tif", 1, 0, 0, 1.0)]             # a file never registered
    pix += [("a.tif", 2, 0, 0, 97.0)]                # band 2 is not read
    return files, spark.createDataFrame(pix, PIXEL_SCHEMA)


def test_points_fixture(inputs):
    files, pixels = inputs
    pts = raster.raster_to_points(files, pixels).collect()
    dom = [p for p in pts if p["well_type"] == "domestic"]
    pub = [p for p in pts if p["well_type"] == "public"]
    assert len(dom) == 9 and len(pub) == 9
    counts = sorted((k, sum(1 for p in dom if p["category"] == k)) for k in (1, 2, 3, 4))
    assert counts == [(1, 3), (2, 2), (3, 2), (4, 2)]
    coords = {(p["longitude"], p["latitude"]) for p in dom}
    assert (-99.75, 39.75) in coords and (-98.25, 38.75) in coords
    lat = [p["latitude"] for p in pts]
    assert lat == sorted(lat)


def test_scan_inventory_checks(inputs):
    files, pixels = inputs
    scan = raster.raster_scan(files, pixels)
    assert scan.count() == 24
    inv = {r["path"]: r for r in raster.raster_inventory(files, pixels).collect()}
    assert inv["a.tif"]["delivered_rows"] == 15 and inv["a.tif"]["repeated_rows"] == 3
    assert inv["a.tif"]["nodata_pixels"] == 3 and inv["a.tif"]["valid_pixels"] == 9
    assert inv["b.tif"]["nan_pixels"] == 3 and inv["b.tif"]["crs_kind"] == "none"
    checks = {r["rule"]: r["violations"] for r in raster.raster_checks(files, pixels).collect()}
    assert checks == {"unknown_layer": 0, "unsupported_crs": 0, "bad_class": 0, "off_grid": 0,
                      "orphan_rows": 1, "repeated_rows": 3, "conflicting_repeats": 0}
    orphans = raster.orphan_pixels(files, pixels).collect()
    assert [(r["path"], r["delivered_rows"]) for r in orphans] == [("ghost.tif", 1)]
    dups = raster.pixel_duplicates(pixels).collect()
    assert [(r["path"], r["repeated_rows"], r["repeated_pixels"]) for r in dups] == [("a.tif", 3, 3)]


def test_missing_layer_fails(spark, inputs):
    files, _ = inputs
    with pytest.raises(ValueError, match="public"):
        raster.require_layers(files.where(F.col("layer") == "domestic"))


def test_albers_snyder_example(spark):
    # Worked example of Snyder (1987): Clarke 1866 ellipsoid, parallels 29.5 and 45.5, origin 23N 96W.
    clarke = AlbersParams(a=6378206.4, e2=0.00676866, lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0)
    df = spark.createDataFrame([(1885472.7, 1535925.0)], "x double, y double")
    lon, lat = albers_to_lonlat(F.col("x"), F.col("y"), clarke)
    row = df.select(lon.alias("lon"), lat.alias("lat")).first()
    assert math.isclose(row["lon"], -75.0, abs_tol=1e-6)
    assert math.isclose(row["lat"], 35.0, abs_tol=1e-5)


def test_albers_round_trip(spark):
    """Forward projection written independently, then the column inverse recovers the input."""
    from zonal.functions.crs import CONUS_ALBERS as p
    n, c, rho0, _ = p.constants()
    e = p.e
    rows = []
    for lon, lat in [(-120.5, 45.2), (-96.0, 23.0), (-70.1, 30.3), (-100.0, 49.9)]:
        phi = math.radians(lat)
        s = math.sin(phi)
        q = (1 - p.e2) * (s / (1 - p.e2 * s * s) - 1 / (2 * e) * math.log((1 - e * s) / (1 + e * s)))
        rho = p.a * math.sqrt(c - n * q) / n
        theta = n * math.radians(lon - p.lon0)
        rows.append((lon, lat, rho * math.sin(theta), rho0 - rho * math.cos(theta)))
    df = spark.createDataFrame(rows, "lon double, lat double, x double, y double")
    glon, glat = albers_to_lonlat(F.col("x"), F.col("y"))
    for r in df.select("lon", "lat", glon.alias("g1"), glat.alias("g2")).collect():
        assert math.isclose(r["g1"], r["lon"], abs_tol=1e-9)
        assert math.isclose(r["g2"], r["lat"], abs_tol=1e-9)


def test_conflicting_repeats_treat_nan_as_one_value(spark):
    files = files_df(spark, [("a", "domestic", 1, 5, 5, T, None, None, "float32", WHEN)])
    pix = spark.createDataFrame([
        ("a", 1, 0, 0, 1.0), ("a", 1, 0, 0, 2.0),                    # two values
        ("a", 1, 0, 1, float("nan")), ("a", 1, 0, 1, float("nan")),  # NaN twice: one value
        ("a", 1, 1, 1, float("nan")), ("a", 1, 1, 1, 3.0),           # NaN and a number
    ], PIXEL_SCHEMA)
    checks = {r["rule"]: r["violations"] for r in raster.raster_checks(files, pix).collect()}
    assert (checks["repeated_rows"], checks["conflicting_repeats"]) == (3, 2)


@pytest.mark.parametrize("far", [False, True])
def test_layers_agree_place_by_place(spark, inputs, far):
    files, pixels = inputs
    east = [0.5, 0.0, -99.0, 0.0, -0.5, 40.0]
    rows = [("c.tif", "public", 1, 3, 4, east, "EPSG:4326", None, "uint8", WHEN)]
    if far:  # a file in metres that no domestic pixel meets
        rows.append(("d.tif", "public", 1, 3, 4, [1000.0, 0.0, 0.0, 0.0, -1000.0, 0.0], "EPSG:5070", None, "uint8", WHEN))
    files = files.union(files_df(spark, rows))
    pixels = pixels.union(spark.createDataFrame(
        grid_pixels("c.tif", [[2] * 4] * 3) + [("c.tif", 1, 0, -4, 3.0)], PIXEL_SCHEMA))  # the last lies off the grid
    expected = {}
    for line in GRID:
        for col, value in enumerate(line):
            if value != 255:
                for met in [value, 2] if col > 1 else [value]:
                    expected[value, met] = expected.get((value, met), 0) + 1
    found = raster.layer_cell_agreement(files, pixels).collect()
    assert {(r["domestic_class"], r["public_class"]): r["cells"] for r in found} == expected

    alone = raster.layer_cell_agreement(files.where("path <> 'b.tif'"), pixels).collect()
    assert {(r["domestic_class"], r["public_class"]): r["cells"] for r in alone} == {
        (1, None): 3, (2, None): 2, (3, 2): 2, (4, 2): 2}


def test_neighbours_of_a_class_share_a_row_before_the_layers_meet(spark, inputs):
    files, _ = inputs
    pixels = spark.createDataFrame([("a.tif", 1, 0, col, 1.0 + (col == 5)) for col in range(64)] * 2, PIXEL_SCHEMA)
    blocks = raster.class_blocks(files.withColumn("file", F.xxhash64("path")), pixels)
    assert sorted((r["category"], r["n"]) for r in blocks.select("category", F.bit_count("cells").alias("n")).collect()) == [
        (1, 63), (2, 1)]
    assert raster.block_pixels(blocks).where("category = 2").first()["col"] == 5
