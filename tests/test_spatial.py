"""Point-in-polygon join: hand-built polygons, a brute-force check and grid invariance."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import Row

from zonal.operators import raster, spatial
from zonal.sources import read_raster_files, read_raster_pixels, read_zones


def ring(*pts):
    return [Row(x=float(x), y=float(y)) for x, y in pts]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


ZONE_SCHEMA = "GEOID string, NAME string, STATEFP string, rings array<array<struct<x:double,y:double>>>, crs string"


@pytest.fixture(scope="module")
def zones(spark):
    rows = [
        ("01001", "Alpha", "01", [square(0, 0, 4, 4), square(1, 1, 2, 2)], "EPSG:4269"),
        ("01003", "Beta", "01", [square(4, 0, 8, 4)], "EPSG:4269"),
        ("02001", "Alpha", "02", [square(10, 0, 11, 1), square(12, 0, 13, 1)], "EPSG:4269"),
        ("02003", "Gamma", "02", [square(7, 3, 9, 5)], "EPSG:4269"),
    ]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


POINTS = [
    ((3, 3), {"01001"}),        # interior
    ((0.5, 1), {"01001"}),      # the ray runs along an edge of the hole
    ((1.5, 1.5), set()),        # inside the hole
    ((4, 2), set()),            # shared border
    ((0, 0), set()),            # vertex
    ((12.5, 0.5), {"02001"}),   # second part
    ((7.5, 3.5), {"01003", "02003"}),  # overlap
    ((20, 20), set()),          # outside
]


@pytest.mark.parametrize("cell_size", [0.3, 1.0, 2.5])
def test_fixture_points(spark, zones, cell_size):
    pts = spark.createDataFrame([(float(x), float(y), i) for i, ((x, y), _) in enumerate(POINTS)],
                                "longitude double, latitude double, i int")
    out = spatial.assign_zones(pts, zones, cell_size).collect()
    got = {}
    for r in out:
        got.setdefault(r["i"], set())
        if r["county_code"] is not None:
            got[r["i"]].add(r["county_code"])
    assert {i: got[i] for i in got} == {i: exp for i, (_, exp) in enumerate(POINTS)}
    # Unmatched points appear once with NULL zone; matched ones once per zone.
    assert len(out) == sum(max(1, len(exp)) for _, exp in POINTS)


def brute_force_pairs(points, zone_rows):
    px, py = points[:, 0], points[:, 1]
    pairs = set()
    for geoid, rings in zone_rows:
        cnt = np.zeros(len(px), dtype=np.int64)
        on = np.zeros(len(px), dtype=bool)
        for r in rings:
            xs = np.array([p["x"] for p in r])
            ys = np.array([p["y"] for p in r])
            n = len(xs)
            for i in range(n):
                x1, y1, x2, y2 = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
                spans = (y1 > py) != (y2 > py)
                with np.errstate(all="ignore"):
                    xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                cnt += spans & (px < xi)
                cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                on |= ((np.minimum(x1, x2) <= px) & (px <= np.maximum(x1, x2))
                       & (np.minimum(y1, y2) <= py) & (py <= np.maximum(y1, y2)) & (cross == 0))
        for k in np.nonzero((cnt % 2 == 1) & ~on)[0]:
            pairs.add((int(k), geoid))
    return pairs


def test_join_matches_brute_force(spark, sf001):
    files, pixels = read_raster_files(spark, sf001), read_raster_pixels(spark, sf001)
    pts = raster.pixel_points(files, pixels).select("path", "row", "col", "longitude", "latitude")
    local = pts.toPandas()
    zone_rows = duckdb.sql(f"select GEOID, rings from '{sf001}/zones.parquet'").fetchall()
    expected = brute_force_pairs(local[["longitude", "latitude"]].to_numpy(), zone_rows)
    keys = {(r.path, r.row, r.col): i for i, r in enumerate(local.itertuples())}
    joined = spatial.spatial_join(pts, read_zones(spark, sf001)).collect()
    got = {(keys[(r["path"], r["row"], r["col"])], r["GEOID"]) for r in joined}
    assert len(joined) == len(got)
    assert got == expected


def test_cell_size_does_not_change_result(spark, sf001):
    files, pixels = read_raster_files(spark, sf001), read_raster_pixels(spark, sf001)
    pts = raster.pixel_points(files, pixels)
    zones = read_zones(spark, sf001)
    a = spatial.spatial_join(pts, zones, 0.37).select("path", "row", "col", "GEOID")
    b = spatial.spatial_join(pts, zones, 1.9).select("path", "row", "col", "GEOID")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tiny_and_huge_zones(spark):
    """A few tiny zones within a huge one: same matches as by brute force, and small cells only around them."""
    corner = [(40.0 + k % 5 * 0.02, 40.0 + k // 5 * 0.02) for k in range(25)]
    angle = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    huge = ring(*zip(50 + 49 * np.cos(angle), 50 + 49 * np.sin(angle)))
    rows = [("00000", "Huge", "00", [huge], None)]
    rows += [(f"{k + 1:05d}", f"Tiny {k}", "00", [square(x, y, x + 0.02, y + 0.02)], None) for k, (x, y) in enumerate(corner)]
    zones = spark.createDataFrame(rows, ZONE_SCHEMA)
    rng = np.random.default_rng(8)
    points = np.r_[rng.uniform(0, 100, (3000, 2)), rng.uniform(39.98, 40.12, (3000, 2)), corner]
    table = spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(points)],
                                  "k int, longitude double, latitude double")
    expected = brute_force_pairs(points, [(r[0], [[p.asDict() for p in part] for part in r[3]]) for r in rows])
    for size in (None, 10.0):
        found = spatial.spatial_join(table, zones, size).select("k", "GEOID").collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    # A grid that suits the tiny zones would have a cell for each 0.002 by 0.002 degrees of the huge one.
    assert spatial.index_entries(spatial.build_zone_index(zones, 2.0)) < 200_000


def test_join_plan_has_no_nested_loop(spark, zones):
    pts = spark.createDataFrame([(1.0, 1.0)], "longitude double, latitude double")
    index, small, g = spatial.prepare_index(zones, 1.0)
    plan = spatial.point_zone_matches(pts, index, cell_size=g, broadcast=small)._jdf \
        .queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_zone_checks_and_profile(spark, zones):
    checks = {r["rule"]: r["violations"] for r in spatial.zone_checks(zones).collect()}
    assert checks == {"open_ring": 0, "short_ring": 0, "bad_geoid": 0, "state_mismatch": 0,
                      "null_name": 0, "repeated_geoid": 0}
    prof = {r["GEOID"]: r for r in spatial.zone_geometry_profile(zones).collect()}
    assert prof["02001"]["rings"] == 2 and prof["02001"]["vertices"] == 10
    assert (prof["01001"]["min_x"], prof["01001"]["max_y"]) == (0.0, 4.0)


def test_replaced_zone_layer_is_seen(spark, tmp_path):
    """A zone layer replaced under the same path changes the assignment within a session."""
    point = spark.createDataFrame([(0.5, 0.5)], "longitude double, latitude double")
    ring = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
    kind = "GEOID string, NAME string, STATEFP string, rings array<array<struct<x: double, y: double>>>, crs string"
    found = []
    for code in ("01001", "01003"):
        spark.createDataFrame([(code, "Square", "01", ring, "EPSG:4269")], kind).write.mode(
            "overwrite").parquet(str(tmp_path / "zones"))
        zones = spark.read.parquet(str(tmp_path / "zones"))
        found.append(spatial.assign_zones(point, zones).first()["county_code"])
    assert found == ["01001", "01003"]
