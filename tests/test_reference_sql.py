"""Queries with a reference SQL statement give the same rows in Spark and DuckDB."""

import math
import os

import duckdb
import pytest

from zonal.operators import ingest, raster, spatial
from zonal.plans import cells, exports
from zonal.sources import exports as folder

CASES = {
    "raster_scan": (cells.raster_scan, raster.RASTER_SCAN_SQL),
    "category_value_counts": (cells.category_value_counts, raster.CATEGORY_VALUE_COUNTS_SQL),
    "pixel_centers": (cells.pixel_centers, raster.PIXEL_CENTERS_SQL),
    "raster_inventory": (cells.raster_inventory, raster.RASTER_INVENTORY_SQL),
    "pixel_duplicates": (cells.pixel_duplicates, raster.PIXEL_DUPLICATES_SQL),
    "orphan_pixels": (cells.orphan_pixels, raster.ORPHAN_PIXELS_SQL),
    "raster_checks": (cells.raster_checks, raster.RASTER_CHECKS_SQL),
    "zone_geometry_profile": (cells.zone_geometry_profile, spatial.ZONE_GEOMETRY_PROFILE_SQL),
    "zone_checks": (cells.zone_checks, spatial.ZONE_CHECKS_SQL),
    "export_versions": (exports.export_versions, folder.EXPORT_VERSIONS_SQL),
    "export_manifest": (exports.export_manifest, folder.EXPORT_MANIFEST_SQL),
    "table_names": (exports.table_names, ingest.TABLE_NAMES_SQL),
}


def normal(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raster_files", "raster_pixels", "zones", "exports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, request, folder_fixture, name):
    data_dir = request.getfixturevalue(folder_fixture)
    fn, sql = CASES[name]
    mine = sorted((tuple(normal(v) for v in r) for r in fn(spark, data_dir).collect()), key=repr)
    ref = sorted((tuple(normal(v) for v in r) for r in duck(data_dir, sql)), key=repr)
    assert mine == ref
