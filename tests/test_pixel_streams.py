"""Pixel streams that stop and go on: repeats add nothing, and the state store holds no pixels."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from zonal.plans import cells
from zonal.sources import read_raster_files, read_raster_pixels, read_zones
from zonal.sources.batch_log import read_batches
from zonal.streaming import pixels as stream


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def landing(spark, sf001, tmp_path):
    """Two deliveries that share a third of the pixels, each pixel of the first one twice."""
    part = F.pmod(F.xxhash64("path", "row", "col"), F.lit(3))
    pixels = read_raster_pixels(spark, sf001)
    folder = str(tmp_path / "landing")

    def deliver(k):
        some = pixels.where(part != k)
        (some.union(some) if k == 0 else some).coalesce(2).write.mode("append").parquet(folder)
    return folder, deliver


def test_points_go_on_after_a_stop(spark, sf001, landing, tmp_path):
    folder, deliver = landing
    files, out, checkpoint = read_raster_files(spark, sf001), str(tmp_path / "out"), tmp_path / "checkpoint"
    for k in (0, 1):
        deliver(k)
        stream.run_points_stream(spark, folder, files, out, str(checkpoint), max_files_per_trigger=1)
    # As if the run had stopped before it noted its last batch.
    stream.run_points_stream(spark, folder, files, out, str(tmp_path / "from-the-start"))
    found = read_batches(spark, out, "points", "points").select("longitude", "latitude", "well_type", "category")
    assert rows(found) == rows(cells.raster_to_points(spark, sf001))
    assert not Path(checkpoint, "state").exists()


def test_zone_counts_go_on_after_a_stop(spark, sf001, landing, tmp_path):
    folder, deliver = landing
    files, zones = read_raster_files(spark, sf001), read_zones(spark, sf001)
    out, checkpoint = str(tmp_path / "out"), tmp_path / "checkpoint"
    for k in (0, 1):
        deliver(k)
        stream.run_zone_counts_stream(spark, folder, files, zones, out, str(checkpoint), max_files_per_trigger=1)
    assert rows(spark.read.parquet(out)) == rows(cells.zone_layer_class_counts(spark, sf001))
    assert not Path(checkpoint, "state").exists()
