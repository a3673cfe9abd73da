"""Property tests: rounding matches NumPy, results ignore partitioning."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonal.functions.numeric import coerce_number, round_half_even
from zonal.operators import raster, spatial, summary
from zonal.sources import read_raster_files, read_raster_pixels, read_zones


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=1, max_size=40))
def test_share_rounding_matches_numpy(spark, pairs):
    rows = [(float(a), float(b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r["r"] for r in df.select(round_half_even(F.col("a") / F.col("b") * 100, 2).alias("r")).collect()]
    assert got == [float(np.round(a / b * 100, 2)) for a, b in rows]


def test_number_coercion(spark):
    # Field texts as they appear in exports, including non-numbers.
    texts = ["12", " 3.5 ", "-1e3", "1d", "NaN", "Suppressed", "", None, ".5", "7."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(coerce_number(F.col("t")).alias("v")).collect()]
    assert got == [12.0, 3.5, -1000.0, None, None, None, None, None, 0.5, 7.0]


def test_results_ignore_partitioning(spark, sf001):
    files, pixels = read_raster_files(spark, sf001), read_raster_pixels(spark, sf001)
    zones = read_zones(spark, sf001)
    base = raster.raster_to_points(files, pixels, ordered=False)
    shuffled = raster.raster_to_points(files, pixels.repartition(11, "row"), ordered=False)
    a = summary.zonal_summary(spatial.assign_zones(base, zones), ordered=False)
    b = summary.zonal_summary(spatial.assign_zones(shuffled.coalesce(3), zones), ordered=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
