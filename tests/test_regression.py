"""Weighted least squares against the closed-form fixture and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.functions.sizing import fits_broadcast
from zonal.functions.stats import normal_omnibus

X = [1, 1, 2, 2, 3, 3, 4, 4]
Y = [30, 34, 29, 31, 24, 28, 25, 19]
W = [1000, 3000, 2000, 2000, 5000, 1000, 4000, 2000]
SCHEMA = "outcome string, county_code double, x double, y double, w double, line int"


def rows(group="o", scale=1.0, extra=()):
    out = [(group, float(1001 + 2 * i), float(x), float(y), float(w) * scale, i + 2)
           for i, (x, y, w) in enumerate(zip(X, Y, W))]
    return out + list(extra)


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_omnibus_without_skewness(spark):
    samples = spark.createDataFrame([(50, 0.0, 2.5), (300, -1.2, 6.5)], "n int, skew double, kurtosis double")
    found = [r[0] for r in samples.select(normal_omnibus(*map(F.col, samples.columns))).collect()]
    # A symmetric sample leaves the kurtosis score alone: its square, by the published formula.
    assert found == pytest.approx([0.353259, 79.798163], abs=1e-6)


def test_broadcast_is_bounded_in_rows_and_bytes(spark):
    rows = spark.createDataFrame([("x" * 100, [1.0, 2.0], 1)] * 10, "path string, transform array<double>, n int")
    assert fits_broadcast(rows) and fits_broadcast(rows.limit(0))
    assert not fits_broadcast(rows, max_rows=9) and not fits_broadcast(rows, max_bytes=1000)
