"""Histogram, density, quartiles, correlations and global numbering against NumPy/pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonal.functions import ordering
from zonal.functions.ordering import global_position
from zonal.operators import distribution

RATES = {"a": [12.5, 30.1, 31.0, 44.4, 45.0, 45.0, 47.3, 60.2, 88.8, 101.0, 13.3, 29.9],
         "b": [5.0, 5.0, 5.0], "c": [1.0, 2.0, 2.0, 3.0, 7.5]}


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [(k, v) for k, vs in RATES.items() for v in vs] + [("a", None), ("c", float("nan"))]
    return spark.createDataFrame(rows, "outcome string, Crude_Rate double")


def test_histogram_matches_numpy(outcomes):
    got = distribution.rate_histogram(outcomes).orderBy("outcome", "bin").collect()
    for name, vals in RATES.items():
        counts, edges = np.histogram(np.array(vals), bins="auto")
        mine = [r for r in got if r["outcome"] == name]
        assert [r["count"] for r in mine] == list(counts)
        assert [r["lower"] for r in mine] == pytest.approx(list(edges[:-1]))
        assert mine[-1]["upper"] == pytest.approx(edges[-1])


def test_density_matches_direct_sum(outcomes):
    dens = {(r["outcome"], r["j"]): r for r in distribution.rate_density(outcomes).collect()}
    assert not any(k[0] == "b" for k in dens)
    v = np.array(RATES["c"])
    s = v.std(ddof=1) * len(v) ** (-0.2)
    xs = np.linspace(v.min(), v.max(), 200)
    expect = np.exp(-((xs[:, None] - v[None, :]) / s) ** 2 / 2).sum(1) / (len(v) * s * np.sqrt(2 * np.pi))
    assert [dens[("c", j)]["density"] for j in range(200)] == pytest.approx(list(expect), rel=1e-9)
    width = np.diff(np.histogram(v, bins="auto")[1])[0]
    assert dens[("c", 10)]["scaled"] == pytest.approx(expect[10] * len(v) * width, rel=1e-9)


def test_exact_quantiles_match_numpy_over_many_tasks(spark):
    rng = np.random.default_rng(3)
    values = {"x": rng.normal(size=4001), "y": np.r_[rng.integers(0, 9, 3000), np.full(6000, 4)], "z": np.array([2.5])}
    rows = spark.createDataFrame([(k, float(v)) for k, own in values.items() for v in own], "outcome string, v double")
    shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    found = {r["outcome"]: r for r in distribution.exact_quantiles(rows, shares).collect()}
    for name, own in values.items():
        assert found[name]["q"] == pytest.approx(np.quantile(own, shares), rel=1e-12)
        assert (found[name]["n"], found[name]["vmin"], found[name]["vmax"]) == (len(own), own.min(), own.max())


def test_density_with_far_values_and_many_cells(spark):
    rng = np.random.default_rng(4)
    v = np.r_[rng.normal(50, 9, 2000), [400.0, 401.5]]
    rows = spark.createDataFrame([("x", float(x)) for x in v], "outcome string, Crude_Rate double")
    found = [r["density"] for r in distribution.rate_density(rows).orderBy("j").collect()]
    s, xs = v.std(ddof=1) * len(v) ** (-0.2), np.linspace(v.min(), v.max(), 200)
    direct = np.exp(-((xs[:, None] - v) / s) ** 2 / 2).sum(1) / (len(v) * s * np.sqrt(2 * np.pi))
    assert np.abs(np.array(found) - direct).max() < 1e-12
    assert np.array(found)[direct > 1e-30] == pytest.approx(direct[direct > 1e-30], rel=1e-6)


def test_quartiles_are_data_values(outcomes):
    for r in distribution.rate_quartiles_approx(outcomes).collect():
        vals = sorted(RATES[r["outcome"]])
        assert r["n"] == len(vals)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in vals
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert min(abs(k - p * len(vals)) for k in ranks) <= max(1, 0.01 * len(vals)) + 1


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(7)
    data = pd.DataFrame({c: rng.normal(size=30) for c in distribution.CORRELATION_COLUMNS})
    data.loc[3, "pub_avg_category"] = np.nan
    df = spark.createDataFrame(data.astype(object).where(data.notna(), None))
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in distribution.correlation_matrix(df).collect()}
    assert len(got) == 36
    expect = data.corr()
    for (a, b), v in got.items():
        assert v == pytest.approx(expect.loc[a, b], abs=1e-12)


def test_global_position(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(13)
    out = global_position(df, [F.col("k").asc()], "pos", partitions=7)
    rows = out.orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, 5001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_only_the_ranges_of_a_page_are_sorted(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(None if k % 50 == 0 else float(k % 900), int(v)) for k, v in enumerate(rng.permutation(2000))]
    table = spark.createDataFrame(rows, "a double, b int")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0.0, r[1]))
    sorted_rows = []

    def counted(df, *args):
        sorted_rows.append(df.count())
        return global_position(df, *args)
    monkeypatch.setattr(ordering, "global_position", counted)
    for first, last in ((1, 50), (1001, 1050), (1990, 2040), (2001, 2050)):
        found = ordering.rows_between(table, ["a", "b"], first, last).orderBy("position").collect()
        assert [tuple(r) for r in found] == [(*r, k) for k, r in enumerate(expected, 1) if first <= k <= last]
    assert max(sorted_rows) < 200 and sorted_rows[-1] == 0
    assert ordering.rows_between(table.limit(0), ["a", "b"], 1, 50).count() == 0
