"""Distributions and correlations behind the study's plots, as aggregates."""

from __future__ import annotations

import math

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.numeric import safe_ratio
from zonal.functions.sizing import join_small
from zonal.session import stored

# Cells for each bandwidth of a density curve, and powers summed up in each cell.
CELLS, TERMS = 4, 12

# Variables of the zone summary whose pairwise correlations are reported.
CORRELATION_COLUMNS = ("avg_category", "dominant_category", "dom_avg_category",
                       "dom_dominant_category", "pub_avg_category", "pub_dominant_category")


def correlation_matrix(summary: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one pass.

    ``regr_*`` aggregates skip rows where either value is NULL; the ratio is
    NULL for fewer than two rows or a constant variable.
    """
    aggs = []
    cols = list(columns)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            # Each unordered pair is computed once, so the matrix is exactly symmetric.
            lo, hi = (a, b) if i <= j else (b, a)
            ya, xb = F.col(lo).cast("double"), F.col(hi).cast("double")
            sxy = F.regr_sxy(ya, xb)
            sxx, syy = F.regr_sxx(ya, xb), F.regr_syy(ya, xb)
            n = F.regr_count(ya, xb)
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            value = F.lit(1.0) if a == b else F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)),
                                                      F.lit(1.0))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.when(defined, value).alias("corr")))
    return summary.agg(F.array(*aggs).alias("m")).select(F.inline("m"))


def column_correlations(table: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``: col_a, col_b, n, corr.

    Each row gives one small row per pair, which partial sums take in at once,
    so any number of columns works. NULL for fewer than two complete rows or a
    constant column.
    """
    k = len(columns)
    values = table.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))
    pairs = values.select("v", F.posexplode("v").alias("i", "x")).where("x IS NOT NULL").select(
        "i", "x", F.posexplode(F.slice("v", F.col("i") + 1, F.lit(k))).alias("step", "y")).where("y IS NOT NULL")
    sums = pairs.groupBy("i", (F.col("i") + F.col("step")).alias("j")).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    corr = sums.select("i", "j", "n", F.when((F.col("n") > 1) & (F.col("sxx") > 0) & (F.col("syy") > 0), r).alias("corr"))
    # Pairs without a complete row are reported as well.
    a, b = F.expr(f"id div {k}"), F.expr(f"id % {k}")
    names = F.array(*[F.lit(c) for c in columns])
    listed = table.sparkSession.range(k * k).select(
        F.get(names, a.cast("int")).alias("col_a"), F.get(names, b.cast("int")).alias("col_b"),
        F.least(a, b).alias("i"), F.greatest(a, b).alias("j"))
    return listed.join(corr, ["i", "j"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "corr")


def _values(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("Crude_Rate").isNotNull() & ~F.isnan("Crude_Rate")).select(
        "outcome", F.col("Crude_Rate").alias("v"))


def exact_quantiles(values: DataFrame, shares: list[float]) -> DataFrame:
    """Quantiles of ``v`` per outcome with linear interpolation: outcome, n, vmin, vmax, q.

    Counts of distinct values are sorted over all tasks by range, so no task holds the
    values of a whole outcome. Each task sums its counts, and sums of whole tasks, a few
    rows, tell where its first value stands.
    """
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = values.groupBy("outcome", "v").agg(F.count(F.lit(1)).alias("k"))
    ranged = stored(counted.repartitionByRange(parts, "outcome", "v").withColumn("part", F.spark_partition_id()),
                    "counted-values")
    outcome = Window.partitionBy("outcome")
    spans = ranged.groupBy("outcome", "part").agg(F.sum("k").alias("own")).select(
        "outcome", "part", F.sum("own").over(outcome).alias("n"),
        (F.sum("own").over(outcome.orderBy("part")) - F.col("own")).alias("before"))
    upto = F.sum("k").over(Window.partitionBy("outcome", "part").orderBy("v"))
    placed = join_small(ranged.withColumn("upto", upto), spans, ["outcome", "part"]).select(
        "outcome", "v", "n", (F.col("before") + F.col("upto") - F.col("k")).alias("first"),
        (F.col("before") + F.col("upto") - 1).alias("last"))
    found = []
    for share in shares:
        at = (F.col("n") - 1) * F.lit(share)
        low, high = (F.max(F.when(F.col("last") >= rank, F.when(F.col("first") <= rank, F.col("v"))))
                     for rank in (F.floor(at), F.ceil(at)))
        part = F.max(at - F.floor(at))
        found.append((1 - part) * low + part * high)
    return placed.groupBy("outcome").agg(F.max("n").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
                                         F.array(*found).alias("q"))


def histogram_bins(outcomes: DataFrame) -> DataFrame:
    """Per outcome: n, min, max, bin count k and bin width by the automatic rule.

    Width = min(Sturges, max(Freedman-Diaconis, square-root / 2)), with exact quartiles.
    """
    stats = exact_quantiles(_values(outcomes), [0.25, 0.75])
    n = F.col("n").cast("double")
    r = F.col("vmax") - F.col("vmin")
    sturges = r / (F.log2(n) + 1)
    fd = 2 * (F.col("q")[1] - F.col("q")[0]) * F.pow(n, -1.0 / 3)
    sqrt_rule = r / F.sqrt(n)
    h = F.least(sturges, F.greatest(fd, sqrt_rule / 2))
    k = F.when(r > 0, F.greatest(F.lit(1), F.ceil(r / h).cast("int"))).otherwise(F.lit(1))
    lo = F.when(r > 0, F.col("vmin")).otherwise(F.col("vmin") - 0.5)
    hi = F.when(r > 0, F.col("vmax")).otherwise(F.col("vmax") + 0.5)
    return stats.select("outcome", "n", "vmin", "vmax", k.alias("k"), lo.alias("lo"), hi.alias("hi"),
                        ((hi - lo) / k).alias("width"))


def rate_histogram(outcomes: DataFrame) -> DataFrame:
    """Equal-width bins of each outcome's rates, empty bins included, numbered from 1."""
    bins = histogram_bins(outcomes)
    vals = _values(outcomes).join(bins.select("outcome", "k", "lo", "hi"), ["outcome"], "inner")
    step = (F.col("hi") - F.col("lo")) / F.col("k")
    edge = lambda i: F.when(i == F.col("k"), F.col("hi")).otherwise(F.col("lo") + i * step)
    idx = F.floor((F.col("v") - F.col("lo")) * (F.col("k") / (F.col("hi") - F.col("lo")))).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), F.col("k") - 1)
    # Move a value sitting just across a rounded edge into the bin the edges define.
    idx = F.when((idx > 0) & (F.col("v") < edge(idx)), idx - 1).otherwise(idx)
    idx = F.when((idx < F.col("k") - 1) & (F.col("v") >= edge(idx + 1)), idx + 1).otherwise(idx)
    counts = vals.groupBy("outcome", idx.alias("b")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = bins.select("outcome", "k", "lo", "hi",
                           F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("b"))
    step2 = (F.col("hi") - F.col("lo")) / F.col("k")
    lower = F.col("lo") + F.col("b") * step2
    upper = F.when(F.col("b") + 1 == F.col("k"), F.col("hi")).otherwise(F.col("lo") + (F.col("b") + 1) * step2)
    return all_bins.join(counts, ["outcome", "b"], "left").select(
        "outcome", (F.col("b") + 1).cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def rate_density(outcomes: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth) at evenly spaced points, and scaled to counts.

    Values are summed up in cells a quarter of the bandwidth wide, as powers of their distance
    from the cell's centre. The curve of a whole cell follows from these sums by the Hermite
    expansion of the bell curve. With ``TERMS`` powers it differs from the sum over all values
    by less than 1e-12 of a single value's peak for each of them. Only cells, not values, meet
    the points of the curve.
    """
    values = _values(outcomes)
    stats = values.groupBy("outcome").agg(F.stddev_samp("v").alias("sd"))
    grid = stored(histogram_bins(outcomes).join(stats, "outcome").where("vmax > vmin").select(
        "outcome", "n", "vmin", "vmax", "width", (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("s")),
        "density-grid")
    v, s, vmin = F.col("v"), F.col("s"), F.col("vmin")
    celled = values.join(grid.select("outcome", "s", "vmin"), "outcome").withColumn(
        "cell", F.floor((v - vmin) / s * CELLS)).withColumn("u", (v - vmin) / s - (F.col("cell") + 0.5) / CELLS)
    sums = celled.groupBy("outcome", "cell").agg(*(
        F.sum(F.pow("u", F.lit(k)) / math.factorial(k)).alias(f"m{k}") for k in range(TERMS)))

    x = vmin + F.col("j") * (F.col("vmax") - vmin) / F.lit(float(points - 1))
    curve = sums.join(grid, "outcome").withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    curve = curve.withColumn("t", (x - vmin) / s - (F.col("cell") + 0.5) / CELLS)
    # Hermite polynomials by their coefficients: [0, 0, 1] stands for t * t - 1, and so on.
    powers = [herme2poly([0] * k + [1]) for k in range(TERMS)]
    bell = F.lit(0.0)
    for j in reversed(range(TERMS)):
        bell = bell * F.col("t") + sum(
            (F.col(f"m{k}") * float(powers[k][j]) for k in range(j, TERMS, 2)), F.lit(0.0))
    summed = curve.groupBy("outcome", "j").agg(F.sum(bell * F.exp(-F.col("t") * F.col("t") / 2)).alias("k_sum"))
    density = F.greatest(F.col("k_sum"), F.lit(0.0)) / (F.col("n") * s * F.lit(math.sqrt(2 * math.pi)))
    return summed.join(grid, "outcome").select(
        "outcome", F.col("j").cast("int"), x.alias("x"), density.alias("density"),
        (density * F.col("n") * F.col("width")).alias("scaled"))


def rate_quartiles_approx(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles (rank error at most n / accuracy) and exact n."""
    q = F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return _values(outcomes).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "outcome", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def weighted_scatter(inputs: DataFrame) -> DataFrame:
    """Scatter points with the weight rescaled linearly onto 20-200 within each outcome."""
    ranges = inputs.groupBy("outcome").agg(F.min("w").alias("wmin"), F.max("w").alias("wmax"))
    rows = inputs.join(ranges, ["outcome"], "inner")
    size = F.when(F.col("wmax") == F.col("wmin"), F.lit(20.0)).otherwise(
        F.lit(20.0) + F.lit(180.0) * (F.col("w") - F.col("wmin")) / (F.col("wmax") - F.col("wmin")))
    return rows.select("outcome", "county_code", "x", "y", size.alias("size"))
