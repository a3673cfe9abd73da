"""Distributed ordering helpers.

A window ordered over a whole DataFrame runs in one task. ``global_position``
numbers rows 1..n in a given order with range partitioning instead: every
partition numbers its own rows, and only one small row per partition is
combined to find each partition's offset. The range-partitioned rows are
checkpointed once so both uses see the same partitioning.

``rows_between`` finds the rows at some positions without sorting the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.sizing import join_small
from zonal.session import shared_dir, stored

# Ranges in which rows are counted before a page of them is sorted.
RANGES = 100


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (ties get distinct numbers)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample; checkpointing fixes each row's partition
    # so the per-partition counts and the local numbers agree.
    ranged = (df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = join_small(local, offsets.select("_part", "_offset"), ["_part"], "left",
                        max_rows=1_000_000)
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def rows_between(df: DataFrame, order: list[str], first: int, last: int, name: str = "position") -> DataFrame:
    """The rows at positions ``first`` to ``last`` in ascending order of the columns ``order``.

    The leading column must be a number. Rows are counted in ranges of it, bounded by
    its approximate quantiles, and only the ranges that hold wanted rows are sorted.
    Counting reads the leading column alone.
    """
    table, lead = stored(df, "counted-rows"), F.col(order[0])
    quantiles = table.agg(F.percentile_approx(lead, [k / RANGES for k in range(RANGES)])).first()[0]
    bounds = F.array(*[F.lit(b) for b in sorted(set(quantiles or [0]))])
    # NULLs come first, in range 0.
    own = F.size(F.filter(bounds, lambda bound: bound <= lead))
    before, seen, wanted = 0, 0, []
    for number, rows in sorted(table.groupBy(own.alias("range")).count().collect()):
        if seen + rows < first:
            before = seen + rows
        elif seen < last:
            wanted.append(number)
        seen += rows
    numbered = global_position(table.where(own.isin(wanted)), [F.col(c).asc() for c in order], name)
    return numbered.withColumn(name, F.col(name) + before).where(F.col(name).between(first, last))
