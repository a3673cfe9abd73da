"""Counts taken while a table is written, so that no job reads its own output again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_counted(df: DataFrame, counts: dict[str, Column], write: Callable[[DataFrame], None]) -> dict[str, int]:
    """Write ``df`` and return its number of rows and how many of them meet each condition.

    The counts come from the tasks that write, each of which counts once even if it
    had to be repeated.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"),
                     *(F.count_if(condition).alias(name) for name, condition in counts.items())))
    return seen.get
