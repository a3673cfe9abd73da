"""Helpers for tasks that read a sorted partition as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of ``rows`` from now on, unless the session has a limit of its own.

    Executors and their workers hold several copies of a batch, so the usual 10,000
    texts of some kilobytes each would take hundreds of megabytes.
    """
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, rows)


def whole_groups(batches: Iterator[pa.RecordBatch],
                 keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold complete groups, from batches sorted by integer ``keys``.

    Many small groups come in one table, so callers can work on them at once.
    With each table comes the end position of every row's group.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(rest, keys)
        if len(starts) > 1:  # the last group may go on in the next batch
            cut = int(starts[-1])
            yield _with_ends(rest.slice(0, cut), starts[:-1])
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield _with_ends(rest, _starts(rest, keys))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _with_ends(table: pa.Table, starts: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    ends = np.r_[starts[1:], table.num_rows].astype(np.int64)
    return table.combine_chunks(), np.repeat(ends, np.diff(np.r_[starts, table.num_rows]))
