"""Size-checked broadcast joins.

A side is broadcast only after measuring it, in rows and in bytes; above the
bounds the join is left to a shuffle, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

DEFAULT_MAX_ROWS = 2_000_000
MAX_BYTES = 256 << 20


def _bytes_of(name: str, kind: DataType) -> Column:
    """About how many bytes a column's value takes: 8, and its content where that varies."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, MapType, StructType)):
        column = F.to_json(F.struct(column))
    elif not isinstance(kind, (StringType, BinaryType)):
        return F.lit(8)
    return F.coalesce(F.octet_length(column), F.lit(0)) + 8


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes."""
    size = sum((_bytes_of(f.name, f.dataType) for f in df.schema.fields), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size.cast("bigint"))).first()
    return rows <= max_rows and (total or 0) <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when its rows and bytes are within bounds."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)
