"""Token counts of documents in flat token files, found by their separators.

A flat token file is nothing but token ids of fixed width; an end-of-document id
closes each document, and no index says where. Every file is searched in blocks
with one vectorised comparison. A block does not know where its first document
began, so a prefix scan over one small row per block carries the last separator
on, and counts follow from neighbouring separators.

A file is read as one value, so it must stay below 2 GB and fit a task's memory.

Odd input: an empty document has 0 tokens; tokens after the last separator form
a last document with ``ended`` false; an empty file has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20
BLOCKS = "file string, block bigint, ends array<bigint>, stop bigint, last boolean"


def _scan(end_id: int, width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), f"<u{width}")
                for at in range(0, len(ids), BLOCK_TOKENS):
                    found = np.flatnonzero(ids[at:at + BLOCK_TOKENS] == end_id) + at
                    stop = min(len(ids), at + BLOCK_TOKENS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in (
                            (file.as_py(), pa.string()), (at // BLOCK_TOKENS, pa.int64()),
                            (found, pa.list_(pa.int64())), (stop, pa.int64()), (stop == len(ids), pa.bool_()))],
                        names=["file", "block", "ends", "stop", "last"])
    return scan


def document_token_counts(spark: SparkSession, path: str, end_id: int, width: int = 4) -> DataFrame:
    """One row per document of the token files under ``path``.

    Columns: file, document (from 0 in its file), start (position of its first
    token), n_tokens (without the separator) and ended.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(_scan(end_id, width), BLOCKS)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumns({
        "begin": F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)),
        "before": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))})
    # The end of the file closes a document that no separator ends.
    open_end = F.col("last") & (F.coalesce(F.array_max("ends") + 1, F.col("begin")) < F.col("stop"))
    all_ends = F.when(open_end, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("begin"), F.transform("ends", lambda e: e + 1))
    return carried.select("file", "before", starts.alias("starts"), open_end.alias("open_end"),
                          F.size("ends").alias("closed"), F.posexplode(all_ends).alias("k", "end")).select(
        "file", (F.col("before") + F.col("k")).alias("document"), F.col("starts")[F.col("k")].alias("start"),
        (F.col("end") - F.col("starts")[F.col("k")]).alias("n_tokens"), (F.col("k") < F.col("closed")).alias("ended"))
