"""Order-preserving packing of documents into training sequences.

Each task packs the documents of its partition in their order. A dynamic
program chooses where sequences are cut: at the end of a document for free, at
the end of a sentence or inside one for a penalty. It minimises padding plus
penalties. The cheapest earlier cut within reach of the window is kept at the
head of a monotone queue, so the work is linear in the number of cut points.
Sequences whose length is a power of two need no padding; they are looked up
directly, and let the end of a partition go without padding too.

Documents stream through: once enough tokens wait, all sequences but the last
are final, and the last one is packed again with what follows. Memory is
bounded by the waiting tokens and the longest document, nothing is shuffled,
and a lost task packs its own partition again with the same result.

Odd input: a null or empty text is a document of one end token.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from zonal.llm.tables import read_table
from zonal.llm.tokens import byte_bpe, sentence_ends, tokenizer_folder

WINDOW = 2048
END_ID = 1
SENTENCE_PENALTY, INSIDE_PENALTY = 8, 64
# Points inside a sentence where it may be cut, so that no stretch exceeds the window.
STRIDE = 512
WAITING_TOKENS = 1_000_000
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(points: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Positions of the cuts that minimise padding plus penalties.

    ``points`` are increasing token positions where a cut is allowed, the first
    being 0 and the last the end; neighbours are at most ``window`` apart.
    """
    at, extra = points.tolist(), penalties.tolist()
    index = {p: k for k, p in enumerate(at)}
    powers = [1 << k for k in range(window.bit_length()) if 1 << k < window]
    cost, back = [0.0] * len(at), [0] * len(at)
    # Padding makes the cost of a cut grow with its distance: cost[i] + at[i] decides.
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        best = cost[i] + window - here + at[i]
        for size in powers:
            k = index.get(here - size)
            if k is not None and cost[k] < best:
                i, best = k, cost[k]
        cost[j], back[j] = best + extra[j], i
        mine = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= mine:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _cut_points(ids: np.ndarray, ends: np.ndarray, may_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts in a stream of tokens, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[::STRIDE] = INSIDE_PENALTY
    penalty[1:][may_end[ids]] = SENTENCE_PENALTY
    penalty[ends] = 0
    penalty[0] = 0
    points = np.flatnonzero(penalty >= 0)
    return points, penalty[points]


def pack_stream(docs: Iterator[tuple[int | None, np.ndarray]], may_end: np.ndarray,
                window: int = WINDOW) -> Iterator[tuple]:
    """Pieces (key, start, length, crc, tokens, sequence, offset) of a stream of (key, ids)."""
    waiting: list[tuple] = []  # key, ids still to pack, position of their first id, all ids
    total = sequence = 0

    def pack(final: bool) -> Iterator[tuple]:
        nonlocal waiting, total, sequence
        ids = np.concatenate([w[1] for w in waiting])
        ends = np.cumsum([len(w[1]) for w in waiting])
        cuts = choose_cuts(*_cut_points(ids, ends, may_end), window)
        if not final:
            cuts.pop()
        k, at = 0, 0
        for cut in cuts:
            begin = at
            while at < cut:
                key, own, start, size = waiting[k]
                inside = at - (int(ends[k]) - len(own))
                upto = min(cut, int(ends[k]))
                piece = own[inside:inside + upto - at]
                yield (key, start + inside, len(piece), zlib.crc32(piece.astype("<u4").tobytes()),
                       size, sequence, at - begin)
                at = upto
                k += at == ends[k]
            sequence += 1
        rest = []
        for (key, own, start, size), end in zip(waiting[k:], ends[k:]):
            done = max(0, at - (int(end) - len(own)))
            rest.append((key, own[done:], start + done, size))
        waiting, total = rest, len(ids) - at

    for key, ids in docs:
        waiting.append((key, ids, 0, len(ids)))
        total += len(ids)
        if total >= WAITING_TOKENS:
            yield from pack(final=False)
    if waiting:
        yield from pack(final=True)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``window`` tokens.

    sequence_id is unique in the whole result; offsets in a sequence have no gaps.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = byte_bpe(folder), TaskContext.get().partitionId() << 36
        end = np.array([END_ID], "<u4")
        stream = ((key.as_py(), np.concatenate([encoder.encode(text.as_py()), end]))
                  for batch in batches for key, text in zip(batch.column("doc_id"), batch.column("text")))
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            columns[5] = [first + s for s in columns[5]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns],
                names=[part.split()[0] for part in PIECES.split(", ")])

        for row in pack_stream(stream, sentence_ends(folder), window):
            rows.append(row)
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)
        encoder.clear()  # workers outlive their tasks; the memory for words should not

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of ``documents`` as pieces of training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
