"""Near-duplicate documents: a Jaccard join on word five-grams with Bayesian pruning.

1. Every text becomes its set of five-word shingles and a MinHash sketch of it.
   Texts with the same set are copies; from here on, each set counts once.
2. Sets that agree on a band of the sketch are candidates. Their sketches are
   compared piece by piece, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below ``TOLERANCE``.
3. Surviving pairs tie sets into clusters. Within each cluster, the exact
   Jaccard similarity of every pair decides about its link.

Pairs are only ever compared inside a task, in blocks of bounded size, and
leave it as counts and spanning trees, so a group of a million copies yields
about a million rows. A group larger than a block is split over many tasks.

Odd input: texts with fewer than five words have one shingle of all their
words; null texts and texts without words have none and link to nothing. Sets
are told apart by a 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.sizing import join_small
from zonal.llm.batches import whole_groups
from zonal.llm.components import connected_components
from zonal.llm.tables import read_table
from zonal.session import stored

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, BAND_ROWS = 25, 5
HASHES, PIECE = 128, 32
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 16, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Stable 64-bit hashes of words, remembered for frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIME
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, hash_of: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words; ``hash_of`` gives those of words."""
    words = text.split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash_of.__getitem__, words), np.uint64, len(words))
    n = max(1, len(hashes) - WORDS + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(hashes))):
        joined = _mixed(joined + hashes[k:k + n])
    return np.unique(joined)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of the hash functions over the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(short[k:k + 1024], _MULTIPLIERS).min(axis=0), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))
                        .astype(np.int64))) if len(shingles) else 0


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_of = _WordHashes()
    for batch in batches:
        ids, sizes, rows = [], [], []
        for text in _texts(batch.column("text")):
            shingles = shingle_set(text, hash_of)
            ids.append(_set_id(shingles))
            sizes.append(len(shingles))
            rows.append(_sketch(shingles))
        sketch = np.array(rows, np.uint32).reshape(-1, HASHES)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
        parts = sketch[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
        for k in range(BAND_ROWS):
            band = _mixed(band + parts[:, :, k])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
            pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32),
                                     band.astype(np.int64).ravel())],
            names=["doc_id", "text_id", "set_id", "size", "sketch", "bands"])


@lru_cache
def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """After each piece of the sketch, the fewest equal values that keep a pair.

    With a uniform prior on the similarity, fewer matches leave a posterior
    probability below ``tolerance`` that it reaches ``threshold``. Sketches keep
    eight bits of each value, so unequal values agree by chance once in 256.
    """
    similarity = np.linspace(0, 1, 4001)
    p = np.clip(similarity + (1 - similarity) / 256, 1e-12, 1 - 1e-12)
    least = []
    for n in range(PIECE, HASHES + 1, PIECE):
        for m in range(n + 1):
            likely = m * np.log(p) + (n - m) * np.log1p(-p)
            likely = np.exp(likely - likely.max())
            if likely[similarity >= threshold].sum() >= tolerance * likely.sum():
                break
        least.append(m)
    return tuple(least)


def _competitive(sketch: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose sketches agree often enough after every piece."""
    hits = np.zeros(len(i), np.int64)
    for step, least in enumerate(fewest_matches()):
        if not len(i):
            break
        part = slice(step * PIECE, (step + 1) * PIECE)
        hits += np.count_nonzero(sketch[i, part] == sketch[j, part], axis=1)
        keep = hits >= least
        i, j, hits = i[keep], j[keep], hits[keep]
    return i, j


def _tied(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Join pairs in ``parent``; the pairs that tied two trees together."""
    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    used = []
    for a, b in zip(i.tolist(), j.tolist()):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            used.append((a, b))
    while used and (parent != (up := parent[parent])).any():
        parent[:] = up
    return used


def _link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between the sets of each bucket whose sketches stay competitive."""
    for table, end in whole_groups(batches, ["band", "low", "high"]):
        ids, own = table["set_id"].to_numpy(), table["own"].to_numpy()
        one_block = table["low"].to_numpy() == table["high"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        parent, at, ties, step = np.arange(len(ids)), np.arange(len(ids)), [], 1
        while len(at := at[at + step < end[at]]):
            # Sets that are tied already need no second comparison.
            new = (parent[at] != parent[at + step]) & (one_block[at] | (own[at] != own[at + step]))
            i = at[new]
            ties += _tied(parent, *_competitive(sketch, i, i + step))
            step += 1
        pairs = np.array(ties, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])],
                                         names=["a", "b"])


def _in_blocks(rows: DataFrame, blocks) -> DataFrame:
    """Deal a group's rows to ``blocks`` blocks and repeat them for each pair of blocks."""
    return (rows.withColumn("own", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other"))


def _candidates(sets: DataFrame) -> DataFrame:
    """(a, b) ties between sets that may reach the threshold."""
    keys = sets.select("set_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keys.join(shared, "band").join(sets.select("set_id", "sketch"), "set_id")
    dealt = _in_blocks(members, F.ceil(F.col("n") / BLOCK_SETS)).drop("n")
    grouped = dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return grouped.mapInArrow(_link_candidates, "a bigint, b bigint")


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the exact number of shingles that each two of the sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    start = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    count = np.diff(np.r_[start, len(values)])
    shared = np.zeros((n, n), np.float32)
    # Shingles of a few sets add to their pairs one by one; common ones as matrix products.
    rare = np.repeat((count > 1) & (count <= 16), count)
    last = np.repeat(start + count, count)
    at, step = np.flatnonzero(rare), 1
    while len(at := at[at + step < last[at]]):
        np.add.at(shared, (owner[at], owner[at + step]), 1)
        np.add.at(shared, (owner[at + step], owner[at]), 1)
        step += 1
    common = np.flatnonzero(count > 16)
    for k in range(0, len(common), 2048):
        part = common[k:k + 2048]
        column = np.repeat(np.arange(len(part)), count[part])
        rows = np.concatenate([owner[s:s + c] for s, c in zip(start[part], count[part])])
        present = np.zeros((n, len(part)), np.float32)
        present[rows, column] = 1
        shared += present @ present.T
    return shared


def _verify(threshold: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, end in whole_groups(batches, ["cluster", "low", "high"]):
            ids, own, copies = (table[c].to_numpy() for c in ("set_id", "own", "copies"))
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            content = table["shingles"]
            out: list[tuple[int, int, int]] = []
            at = 0
            while at < len(ids):
                # A doc_id that occurs twice may bring the same set twice.
                chosen = at + np.unique(ids[at:end[at]], return_index=True)[1]
                sets = [np.frombuffer(content[int(k)].as_py(), np.uint64) for k in chosen]
                size = np.array([len(s) for s in sets], np.float64)
                shared = shared_shingles(sets)
                linked = shared >= threshold * (size[:, None] + size - shared) * (1 - 1e-12)
                np.fill_diagonal(linked, False)
                if low[at] != high[at]:
                    linked &= own[chosen][:, None] != own[chosen]
                number = linked @ copies[chosen]
                tree = np.arange(len(chosen))
                waiting = np.ones(len(chosen), bool)
                for first in range(len(chosen)):
                    near = [first] if waiting[first] else []
                    while near:
                        waiting[near] = False
                        tree[near] = first
                        near = np.flatnonzero(linked[near].any(axis=0) & waiting).tolist()
                out += zip(ids[chosen].tolist(), number.tolist(), ids[chosen][tree].tolist())
                at = end[at]
            rows = np.array(out, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()],
                                             names=["set_id", "links", "near"])
    return links


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their shingle sets, where the text is the one that stands for the set."""
    hash_of = _WordHashes()
    for batch in batches:
        for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
            sets = [shingle_set(t, hash_of) for t in _texts(part.column("text"))]
            fits = pa.array([_set_id(s) == k for s, k in zip(sets, part.column("set_id").to_pylist())],
                            pa.bool_())
            rows = part.drop_columns(["text"]).append_column(
                "shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
            yield rows.filter(fits)


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """The columns of ``near_duplicates``, text_id (a hash of the text) and class_key.

    class_key tells classes apart even where doc_ids repeat; it is null for texts without words.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(texts.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        _sketches, "doc_id bigint, text_id bigint, set_id bigint, size bigint, sketch binary, bands array<bigint>"),
        "duplicate-sketches")
    sets = stored(sketches.where("size > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"),
        F.any_value("sketch").alias("sketch"), F.any_value("bands").alias("bands")), "duplicate-sets")

    clusters = connected_components(_candidates(sets)).select(
        F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    members = stored(clusters.join(sets.select("set_id", "doc_id", "copies", "size"), "set_id"),
                     "duplicate-members")
    volume = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    placed = members.join(volume, "cluster").drop("size")
    found = join_small(texts, placed, "doc_id").select(
        "text", "set_id", "cluster", "copies", "blocks").mapInArrow(
        _with_shingles, "set_id bigint, cluster bigint, copies bigint, blocks bigint, shingles binary")
    dealt = _in_blocks(found, F.col("blocks")).drop("blocks")
    grouped = dealt.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    links = stored(grouped.mapInArrow(_verify(threshold), "set_id bigint, links bigint, near bigint"),
                   "duplicate-links")

    classes = connected_components(links.select(F.col("set_id").alias("a"), F.col("near").alias("b")))
    linked = classes.withColumnRenamed("node", "set_id").join(
        members.select("set_id", "doc_id"), "set_id").join(
        links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id")
    first = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = linked.join(first, "root").select("set_id", "links", "class_id", "root")
    by_set = sets.select("set_id", "doc_id", "copies").join(linked, "set_id", "left").select(
        "set_id", "copies", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("root", "set_id").alias("class_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.select("doc_id", "text_id", "set_id", "size").join(by_set, "set_id", "left").select(
        "doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"), "text_id",
        F.when(F.col("size") > 0, F.col("class_key")).alias("class_key"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every document: doc_id, class_id, n_links, n_copies.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    at least ``threshold``. A class holds all documents that links connect; its
    id is its smallest doc_id. n_links counts linked documents, copies included.
    """
    return _classes(docs, threshold).drop("text_id", "class_key")


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, that of smallest doc_id, with its own columns.

    Documents are told apart by doc_id and text, so different texts under one doc_id are
    judged on their own. Texts without words and rows with a null doc_id all stay.
    """
    found = stored(_classes(docs, threshold).where("n_links > 0 and class_key is not null and doc_id is not null")
                   .select("class_key", F.struct("doc_id", "text_id").alias("own")), "duplicate-classes")
    first = found.groupBy("class_key").agg(F.min("own").alias("first"))
    members = found.groupBy("class_key", "own").agg(F.count(F.lit(1)).alias("rows")).join(first, "class_key")
    members = stored(members.select(F.col("own").alias("kept key"), (F.col("own") == F.col("first")).alias("stays"),
                                    "rows"), "duplicate-members")
    keyed = docs.withColumn("kept key", F.struct(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                 F.xxhash64("text").alias("text_id")))
    rest = join_small(keyed, members.where("not stays").select("kept key"), "kept key", "left_anti")
    repeated = members.where("stays and rows > 1").select("kept key")
    if not repeated.isEmpty():
        rest = join_small(rest, repeated, "kept key", "left_anti").unionByName(
            join_small(rest, repeated, "kept key", "left_semi").dropDuplicates(["kept key"]))
    return rest.drop("kept key")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
