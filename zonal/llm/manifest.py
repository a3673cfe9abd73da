"""A Merkle manifest: one digest for a dataset, and a short proof for each of its rows.

Every row is a leaf. The leaves of a group, in order, form a binary tree whose node is the
digest of its children's digests; the roots of all groups (subroots) form a tree of their
own up to the root. A row's proof is the list of siblings on its way to the root: with it,
anyone who holds the row and the root can tell whether the row is part of the dataset.

* Rows get their position by range partitioning, so a group may be larger than any task.
* Trees grow by ``LEVELS`` levels at a time, in blocks of 2^``LEVELS`` nodes.
* Proofs come from pointer jumping. At first each node knows its own sibling, which is the
  way to its parent. In every round, nodes join the ancestor that they point to and append its
  siblings to theirs, which doubles the distance. After a few rounds each leaf has reached its
  root. Only nodes that a later round can need go on, so a round is never larger than the first.

Odd input: null groups come first and form a group of their own; null order keys come
first; rows that share a key are ordered by their digest; an empty table has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.sizing import join_small
from zonal.session import stored

LEVELS = 10


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``pos``, each leaf's position in its tree from 0, and ``n``, the number of leaves of the tree."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "leaf"]
    rows = stored(leaves.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("at", 33)), "manifest-leaves")
    trees = Window.partitionBy("tree")
    spans = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("at").alias("size")).select(
        "tree", "part", F.sum("size").over(trees).alias("n"),
        (F.sum("size").over(trees.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
    return join_small(rows, spans, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def _grown(nodes: DataFrame) -> DataFrame:
    """Up to ``LEVELS`` levels above the nodes (tree, pos, n, digest), in blocks.

    ``levels`` holds the digests of each level of a block, the given ones first.
    """
    blocks = nodes.groupBy("tree", F.shiftright("pos", LEVELS).alias("block")).agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("row"))
    height = F.when(F.col("n") == 1, 0).otherwise(F.least(F.lit(LEVELS), F.length(F.bin(F.col("n") - 1))))
    return blocks.withColumn("height", height).withColumn("levels", F.expr("""
        aggregate(slice(sequence(1, 64), 1, height), array(row.digest), (levels, k) -> concat(levels, array(
            transform(sequence(0, (size(element_at(levels, -1)) - 1) div 2), i -> sha2(concat(
                element_at(levels, -1)[2 * i], coalesce(get(element_at(levels, -1), 2 * i + 1), '')), 256)))))
        """))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots (tree, digest) and paths (tree, pos, path) of placed leaves.

    A path is the array of a leaf's siblings up to its root, null where a node has none.
    A leaf that is a root has no row in the paths.
    """
    nodes = leaves.select("tree", "pos", "n", F.col("leaf").alias("digest"))
    most = leaves.agg(F.max("n")).first()[0] or 1
    depth, base, paths = (most - 1).bit_length(), 0, None
    while True:
        blocks = stored(_grown(nodes), "manifest-blocks")
        own = blocks.select("tree", "block", "height", F.posexplode("levels").alias("up", "row")).where("up < height")
        own = own.select("tree", "block", "up", "row", F.posexplode("row").alias("i", "digest")).select(
            "tree", (F.col("up") + base).alias("level"),
            (F.shiftleft("block", LEVELS).cast("bigint").alias("start")), "up", "i",
            F.array(F.unhex(F.get("row", F.col("i").bitwiseXOR(F.lit(1))))).alias("path")).select(
            "tree", "level", F.expr("shiftright(start, up) + i").alias("pos"), "path")
        paths = own if paths is None else paths.union(own)
        base += LEVELS
        nodes = blocks.select("tree", F.col("block").alias("pos"),
                              F.ceil(F.col("n") / F.lit(1 << LEVELS)).cast("bigint").alias("n"),
                              F.expr("element_at(levels, -1)[0]").alias("digest"))
        if base >= depth:
            break
    distance = 1
    while distance < depth:
        paths = stored(paths, "manifest-paths")
        above = paths.where(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("pos").alias("above"), F.col("path").alias("rest"))
        paths = paths.where(F.col("level") % (2 * distance) == 0).withColumn(
            "above", F.shiftright("pos", distance)).join(above, ["tree", "level", "above"], "left").select(
            "tree", "level", "pos", F.concat("path", F.coalesce("rest", F.array().cast("array<binary>"))).alias("path"))
        distance *= 2
    return nodes.select("tree", "digest"), paths.where("level = 0").drop("level")


def _steps(path: str, pos: str) -> Column:
    """The path as siblings in hexadecimal, each with the side on which it stands."""
    return F.expr(f"transform(coalesce({path}, array()), (s, k) -> "
                  f"struct(lower(hex(s)) AS sibling, getbit({pos}, k) = 1 AS left))")


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add subroot, root and proof to rows whose column ``leaf`` holds their digest.

    The proof is an array of (sibling, left) from the leaf to the root; sibling is null
    where a node has none. Rows keep all other columns; those with the names of the added ones go.
    """
    added = {"subroot", "root", "proof"}
    # An equals sign keeps an empty group apart from the null one, which sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = stored(rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("leaf"),
                               F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in added)).alias("row")),
                   "manifest-rows")
    leaves = stored(_placed(given), "manifest-placed")
    subroots, paths = _trees(leaves)
    groups = stored(_placed(stored(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("digest").alias("leaf")), "manifest-subroots")),
        "manifest-groups")
    roots, group_paths = _trees(groups)
    root = roots.first()
    upper = groups.join(group_paths, ["tree", "pos"], "left").select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), _steps("path", "pos").alias("upper"))
    proofs = leaves.select("tree", "pos", "row").join(paths, ["tree", "pos"], "left").withColumn(
        "lower", _steps("path", "pos"))
    return join_small(proofs, stored(upper, "manifest-tops"), "tree").select(
        "row.*", "subroot", F.lit(root and root["digest"]).alias("root"), F.concat("lower", "upper").alias("proof"))


def folded(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.expr(f"""aggregate({proof}, {leaf}, (digest, s) -> sha2(CASE WHEN s.sibling IS NULL THEN digest
        WHEN s.left THEN concat(s.sibling, digest) ELSE concat(digest, s.sibling) END, 256))""")


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of a proof's siblings from leaf to root."""
    return F.sha2(F.array_join(F.col(f"{proof}.sibling"), ""), 256)
