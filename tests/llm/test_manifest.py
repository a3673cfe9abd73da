import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from zonal.llm import manifest
from zonal.llm.manifest import folded, merkle_proofs, proof_digest, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and proofs of a list of digests, level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, i in enumerate(at):
            proofs[k] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    return sorted((leaf, trees[g][0], root, digest("".join(proof + top)))
                  for g, top in zip(order, tops)
                  for (*_, leaf), proof in zip(sorted(groups[g]), trees[g][1]))


def with_proofs(docs):
    leaves = docs.withColumn("leaf", row_digest(F.col("id"), F.col("lang"), F.col("text")))
    return merkle_proofs(leaves, "leaf", "lang", "id")


@pytest.mark.parametrize("levels", [2, 10])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 3, "en": 37, "é": 16}
    rows = [(k, lang, f"text {k}") for lang, n in sizes.items() for k in range(n)]
    rows += [(None, "en", None), (None, "en", "x"), (5, "en", "text 5"), (5, "en", "other"), (6, "fr", "")]
    docs = spark.createDataFrame([Row(*r, "extra", 1) for r in rows],
                                 "id int, lang string, text string, root string, pos int")
    found = with_proofs(docs).withColumns({"digest": proof_digest(), "again": folded("leaf")}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["digest"]) for r in found) == plain_manifest(rows)
    assert all(r["again"] == r["root"] for r in found)


def test_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(k, "en", str(k)) for k in range(9)], "id int, lang string, text string")
    found = with_proofs(docs).withColumn("other", row_digest(F.col("id"), F.col("lang"), F.lit("changed")))
    assert found.where(folded("other") == F.col("root")).count() == 0


def test_single_row_is_its_own_root_and_empty_table_has_none(spark):
    docs = spark.createDataFrame([(1, None, "x")], "id int, lang string, text string")
    [row] = with_proofs(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert with_proofs(docs.where("false")).collect() == []
