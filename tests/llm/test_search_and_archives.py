"""Top-k search, web archives and token files, against brute force. All rows are made up."""

import hashlib

import numpy as np

from zonal.llm import archives, token_files, topk


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 7)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (400, 12)) * (rng.random((400, 12)) < 0.4)
    vectors[7] = vectors[8]
    rows = [(k, [int(x) for x in v]) for k, v in enumerate(vectors)]
    items = spark.createDataFrame(rows, "id bigint, weights array<bigint>")
    found = topk.top_k(items, items.where("id < 20"), 5).toPandas()
    for q, own in found.groupby("query_id"):
        score = vectors @ vectors[q]
        best = [k for k in np.lexsort((np.arange(400), -score)) if k != q][:5]
        own = own.sort_values("rank")
        assert own.id.tolist() == best and own.score.tolist() == score[best].tolist()
    assert topk.top_k(items, items.limit(0)).count() == 0
    assert topk.top_k(items.where("id < 3"), items.where("id = 0")).count() == 2


def test_pages_come_back_from_archives(spark, tmp_path):
    long = "<p>équal</p>" * 100
    rows = [(1, "http://www.example.com/a?b=1", long), (2, "http://example.org", long), (3, None, None),
            (4, "http://www.example.com/a?b=1", "short"), (5, "not a url [", "short"), (6, "http://x.example", long + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    files, index = str(tmp_path / "warc"), str(tmp_path / "index")
    archives.write_archives(pages, files)
    archives.build_index(spark, files, index)
    everything = archives.find_captures(spark, index, pages.selectExpr("replace(coalesce(url, ''), ' ', '%20') url"))
    found = {r["page_id"]: r for r in archives.read_records(spark, files, everything).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload"]) == ("revisit", 2, None)
    for key, _, html in rows:
        data = (html or "").encode()
        assert found[key]["payload_bytes"] == len(data)
        assert found[key]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert key == 1 or bytes(found[key]["payload"]) == data
    one = archives.find_captures(spark, index, spark.createDataFrame([(rows[0][1],)], "url string"))
    assert {r["page_id"] for r in archives.read_records(spark, files, one).collect()} == {1, 4}


def test_token_counts_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 7)
    sizes = [0, 3, 20, 1, 0, 6, 7, 2]
    ids = [x for n in sizes for x in [*range(100, 100 + n), 9]] + [5, 5]
    np.array(ids, "<u2").tofile(tmp_path / "tokens.bin")
    found = token_files.document_token_counts(spark, str(tmp_path), 9, 2).orderBy("document").collect()
    assert [r["n_tokens"] for r in found] == [*sizes, 2]
    assert [r["ended"] for r in found] == [True] * len(sizes) + [False]
    assert found[2]["start"] == 5


def test_batch_without_weight_for_a_term(spark):
    rows = [(0, [3, 5]), (1, [2, 1]), (2, [0, 4])]
    items = spark.createDataFrame(rows, "id bigint, weights array<bigint>").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        found = topk.top_k(items, items, 2).orderBy("query_id", "rank").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [(r["query_id"], r["id"], r["score"]) for r in found] == [
        (0, 2, 20), (0, 1, 11), (1, 0, 11), (1, 2, 4), (2, 0, 20), (2, 1, 4)]
