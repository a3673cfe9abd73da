"""Empty tables, extra columns whose names clash with inner ones, and recall on whole texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from zonal.llm import archives, near_duplicates, pseudonyms, token_files, topk, transducer

KEY = "made up for these tests"


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert transducer.encode_and_decode(docs).count() == 0
    assert pseudonyms.pseudonymise_documents(docs, KEY).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    files, index = str(tmp_path / "warc"), str(tmp_path / "index")
    archives.write_archives(pages, files)
    archives.build_index(spark, files, index)
    assert archives.read_records(spark, files, archives.find_captures(spark, index, pages.select("url"))).count() == 0
    tokens = tmp_path / "tokens"
    tokens.mkdir()
    np.zeros(0, "<u2").tofile(tokens / "none.bin")
    assert token_files.document_token_counts(spark, str(tokens), 9, 2).count() == 0


def test_clashing_column_names(spark, tmp_path):
    items = spark.createDataFrame([(k, [k, 1], "a", "b", "c", "d") for k in range(4)],
                                  "id bigint, weights array<bigint>, query_id string, score string, rank string, term string")
    found = topk.top_k(items, items.where("id = 1"), 2).orderBy("rank").collect()
    assert [(r["query_id"], r["id"], r["score"]) for r in found] == [(1, 3, 4), (1, 2, 3)]
    pages = spark.createDataFrame([(1, "http://x.example/", "text", "a", 2, "c", 3)], "page_id bigint, url string, html string, "
                                  "digest string, bytes int, record string, first_id int")
    files, index = str(tmp_path / "warc"), str(tmp_path / "index")
    archives.write_archives(pages, files)
    archives.build_index(spark, files, index)
    [page] = archives.read_records(spark, files, archives.find_captures(spark, index, pages)).collect()
    assert (page["page_id"], bytes(page["payload"])) == (1, b"text")
    docs = spark.createDataFrame([(1, "two words", "x", "y")], "doc_id bigint, text string, ids string, decoded string")
    assert transducer.encode_and_decode(docs).first()["decoded"] == "two</w> words</w>"
    [private] = pseudonyms.pseudonymise_documents(docs, KEY).collect()
    assert tuple(private) == (1, "two words", "x", "y")


def test_no_link_between_documents_is_lost(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r["doc_id"]: (r["text"] or "").split() for r in docs.collect()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for k, w in texts.items() if w}
    links = dict.fromkeys(texts, 0)
    for a, one in sets.items():
        for b, other in sets.items():
            # Sets of very different sizes cannot be alike.
            if a < b and 4 * max(len(one), len(other)) <= 5 * min(len(one), len(other)):
                shared = len(one & other)
                if 5 * shared >= 4 * (len(one) + len(other) - shared):
                    links[a] += 1
                    links[b] += 1
    assert sum(links.values()) > 0
    found = near_duplicates.near_duplicates(docs.withColumn("set_id", F.lit("a clashing name"))).collect()
    assert {r["doc_id"]: r["n_links"] for r in found} == links
