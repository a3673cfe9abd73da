"""The corpus pipeline, stage by stage, over a small table."""

import corpus_pipeline
from zonal.llm.tables import read_table


def test_stages_keep_columns_and_pack_what_is_left(spark, sf001):
    docs = given = read_table(spark, sf001, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.schema.names == given.schema.names
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_table_without_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
