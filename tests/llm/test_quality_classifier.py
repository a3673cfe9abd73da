import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from zonal.llm import quality_classifier
from zonal.llm.quality_classifier import Words, document_scores, fit, held_out, score_quality, train
from zonal.llm.tables import read_table

SCHEMA = "doc_id bigint, text string, label string, score string"


def test_held_out_documents_are_told_apart(spark, data_root):
    sf01 = f"{data_root}/sf0.01"
    scores = document_scores(spark, sf01)
    rows = scores.join(read_table(spark, sf01, "labels"), "doc_id").where("held_out").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    junk = [r["score"] for r in rows if r["quality"] == 0]
    assert len(junk) > 10 and len(good) > 50
    assert np.mean([g > j for g in good for j in junk]) > 0.97
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    assert scores.count() == read_table(spark, sf01, "documents").count()


def test_words_have_one_vector_more_than_letters():
    words = Words()
    words.numbers("one é one one\U0001F600")
    places, sizes = words.learn_new()
    assert sizes.tolist() == [4, 2, 5] and len(places) == 11
    assert words.learn_new()[0].size == 0
    pairs = words.pairs(words.numbers("one é é one é"))
    assert pairs[1] == quality_classifier.REPEAT and pairs[0] == pairs[3] != pairs[2]
    other = Words()
    other.numbers("x one")
    assert np.array_equal(other.learn_new()[0][2:], places[:4])


def test_score_equals_the_average_of_all_vectors(spark):
    texts = ["good words here", "bad!! bad!! bad!!", "more good words", "BAD!! x"]
    model = fit(texts, [1, 0, 1, 0])
    words = Words()
    numbers = words.numbers("good good words")
    places, sizes = words.learn_new()
    own = np.split(places, np.cumsum(sizes)[:-1])
    every = np.concatenate([own[k] for k in numbers] + [words.pairs(numbers)])
    logits = model.vectors[every].mean(axis=0) @ model.outputs + model.bias
    [row] = score_quality(spark.createDataFrame([(1, "good good words")], "doc_id long, text string"), model).collect()
    assert np.isclose(row["score"], np.exp(logits[1]) / np.exp(logits).sum())


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "REMEMBERED", 4)
    # Made up: nulls, empty and long texts, repeated ids and contradictory labels.
    docs = spark.createDataFrame([Row(1, "fine words here", "x", "y"), Row(1, "fine words here", "x", "y"),
                                  Row(2, "JUNK!! JUNK!!", "", ""), Row(None, None, "", ""), Row(3, "", "", ""),
                                  Row(4, "long " * 100_000 + "z" * 100_000, "", "")], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (None, 1), (4, None)],
                                   "doc_id long, label int")
    scores = score_quality(docs, train(docs, labels)).collect()
    assert len(scores) == 6 and all(0 <= r["score"] <= 1 for r in scores)
    assert len({r["score"] for r in scores if r["doc_id"] == 1}) == 1
    assert docs.where(held_out()).where(F.col("doc_id").isNull()).count() == 0
    untrained = score_quality(docs, train(docs, labels.where("false"))).collect()
    assert {r["score"] for r in untrained} == {0.5}
    assert score_quality(docs.where("false"), train(docs.where("false"), labels)).count() == 0
