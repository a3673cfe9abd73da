import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from zonal.llm.divergence import document_divergence, source_divergence
from zonal.llm.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
SCHEMA = "doc_id bigint, lang string, source string, text string, term string"


def plain_divergence(rows, least=10, top=10):
    """The same tables by loops over every document and every two sources."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source, text = row["lang"] or "", row["source"] or "", row["text"] or ""
        terms = [t.translate(UPPER) for t in TERM.findall(text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    result = set()

    def ranked(lang, source, part, found, most=None):
        order = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))
        result.update((lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(order[:most]))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for own, s in counts if own == lang]

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            ranked(lang, s, "pair", {o: sum(apart(p[s][t], p[o][t]) for t in kept) for o in sources if o != s})
            ranked(lang, s, "term", {t: apart(p[s][t], q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]}, top)
    return result


def as_set(df):
    rows = df.select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_equals_plain_counts_over_whole_table(spark, sf001):
    rows = read_table(spark, sf001, "documents").select("lang", "source", "text").collect()
    assert as_set(document_divergence(spark, sf001)) == plain_divergence(rows)


@pytest.mark.parametrize("least", [1, 3])
def test_odd_rows(spark, least):
    # Made up: chunks that share terms, several terms in a chunk, nulls, repeated rows and characters beyond ASCII.
    texts = ["The the-the THE, cat", "the\x1fcat x cat's", "Élan élan ÉLAN 12 [x]", None, "", "  \n ", "a" * 70_000]
    rows = [Row(k % 5 or None, (None, "en", "")[k % 3], ("a", "b", None, "c")[k % 4], texts[k % 7], "extra")
            for k in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 3)  # so that the counts of a word come in several batches
    try:
        assert as_set(source_divergence(docs, least)) == plain_divergence(
            [r.asDict() for r in docs.collect()], least)
    finally:
        spark.conf.set(setting, before)


def test_empty_table_and_languages_without_terms(spark):
    assert not source_divergence(spark.createDataFrame([], SCHEMA)).collect()
    few = spark.createDataFrame([Row(1, "en", "a", "one", ""), Row(2, "en", "b", "", "")], SCHEMA)
    assert as_set(source_divergence(few)) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
