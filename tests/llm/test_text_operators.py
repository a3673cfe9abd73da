"""Operators on texts, against brute force, round trips and the tokenizer library.

All texts and personal data here are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonal.llm import language_model, near_duplicates, packing, pseudonyms, quality, sharding, transducer
from zonal.llm.tokens import byte_bpe

KEY = "made up for these tests"
WORDS = [f"w{k}" for k in range(400)]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    texts = [base, base, base + " one more", " ".join(base.split()[:-3]), prose(2, 300), prose(3, 80),
             None, "", "two words", "two words", "a\n\nb  c   d \n e", "x" * 9000, prose(4, 9000),
             "Call +1 (743) 555-3824 or write to a.b9@mail5.example.com by 1987-02-28.", "naïve Σ <|endoftext|> 'tis"]
    rows = [(k, t, None if k == 4 else "en", "s") for k, t in enumerate(texts)] + [(0, base, "en", "s")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn(
        "size", F.lit("a clashing name"))


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sets = [shingles(r["text"]) for r in rows]
    want = []
    for i, a in enumerate(sets):
        linked = [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
        want.append((rows[i]["doc_id"], len(linked)))
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["n_links"]) for r in found) == sorted(want)
    assert {r["class_id"] for r in found if r["doc_id"] in (0, 1, 2, 3)} == {0}
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, *range(4, 9), *range(10, 15)]


def test_shared_shingles_counts_common_and_rare():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(30)]
    got = near_duplicates.shared_shingles(sets)
    for i in range(30):
        for j in range(30):
            if i != j:
                assert got[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_text_statistics():
    text = "a b c\na b c\n# xé y".encode()
    assert quality.count_text(text) == (9, 10, 1, 3, 1, 6)
    assert quality.count_text(None) == (0,) * 6
    assert quality.repeated_words("a b c d a b c".encode().split()) == 6


def test_outliers_go_and_clean_documents_stay(spark):
    rows = [(k, prose(k, 120 + k % 50), "en", "s") for k in range(300)]
    rows += [(1000 + k, prose(k, 200).replace(" ", "%%% "), "en", "s") for k in range(10)]
    rows += [(2000, None, None, None), (2001, "short", "en", "s")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = quality.keep_good_documents(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(300))


def test_outliers_of_a_rare_language_go(spark):
    rows = [(k, prose(k, 120 + k % 50), "en", "s") for k in range(150)]
    rows += [(1000 + k, prose(k, 150), lang, "t") for k, lang in enumerate(["de", "de", "xx", None])]
    rows += [(2000 + k, prose(k, 200).replace(" ", "%%% "), lang, "t") for k, lang in enumerate(["de", "xx", None])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = sorted(r["doc_id"] for r in quality.keep_good_documents(table).collect())
    assert kept == [*range(150), *range(1000, 1004)]


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4785380592391139", "4785 3805 9239 1139", "152.143.123.131", "1987-02-28", "123-45-6789",
              "a.b9@mail5.example.com", "999.1.1.1", "4785380592391138", "1987-02-30", None, ""]
    rows = spark.createDataFrame([(v,) for v in values], "text string").select(
        "text", pseudonyms.pseudonymised(F.col("text"), KEY).alias("new")).collect()
    new = {r["text"]: r["new"] for r in rows}
    for value in values[:6]:
        assert new[value] != value and len(new[value].split(".")) == len(value.split("."))
    assert new[values[0]] == new[values[1]].replace(" ", "")
    assert all(new[v] == v for v in values[6:])


def test_numbers_and_dates_of_other_countries(spark):
    values = ["+17435553824", "7435553824", "+1 (743) 555-3824", "+49 30 1234567", "+33 1 23 45 67 89", "01 23 45 67 89",
              "06 12 34 56 78", "030/1234567", "(030) 1234567", "612 345 678", "28.2.1987", "3/11/1987", "1.2.1987"]
    rows = spark.createDataFrame([(v, f"Tel. {v}, 2024 x") for v in values], "value string, text string").select(
        "value", pseudonyms.pseudonymised(F.col("text"), KEY).alias("new")).collect()
    new = {r["value"]: r["new"].removeprefix("Tel. ").removesuffix(", 2024 x") for r in rows}
    for value in values:
        assert new[value] != value and re.sub(r"\d", "9", new[value]) == re.sub(r"\d", "9", value)
    digits = {v: re.sub(r"\D", "", n) for v, n in new.items()}
    assert digits["+17435553824"] == "1" + digits["7435553824"] == digits["+1 (743) 555-3824"]
    assert digits["+33 1 23 45 67 89"][2:] == digits["01 23 45 67 89"][1:]
    days = spark.range(28 * 9).select(F.concat_ws(".", F.col("id") % 28 + 1, F.floor(F.col("id") / 28) + 1,
                                                  F.lit("1987")).alias("text"))
    assert days.select(pseudonyms.pseudonymised(F.col("text"), KEY)).distinct().count() == 28 * 9


def test_dates_are_permuted_one_to_one(spark):
    days = spark.range(1500).select(F.date_format(F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int")),
                                                  "yyyy-MM-dd").alias("text"))
    new = [r[0] for r in days.select(pseudonyms.pseudonymised(F.col("text"), KEY)).collect()]
    assert len(set(new)) == 1500
    assert all(np.datetime64(d) for d in new)


def test_packing_places_every_token_once(docs):
    encoder = byte_bpe(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = {k: [*library.encode(t, add_special_tokens=False).ids, 1] for k, t in texts.items()}
    assert all(encoder.encode(t).tolist() == ids[k][:-1] for k, t in texts.items())
    pieces = packing.pack_documents(docs.where("doc_id > 0")).toPandas().sort_values(["sequence_id", "offset"])
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids[key])
        for start, length, crc in zip(own.start, own.length, own.ids_crc32):
            assert zlib.crc32(np.array(ids[key][start:start + length], "<u4").tobytes()) == crc
    for _, own in pieces.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.WINDOW


def test_cuts_cost_as_little_as_any():
    rng = np.random.default_rng(3)
    for _ in range(30):
        points = np.r_[0, np.cumsum(rng.integers(1, 9, 14))]
        penalties = np.r_[0, rng.integers(0, 5, 14)]

        def cost(cuts):
            sizes = np.diff([0, *cuts])
            return sum(0 if s & (s - 1) == 0 else 16 - s for s in sizes) + sum(
                penalties[np.searchsorted(points, c)] for c in cuts)

        best = {0: 0}
        for p in points[1:]:
            best[p] = min(best[q] + cost([p - q]) - penalties[np.searchsorted(points, p - q)]
                          if (p - q) in points else best[q] + (0 if (p - q) & (p - q - 1) == 0 else 16 - (p - q))
                          for q in best if p - q <= 16) + penalties[np.searchsorted(points, p)]
        assert cost(packing.choose_cuts(points, penalties, 16)) == best[points[-1]]


def test_streaming_codec_equals_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = Tokenizer.from_file(file), transducer.word_bpe(os.environ["TOKENIZER_DIR"])
    letters = "".join(np.random.default_rng(1).choice(list("abehtninger"), 20_000))
    for text in [letters, *(r["text"] or "" for r in docs.collect())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    ids = codec.encode("naïve words").tolist()
    assert "".join(codec.stream_text([[i] for i in ids])) == "naïve words "


def test_shards_are_even_and_gapless(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    keys = spark.range(20_000).select("id", F.lit(10).cast("bigint").alias("size"), F.xxhash64(text).alias("group"),
                                      F.xxhash64("id").alias("record"))
    shards = sharding.shard_records(keys).toPandas().groupby("shard")
    sizes = shards.size()
    assert len(sizes) == 16 and sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in shards.slot)
    assert sharding.shard_records(keys.limit(0)).count() == 0


def test_language_model_prefers_familiar_text(spark):
    line = "the cat sat on the mat and the dog lay by the door ".split()
    rows = [(k, " ".join(line[k % 7:] + line * 20)) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    weights = language_model.train_model(table)
    held_out = spark.createDataFrame([(1, " ".join(line * 3)), (2, prose(9, 40)), (3, None)], table.schema)
    found = {r["doc_id"]: r for r in language_model.score_documents(held_out, weights).collect()}
    assert found[1]["per_word"] > found[2]["per_word"] + 1
    assert found[3]["n_words"] == 0 and found[3]["per_word"] is None


def test_training_predicts_every_word(monkeypatch):
    monkeypatch.setattr(language_model, "HELD", 3_000)
    monkeypatch.setattr(language_model, "RUN", 100)
    texts = [prose(seed, 7 * seed) for seed in range(60)] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    start = language_model._flat(language_model.first_weights())
    for turns in (1, 2, 3):
        seen = 0
        for turn in range(turns):
            parts = pa.Table.from_batches(language_model._train_partition(start, turn, turns)(iter([batch])))
            seen += max(n for n in parts["seen"].to_pylist() if n)
        assert seen == sum(len((text or "").split()) for text in texts)


def test_likelihood_equals_sums_over_single_words(spark, docs):
    model = language_model.train_model(docs)
    w, edge = model.weights, [language_model.CODES] * language_model.EDGE
    texts = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.where("doc_id <> 12").collect()]
    counts = Counter(word for r in docs.collect() for word in (r["text"] or "").encode().split())

    def code(word):
        return xxhash.xxh3_64_intdigest(word) % language_model.CODES

    def log_share(values, k):
        return values[k] - np.log(np.exp(values).sum())

    totals = Counter()
    for word, n in counts.items():
        totals[code(word)] += n
    want = []
    for key, words in texts:
        codes, total = [*edge, *map(code, words), *edge], 0.0
        for k, word in enumerate(words, language_model.EDGE):
            hidden = np.tanh(sum(w["vectors"][codes[k + p]] * w["places"][i] for i, p in enumerate(language_model.PLACES)))
            high, low = divmod(codes[k], language_model.HALF)
            total += log_share(hidden @ w["first"] + w["first_bias"], high)
            total += log_share((hidden + w["known"][high]) @ w["second"] + w["second_bias"], low)
            total += np.log(counts[word] / (totals[codes[k]] + 1))
        want.append((key, len(words), pytest.approx(total, rel=1e-4, abs=1e-3)))
    found = language_model.score_documents(docs.where("doc_id <> 12"), model).collect()
    assert sorted((r["doc_id"], r["n_words"], r["log_likelihood"]) for r in found) == sorted(want, key=lambda r: r[:2])


def test_rare_word_does_not_score_as_a_frequent_one_with_its_code(spark, monkeypatch):
    def code(word):
        return xxhash.xxh3_64_intdigest(word.encode()) % language_model.CODES
    rare, new = [w for w in (f"q{k}" for k in range(40_000)) if code(w) == code("cat")][:2]
    texts = ["the cat sat on the mat " * 50] * 20 + [f"the {rare} sat on the mat"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = language_model.train_model(table)
    trial = spark.createDataFrame([(k, f"the {w} sat on the mat") for k, w in enumerate(["cat", rare, new])]
                                  + [(3, f"{rare} {rare}"), (3, "")], table.schema)

    def scores():
        return sorted((r["doc_id"], r["n_words"], r["log_likelihood"])
                      for r in language_model.score_documents(trial, model).collect())
    found = scores()
    values = [r[2] for r in found]
    # The network sees the same codes, so scores differ by the counts 1000, 1 and none (as 1).
    assert values[0] - values[1] == pytest.approx(np.log(1000), abs=1e-4)
    assert values[1] == pytest.approx(values[2], abs=1e-4)
    assert [r[:2] for r in found] == [(0, 6), (1, 6), (2, 6), (3, 0), (3, 2)]
    monkeypatch.setattr(language_model, "COMMON", 1)  # every word is joined
    assert [r[2] for r in scores()] == pytest.approx(values, abs=1e-4)


def test_empty_tables(docs):
    empty = docs.limit(0)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert quality.judge_documents(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert language_model.score_documents(empty, language_model.train_model(empty)).count() == 0


def test_digest_of_decoded_text(docs):
    coded = transducer.encode_and_decode(docs.where("doc_id = 8")).first()
    assert coded["decoded"] == "two</w> words</w>"
    assert hashlib.sha256(coded["decoded"].encode()).hexdigest()


def test_documents_that_share_an_id_stay_unless_they_are_copies(spark):
    texts = [(0, prose(1, 90)), (0, prose(2, 90)), (3, prose(3, 90)), (5, prose(3, 90) + " end"), (5, prose(4, 90)),
             (5, prose(4, 90)), (None, prose(1, 90)), (7, None), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    kept = near_duplicates.keep_one_of_each_class(docs).collect()
    want = [t for k, t in enumerate(texts) if k not in (3, 5)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


@pytest.mark.parametrize("text", [" " * 1_500_000, "a" + " " * 20_000 + "b  c", "x \n" + "\t\u3000" * 5_000 + "\n\n9 ",
                                  "end" + "\n" * 3_000])
def test_long_white_space_has_the_ids_of_the_library(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert byte_bpe(os.environ["TOKENIZER_DIR"]).encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_keys_of_pseudonyms(spark):
    docs = spark.createDataFrame([(1, "1987-02-28 and 1987-02-28")], "doc_id int, text string")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise_documents(docs, "short")
    [own] = pseudonyms.pseudonymise_documents(docs, KEY).collect()
    assert [own] == pseudonyms.pseudonymise_documents(docs, KEY).collect()
    first, second = pseudonyms.pseudonymise_documents(docs).first()["text"].split(" and ")
    assert first == second != "1987-02-28"
