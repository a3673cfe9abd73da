"""How far the sources of each language differ in their words.

Words repeat, and so do the chunks of text between white space. The audit uses that:

1. Each document's chunks are counted. A task sends one row per language and chunk, with
   a count for every document that holds it; from ``LEAST_DOCUMENTS`` documents on, which
   is all that matters about them, with a count for every source instead.
2. Rows are dealt out and sorted by chunk, so all counts of a chunk meet in one task. They
   are merged, and the chunk is split into terms, which take its place.
3. Terms are merged in the same way over all their chunks. Each language keeps the terms
   that at least ``LEAST_DOCUMENTS`` of its documents hold.

A term is a run of letters A-Z, a-z and characters beyond ASCII, in lower case as far as
A-Z goes. From the counts follow smoothed shares in parts per billion, in whole numbers:
``1 + 1e9 * (count + 2) div (all counts + 2 * terms)``. Two shares p and q are
``(p - q)^2 div (p + q)`` apart; two sources are the sum of that over all terms apart.

A merged row holds fewer than ``LEAST_DOCUMENTS`` documents or one count per source, so the
most frequent word needs no more memory than others. The driver holds one row per language
and source. The result has a row for every two sources of a language, so it suits sources
in the thousands, not one per web page.

Odd input: a null text, language or source counts as an empty one; sources without terms
take part with no counts; a language without kept terms has only zeros; repeated rows and
ids are documents of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.tables import read_table
from zonal.session import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Distinct chunks and counts that a task gathers before it sends them, and rows that it sends at once.
GATHERED_CHUNKS, GATHERED_COUNTS, SENT = 500_000, 4_000_000, 50_000

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# A row per language and word (a chunk, later a term). Its entries are the occurrences in one
# document each, or, where ``holders`` is negative, in one source each.
COUNTS = "lang int, word binary, sources array<int>, holders array<bigint>, times array<bigint>"
NAMES = ["lang", "word", "sources", "holders", "times"]


def _added(word: np.ndarray, source: np.ndarray, holder: np.ndarray, times: np.ndarray) -> tuple:
    """Entries sorted by word, the occurrences of each word and holder added up."""
    order = np.lexsort((holder, word))
    word, source, holder, times = (c[order] for c in (word, source, holder, times))
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (holder[1:] != holder[:-1])][:len(word)])
    return word[first], source[first], holder[first], np.add.reduceat(times, first) if len(first) else times


def _by_source(word: np.ndarray, source: np.ndarray, holder: np.ndarray, least: int) -> np.ndarray:
    """Holders, with sources in place of documents for words that ``least`` documents or more hold."""
    many = np.bincount(word[holder >= 0], minlength=word.max(initial=-1) + 1) >= least
    many[word[holder < 0]] = True
    return np.where(many[word], -1 - source, holder)


def _rows(lang: pa.Array, words: pa.Array, word: np.ndarray, *entries: np.ndarray) -> pa.RecordBatch:
    """Rows of COUNTS from entries sorted by ``word``, the position in ``words``."""
    ends = pa.array(np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(values, kind))
             for values, kind in zip(entries, (pa.int32(), pa.int64(), pa.int64()))]
    return pa.RecordBatch.from_arrays([lang, words, *lists], names=NAMES)


def _entries(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, source, holder and occurrences of every entry."""
    sizes = rows.column("times").value_lengths().to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), *(rows.column(c).flatten().to_numpy() for c in NAMES[2:])


class _Numbers(dict):
    """Numbers the words of a language; ``names`` and ``langs`` list those of all languages."""

    def __init__(self, lang: int, names: list[bytes], langs: list[int]):
        super().__init__()
        self._lang, self._names, self._langs = lang, names, langs

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self._names)
        self._names.append(word)
        self._langs.append(self._lang)
        return number


def _count_chunks(numbers: dict[tuple[str, str], tuple[int, int]], least: int):
    """Chunks of the documents in a task; ``numbers``: those of each language and source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, langs, words, held, size = [], [], {}, [], 0
        doc = TaskContext.get().partitionId() << 33

        def gathered() -> Iterator[pa.RecordBatch]:
            found, times, docs, sources = zip(*held)
            sizes = [len(f) for f in found]
            word, source, holder = np.concatenate(found), np.repeat(sources, sizes), np.repeat(docs, sizes)
            rows = _rows(pa.array(langs, pa.int32()), pa.array(names, pa.binary()), *_added(
                word, source, _by_source(word, source, holder, least), np.concatenate(times)))
            yield from (rows.slice(k, SENT) for k in range(0, rows.num_rows, SENT))

        for batch in batches:
            keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            for key, text in zip(keys, batch.column("text").cast(pa.large_binary())):
                lang, source = numbers[key]
                if lang not in words:
                    words[lang] = _Numbers(lang, names, langs)
                chunks = text.as_py().split()
                held.append((*np.unique(np.fromiter(map(words[lang].__getitem__, chunks), np.int64, len(chunks)),
                                        return_counts=True), doc, source))
                size += len(held[-1][0])
                doc += 1
                if size >= GATHERED_COUNTS or len(names) >= GATHERED_CHUNKS:
                    yield from gathered()
                    names, langs, words, held, size = [], [], {}, [], 0
        if names:
            yield from gathered()
    return count


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One row per language and word, from batches sorted by both."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        [rows] = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches() or [batch]
        if not rows.num_rows:
            continue
        lang, word = rows.column("lang"), rows.column("word")
        keys = np.array([lang.to_numpy(), word.dictionary_encode().indices.to_numpy()])
        new = np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        row, source, holder, times = _entries(rows)
        number, source, holder, times = _added((np.cumsum(new) - 1)[row], source, holder, times)
        turned = _by_source(number, source, holder, least)
        if (turned != holder).any():
            number, source, holder, times = _added(number, source, turned, times)
        first = pa.array(np.flatnonzero(new))
        merged = _rows(lang.take(first), word.take(first), number, source, holder, times)
        yield merged.slice(0, len(first) - 1)  # the last word may go on in the next batch
        rest = [merged.slice(len(first) - 1)]
    yield from rest


def _split_chunks(least: int):
    """Merge the rows of each chunk and put its terms in its place."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, terms = None, {}
        for rows in _merge(batches, least):
            row, found, often = [], [], []
            for k, chunk in enumerate(rows.column("word").to_pylist()):
                if chunk != last:  # languages of the same chunk follow one another
                    last, terms = chunk, Counter(t.lower() for t in TERM.findall(chunk))
                row += [k] * len(terms)
                found += terms
                often += terms.values()
            rows = rows.take(pa.array(row, pa.int64()))
            entry, source, holder, times = _entries(rows)
            yield _rows(rows.column("lang"), pa.array(found, pa.binary()), entry, source, holder,
                        times * np.array(often, np.int64)[entry])
    return split


def _merge_terms(least: int):
    return lambda batches: _merge(batches, least)


def _share(times: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """Smoothed shares in parts per billion, by long division to stay within 64 bits."""
    whole = total + 2 * n_terms
    share, rest = np.divmod(times + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return 1 + share


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(first: np.ndarray, totals: np.ndarray, n_terms: np.ndarray):
    """Distances of sources, summed over the terms of a task, and terms that mark a source.

    first: number of the first source of each language, and of all sources.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy()
            row, source, _, times = _entries(batch)
            for lang in np.unique(langs).tolist():
                own, mine = np.flatnonzero(langs == lang), langs[row] == lang
                total = totals[first[lang]:first[lang + 1]]
                counts = np.zeros((len(own), len(total)), np.int64)
                counts[np.searchsorted(own, row[mine]), source[mine] - first[lang]] = times[mine]
                p = _share(counts, total, n_terms[lang])
                q = _share(counts.sum(axis=1), total.sum(), n_terms[lang])[:, None]
                both = sums.setdefault(lang, np.zeros((len(total),) * 2, np.int64))
                for k in range(len(total) - 1):
                    both[k, k + 1:] += _apart(p[:, k:k + 1], p[:, k + 1:]).sum(axis=0)
                term, marked = np.nonzero((counts > 0) & (p > q))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marked + first[lang]), pa.nulls(len(term), pa.int64()),
                     batch.column("word").take(pa.array(own[term])), pa.array(_apart(p, q)[term, marked])],
                    names=["a", "b", "term", "value"])
        for lang, both in sums.items():
            a, b = np.triu_indices(len(both), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a + first[lang]), pa.array(b + first[lang]), pa.nulls(len(a), pa.binary()),
                 pa.array(both[a, b])], names=["a", "b", "term", "value"])
    return compare


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far sources are apart, and by which terms each stands out: lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources of the language (``item``) by their distance from the
    source. Part ``term`` ranks the ``top`` terms that are more frequent in the source than in its language.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    pairs = [tuple(r) for r in docs.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    langs = {lang: k for k, lang in enumerate(dict(pairs))}
    lang_of = np.array([langs[lang] for lang, _ in pairs], np.int64)
    numbers = {pair: (int(lang_of[k]), k) for k, pair in enumerate(pairs)}

    chunks = docs.mapInArrow(_count_chunks(numbers, least), COUNTS)
    terms = chunks.repartition("word").sortWithinPartitions("word", "lang").mapInArrow(_split_chunks(least), COUNTS)
    terms = terms.repartition("lang", "word").sortWithinPartitions("lang", "word").mapInArrow(
        _merge_terms(least), COUNTS)
    kept = stored(terms.where("holders[0] < 0"), "kept-terms")

    n_terms, totals = np.zeros(len(langs), np.int64), np.zeros(len(pairs), np.int64)
    for lang, n in kept.groupBy("lang").count().collect():
        n_terms[lang] = n
    for number, n in kept.select(F.explode(F.arrays_zip("sources", "times")).alias("e")).groupBy("e.sources").agg(
            F.sum("e.times")).collect():
        totals[number] = n
    first = np.searchsorted(lang_of, np.arange(len(langs) + 1))
    compared = stored(kept.mapInArrow(_compare(first, totals, n_terms), "a bigint, b bigint, term binary, value bigint"),
                      "compared-sources")

    sources = docs.sparkSession.createDataFrame(
        [(k, int(lang_of[k]), *pair) for k, pair in enumerate(pairs)],
        "number bigint, lang_number bigint, lang string, source string")
    other = sources.select(F.col("number").alias("other"), "lang_number", F.col("source").alias("item"))
    sums = compared.where("b is not null").groupBy("a", "b").agg(F.sum("value").alias("value"))
    sums = sums.select(F.col("a").alias("number"), F.col("b").alias("other"), "value").union(
        sums.select("b", "a", "value"))
    apart = sources.join(other, "lang_number").where("number <> other").join(sums, ["number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    marks = sources.join(compared.where("b is null").withColumnRenamed("a", "number"), "number").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return apart.withColumn("rank", F.row_number().over(order)).union(
        marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of ``documents`` and the terms that mark each of them."""
    return source_divergence(read_table(spark, data_dir, "documents"))
