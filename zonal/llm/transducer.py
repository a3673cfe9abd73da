"""Streaming BPE encoding with bounded lookahead, and incremental decoding.

Texts are normalised and cut into words as the tokenizer file says. A word is
encoded by applying the merge list. Very long words are streamed: from the merge
list follows how far to the right a merge can depend on the text (the sufficient
lookahead), so tokens that end earlier than that before the end of the buffer
are final and leave it. Memory stays constant, however long the word.

Decoding is a state machine that takes ids in pieces and returns text as soon
as its bytes form whole characters.

Odd input: a null text counts as empty and has no tokens.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.tables import read_table
from zonal.llm.tokens import tokenizer_folder

WORD_END = "</w>"
BUFFER = 4096
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or one from 256 upwards in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file with word ends."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as text:
            spec = json.load(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.letters = byte_letters()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._chunks: dict[str, bytes] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    @cached_property
    def lookahead(self) -> int:
        """Letters to the right of a boundary that can decide whether it is merged away.

        A merge needs its right part. Whether that part forms depends on its own
        letters and on earlier merges that start inside it and reach further right.
        """
        width = {p: len(p.replace(WORD_END, "_")) for pair in self.merges for p in pair}
        reach: dict[str, int] = {}  # by left part, over the merges so far
        most = 1
        for left, right in self.merges:
            bare, size = right.replace(WORD_END, ""), width[right]
            far = size
            for end in range(1, len(bare) + 1):
                for start in range(end):
                    further = reach.get(bare[start:end])
                    if further and end + further > far:
                        far = end + further
            reach[left] = max(reach.get(left, 0), far)
            most = max(most, far)
        return most

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge list: always the earliest merge, and of equal ones the leftmost."""
        return self._merge_short(symbols) if len(symbols) <= 64 else self._merge_long(symbols)

    def _merge_short(self, symbols: list[str]) -> list[str]:
        parts, rank_of, none = list(symbols), self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank_of((parts[k - 1], parts[k]), none)
            if k < len(ranks):
                ranks[k] = rank_of((parts[k], parts[k + 1]), none)
        return parts

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a heap, for linear-logarithmic time."""
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        parts: list[str | None] = list(symbols)
        heap = [(rank, k) for k in range(n - 1) if (rank := ranks.get((symbols[k], symbols[k + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            nxt = after[k]
            if parts[k] is None or nxt >= n or ranks.get((parts[k], parts[nxt])) != rank:
                continue
            parts[k] += parts[nxt]
            parts[nxt] = None
            after[k] = after[nxt]
            if after[k] < n:
                before[after[k]] = k
                if (new := ranks.get((parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (new, k))
            if before[k] >= 0 and (new := ranks.get((parts[before[k]], parts[k]))) is not None:
                heapq.heappush(heap, (new, before[k]))
        return [p for p in parts if p is not None]

    def stream_word(self, letters: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, given letter by letter, each as soon as it is final."""
        waiting: list[str] = []
        held = ""
        for letter in letters:
            if held:
                waiting.append(held)
            held = letter  # the last letter carries the word end
            if len(waiting) >= BUFFER + self.lookahead:
                done = 0
                for token in self.merge(waiting):
                    if done + len(token) + self.lookahead > len(waiting):
                        break
                    done += len(token)
                    yield token
                waiting = waiting[done:]
        yield from self.merge([*waiting, held + WORD_END])

    def _word(self, word: str) -> tuple[int, ...]:
        found = self._known.get(word)
        if found is None:
            letters = list(map(self.letters.__getitem__, word.encode("utf-8", "surrogatepass")))
            if len(letters) > BUFFER:
                return tuple(self.ids[t] for t in self.stream_word(letters))
            letters[-1] += WORD_END
            found = tuple(map(self.ids.__getitem__, self.merge(letters)))
            if len(word) <= 40:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[word] = found
        return found

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a stretch without spaces, which nothing around it can change."""
        ids: list[int] = []
        for part in self._special.split(chunk) if "<|" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Lower case is taken letter by letter, without the final form of sigma.
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in self._words.findall(part.lower()):
                ids.extend(self._word(word))
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(chunk) <= 40:
            if len(self._chunks) >= REMEMBERED:
                self._chunks.clear()
            self._chunks[chunk] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text."""
        if not text:
            return np.empty(0, "<i4")
        known = self._chunks.get
        return np.frombuffer(b"".join([
            p if (p := known(c)) is not None else self._chunk(c)
            for c in text.replace("\n", " ").split(" ")]), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by spaces, as the library decodes a file that names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def stream_text(self, pieces: Iterable[Iterable[int]]) -> Iterator[str]:
        """Readable text of ids that arrive in pieces; characters cut between pieces wait."""
        value = {letter: b for b, letter in enumerate(self.letters)}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            out = bytearray()
            for token in map(self.tokens.__getitem__, ids):
                if token in self.special:
                    out += token.encode()
                    continue
                out += bytes(value[c] for c in token.removesuffix(WORD_END))
                if token.endswith(WORD_END):
                    out += b" "
            yield state.decode(bytes(out))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def word_bpe(folder: str) -> WordBpe:
    """The codec of ``word_bpe_49k`` in a folder, loaded once in each process."""
    return WordBpe(os.path.join(folder, "word_bpe_49k.json"))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every text and the text that they decode to: doc_id, ids, decoded."""
    folder = tokenizer_folder(tokenizer_dir)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(folder)
        for batch in batches:
            for part in (batch.slice(k, 250) for k in range(0, batch.num_rows, 250)):
                ids = [codec.encode(t.as_py()) for t in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    pa.array([codec.decode(i.tolist()) for i in ids], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id bigint, ids array<int>, decoded string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every row of ``documents``, and digests of its ids and decoded text."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
