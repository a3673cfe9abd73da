"""Byte-level BPE tokens of whole texts, with a memory for frequent words."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 100_000


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder of vocabulary files, or the one in TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class ByteBpe(dict):
    """Encoder for a rank file; itself the memory of words and their packed 32-bit ids.

    A word after a single space is cut from the text as the split pattern would
    cut it, so its ids do not depend on its neighbours. Texts with a space
    inside a longer run of white space are encoded as a whole.
    """

    _blank_run = re.compile(r"\s \s")
    # White space as the split pattern knows it; longer runs would exhaust the stack of its search.
    _long_blank = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._end = np.array([len(ranks)], "<u4").tobytes()

    def _packed(self, text: str) -> bytes:
        ids, at = [], 0
        for run in self._long_blank.finditer(text):
            # The last space goes with what follows it; the others are one piece.
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at:run.start()])
            ids += self._encoding._encode_single_piece(text[run.start():end])
            at = end
        return np.array(ids + self._encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self._packed(" " + word)
        if len(word) <= 40:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        if self._blank_run.search(text):
            return self._packed(text)
        first, *rest = text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the text; the end-of-text marker is one token, a null text has none."""
        if not text:
            return np.empty(0, "<u4")
        if END_OF_TEXT in text:
            packed = self._end.join(self._plain(part) if part else b"" for part in text.split(END_OF_TEXT))
        else:
            packed = self._plain(text)
        return np.frombuffer(packed, "<u4")


@lru_cache(maxsize=2)
def byte_bpe(folder: str) -> ByteBpe:
    """The encoder of ``byte_bpe_50k`` in a folder, loaded once in each process."""
    return ByteBpe(os.path.join(folder, "byte_bpe_50k.tiktoken"))


@lru_cache(maxsize=2)
def sentence_ends(folder: str) -> np.ndarray:
    """For each token id, whether a sentence or line can end after it."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines]
    return np.array([t.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n")) for t in tokens] + [True])
