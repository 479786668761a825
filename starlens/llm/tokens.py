"""Token counts by a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import os
import re

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabulary's texts are cut before pairs are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 500_000  # counts by word that a worker keeps at most
LONGEST = 100  # characters of a word whose count is kept
# Runs of white space that are encoded apart: the pattern's look ahead fails on much longer ones.
WIDE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class WordCounts(dict):
    """Tokens of a word with the space before it, counted when first asked for."""

    def __init__(self, ranks: bytes):
        self.encoding, self.spaces = encoding(ranks), encoding(ranks, r"\s+")

    def __missing__(self, word: str) -> int:
        n = self.whole(" " + word)
        if len(word) <= LONGEST:
            if len(self) >= CACHED:
                self.clear()
            self[word] = n
        return n

    def whole(self, text: str) -> int:
        """The length of a text encoded at once.

        The last sign of a run of white space belongs to the word after it.
        """
        n = at = 0
        for run in WIDE.finditer(text):
            end = run.end() - (run.end() < len(text))
            n += len(self.encoding.encode_ordinary(text[at:run.start()])) + len(self.spaces.encode_ordinary(text[run.start():end]))
            at = end
        return n + len(self.encoding.encode_ordinary(text[at:]))

    def tokens(self, text: str | None) -> int:
        """The length of the encoded text.

        No token reaches over a single space between words, so the counts of
        the words add up.  Where white space follows a space, it doesn't stand
        between words, and the text is encoded as a whole.
        """
        if not text:
            return 0
        if re.search(r"\s \s|  | $", text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + sum(map(self.__getitem__, rest))


def vocabulary(path: str | None = None) -> bytes:
    """A rank file; the default is byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoding(ranks: bytes, pattern: str = PIECES) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(text: str | Column = "text", path: str | None = None) -> Column:
    """The number of tokens of each text; 0 if it is missing."""
    ranks, made = vocabulary(path), []

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        if not made:  # once in each task
            made.append(WordCounts(ranks))
        return texts.map(made[0].tokens).astype("int64")

    # So called, a text is encoded once, and not again for each filter on its length.
    return count.asNondeterministic()(text)
