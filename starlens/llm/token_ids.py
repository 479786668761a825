"""Token ids of texts by a public word-piece vocabulary."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED = 500_000  # words whose ids a worker keeps at most
LONGEST = 100  # characters of a word that is kept
AT_ONCE = 1_000_000  # characters that are cut into words at a time
SIGNS = string.punctuation.replace("'", "")  # after an apostrophe, letters may belong to it


class Encoder:
    """Encodes texts word by word, each distinct word once.

    The vocabulary drops white space and no token reaches over it, so the ids of
    a text are those of its words in a row.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        ids = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(ids.values()) + 1, bool)
        self.ends[[i for token, i in ids.items() if token.endswith(self.tokenizer.model.end_of_word_suffix or "")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers in a row;
        none for a missing text."""
        found: list[list[bytes]] = []
        waiting, size = [], 0
        for i, text in enumerate(texts):
            found.append([])
            for part in _parts(text or ""):
                waiting.append((i, part.split(" ")))
                size += len(part)
                if size >= AT_ONCE:
                    self._take(waiting, found)
                    waiting, size = [], 0
        self._take(waiting, found)
        return [b"".join(parts) for parts in found]

    def _take(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(set().union(*(words for _, words in waiting)).difference(self.known))
        self._learn(new)
        for i, words in waiting:
            found[i].append(b"".join(map(self.known.__getitem__, words)))
        for word in [word for word in new if len(word) > LONGEST]:
            self.known.pop(word, None)
            self.known.pop(word.rstrip(SIGNS), None)

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, those of letters in one go: each of them ends with a token
        that is marked as a word's end.  Signs after the letters are tokens of their own,
        so words that differ only in these are encoded once."""
        stems = [stem if (stem := word.rstrip(SIGNS)).isalpha() else word for word in words]
        known, new = self.known, set(stems).difference(self.known)
        signs = self._one_by_one({word[len(stem):] for word, stem in zip(words, stems, strict=True)})
        known.update(self._in_a_row([stem for stem in new if stem.isalpha()]))
        known.update(self._one_by_one(new.difference(known)))
        for word, stem in zip(words, stems, strict=True):
            if word != stem:
                known[word] = known[stem] + signs[word[len(stem):]]

    def _one_by_one(self, parts: set[str]) -> dict[str, bytes]:
        made = self.tokenizer.encode_batch_fast(list(parts), add_special_tokens=False)
        return {part: np.array(m.ids, "<u4").tobytes() for part, m in zip(parts, made, strict=True)}

    def _in_a_row(self, stems: list[str]) -> dict[str, bytes]:
        found = {}
        for i in range(0, len(stems), 1000):
            some = stems[i:i + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(some):  # else a letter has become several signs in lower case
                raw, at = ids.tobytes(), [0, *(4 * ends).tolist()]
                found.update(zip(some, map(raw.__getitem__, map(slice, at, at[1:])), strict=True))
        return found


def _parts(text: str) -> Iterator[str]:
    """A text in parts of bounded length, cut at spaces."""
    text, at = text.replace("\n", " "), 0
    while len(text) - at > AT_ONCE and (cut := text.find(" ", at + AT_ONCE)) >= 0:
        yield text[at:cut]
        at = cut + 1
    yield text[at:] if at else text


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """A worker's encoder, which stays for its next tasks."""
    return Encoder(vocabulary)


def word_vocabulary(path: str | None = None) -> str:
    """A vocabulary file; the default is word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(text: str | Column = "text", longest: int = 2048, end: int = 0, path: str | None = None) -> Column:
    """Each text's ids, then the id ``end``, in pieces of ``longest`` ids: an array of
    binary values with 32 bits an id.  A missing text has the end only."""
    vocabulary, last = word_vocabulary(path), np.array([end], "<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series) -> pd.Series:
        made = (ids + last for ids in encoder(vocabulary).encode(texts))
        return pd.Series([[ids[i:i + 4 * longest] for i in range(0, len(ids), 4 * longest)] for ids in made], dtype=object)

    # So called, a text is encoded once, and not again for each column made from it.
    return pieces.asNondeterministic()(text)
