"""Turn texts into fill-in-the-middle samples.

A text is cut at two random places between lines (or words, sentences, characters)
into prefix, middle and suffix, and put together again with the middle last, so
that a model learns to fill a gap from both sides.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classes of characters; a unit ends after a character of one of its classes.
OTHER, BLANK, STOP, NEWLINE = range(4)
UNITS = {"line": (NEWLINE,), "sentence": (STOP, NEWLINE), "word": (BLANK, NEWLINE), "character": (OTHER, BLANK, STOP, NEWLINE)}
CLASSES = np.array([{"\n": NEWLINE, " ": BLANK, "\t": BLANK, ".": STOP, "!": STOP, "?": STOP}.get(chr(i), OTHER) for i in range(129)], np.uint8)
MARKERS = ("<P>", "<S>", "<M>")


class WaveletMatrix:
    """Counts a class in any part of a sequence of classes, in a few steps however
    long it is.

    A level holds one bit of each class as a bitmap with running counts; on the next
    level the zeros of this one come first, then its ones, both in order.
    """

    def __init__(self, classes: np.ndarray, bits: int = 2):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = classes >> bit & 1
            words = np.packbits(ones, bitorder="little")
            words = np.concatenate([words, np.zeros(8 - len(words) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(classes) - int(before[-1])))
            classes = np.concatenate([classes[ones == 0], classes[ones == 1]])

    def rank(self, kind: int, end: int) -> int:
        """How often a class occurs before ``end``."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ones = [int(before[at >> 6]) + (int(words[at >> 6]) & (1 << (at & 63)) - 1).bit_count() for at in (start, end)]
            start, end = [zeros + n for n in ones] if kind >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


def cuts(text: str, low: int, high: int, unit: str = "line") -> tuple[int, int, int]:
    """The number of units in a text, and the characters before its two cuts.

    Each draw, taken modulo the number of units and one, says how many units come
    before a cut.  What follows the last end of a unit is a unit too.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    matrix = WaveletMatrix(CLASSES[np.minimum(codes, 128)])
    ended = lambda at: sum(matrix.rank(kind, at) for kind in UNITS[unit])
    size = len(codes)
    units = ended(size) + (size > 0 and ended(size) == ended(size - 1))
    places = sorted(min(bisect_left(range(size + 1), draw % (units + 1), key=ended), size) for draw in (low, high))
    return units, places[0], places[1]


def fill_in_middle(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """The documents with ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.

    Of 100 documents about ``rate`` are rearranged, and of these ``suffix_first`` begin
    with the suffix (form spm, the others psm).  Empty and missing texts, and those
    that hold a marker themselves, stay as they are (form plain, no cuts).  All draws
    come from the seed and doc_id, so repeated rows are cut alike; a missing id draws
    as an empty one.  Columns of the five names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")

    @F.pandas_udf("units bigint, first bigint, second bigint")
    def places(texts: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        found = [cuts(t, a, b, unit) for t, a, b in zip(texts, low.tolist(), high.tolist(), strict=True)]
        return pd.DataFrame(found, columns=["units", "first", "second"], dtype="int64")

    rows = docs.drop("units", "form", "prefix_chars", "middle_chars", "output")
    found = rows.withColumns({"_text": F.coalesce("text", F.lit("")), "_digest": digest})
    found = found.withColumn("_cut", places.asNondeterministic()("_text", draw(0), draw(1)))
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    marked = F.contains("_text", F.lit(MARKERS[0])) | F.contains("_text", F.lit(MARKERS[1])) | F.contains("_text", F.lit(MARKERS[2]))
    form = (F.when((F.col("_text") == "") | marked | (draw(2) % 100 >= rate), "plain")
            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    prefix, suffix = F.substring("_text", F.lit(1), first), F.substring("_text", second + 1, F.length("_text"))
    middle = F.substring("_text", first + 1, second - first)
    p, s, m = map(F.lit, MARKERS)
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.col("_text")))
    moved = F.col("form") != "plain"
    return found.withColumn("form", form).select(
        *rows.columns, F.col("_cut.units").alias("units"), "form", F.when(moved, F.col("_cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text from which a sample was made."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKERS), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))
