import hashlib
import random
import re

import numpy as np
import pytest

from starlens.llm import fill_middle

from .helpers import ODD, documents

# What a unit is, as a pattern to compare with.
PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+", "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+", "character": r"(?s:.)"}


def test_ranks_equal_counting():
    draw = random.Random(1)
    for size in (0, 1, 63, 64, 65, 127, 128, 1000):
        classes = np.array([draw.choice([0, 0, 1, 2, 3]) for _ in range(size)], np.uint8)
        matrix = fill_middle.WaveletMatrix(classes)
        for end in {0, size, *(draw.randint(0, size) for _ in range(30))}:
            assert [matrix.rank(k, end) for k in range(4)] == [int((classes[:end] == k).sum()) for k in range(4)]


@pytest.mark.parametrize("unit", PATTERNS)
def test_cuts_stand_between_units(unit):
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choice("ab é.\n \n字😀!\t") for _ in range(draw.randrange(40)))
        units = re.findall(PATTERNS[unit], text)
        assert "".join(units) == text
        low, high = draw.randrange(1 << 32), draw.randrange(1 << 32)
        a, b = sorted((low % (len(units) + 1), high % (len(units) + 1)))
        assert fill_middle.cuts(text, low, high, unit) == (len(units), len("".join(units[:a])), len("".join(units[:b])))


def expected(doc_id, text):
    """The sample by plain string work."""
    text, units = text or "", re.findall(PATTERNS["line"], text or "")
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_string_work_and_restore(spark):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choice(["one ", "\n", "<", "S", ">", "P>", "<M", "é", "😀", "\r\n", "word"]) for _ in range(draw.randrange(60))), "en", "a") for i in range(400)]
    rows += [*ODD, (900, "with <S> inside\nit\n", "en", "a"), (901, "no end", "en", "a"), (902, "\n" * 50_000, "en", "a")]
    docs = documents(spark, rows)
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == [*docs.columns, "units", "form", "prefix_chars", "middle_chars", "output"]
    found = made.select("doc_id", "text", "units", "form", "prefix_chars", "middle_chars", "output", fill_middle.restored().alias("back")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r[2:7]) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_rate_and_form_shares(spark):
    docs = documents(spark, [(i, "a b\nc d\n", "en", "a") for i in range(4000)])
    forms = fill_middle.fill_in_middle(docs, unit="word", rate=60, suffix_first=25).groupBy("form").count().collect()
    shares = {r["form"]: r["count"] / 4000 for r in forms}
    assert abs(shares["plain"] - 0.4) < 0.03 and abs(shares["spm"] - 0.15) < 0.03
