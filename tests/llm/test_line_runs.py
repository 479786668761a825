import math
import random

from starlens.llm import line_runs

from .helpers import ODD, documents


def plain_removal(rows):
    """Texts without every run of units that occurs earlier, by comparing all runs."""
    seen, left = set(), []
    for _, text in sorted(rows):
        lines, units = text.split("\n"), []
        for i, x in enumerate(lines):
            x = x.strip(" \t\r")
            units += [(i, x, k) for k in range(min(4, math.ceil(len(x.split()) * 4 / 50)))]
        gone = set()
        for i in range(len(units) - 3):
            run = tuple(u[1:] for u in units[i:i + 4])
            gone |= {u[0] for u in units[i:i + 4]} if run in seen else set()
            seen.add(run)
        left.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return left


def test_removes_what_a_plain_comparison_removes(spark):
    draw = random.Random(7)
    lines = ["", " a", "b", "c\r", "d e f", "g " * 14, "h " * 30, "i " * 55, *(f"line {i}" for i in range(12))]
    rows = []
    for i in range(150):
        rows.append((i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(1, 25)))))
    found = line_runs.remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in found] == plain_removal(rows)
    assert any(r.removed for r in found)


def test_long_passage_goes_from_later_documents_only(spark):
    passage = " ".join(f"w{i}" for i in range(55))
    docs = documents(spark, [(3, f"x\n{passage}\ny"), (1, f"{passage}\nz"), (2, "z")])
    assert [r.text for r in line_runs.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [f"{passage}\nz", "z", "x\ny"]


def test_words_are_counted_whatever_parts_them(spark):
    table = "\t".join(f"w{i}" for i in range(60))
    wide = "name" + " " * 60 + "value"
    docs = documents(spark, [(1, f"{table}\na\n{wide}"), (2, f"b\n{table}\nc"), (3, f"d\n{wide}\ne")])
    assert [r.text for r in line_runs.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [f"{table}\na\n{wide}", "b\nc", f"d\n{wide}\ne"]


def test_equal_lines_at_the_top_of_one_document(spark):
    for n in (5, 6, 7):
        text = "\n".join(["a line"] * n)
        found = line_runs.remove_repeated_lines(documents(spark, [(1, text)])).first()
        assert (found.text, found.removed) == ("a line", n - 1)
        assert [found.text] == plain_removal([(1, text)])


def test_odd_rows(spark):
    docs = documents(spark, ODD + ODD)
    found = line_runs.remove_repeated_lines(docs)
    assert set(found.columns) == set(docs.columns)
    assert sorted(map(repr, found.select("doc_id", "text").collect())) == sorted(map(repr, docs.select("doc_id", "text").collect()))
    assert line_runs.remove_repeated_lines(docs.limit(0)).count() == 0
