"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, distance string, removed string, start string"

# Made-up rows: nothing at all, no text, an empty one, only white space, a repeated row,
# a repeated id, no id, letters and signs beyond ASCII, a very long text.
ODD = [
    (None, None, None, None), (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, "a"),
    (4, "one two three", "en", None), (4, "one two three", "en", None), (4, "another text", "en", "b"),
    (None, "no id here", "de", "b"), (5, "Ünïcode   İ K ſecret é\n\nE", "fr", "b"), (6, "x", "en", "a"),
    (7, "long " * 60_000, "en", "a"),
]


def documents(spark, rows):
    """(doc_id, text[, lang, source]) rows; the columns after n_chars only have names
    that operators use themselves."""
    full = [(*r, *(None, None)[len(r) - 2:], len(r[1] or ""), "x", "y", "z") if len(r) < 4 else (*r, len(r[1] or ""), "x", "y", "z") for r in rows]
    return spark.createDataFrame(full, DOCUMENT)


def components(nodes, linked):
    """The smallest node that links lead to, by plain search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root
