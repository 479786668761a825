"""Search items and export lines agree with Python's own JSON parser."""

from __future__ import annotations

import json
from starlens.sources import ndjson, tables


def python_items(pages):
    """Items of every page whose body is an object with an items array."""
    out = {}
    for row in pages.collect():
        try:
            body = json.loads(row["body"]) if row["body"] is not None else None
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("items"), list):
            for pos, item in enumerate(body["items"]):
                out[(row["page_id"], pos)] = (row, item)
    return out


def test_export_lines_hold_the_row_values(spark, sf01):
    snap = tables.repo_snapshot(spark, sf01)
    rows = {r["id"]: r.asDict() for r in snap.collect()}
    for line in ndjson.export_lines(snap).collect():
        assert json.loads(line["line"]) == rows[line["id"]]
