"""Publishing writes all seven datasets, empty ones included, and a re-run
replaces them."""

from __future__ import annotations

import glob
import json
import os

from starlens.__main__ import main as cli
from starlens.plans.publish import DATASETS, publish_reports
from starlens.schemas import COMPACT_REPO
from starlens.sources import tables


def dataset_lines(root, name):
    lines = []
    for path in glob.glob(os.path.join(root, name, "part-*.json")):
        with open(path, encoding="utf-8") as f:
            lines += [json.loads(line) for line in f if line.strip()]
    return lines


def test_publish_twice_replaces(spark, sf01, tmp_dir):
    repos = tables.repo_snapshot(spark, sf01)
    first = {r["dataset"]: r["row_count"] for r in publish_reports(repos, tmp_dir).collect()}
    second = {r["dataset"]: r["row_count"] for r in publish_reports(repos, tmp_dir).collect()}
    assert set(first) == set(DATASETS) and first == second
    for name in DATASETS:
        lines = dataset_lines(tmp_dir, name)
        assert len(lines) == first[name]
        keys = {tuple(sorted(o)) for o in lines}
        assert len(keys) <= 1  # every line carries every column key


def test_empty_results_still_create_datasets(spark, tmp_dir):
    # A made-up table whose rows have no language, so every strict dataset is empty.
    repos = spark.createDataFrame([(1, "a/b", None, 2020, ["x"], 5, 1, "", 0, 0, 0)], COMPACT_REPO)
    counts = {r["dataset"]: r["row_count"] for r in publish_reports(repos, tmp_dir, "strict").collect()}
    assert counts == {name: 0 for name in DATASETS}
    for name in DATASETS:
        assert os.path.isdir(os.path.join(tmp_dir, name))


def test_command_line_runs_a_job(sf01, tmp_dir, capsys):
    assert cli(["--list"]) == 0
    assert "growth_rates" in capsys.readouterr().out
    assert cli(["year_totals", sf01, "--save", os.path.join(tmp_dir, "totals"), "--format", "json"]) == 0
    assert glob.glob(os.path.join(tmp_dir, "totals", "part-*.json"))
