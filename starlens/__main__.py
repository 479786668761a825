"""Command line: run one job over a folder of tables.

    python -m starlens --list
    python -m starlens growth_rates /data/tables --show 20
    python -m starlens report_publish /data/tables --out /data/published
    python -m starlens top_per_cohort /data/tables --save /data/results/top --format parquet

``--out`` is passed to jobs that write (publishing, ingests, upserts,
exports, loads); ``--save`` writes any job's result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starlens.plans import jobs
from starlens.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--save", help="write the job's result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    job = registry[args.job]
    spark = build_session(f"starlens-{args.job}", args.master)
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables, **kwargs)
    if args.save:
        result.write.mode("overwrite").format(args.format).save(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
