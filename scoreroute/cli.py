"""Run one job from the command line, for example under ``spark-submit``.

    spark-submit --py-files scoreroute.zip scoreroute/cli.py intent_messages \\
        --tables s3://bucket/scores --out s3://bucket/out/messages-2026-03-16

Jobs that write (messages, tables, quarantines) write into ``--out``. Report jobs write their
result there as Parquet. ``--out`` must not exist yet. The session comes from ``getOrCreate()``,
so cluster settings passed to ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoreroute.plans import ingest, messages, reports, state
from scoreroute.sources.sinks import write_table


# Functions of (spark, tables_dir) that are building blocks rather than jobs.
_HELPERS = {"rules_of"}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every batch job by name."""
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for module in (messages, ingest, state, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    jobs["scan_scores"] = jobs.pop("scan_scores_job")
    jobs["write_json_lines"] = jobs.pop("write_json_lines_roundtrip")
    return jobs


def run(spark: SparkSession, job: str, tables_dir: str, out: str) -> str:
    """Run ``job`` over ``tables_dir`` and leave its output in ``out``."""
    fn = available_jobs()[job]
    params = inspect.signature(fn).parameters
    if "out_dir" in params:
        fn(spark, tables_dir, out_dir=out)
    elif "state_dir" in params:
        fn(spark, tables_dir, state_dir=out)
    else:
        write_table(fn(spark, tables_dir), out)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one scoreroute job.")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder; must not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scoreroute-{args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
