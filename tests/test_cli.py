"""The command-line runner writes each job's output into the folder it is given."""

import tempfile

from scoreroute.cli import available_jobs, run


def test_report_and_writing_jobs(spark, sf001):
    assert {"intent_messages", "routing_coverage", "snapshot_upsert"} <= set(available_jobs())
    root = tempfile.mkdtemp(prefix="cli-")
    coverage = run(spark, "routing_coverage", sf001, f"{root}/coverage")
    assert spark.read.parquet(coverage).count() > 0
    msgs = run(spark, "intent_messages", sf001, f"{root}/messages")
    assert spark.read.json(msgs).count() > 0
