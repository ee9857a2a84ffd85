"""Streaming jobs on small landing files built here: restarts and replays neither lose nor repeat rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from scoreroute.streaming import jobs
from scoreroute.streaming.jobs import PAIR_COUNT_SCHEMA, ROUTED_ITEM_SCHEMA
from scoreroute.streaming.sinks import batch_writer, committed_attempts, compact, current_rows, read_batches

SCORE_DDL = "epk_id bigint, keys array<string>, vals array<double>, scored_at timestamp, ingested_at timestamp"


def land(spark, landing, rows):
    df = spark.createDataFrame(rows, SCORE_DDL).select(
        "epk_id", F.map_from_arrays("keys", "vals").alias("calibrated_score_array"), "scored_at", "ingested_at"
    )
    df.coalesce(1).write.mode("append").parquet(landing)


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


RULES = [(1, "a", "X"), (2, "b", "Y"), (3, "n", None)]


def test_sink_reads_one_attempt_per_batch(spark):
    root = tempfile.mkdtemp(prefix="sink-test-")
    rows = spark.createDataFrame([("X", 1, 2)], "system_name string, epk_id long, n_items long")
    write = batch_writer(root)
    write(rows, 0)
    write(rows, 0)  # a replay of batch 0 after a failure between the write and Spark's commit
    write(rows.withColumn("n_items", F.lit(5).cast("long")), 1)
    assert [b for b, _ in committed_attempts(spark, root)] == [0, 1]
    assert read_batches(spark, root, PAIR_COUNT_SCHEMA).count() == 2
    assert current_rows(spark, root, PAIR_COUNT_SCHEMA, ["system_name", "epk_id"]).first()["n_items"] == 5
    assert compact(spark, root, PAIR_COUNT_SCHEMA, ["system_name", "epk_id"]) == 1
    write(rows.withColumn("epk_id", F.lit(9).cast("long")), 2)
    current = {r["epk_id"]: r["n_items"] for r in current_rows(spark, root, PAIR_COUNT_SCHEMA, ["system_name", "epk_id"]).collect()}
    assert current == {1: 5, 9: 2}
    assert read_batches(spark, root, PAIR_COUNT_SCHEMA).count() == 2


def test_appended_rows_are_compacted_once(spark):
    root = tempfile.mkdtemp(prefix="append-test-")
    rows, write = spark.range(3).toDF("epk_id"), batch_writer(root)
    assert compact(spark, root, rows.schema) is None
    for batch in range(6):
        write(rows.withColumn("epk_id", F.col("epk_id") + 10 * batch), batch)
        if batch in (1, 3):
            assert compact(spark, root, rows.schema) == compact(spark, root, rows.schema) == batch
    found = sorted((r["batch_id"], r["epk_id"]) for r in read_batches(spark, root, rows.schema).collect())
    assert found == sorted((max(b, b // 2 * 2 + 1) if b < 4 else b, 10 * b + i) for b in range(6) for i in range(3))
    # The second base holds only what came after the first.
    assert spark.read.parquet(f"{root}/base/rows/upto=3").count() == 6


def test_messages_and_counts_survive_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    out_msgs, out_counts, out_latest = (tempfile.mkdtemp(prefix=p) for p in ("msgs-", "counts-", "latest-"))
    ck = [tempfile.mkdtemp(prefix="ck-") for _ in range(3)]
    rules = spark.createDataFrame(RULES, "priority int, intent string, system_name string")

    def run():
        for q in (
            jobs.start_intent_messages(jobs.read_score_stream(spark, landing), rules, out_msgs, ck[0]),
            jobs.start_routed_counts(jobs.read_score_stream(spark, landing), rules, out_counts, ck[1]),
            jobs.start_latest_maps(jobs.read_score_stream(spark, landing), out_latest, ck[2]),
        ):
            q.awaitTermination()

    land(spark, landing, [(1, ["b", "a"], [1.0, 2.0], t(2), t(2)), (None, ["z"], [3.0], t(2), t(2))])
    run()
    compact(spark, out_counts, PAIR_COUNT_SCHEMA, ["system_name", "epk_id"])
    compact(spark, out_msgs, ROUTED_ITEM_SCHEMA)
    # Second delivery after the stop: a repeat row, a late row for entity 1 and a new entity.
    land(spark, landing, [(1, ["b", "a"], [1.0, 2.0], t(2), t(3)), (1, ["n"], [4.0], t(1), t(4)), (2, [], [], t(5), t(5))])
    run()
    run()  # nothing new: a restart must not change anything

    msgs = {r["key"]: [(i["intent"], i["score"], i["system_name"]) for i in r["data"]["product_intents"]] for r in jobs.read_intent_messages(spark, out_msgs).collect()}
    assert msgs[1] == [("b", 1.0, "Y"), ("b", 1.0, "Y"), ("n", 4.0, None), ("a", 2.0, "X"), ("a", 2.0, "X")]
    assert msgs[None] == [("z", 3.0, "")]
    assert set(msgs) == {1, None}
    # The second delivery wrote its own three items, not entity 1's whole message again.
    written = read_batches(spark, out_msgs, ROUTED_ITEM_SCHEMA).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in written] == [3, 3]

    counts = {r["system_name"]: (r["n_items"], r["n_entities"]) for r in jobs.read_routed_counts(spark, out_counts).collect()}
    assert counts == {"X": (2, 1), "Y": (2, 1), None: (1, 1), "": (1, 0)}

    latest = {r["epk_id"]: (r["calibrated_score_array"], r["scored_at"]) for r in jobs.read_latest_maps(spark, out_latest).collect()}
    assert latest[1] == ({"b": 1.0, "a": 2.0}, t(2)) and latest[2] == ({}, t(5)) and None not in latest


def test_json_ingest_lands_each_line_once(spark):
    landing = tempfile.mkdtemp(prefix="lines-")
    out = tempfile.mkdtemp(prefix="ingest-")
    ck = tempfile.mkdtemp(prefix="ck-")
    # Lines made up for the test, the broken ones on purpose.
    first = [(1, "f1", '{"epk_id": 1, "calibrated_score_array": {"a": 1.5}}'), (2, "f1", '{"epk_id": "2"}'), (3, "f1", "  ")]
    second = [(4, "f2", '{"epk_id": 4, "calibrated_score_array": {"a": "NaN", "a": 2}}'), (5, "f2", '{"calibrated_score_array": null}')]
    for batch in (first, second):
        spark.createDataFrame(batch, "line_id long, file_name string, line string").coalesce(1).write.mode("append").parquet(landing)
        jobs.start_json_ingest(jobs.read_line_stream(spark, landing), out, ck).awaitTermination()
    jobs.start_json_ingest(jobs.read_line_stream(spark, landing), out, ck).awaitTermination()
    parsed = {r["line_id"]: (r["epk_id"], r["calibrated_score_array"]) for r in jobs.read_ingested(spark, out).collect()}
    assert parsed == {1: (1, {"a": 1.5}), 5: (None, None)}
    bad = {r["line_id"]: r["reason"] for r in jobs.read_ingest_quarantine(spark, out).collect()}
    assert bad == {2: "schema_mismatch", 4: "repeated_map_key"}


def test_silences_show_during_the_stream_and_follow_late_rows(spark):
    landing, out, ck = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "silences-", "ck-"))

    def silences(rows):
        land(spark, landing, rows)
        jobs.start_silence_watch(jobs.read_score_stream(spark, landing), out, ck).awaitTermination()
        return sorted((r.epk_id, r.silent_since, r.resumed_at) for r in jobs.read_silences(spark, out).collect())

    assert silences([(1, ["a"], [1.0], t(1), t(1)), (2, ["a"], [None], t(2), t(2)), (3, [], [], t(1), t(1))]) == []
    # Exactly seven days are no silence yet; rows without an entity or scores still move the time on.
    assert silences([(None, ["a"], [1.0], t(8), t(8)), (2, [], [], t(8), t(8))]) == []
    assert silences([(None, None, None, t(8, 1), t(8, 1))]) == [(1, t(1), None)]
    assert silences([(1, ["a"], [1.0], t(20), t(20))]) == [(1, t(1), t(20)), (2, t(2), None)]
    # Late rows split one silence and undo the other; repeats change nothing.
    assert silences([(1, ["a"], [1.0], t(9), t(21)), (2, ["a"], [1.0], t(9), t(21)), (2, ["a"], [1.0], t(15), t(21)), (1, ["a"], [1.0], t(20), t(21))]) == [(1, t(1), t(9)), (1, t(9), t(20))]
