"""Snapshot upserts and incremental runs: idempotent merges and restarts without loss or repeats."""

import datetime as dt
import os

from pyspark.sql import functions as F

from scoreroute.operators.latest import merge_snapshot
from scoreroute.plans.messages import rules_of
from scoreroute.plans import state as state_jobs
from scoreroute.plans.state import commit_run, committed_messages, incremental_messages, read_mark
from scoreroute.sources.tables import read_table
from scoreroute.storage import new_folder


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_merge_rules(spark):
    snap = spark.createDataFrame(
        [(1, {"a": 1.0}, ts(1)), (2, {"a": 2.0}, ts(10)), (3, {"b": float("nan")}, ts(1)), (4, None, ts(1))],
        "epk_id long, calibrated_score_array map<string,double>, updated_at timestamp",
    )
    batch = spark.createDataFrame(
        [
            (1, {"a": 5.0}, ts(3), ts(3)),
            (1, {"a": 6.0}, ts(2), ts(4)),
            (2, {"a": 9.0}, ts(5), ts(5)),
            (3, {"b": float("nan")}, ts(4), ts(4)),
            (4, {}, ts(4), ts(4)),
            (5, {"z": 1.0}, ts(4), ts(4)),
            (None, {"q": 1.0}, ts(4), ts(4)),
        ],
        "epk_id long, calibrated_score_array map<string,double>, scored_at timestamp, ingested_at timestamp",
    )
    merged = {r["epk_id"]: r for r in merge_snapshot(snap, batch).collect()}
    assert merged[1]["calibrated_score_array"] == {"a": 5.0} and merged[1]["updated_at"] == ts(3) and merged[1]["changed"]
    assert merged[2]["calibrated_score_array"] == {"a": 2.0} and not merged[2]["changed"]
    assert merged[3]["updated_at"] == ts(4) and not merged[3]["changed"]
    assert merged[4]["calibrated_score_array"] == {} and merged[4]["changed"]
    assert merged[5]["changed"] and None not in merged
    again = merge_snapshot(merge_snapshot(snap, batch).drop("changed"), batch)
    assert again.where("changed").count() == 0


def test_incremental_runs_resume_from_mark(spark, sf001):
    scores = read_table(spark, sf001, "score_maps", ["epk_id", "calibrated_score_array", "ingested_at"])
    rules = rules_of(spark, sf001)
    state = new_folder(spark, "incremental-test")
    mark = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    cut = int(dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    arrived = F.unix_micros("ingested_at")
    first = incremental_messages(spark, scores.where(arrived <= cut), rules, state, mark)
    run, stored, _ = read_mark(spark, state)
    assert run == 1 and stored <= cut
    second = incremental_messages(spark, scores, rules, state, mark)
    assert read_mark(spark, state)[0] == 2
    third = incremental_messages(spark, scores, rules, state, mark)
    assert third.count() == 0 and read_mark(spark, state)[0] == 2
    items = first.select(F.sum(F.size("data.product_intents"))).first()[0] + second.select(
        F.sum(F.size("data.product_intents"))
    ).first()[0]
    expected = scores.where((arrived > mark) & (F.size("calibrated_score_array") > 0)).select(
        F.sum(F.size("calibrated_score_array"))
    ).first()[0]
    assert items == expected


def test_half_written_mark_does_not_block_the_next_run(spark, sf001):
    scores = read_table(spark, sf001, "score_maps", ["epk_id", "calibrated_score_array", "ingested_at"])
    state = new_folder(spark, "incremental-lost-run")
    # What a run leaves that is lost while it writes its mark: a folder without a finished file.
    os.makedirs(f"{state.removeprefix('file:')}/marks/lost/_temporary/0")
    mark = int(dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert incremental_messages(spark, scores, rules_of(spark, sf001), state, mark).count() > 0
    assert read_mark(spark, state)[0] == 1
    assert incremental_messages(spark, scores, rules_of(spark, sf001), state, mark).count() == 0


def test_overlapping_runs_deliver_each_row_once(spark, monkeypatch):
    scores = spark.createDataFrame(
        [(1, {"a": 1.0}, ts(2)), (2, {"a": 2.0}, ts(3))], "epk_id long, calibrated_score_array map<string,double>, ingested_at timestamp"
    )
    rules = spark.createDataFrame([(1, "a", "X")], "priority int, intent string, system_name string")
    state, others = new_folder(spark, "incremental-overlap"), []
    write = state_jobs.write_json_lines

    def write_while_another_run_commits(messages, path):
        write(messages, path)
        if not others:
            others.append(None)
            others[0] = incremental_messages(spark, scores.where("epk_id = 1"), rules, state, 0)

    monkeypatch.setattr(state_jobs, "write_json_lines", write_while_another_run_commits)
    mine = incremental_messages(spark, scores, rules, state, 0)
    assert [r["key"] for r in others[0].collect()] == [1] and [r["key"] for r in mine.collect()] == [2]
    assert not commit_run(spark, state, 2, 0, None) and read_mark(spark, state)[0] == 2
    assert sorted((r["run"], r["key"]) for r in committed_messages(spark, state).collect()) == [(1, 1), (2, 2)]
    assert [r["key"] for r in committed_messages(spark, state, after_run=1).collect()] == [2]
    assert committed_messages(spark, state, after_run=2).count() == committed_messages(spark, new_folder(spark, "no-runs")).count() == 0
