"""Approximate summaries stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from scoreroute.functions.maps import is_finite
from scoreroute.operators.profile import routed_entries
from scoreroute.plans import reports
from scoreroute.plans.messages import rules_of
from scoreroute.sources.tables import read_scores, read_table


def test_entities_per_system_within_five_percent(spark, sf001):
    got = {r["system_name"]: (r["n_entities_est"], r["n_items"]) for r in reports.approx_entities_per_system(spark, sf001).collect()}
    routed = routed_entries(read_scores(spark, sf001), rules_of(spark, sf001))
    exact = {
        r["system_name"]: (r["n"], r["items"])
        for r in routed.groupBy("system_name").agg(F.countDistinct("epk_id").alias("n"), F.count(F.lit(1)).alias("items")).collect()
    }
    assert got.keys() == exact.keys()
    for label, (n, items) in exact.items():
        est, got_items = got[label]
        assert got_items == items
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["intent"]: r for r in reports.approx_score_quantiles(spark, sf001).collect()}
    entries = read_table(spark, sf001, "score_entries", ["entry_id", "intent", "score"]).dropDuplicates(["entry_id"])
    finite = entries.where(F.col("intent").isNotNull() & is_finite(F.col("score")))
    groups = finite.groupBy("intent").agg(F.sort_array(F.collect_list("score")).alias("s")).collect()
    assert {g["intent"] for g in groups} == set(got)
    for g in groups:
        s, row = g["s"], got[g["intent"]]
        n = len(s)
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert v in s
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_intents(spark, sf001):
    got = {r["intent"]: r["est_count"] for r in reports.approx_frequent_intents(spark, sf001).collect()}
    entries = read_table(spark, sf001, "score_entries", ["entry_id", "intent"]).dropDuplicates(["entry_id"])
    total = entries.count()
    exact = {r["intent"]: r["count"] for r in entries.groupBy("intent").count().collect()}
    for intent, c in exact.items():
        if intent is not None and c >= 0.01 * total:
            assert intent in got
    for intent, est in got.items():
        assert intent is not None and exact[intent] >= 0.005 * total
        assert math.fabs(est - exact[intent]) <= 0.005 * total
