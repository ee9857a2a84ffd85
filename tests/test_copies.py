"""Comparing stored snapshot copies, and routing rows in place with rule tables of any size."""

import datetime as dt
import math

from scoreroute.operators.copies import differing_parts, entities_to_copy, store_copy
from scoreroute.operators.rules import route_in_place
from scoreroute.plans.messages import rules_of
from scoreroute.sources.tables import read_scores
from scoreroute.storage import new_folder
from tests.compare import diff, spark_rows

NOON = dt.datetime(2026, 3, 2, 12)
SCHEMA = "epk_id long, calibrated_score_array map<string,double>, updated_at timestamp"


def test_only_parts_that_differ_are_read(spark):
    rows = [(i, {"a": float(i), "b": math.nan}, NOON) for i in range(400)] + [(1000, None, NOON), (1001, {}, NOON), (1002, {"x": None}, NOON)]
    turned = [(i, dict(reversed(m.items())) if m else m, t) for i, m, t in rows]
    changed = {7: (7, {"a": 7.5, "b": math.nan}, NOON), 1000: (1000, {}, NOON), 1002: (1002, {"x": None}, NOON + dt.timedelta(hours=1))}
    now = [changed.get(r[0], r) for r in turned] + [(2000, {"a": 1.0}, NOON)]
    paths = [store_copy(spark.createDataFrame(r, SCHEMA), new_folder(spark, "copy"), 64) for r in (rows, turned, now)]
    assert entities_to_copy(spark, paths[1], paths[0]).count() == 0 and differing_parts(spark, paths[1], paths[0]) == []
    got = entities_to_copy(spark, paths[2], paths[0])
    assert sorted((r.epk_id, r.copy_updated_at) for r in got.collect()) == [(7, NOON), (1000, NOON), (1002, NOON), (2000, None)]
    parts = differing_parts(spark, paths[2], paths[0])
    assert 0 < len(parts) <= 4 and "PartitionFilters: [part" in got._jdf.queryExecution().executedPlan().toString()


def test_large_rule_tables_are_joined_with_the_same_result(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        scores, rules = read_scores(spark, f"{data_dir}/{tables}"), rules_of(spark, f"{data_dir}/{tables}")
        small, large = route_in_place(scores, rules), route_in_place(scores, rules, max_rules=10)
        assert "_row" in large._jdf.queryExecution().analyzed().toString() and "_row" not in small._jdf.queryExecution().analyzed().toString()
        a, b = spark_rows(small, small.columns), spark_rows(large, small.columns)
        assert small.schema.simpleString() == large.schema.simpleString() and a == b, diff(a, b)
