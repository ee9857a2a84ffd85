"""Jobs over the score log through time, against plain Python over the same rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
from pyspark.sql import functions as F

from scoreroute.functions.maps import explode_scores
from scoreroute.operators.history import scores_as_of
from scoreroute.operators.leaders import leading_intent_changes
from scoreroute.operators.shifts import score_shifts
from scoreroute.operators.together import intents_together
from scoreroute.plans import reports
from scoreroute.sources.tables import read_table
from tests.compare import diff, spark_rows

ENTRY = "entry_id long, epk_id long, intent string, score double, scored_at timestamp, ingested_at timestamp"


def test_busy_entities_find_the_same_scores(spark, sf001):
    maps = read_table(spark, sf001, "score_maps")
    items, entries = explode_scores(maps, keep=("scored_at",)), read_table(spark, sf001, "score_entries")
    whole, in_hours = scores_as_of(items, entries, min_hot_share=1.0), scores_as_of(items, entries, min_hot_share=0.0005)
    a, b = spark_rows(whole, whole.columns), spark_rows(in_hours, whole.columns)
    assert a == b, diff(a, b)


def test_busy_entities_have_the_same_leaders(spark, sf001):
    entries = read_table(spark, sf001, "score_entries")
    whole, in_hours = leading_intent_changes(entries, min_hot_share=1.0), leading_intent_changes(entries, min_hot_share=0.0005)
    a, b = spark_rows(whole, whole.columns), spark_rows(in_hours, whole.columns)
    assert a == b, diff(a, b)


def test_sketches_stay_within_their_bounds(spark, sf001):
    rows = duckdb.sql(f"""
        SELECT intent, (scored_at AT TIME ZONE 'UTC')::DATE AS day, epk_id, score
        FROM (SELECT DISTINCT ON (entry_id) * FROM '{sf001}/score_entries.parquet') WHERE intent IS NOT NULL AND isfinite(score)""").fetchall()
    by_day = defaultdict(list)
    for intent, day, epk_id, score in rows:
        by_day[intent, day].append((epk_id, score))
    days = sorted({day for _, day in by_day})
    every = [days[0] + dt.timedelta(i) for i in range((days[-1] - days[0]).days + 1)]
    want = {}
    for intent in {i for i, _ in by_day}:
        for last in every:
            found = [r for i in range(7) for r in by_day.get((intent, last - dt.timedelta(i)), [])]
            if found:
                want[intent, last] = found
    got = reports.score_sketches(spark, sf001).collect()
    assert {(r.intent, r.last_day) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        found = want[r.intent, r.last_day]
        scores, entities = np.sort([s for _, s in found]), len({e for e, _ in found if e is not None})
        assert r.n_scores == len(found)
        assert r.n_entities_est == entities if entities < 100 else abs(r.n_entities_est - entities) <= 0.05 * entities
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(scores, value, "left") + 1, np.searchsorted(scores, value, "right")
            slack = max(1, 0.01 * len(scores))
            assert high >= low and low - slack <= q * len(scores) <= high + slack, (r, q)


def plain_shifts(days):
    """Cuts of ``[(day, scores)]`` by comparing all pairs."""
    best = (0.0, None)
    for cut in range(1, len(days)):
        early, late = (np.concatenate([s for _, s in part]) for part in (days[:cut], days[cut:]))
        a, b = len(early), len(late)
        u = (late[:, None] > early).sum() + (late[:, None] == early).sum() / 2
        z = (u - a * b / 2) / math.sqrt(a * b * (a + b + 1) / 12)
        if abs(z) > abs(best[0]):
            best = (z, cut)
    z, cut = best
    return [] if cut is None or abs(z) < 3 else [(days[cut][0], z), *plain_shifts(days[:cut]), *plain_shifts(days[cut:])]


def test_shifts_equal_all_pairs(spark):
    rng, start, rows, want = random.Random(2), dt.date(2026, 3, 2), [], {}
    for intent, levels in {"steps": [0, 0, 0, 5, 5, 5, -4, -4], "flat": [1] * 8, "late": [0] * 6 + [math.inf], "one": [3]}.items():
        days = []
        for i, level in enumerate(levels):
            scores = [round(rng.gauss(level, 2)) if math.isfinite(level) else level for _ in range(rng.randint(5, 60))]
            days.append((start + dt.timedelta(2 * i), np.array(scores, float)))
            rows += [(intent, float(s), dt.datetime(2026, 3, 2, 23, 59) + dt.timedelta(2 * i)) for s in scores]
        want[intent] = plain_shifts(days)
    rows += [(None, 1.0, rows[0][2]), ("steps", None, rows[0][2]), ("steps", math.nan, rows[0][2])]
    log = spark.createDataFrame(rows, "intent string, score double, scored_at timestamp")
    found = defaultdict(dict)
    # Few and many ranges of scores give the same pairs.
    for partitions in ("1", "40"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for r in score_shifts(log).collect():
            found[partitions][r.intent, r.day] = round(r.z, 9)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found["1"] == found["40"] == {(i, d): round(z, 9) for i, cuts in want.items() for d, z in cuts} and len(want["steps"]) >= 2
    assert score_shifts(log.limit(0)).count() == 0


def test_sets_of_intents_equal_counting(spark):
    rng = random.Random(1)
    held = {e: {i for i, p in (("a", 0.5), ("A", 0.3), ("", 0.2), ("é", 0.1), ("b", 0.04)) if rng.random() < p} for e in range(150)}
    rows = [(e, i) for e, intents in held.items() for i in intents] * 2 + [(None, "a"), (None, "b")]
    counts = Counter(s for intents in held.values() for n in range(2, 6) for s in combinations(sorted(intents), n))
    entities = sum(1 for intents in held.values() if intents)
    for percent in (2, 20):
        got = {tuple(r.intents): r.n_entities for r in intents_together(spark.createDataFrame(rows, "epk_id long, intent string"), percent).collect()}
        assert got == {s: n for s, n in counts.items() if 100 * n >= percent * entities}
    assert intents_together(spark.createDataFrame([], "epk_id long, intent string")).count() == 0
