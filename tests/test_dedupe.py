"""Exact-repeat removal for rows holding maps."""

import datetime as dt

from pyspark.sql import functions as F

from scoreroute.operators.dedupe import dedupe_by_key, dedupe_score_maps

T0 = dt.datetime(2026, 3, 2, 1)


def rows_df(spark, rows):
    df = spark.createDataFrame(rows, "epk_id bigint, keys array<string>, vals array<double>, scored_at timestamp, ingested_at timestamp")
    m = F.when(F.col("keys").isNull(), F.lit(None)).otherwise(F.map_from_arrays("keys", "vals"))
    return df.select("epk_id", m.alias("calibrated_score_array"), "scored_at", "ingested_at")


def test_map_rows(spark):
    nan = float("nan")
    rows = [
        (1, ["a", "b"], [nan, None], T0, T0),
        (1, ["a", "b"], [nan, None], T0, T0),  # exact repeat: NaN equals NaN, NULL equals NULL
        (1, ["b", "a"], [None, nan], T0, T0),  # same entries, other order: not a repeat
        (None, [], [], T0, T0),
        (None, [], [], T0, T0),  # repeat with NULL id and empty map
        (None, None, None, T0, T0),  # NULL map differs from the empty map
        (2, ["a"], [1.0], T0, T0),
        (2, ["a"], [1.0], T0, T0 + dt.timedelta(seconds=1)),  # differs in ingested_at
    ]
    out = dedupe_score_maps(rows_df(spark, rows))
    assert out.count() == 6
    assert out.columns == ["epk_id", "calibrated_score_array", "scored_at", "ingested_at"]


def test_entries_by_id(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "entry_id long, intent string")
    assert sorted(r["entry_id"] for r in dedupe_by_key(df).collect()) == [1, 2]
