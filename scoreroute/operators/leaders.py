"""The intent that leads each entity, followed through time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreroute.functions.maps import is_finite
from scoreroute.functions.time import MICROS_PER_HOUR, floor_div
from scoreroute.operators.history import busiest_entities

CHANGES = pa.schema([("epk_id", pa.int64()), ("at", pa.int64()), ("previous_intent", pa.string()), ("intent", pa.string()), ("score", pa.float64())])


def changes_in_order(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Changes of the leader over ``(epk_id, part, at, intent, score)`` rows in that order.

    A part starts with the scores already in force (``at`` is None); they set its first leader without being a change.
    Only one entity's current scores are held at a time.
    """
    for (entity, _), part in groupby(rows, itemgetter(0, 1)):
        in_force, leader = {}, None
        for at, moment in groupby(part, itemgetter(2)):
            new = {intent: score for *_, intent, score in moment}
            in_force |= new
            # All scores are compared only when the leader's own score changes.
            rivals = in_force if leader is None or leader in new else {leader, *new}
            best = min((i for i in rivals if in_force[i] is not None), key=lambda i: (-in_force[i], i), default=None)
            if best != leader and at is not None:
                yield entity, at, leader, best, in_force.get(best)
            leader = best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for some in batched(changes_in_order(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), CHANGES.types)], schema=CHANGES)


def _in_force_before_parts(moments: DataFrame) -> DataFrame:
    """For each part of an entity's time, the last score of every intent from the parts before."""
    last = moments.groupBy("epk_id", "intent", "part").agg(F.max_by("score", "at").alias("score"))
    until = F.lead("part").over(Window.partitionBy("epk_id", "intent").orderBy("part"))
    parts = last.groupBy("epk_id").agg(F.collect_set("part").alias("parts"))
    later = F.filter("parts", lambda p: (p > F.col("part")) & (F.col("until").isNull() | (p <= F.col("until"))))
    ranges = last.withColumn("until", until).join(parts, "epk_id")
    return ranges.select("epk_id", F.explode(later).alias("part"), F.lit(None).cast("long").alias("at"), "intent", "score")


def leading_intent_changes(entries: DataFrame, min_hot_share: float = 0.001) -> DataFrame:
    """``epk_id, changed_at, previous_intent, intent, score``: each change of an entity's leading intent.

    The largest finite score in force leads; ties go to the first intent in binary order. Scores of one ``scored_at`` take effect together,
    and of several for one intent the one that arrived last counts, then the largest ``entry_id``. ``intent`` is NULL when none leads any more.
    Rows without an entity or intent are left out, and redelivered copies change nothing. Sorted rows are read once. The time of an entity
    that holds ``min_hot_share`` of all rows is cut into hours that start from the scores in force, so no task reads all of its rows.
    """
    known = entries.where("epk_id is not null and intent is not null")
    hot = busiest_entities(known, min_hot_share)
    last = F.max(F.struct("ingested_at", "entry_id", "score")).alias("last")
    moments = known.groupBy("epk_id", "intent", F.unix_micros("scored_at").alias("at")).agg(last)
    part = F.when(F.col("epk_id").isin(hot), floor_div(F.col("at"), MICROS_PER_HOUR)).otherwise(0).cast("long")
    moments = moments.select("epk_id", part.alias("part"), "at", "intent", F.when(is_finite(F.col("last.score")), F.col("last.score")).alias("score"))
    rows = moments.unionByName(_in_force_before_parts(moments.where(F.col("epk_id").isin(hot)))) if hot else moments
    in_order = rows.repartition("epk_id", "part").sortWithinPartitions("epk_id", "part", "at")
    changes = in_order.mapInArrow(_sweep, "epk_id long, at long, previous_intent string, intent string, score double")
    return changes.select("epk_id", F.timestamp_micros("at").alias("changed_at"), "previous_intent", "intent", "score")
