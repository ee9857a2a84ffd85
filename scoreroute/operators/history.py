"""The score log over time, and against the score maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreroute.functions.time import MICROS_PER_HOUR, floor_div
from scoreroute.operators.latest import latest_scores


def score_history(entries: DataFrame) -> DataFrame:
    """``epk_id, intent, valid_from, valid_to, score``: periods in which an entity's score stayed the same.

    Of several scores at one moment, the one that arrived last counts, then the largest ``entry_id``;
    redelivered copies tie and change nothing. Late rows take their place by ``scored_at``. The last
    period is open (NULL ``valid_to``). Rows without an entity or intent are left out.
    """
    known = entries.where("epk_id is not null and intent is not null")
    last = F.max(F.struct("ingested_at", "entry_id", "score")).alias("last")
    moments = known.groupBy("epk_id", "intent", "scored_at").agg(last)
    # A hot entity spreads over its intents; sorted windows spill and hold one row at a time.
    in_time = Window.partitionBy("epk_id", "intent").orderBy("scored_at")
    before = F.lag(F.struct("last.score")).over(in_time)
    starts = moments.select("epk_id", "intent", "scored_at", "last.score", before.alias("before"))
    starts = starts.where(F.col("before").isNull() | ~F.col("before.score").eqNullSafe(F.col("score")))
    return starts.select(
        "epk_id", "intent", F.col("scored_at").alias("valid_from"), F.lead("scored_at").over(in_time).alias("valid_to"), "score"
    )


def compare_latest(entries: DataFrame, items: DataFrame) -> DataFrame:
    """``epk_id, intent, status, log_score, map_score`` for every pair in the log or the maps.

    ``items`` are map entries with their row's ``scored_at`` and ``ingested_at``; of equally late ones
    the largest score counts (NULL lowest, NaN highest). ``status`` is ``equal``, ``different``,
    ``log_only`` or ``maps_only``.
    """
    log = latest_scores(entries.where("epk_id is not null")).select("epk_id", "intent", F.struct("score").alias("log"))
    last = F.max(F.struct("scored_at", "ingested_at", "score"))
    maps = items.where("epk_id is not null").groupBy("epk_id", "intent").agg(last.alias("map"))
    status = (
        F.when(F.col("map").isNull(), "log_only")
        .when(F.col("log").isNull(), "maps_only")
        .when(F.col("log.score").eqNullSafe(F.col("map.score")), "equal")
        .otherwise("different")
    )
    return log.join(maps, ["epk_id", "intent"], "full").select(
        "epk_id", "intent", status.alias("status"), F.col("log.score").alias("log_score"), F.col("map.score").alias("map_score")
    )


def busiest_entities(rows: DataFrame, min_share: float) -> list[int]:
    """Ids that hold at least ``min_share`` of all rows, so ``1 / min_share`` of them at most."""
    counts = rows.groupBy("epk_id").agg(F.count(F.lit(1)).alias("n"))
    most = counts.orderBy(F.desc("n")).limit(int(1 / min_share)).collect()
    total = rows.count()
    return [r.epk_id for r in most if r.epk_id is not None and r.n >= min_share * total]


def scores_as_of(items: DataFrame, entries: DataFrame, min_hot_share: float = 0.001) -> DataFrame:
    """Each of ``items`` (``epk_id, intent, scored_at, score``) with the log's score in force at its ``scored_at``.

    In force is the log row of that entity and intent with the latest ``scored_at`` up to then, then the latest ``ingested_at``, then the
    largest ``entry_id``; ``log_score`` and ``log_scored_at`` are NULL without one. Both inputs are sorted together once, and the
    last log row is carried forward. The rows of an entity that holds ``min_hot_share`` of the data are sorted in hours, and the last row of
    the hours before is brought in by a join, so no task sorts all of them.
    """
    record = F.struct("scored_at", "ingested_at", "entry_id", "score")
    log = entries.where("epk_id is not null and intent is not null").select("epk_id", "intent", "scored_at", record.alias("log"))
    asked = items.select("epk_id", "intent", "scored_at", F.struct("score").alias("item"))
    both = log.unionByName(asked, allowMissingColumns=True)

    hot = busiest_entities(log.select("epk_id").unionByName(asked.select("epk_id")), min_hot_share)
    time = F.unix_micros("scored_at")
    # Rows without an entity find nothing, so they may lie anywhere.
    hour = F.when(F.col("epk_id").isNull(), time).when(F.col("epk_id").isin(hot), floor_div(time, MICROS_PER_HOUR)).otherwise(0)
    both = both.withColumn("hour", hour)
    key = ["epk_id", "intent", "hour"]
    so_far = Window.partitionBy(*key).orderBy("scored_at", F.col("item").isNotNull(), "log").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("log", ignorenulls=True).over(so_far)).where("item is not null")
    if hot:
        last = both.where(F.col("epk_id").isin(hot)).groupBy(*key).agg(F.max("log").alias("last"))
        before = Window.partitionBy("epk_id", "intent").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        found = found.join(last.select(*key, F.last("last", ignorenulls=True).over(before).alias("earlier")), key, "left")
        found = found.withColumn("found", F.coalesce("found", "earlier"))
    return found.select(
        "epk_id", "intent", "scored_at", "item.score", F.col("found.score").alias("log_score"), F.col("found.scored_at").alias("log_scored_at")
    )
