"""Latest-state operators over the score log and score maps.

Every "pick one row" rule here is an aggregate of an ordering struct (min or max of a struct, or
``max_by``), so Spark aggregates partially on the map side before the shuffle and a hot entity
reduces to one row per task instead of one huge group.

Redelivered score events repeat the whole row, including ``entry_id`` and ``ingested_at``. A copy
therefore ties with its original on every ordering field and cannot change which score wins: the
aggregates below collapse copies without a separate deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.functions.maps import entry_set


def latest_scores(entries: DataFrame, id_col: str = "epk_id") -> DataFrame:
    """Per (id, intent), the score of the latest scored_at, then ingested_at, then entry_id.

    Rows with a NULL intent are dropped; a NULL id is one entity. A NULL or NaN score is kept like
    any other. Output: ``id, intent, score, scored_at``.
    """
    latest = F.max(F.struct("scored_at", "ingested_at", "entry_id", "score")).alias("_k")
    return (
        entries.where(F.col("intent").isNotNull())
        .groupBy(id_col, "intent")
        .agg(latest)
        .select(id_col, "intent", F.col("_k.score").alias("score"), F.col("_k.scored_at").alias("scored_at"))
    )


def build_score_maps(entries: DataFrame, id_col: str = "epk_id") -> DataFrame:
    """One map per entity from the long log: ``id, calibrated_score_array, last_scored_at``.

    Entries are sorted by intent in binary order. Each entity's map holds at most one entry per
    intent, so its size is bounded by the intent vocabulary, however many events it has.
    """
    kept = latest_scores(entries, id_col)
    return kept.groupBy(id_col).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("intent", "score")))).alias("calibrated_score_array"),
        F.max("scored_at").alias("last_scored_at"),
    )


def first_score(entries: DataFrame, id_col: str = "epk_id") -> DataFrame:
    """Per (id, intent), NULL being a value of either, the score of the earliest scored_at, then entry_id."""
    first = F.min(F.struct("scored_at", "entry_id", "score")).alias("_f")
    return entries.groupBy(id_col, "intent").agg(first).select(id_col, "intent", F.col("_f.score").alias("score"))


def top_intents(entries: DataFrame, k: int) -> list[str]:
    """The ``k`` non-NULL intents with the most distinct entry ids, ties by intent in binary order.

    The per-intent counts are aggregated on the cluster; only the ``k`` winners reach the driver.
    """
    counts = (
        entries.where(F.col("intent").isNotNull())
        .groupBy("intent")
        .agg(F.countDistinct("entry_id").alias("n"))
        .orderBy(F.col("n").desc(), F.col("intent").asc())
        .limit(k)
    )
    return [r["intent"] for r in counts.collect()]


def pivot_first_scores(entries: DataFrame, values: Sequence[str], id_col: str = "epk_id", prefix: str = "s") -> DataFrame:
    """One row per id (NULL one row) and one column per pivot value, holding the first score.

    Columns are ``s1..sN`` in the order of ``values``; a cell is NULL when the entity has no row
    for that intent. A single aggregation pass over the log with one conditional minimum per
    column: no second shuffle and no discovery job for the pivot values.
    """
    cell = F.struct("scored_at", "entry_id", "score")
    cells = [
        F.min(F.when(F.col("intent") == F.lit(v), cell)).getField("score").alias(f"{prefix}{i + 1}")
        for i, v in enumerate(values)
    ]
    if not cells:
        return entries.select(id_col).distinct()
    return entries.groupBy(id_col).agg(*cells)


def newest_per_entity(
    batch: DataFrame, id_col: str = "epk_id", map_col: str = "calibrated_score_array"
) -> DataFrame:
    """Per non-NULL id, the batch row with the latest scored_at, then ingested_at: ``id, map, scored_at``.

    Rows that still tie are ordered by a hash of their map, so that every run picks the same one.
    """
    order = F.struct("scored_at", "ingested_at", F.xxhash64(F.map_entries(map_col)))
    newest = F.max_by(F.struct(F.col(map_col).alias("m"), F.col("scored_at").alias("t")), order)
    return (
        batch.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(newest.alias("_n"))
        .select(id_col, F.col("_n.m").alias(map_col), F.col("_n.t").alias("scored_at"))
    )


def merge_snapshot(
    snapshot: DataFrame, batch: DataFrame, id_col: str = "epk_id", map_col: str = "calibrated_score_array"
) -> DataFrame:
    """Upsert the newest batch row per entity into the snapshot.

    A batch row replaces the snapshot row when its scored_at is later than the snapshot's
    updated_at, or is inserted for a new id; NULL and empty maps replace like any map. Output:
    ``id, map, updated_at, changed`` for the whole state, where ``changed`` is true for new ids and
    for maps that differ from before as sets of (key, value) pairs. Rerunning the merge on its own
    output with the same batch changes nothing.
    """
    newest = newest_per_entity(batch, id_col, map_col).select(
        id_col, F.col(map_col).alias("_new_map"), F.col("scored_at").alias("_new_at")
    )
    old = snapshot.select(id_col, F.col(map_col).alias("_old_map"), F.col("updated_at").alias("_old_at"), F.lit(True).alias("_known"))
    joined = old.join(newest, id_col, "full_outer")
    applies = F.col("_new_at").isNotNull() & (F.col("_old_at").isNull() | (F.col("_new_at") > F.col("_old_at")))
    new_map = F.when(applies, F.col("_new_map")).otherwise(F.col("_old_map"))
    differs = ~entry_set(F.col("_old_map")).eqNullSafe(entry_set(F.col("_new_map")))
    changed = applies & (F.col("_known").isNull() | differs)
    return joined.select(
        id_col,
        new_map.alias(map_col),
        F.when(applies, F.col("_new_at")).otherwise(F.col("_old_at")).alias("updated_at"),
        changed.alias("changed"),
    )
