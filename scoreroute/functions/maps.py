"""Column expressions over score maps and routed items. All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def item_struct(intent: str | Column = "intent", score: str | Column = "score", system_name: str | Column = "system_name") -> Column:
    """One routed item, fields in the order intent, score, system_name."""
    return F.struct(
        F.col(intent).alias("intent") if isinstance(intent, str) else intent.alias("intent"),
        F.col(score).alias("score") if isinstance(score, str) else score.alias("score"),
        F.col(system_name).alias("system_name") if isinstance(system_name, str) else system_name.alias("system_name"),
    )


def singleton_items(item: Column) -> Column:
    """Wrap one item in its own one-element array, without grouping."""
    return F.array(item)


def map_to_entries(scores: str | Column = "calibrated_score_array") -> Column:
    """Map to an ordered ``array<struct<key, value>>``; NULL stays NULL and an empty map gives []."""
    return F.map_entries(F.col(scores) if isinstance(scores, str) else scores)


def explode_scores(
    scores: DataFrame, id_col: str = "epk_id", map_col: str = "calibrated_score_array", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per map entry with the entity id and the entry's 0-based position in its map.

    NULL and empty maps yield no rows; repeated input rows give repeated output rows.
    """
    return scores.select(F.col(id_col), *keep, F.posexplode(map_col).alias("pos", "intent", "score"))


def is_infinite(x: Column) -> Column:
    return (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def is_finite(x: Column) -> Column:
    """True for a non-NULL score that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & ~is_infinite(x)


def entry_set(scores: Column) -> Column:
    """A map's entries as a key-sorted array, so two maps compare as sets of (key, value) pairs.

    Keys are unique within a map, so the sort never looks at the values; NULL stays NULL and an
    empty map gives an empty array. Spark compares doubles with NaN equal to NaN.
    """
    return F.array_sort(F.map_entries(scores))
