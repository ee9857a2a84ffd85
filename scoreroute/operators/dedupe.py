"""Drop redelivered rows.

Score events carry an id and a redelivered copy repeats the whole row, so one row per id is kept.
Score-map rows have no id: two rows are repeats when id, timestamps and the map (same entries in
the same order) are all equal. Maps cannot be grouping keys in Spark, so the map is compared
through its ordered entry array, where NULL equals NULL and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("entry_id",)) -> DataFrame:
    """One row per key; copies are identical, so which survives does not matter."""
    return df.dropDuplicates(list(keys))


def dedupe_score_maps(
    scores: DataFrame,
    columns: Sequence[str] = ("epk_id", "scored_at", "ingested_at"),
    map_col: str = "calibrated_score_array",
) -> DataFrame:
    """One row per group of exact repeats, all columns unchanged."""
    marker = "_entries"
    return (
        scores.withColumn(marker, F.map_entries(F.col(map_col)))
        .dropDuplicates([*columns, marker])
        .drop(marker)
    )
