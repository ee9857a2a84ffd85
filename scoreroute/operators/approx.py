"""Approximate summaries with stated error bounds, computed with mergeable sketches.

* distinct entities per label: HyperLogLog++ (``approx_count_distinct``), replaced by an exact
  count for labels whose estimate is small, so small counts are exact;
* score quantiles per intent: Greenwald-Khanna summaries (``percentile_approx``) whose rank error
  is far below 1% of the group size;
* frequent intents: exact per-intent counts after deduplication (the intent vocabulary is small,
  so the count table is tiny) filtered at the share threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.functions.maps import is_finite
from scoreroute.operators.joins import bounded_broadcast
from scoreroute.operators.profile import routed_entries
from scoreroute.storage import ensure_checkpoint_dir

# Relative standard deviation of the distinct-count sketch (about 1%, so 5% is over four sigma).
DISTINCT_RSD = 0.01
# Estimates below this are replaced by exact counts. At about 1% error an estimate of a count
# under 100 stays far below 200, so every such count is made exact.
EXACT_BELOW = 200
# Accuracy parameter of percentile_approx: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_entities_per_label(scores: DataFrame, rules: DataFrame, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per label: estimated distinct non-NULL entities and the exact number of items.

    One pass builds a sketch per label; the per-label table (one row per target system) is
    checkpointed, so checking its size and joining it read the small stored table. A second pass
    counts distinct entities exactly, for the labels whose estimate is small only.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    routed = routed_entries(scores, rules).select("epk_id", "system_name")
    estimates = routed.groupBy("system_name").agg(
        F.approx_count_distinct("epk_id", DISTINCT_RSD).alias("_est"), F.count(F.lit(1)).alias("n_items")
    ).checkpoint()
    small = bounded_broadcast(estimates.where(F.col("_est") < F.lit(exact_below)).select(F.col("system_name").alias("_label")))
    exact = (
        routed.join(small, routed["system_name"].eqNullSafe(F.col("_label")), "inner")
        .groupBy("_label")
        .agg(F.countDistinct("epk_id").alias("_exact"))
    )
    joined = estimates.join(exact, estimates["system_name"].eqNullSafe(exact["_label"]), "left")
    return joined.select(
        "system_name", F.coalesce("_exact", "_est").cast("bigint").alias("n_entities_est"), "n_items"
    )


def approx_score_quantiles(entries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-NULL intent with finite scores: exact n and approximate p50, p90, p99 (values present in the data)."""
    finite = entries.where(F.col("intent").isNotNull() & is_finite(F.col("score")))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return finite.groupBy("intent").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "intent", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_intents(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Intents making up at least ``min_share`` of all rows (NULL intents count toward the total only)."""
    ensure_checkpoint_dir(entries.sparkSession)
    counts = entries.groupBy("intent").agg(F.count(F.lit(1)).alias("est_count")).checkpoint()
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("intent").isNotNull() & (F.col("est_count") >= F.lit(min_share * total))).select(
        "intent", F.col("est_count").cast("bigint").alias("est_count")
    )
