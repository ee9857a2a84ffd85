"""Daily summaries of the score log that answer questions about any range of days.

A summary row holds, per intent and UTC day, the number of finite scores and three mergeable sketches: KLL for quantiles, HyperLogLog for
large numbers of entities and a small theta sketch, which is exact while it holds every hash, for small ones. Ranges of days merge
stored rows and never read the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.functions.maps import is_finite
from scoreroute.functions.time import utc_day

#: Rank error of about 0.45% for KLL, standard error of 0.8% for HyperLogLog.
KLL_SIZE, HLL_BITS = 1000, 14
#: The theta sketch is exact up to 512 entities, so an estimate below 150 can only be an exact one.
THETA_BITS, EXACT_BELOW = 9, 150


def daily_summaries(entries: DataFrame) -> DataFrame:
    """``intent, day, n_scores, scores, entities, few_entities`` for a log without redelivered rows.

    Rows without an intent or a finite score are left out; a NULL entity counts as a score only. Sketches are
    built in the tasks that read the log, so a frequent intent moves as little data as a rare one.
    """
    counted = entries.where(F.col("intent").isNotNull() & is_finite(F.col("score")))
    return counted.groupBy("intent", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.kll_sketch_agg_double("score", KLL_SIZE).alias("scores"),
        F.hll_sketch_agg("epk_id", HLL_BITS).alias("entities"),
        F.theta_sketch_agg("epk_id", THETA_BITS).alias("few_entities"),
    )


def summarise_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``intent, first_day, last_day, n_scores, n_entities_est, p50, p90, p99`` for each of ``ranges`` (``first_day, last_day``).

    Intents without scores in a range are absent from it. Entity numbers below 100 are exact.
    """
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = summaries.join(days, "day").groupBy("intent", "first_day", "last_day").agg(
        F.sum("n_scores").alias("n_scores"),
        F.kll_merge_agg_double("scores", KLL_SIZE).alias("scores"),
        F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("many"),
        F.theta_sketch_estimate(F.theta_union_agg("few_entities", THETA_BITS)).alias("few"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("scores", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)]
    entities = F.when(F.col("few") < EXACT_BELOW, F.col("few")).otherwise(F.col("many")).cast("bigint")
    return merged.select("intent", "first_day", "last_day", "n_scores", entities.alias("n_entities_est"), *quantiles)


def trailing_ranges(summaries: DataFrame, days: int) -> DataFrame:
    """For every date from the first to the last in ``summaries``, the range of ``days`` that ends with it."""
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    return span.select(F.explode(F.sequence("first", "last")).alias("last_day")).select(F.date_sub("last_day", days - 1).alias("first_day"), "last_day")
