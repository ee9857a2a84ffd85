"""Profiles of the scores and of the routing: coverage, gaps, skew, lateness and data quality.

Each report is one or two aggregations over exploded entries or score rows. Counts use partial
aggregation, distinct counts use Spark's expand-and-aggregate plan, and rule lookups are
broadcast joins, so no report gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.functions.maps import explode_scores, is_finite, is_infinite
from scoreroute.functions.text import fold_keys
from scoreroute.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div, lag_micros, utc_day
from scoreroute.operators.joins import bounded_broadcast
from scoreroute.operators.rules import effective_rules, route_by_rules
from scoreroute.operators.spelling import near_keys
from scoreroute.storage import ensure_checkpoint_dir


def routed_entries(scores: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every map entry with its label: ``epk_id, [keep...], pos, intent, score, system_name``."""
    return route_by_rules(explode_scores(scores, keep=keep), rules)


def routing_coverage(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Per label ('' and NULL each a group): items, distinct non-NULL entities, distinct keys."""
    routed = routed_entries(scores, rules)
    return routed.groupBy("system_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("epk_id").alias("n_entities"),
        F.countDistinct("intent").alias("n_intents"),
    )


def daily_system_counts(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (UTC scoring date, label): items and distinct non-NULL entities, late rows included."""
    routed = routed_entries(scores.withColumn("day", utc_day("scored_at")), rules, keep=("day",))
    return routed.groupBy("day", "system_name").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("epk_id").alias("n_entities")
    )


def entity_message_sizes(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Per entity (NULL one group): items, distinct labels ('' and NULL count) and unmatched items."""
    routed = routed_entries(scores, rules)
    return routed.groupBy("epk_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct(F.struct("system_name")).alias("n_systems"),
        F.count(F.when(F.col("system_name") == F.lit(""), F.lit(1))).alias("n_unmatched"),
    )


def top_intent_per_entity(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Per non-NULL entity, its entry with the largest finite score (ties by intent), routed.

    The winner is found by aggregation before routing, so only one row per entity is joined.
    """
    entries = explode_scores(scores.where(F.col("epk_id").isNotNull())).where(is_finite(F.col("score")))
    best = entries.groupBy("epk_id").agg(F.min(F.struct((-F.col("score")).alias("neg"), "intent", "score")).alias("_b"))
    winners = best.select("epk_id", F.col("_b.intent").alias("intent"), F.col("_b.score").alias("score"))
    return route_by_rules(winners, rules).select("epk_id", "intent", "score", "system_name")


def key_usage(scores: DataFrame) -> DataFrame:
    """Per distinct map key: entries (repeats counted) and distinct non-NULL entities."""
    return explode_scores(scores).groupBy("intent").agg(
        F.count(F.lit(1)).alias("n_items"), F.countDistinct("epk_id").alias("n_entities")
    )


def unmatched_intents(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Map keys no rule matches exactly, with entries and distinct entities.

    Entries are aggregated per key first, so the anti join sees one row per key.
    """
    rule_keys = bounded_broadcast(rules.where(F.col("intent").isNotNull()).select("intent").distinct(), bound_by=rules)
    return key_usage(scores).join(rule_keys, "intent", "left_anti")


def rule_usage(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Each effective rule with the entries and entities it routed; unused rules show 0."""
    usage = key_usage(scores)
    eff = effective_rules(rules)
    return eff.join(usage, "intent", "left").select(
        "intent",
        "priority",
        "system_name",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
    )


def near_miss_intents(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Unmatched keys that equal a rule key after NFC, trimming and lower-casing.

    The fold runs on distinct keys only (after aggregation), never per entry. Look-alike letters
    from other scripts are not folded.
    """
    rule_keys = rules.where(F.col("intent").isNotNull()).select("intent").distinct()
    counts = explode_scores(scores).groupBy("intent").agg(F.count(F.lit(1)).alias("n_items"))
    unmatched = counts.join(bounded_broadcast(rule_keys, bound_by=rules), "intent", "left_anti").withColumn(
        "_fold", fold_keys("intent")
    )
    folded_rules = rule_keys.select(F.col("intent").alias("rule_intent"), fold_keys("intent").alias("_fold"))
    return unmatched.join(bounded_broadcast(folded_rules, bound_by=rules), "_fold", "inner").select(
        "intent", "rule_intent", "n_items"
    )


def misspelled_intents(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """``intent, rule_intent, n_edits, n_items``: unmatched keys one or two edits away from a rule key, with their entries."""
    ensure_checkpoint_dir(scores.sparkSession)
    rule_keys = rules.where(F.col("intent").isNotNull()).select(F.col("intent").alias("rule_intent")).distinct()
    counts = explode_scores(scores).groupBy("intent").agg(F.count(F.lit(1)).alias("n_items"))
    unmatched = counts.join(rule_keys, F.col("intent") == F.col("rule_intent"), "left_anti").checkpoint()
    return near_keys(unmatched.select("intent"), rule_keys).join(unmatched, "intent").select("intent", "rule_intent", "n_edits", "n_items")


def late_arrival_report(scores: DataFrame, late_after_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per UTC scoring date: rows, rows that arrived more than a day late, and the largest lag in seconds."""
    lag = lag_micros("ingested_at", "scored_at")
    return (
        scores.select(utc_day("scored_at").alias("day"), lag.alias("_lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_lag") > F.lit(late_after_micros), F.lit(1))).alias("n_late"),
            F.max("_lag").alias("_max_lag"),
        )
        .select("day", "n_rows", "n_late", floor_div(F.col("_max_lag"), MICROS_PER_SECOND).alias("max_lag_seconds"))
    )


def score_stats(entries: DataFrame) -> DataFrame:
    """Per intent (NULL one group): rows, NULL / NaN / infinite / finite scores, finite min, max, mean, entities."""
    s = F.col("score")
    finite = F.when(is_finite(s), s)
    return entries.groupBy("intent").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(s.isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(F.isnan(s), F.lit(1))).alias("n_nan"),
        F.count(F.when(is_infinite(s), F.lit(1))).alias("n_infinite"),
        F.count(finite).alias("n_finite"),
        F.min(finite).alias("min_score"),
        F.max(finite).alias("max_score"),
        F.avg(finite).alias("mean_score"),
        F.countDistinct("epk_id").alias("n_entities"),
    )


def score_map_problems(scores: DataFrame, keep: tuple[str, ...] = ("epk_id", "scored_at", "ingested_at")) -> DataFrame:
    """Score rows that cannot be routed cleanly, with the sorted distinct reasons; clean rows are absent."""
    m = F.col("calibrated_score_array")
    values = F.map_values(m)
    reasons = F.array(
        F.when(m.isNotNull() & (F.size(m) == 0), F.lit("empty_map")),
        F.when(F.exists(values, lambda v: is_infinite(v)), F.lit("infinite_score")),
        F.when(F.exists(values, lambda v: F.isnan(v)), F.lit("nan_score")),
        F.when(F.col("epk_id").isNull(), F.lit("null_id")),
        F.when(m.isNull(), F.lit("null_map")),
        F.when(F.exists(values, lambda v: v.isNull()), F.lit("null_score")),
    )
    return scores.select(*keep, F.array_compact(reasons).alias("reasons")).where(F.size("reasons") > 0)


def hot_entities(scores: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Entities (NULL one group) holding at least ``min_share`` of all map entries.

    Each such entity becomes one very large message, so this lists the skew before a message run.
    Counts are aggregated on the cluster; only the grand total (one number) reaches the driver.
    """
    per_entity = explode_scores(scores).groupBy("epk_id").agg(F.count(F.lit(1)).alias("n_items"))
    ensure_checkpoint_dir(scores.sparkSession)
    per_entity = per_entity.checkpoint()
    total = per_entity.agg(F.sum("n_items")).first()[0] or 0
    if total == 0:
        return per_entity.where(F.lit(False)).withColumn("share", F.lit(0.0))
    return per_entity.where(F.col("n_items") >= F.lit(min_share * total)).withColumn(
        "share", F.col("n_items") / F.lit(float(total))
    )


def model_version_drift(entries: DataFrame) -> DataFrame:
    """Per (model_version, intent): rows, finite scores, their mean / min / max and the non-finite share.

    Compares calibration releases: a release that moves an intent's scores shifts its routing.
    A NULL intent is a group of its own.
    """
    s = F.col("score")
    finite = F.when(is_finite(s), s)
    return (
        entries.groupBy("model_version", "intent")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(finite).alias("n_finite"),
            F.avg(finite).alias("mean_score"),
            F.min(finite).alias("min_score"),
            F.max(finite).alias("max_score"),
        )
        .withColumn("non_finite_share", (F.col("n_rows") - F.col("n_finite")) / F.col("n_rows"))
    )
