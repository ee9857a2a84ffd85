"""Report jobs over the score tables and the rule table: rules, coverage, gaps, skew, lateness,
score statistics, pivots and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.functions import maps as map_fns
from scoreroute.operators import approx, history, latest, leaders, prefixes, profile, rule_changes, shifts, sketches, together
from scoreroute.operators import dedupe as dedupe_ops
from scoreroute.operators.rules import effective_rules as reduce_rules
from scoreroute.operators.rules import route_by_rules, rule_table_problems
from scoreroute.plans.messages import rules_of
from scoreroute.sources.sinks import read_table_at, write_table
from scoreroute.sources.tables import read_scores, read_table, scan_scores, table_path
from scoreroute.storage import ensure_checkpoint_dir, new_folder

ENTRY_COLUMNS = ["entry_id", "epk_id", "intent", "score", "scored_at", "ingested_at"]


def _entries(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "score_entries", columns or ENTRY_COLUMNS)


def _unique_entries(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The score log with redelivered copies removed (one row per entry_id)."""
    cols = columns if "entry_id" in columns else ["entry_id", *columns]
    return dedupe_ops.dedupe_by_key(_entries(spark, tables_dir, cols), ["entry_id"])


def _maps_with(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_maps", ["epk_id", "calibrated_score_array", *extra])


def scan_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table under its declared two-column schema."""
    return scan_scores(spark, table_path(tables_dir, "score_maps"))


def explode_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per map entry: ``epk_id, pos, intent, score``."""
    return map_fns.explode_scores(read_scores(spark, tables_dir))


def map_to_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score row's map as an ordered array of key/value structs."""
    scores = read_scores(spark, tables_dir)
    return scores.select("epk_id", map_fns.map_to_entries("calibrated_score_array").alias("entries"))


def effective_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winning target per rule key, as routing applies it."""
    return reduce_rules(rules_of(spark, tables_dir))


def rule_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the rule table, one row per (distinct rule row, problem)."""
    return rule_table_problems(rules_of(spark, tables_dir))


def rule_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and entities routed by each effective rule, unused rules included."""
    return profile.rule_usage(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def unmatched_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map keys with no exactly matching rule, with their frequency."""
    return profile.unmatched_intents(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def near_miss_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched keys that match a rule key after NFC, trimming and lower-casing."""
    return profile.near_miss_intents(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def routing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, entities and keys routed to each target system, the default label included."""
    return profile.routing_coverage(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def daily_system_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed items and entities per scoring date and target system."""
    return profile.daily_system_counts(_maps_with(spark, tables_dir, "scored_at"), rules_of(spark, tables_dir))


def entity_message_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: items, distinct systems and unmatched items of its message."""
    return profile.entity_message_sizes(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def top_intent_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, its highest finite-scoring intent with the routed system."""
    return profile.top_intent_per_entity(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring date: rows, rows more than a day late and the largest lag in seconds."""
    scores = read_table(spark, tables_dir, "score_maps", ["scored_at", "ingested_at"])
    return profile.late_arrival_report(scores)


def score_map_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score rows that cannot be routed cleanly, written to a quarantine table and returned from it."""
    scores = _maps_with(spark, tables_dir, "scored_at", "ingested_at")
    flagged = profile.score_map_problems(scores)
    path = write_table(flagged, out_dir or new_folder(spark, "score-map-quarantine"))
    return read_table_at(spark, path)


def intent_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per intent: score counts by kind and finite min / max / mean over the deduplicated log."""
    return profile.score_stats(_unique_entries(spark, tables_dir, ["epk_id", "intent", "score"]))


def dedupe_score_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The score log with one row per entry_id, written as a table and returned from it."""
    entries = read_table(spark, tables_dir, "score_entries")
    path = write_table(dedupe_ops.dedupe_by_key(entries, ["entry_id"]), out_dir or new_folder(spark, "score-entries-unique"))
    return read_table_at(spark, path)


def dedupe_score_maps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score rows with exact repeats dropped, written as a table and returned from it."""
    scores = read_table(spark, tables_dir, "score_maps", ["epk_id", "calibrated_score_array", "scored_at", "ingested_at"])
    path = write_table(dedupe_ops.dedupe_score_maps(scores), out_dir or new_folder(spark, "score-maps-unique"))
    return read_table_at(spark, path)


def build_score_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One intent -> latest score map per entity from the long log."""
    return latest.build_score_maps(_entries(spark, tables_dir))


def first_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First score per (entity, intent) in event order."""
    return latest.first_score(_entries(spark, tables_dir, ["entry_id", "epk_id", "intent", "score", "scored_at"]))


def pivot_scores(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """One wide row per entity with the first score of each of the ``k`` most frequent intents."""
    entries = _entries(spark, tables_dir, ["entry_id", "epk_id", "intent", "score", "scored_at"])
    values = latest.top_intents(entries, k)
    wide = latest.pivot_first_scores(entries, values)
    for i in range(len(values), k):
        wide = wide.withColumn(f"s{i + 1}", F.lit(None).cast("double"))
    return wide


def approx_entities_per_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entities and exact items per target system."""
    return approx.approx_entities_per_label(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite scores per intent."""
    return approx.approx_score_quantiles(_unique_entries(spark, tables_dir, ["intent", "score"]))


def approx_frequent_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intents making up at least 1% of all (deduplicated) score events."""
    ensure_checkpoint_dir(spark)
    return approx.frequent_intents(_unique_entries(spark, tables_dir, ["intent"]))


def hot_entity_report(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Entities holding at least ``min_share`` of all map entries, with their item count and share."""
    ensure_checkpoint_dir(spark)
    return profile.hot_entities(read_scores(spark, tables_dir), min_share)


def model_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score statistics per calibration release and intent over the deduplicated log."""
    entries = _unique_entries(spark, tables_dir, ["intent", "score", "model_version"])
    return profile.model_version_drift(entries)


def score_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The score log as a table of validity periods per entity and intent."""
    periods = history.score_history(_entries(spark, tables_dir))
    return read_table_at(spark, write_table(periods, out_dir or new_folder(spark, "score-history")))


def score_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per intent, how many entities' latest scores agree between the log and the maps.

    The pairs that differ or are missing on one side are written as a table.
    """
    ensure_checkpoint_dir(spark)
    maps = read_table(spark, tables_dir, "score_maps", ["epk_id", "calibrated_score_array", "scored_at", "ingested_at"])
    pairs = history.compare_latest(_entries(spark, tables_dir), map_fns.explode_scores(maps, keep=("scored_at", "ingested_at"))).checkpoint()
    write_table(pairs.where("status <> 'equal'"), out_dir or new_folder(spark, "score-differences"))
    counts = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("equal", "different", "log_only", "maps_only")]
    return pairs.groupBy("intent").agg(*counts)


def _rule_versions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "routing_rules_previous", ["priority", "intent", "system_name"]), rules_of(spark, tables_dir)


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_fns.explode_scores(read_scores(spark, tables_dir)).select("epk_id", "intent")


def rule_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose target changed since the previous rule table, with the items and entities rerouted."""
    return rule_changes.rule_table_diff(*_rule_versions(spark, tables_dir), _items(spark, tables_dir))


def rule_change_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target system and entity, the intents it gains and loses by the current rule table."""
    return rule_changes.rule_change_handover(*_rule_versions(spark, tables_dir), _items(spark, tables_dir))


def rule_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table as ordered branches with key lists, and what each branch catches."""
    return rule_changes.rule_branches(rules_of(spark, tables_dir), _items(spark, tables_dir))


def scores_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered score beside the one that the score log had in force at that moment."""
    items = map_fns.explode_scores(_maps_with(spark, tables_dir, "scored_at"), keep=("scored_at",))
    return history.scores_as_of(items, _entries(spark, tables_dir))


def leading_intent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of each entity's leading intent over the score log."""
    return leaders.leading_intent_changes(_entries(spark, tables_dir))


def rule_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest general rules and exceptions that route every known key as the rule table does."""
    rules = rules_of(spark, tables_dir)
    known = rules.where("intent is not null").select("intent").union(_items(spark, tables_dir).select("intent")).distinct()
    return prefixes.shortest_rules(route_by_rules(known, rules))


def misspelled_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched map keys within two edits of a rule key, with the entries they cost."""
    return profile.misspelled_intents(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def score_sketches(spark: SparkSession, tables_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Score quantiles and distinct entities per intent over the ``days`` that end with each date.

    The daily summaries are written as a table first, and only that table is read for the ranges.
    """
    daily = sketches.daily_summaries(_unique_entries(spark, tables_dir, ["epk_id", "intent", "score", "scored_at"]))
    stored = read_table_at(spark, write_table(daily, out_dir or new_folder(spark, "daily-score-summaries")))
    return sketches.summarise_ranges(stored, sketches.trailing_ranges(stored, days)).drop("first_day")


def score_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which an intent's scores move to another level."""
    return shifts.score_shifts(_unique_entries(spark, tables_dir, ["intent", "score", "scored_at"]))


def intents_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of intents that at least 2% of all entities hold together."""
    return together.intents_together(_items(spark, tables_dir))
