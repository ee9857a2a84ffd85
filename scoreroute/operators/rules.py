"""Routing: label each intent key with the target system of the rule that matches it exactly.

Rules are a table (priority, intent, system_name). Keys match by exact binary equality: no case
folding, trimming or Unicode normalisation. Where several rows share a key, the lowest priority
wins, then the smallest system_name with NULL last. A rule whose target is NULL labels its key
NULL; a key no rule matches gets the default label (``''``).

The rule table is reduced to one row per key before the join, so a join can never multiply
items, and the matched flag decides between target and default, so a NULL target survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreroute.functions.maps import item_struct
from scoreroute.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast, is_small
from scoreroute.schemas import UNMATCHED_LABEL

_KEY = "_rule_intent"
_TARGET = "_rule_system_name"
_HIT = "_rule_hit"


def _winner_order(priority: Column, system_name: Column) -> Column:
    # Struct ordering: priority ascending, then non-NULL targets before NULL, then target ascending.
    return F.struct(priority.alias("priority"), system_name.isNull().alias("null_target"), system_name.alias("system_name"))


def effective_rules(rules: DataFrame) -> DataFrame:
    """One winning row per distinct non-NULL key: ``intent, priority, system_name``."""
    winner = F.min(_winner_order(F.col("priority"), F.col("system_name"))).alias("_w")
    return (
        rules.where(F.col("intent").isNotNull())
        .groupBy("intent")
        .agg(winner)
        .select("intent", F.col("_w.priority").alias("priority"), F.col("_w.system_name").alias("system_name"))
    )


def rule_lookup(rules: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Effective rules renamed for joining, broadcast when their size is proven small.

    The reduced table has at most as many rows as the raw rule table, so the raw rows are counted.
    """
    lookup = effective_rules(rules).select(
        F.col("intent").alias(_KEY), F.col("system_name").alias(_TARGET), F.lit(True).alias(_HIT)
    )
    return bounded_broadcast(lookup, max_broadcast_rows, bound_by=rules)


def route_by_rules(
    df: DataFrame,
    rules: DataFrame,
    key_col: str = "intent",
    out_col: str = "system_name",
    default: str | None = UNMATCHED_LABEL,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col`` = label of ``key_col``; unmatched keys get ``default`` (``None`` gives NULL).

    A left join against the reduced rule table; with a small rule table it is a broadcast hash
    join, so routing adds no shuffle and keeps the input's partitioning.
    """
    lk = lookup if lookup is not None else rule_lookup(rules)
    joined = df.join(lk, F.col(key_col) == F.col(_KEY), "left")
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    label = F.when(F.col(_HIT), F.col(_TARGET)).otherwise(fallback)
    return joined.withColumn(out_col, label).drop(_KEY, _TARGET, _HIT)


def single_rule(rules: DataFrame) -> DataFrame:
    """The one rule with a non-NULL key and the smallest priority, ties by key then target."""
    return (
        rules.where(F.col("intent").isNotNull())
        .orderBy(F.col("priority").asc(), F.col("intent").asc(), F.col("system_name").asc_nulls_last())
        .limit(1)
    )


def route_single_rule(df: DataFrame, rule: DataFrame, key_col: str = "intent", out_col: str = "system_name") -> DataFrame:
    """Label keys equal to the single rule's key with its target; every other key gets ``''``.

    ``rule`` holds at most one row, so it is always broadcast.
    """
    one = F.broadcast(rule.select(F.col("intent").alias(_KEY), F.col("system_name").alias(_TARGET), F.lit(True).alias(_HIT)))
    joined = df.join(one, F.col(key_col) == F.col(_KEY), "left")
    label = F.when(F.col(_HIT), F.col(_TARGET)).otherwise(F.lit(UNMATCHED_LABEL))
    return joined.withColumn(out_col, label).drop(_KEY, _TARGET, _HIT)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def rules_in_buckets(rules: DataFrame, buckets: int) -> Column:
    """The effective rules as one array of small maps ``key -> [target]``, for labelling without a join.

    A key's hash names its map, so a lookup costs the same however many rules there are. Each target
    is wrapped in a one-element array, which tells a matched NULL target (``[NULL]``) from a missing
    key (NULL). The column is a scalar subquery: Spark builds the array when the query runs and sends
    it to the tasks, so the rule table has to fit in one task's memory.
    """
    filled = (
        effective_rules(rules)
        .groupBy(_bucket(F.col("intent"), buckets).cast("long").alias("id"))
        .agg(F.collect_list(F.struct("intent", F.array("system_name"))).alias("entries"))
    )
    every = rules.sparkSession.range(buckets).join(filled, "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", "entries")))
    return every.agg(F.transform(in_order, lambda b: F.map_from_entries(b["entries"])).alias("rules")).scalar()


def label_in_buckets(rules: Column, buckets: int, key: Column, default: str | None = UNMATCHED_LABEL) -> Column:
    """Label of one key from :func:`rules_in_buckets`: matched target (even NULL), else the default."""
    hit = F.try_element_at(F.get(rules, _bucket(key, buckets)), key)
    return F.coalesce(hit, F.array(F.lit(default).cast("string"))).getItem(0)


def route_rows_by_join(scores: DataFrame, rules: DataFrame, id_col: str, map_col: str) -> DataFrame:
    """:func:`route_in_place` for a rule table of any size: entries meet their rules in a join and return to their rows."""
    # Numbered in a step of its own: beside the explode, every entry would get a number.
    rows = scores.select(F.monotonically_increasing_id().alias("_row"), id_col, map_col)
    entries = rows.select("_row", id_col, F.col(map_col).isNull().alias("_none"), F.posexplode_outer(map_col).alias("pos", "intent", "score"))
    routed = route_by_rules(entries, rules)
    # A missing map gives one row without a position, which the list leaves out.
    items = F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", item_struct().alias("item")))))
    whole = routed.groupBy("_row", id_col, "_none").agg(items.getField("item").alias("_items"))
    return whole.select(id_col, F.when(~F.col("_none"), F.col("_items")).alias("product_intents"))


def route_in_place(
    scores: DataFrame,
    rules: DataFrame,
    id_col: str = "epk_id",
    map_col: str = "calibrated_score_array",
    max_rules: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Label every entry inside its own row: ``id, product_intents`` in map order, no shuffle.

    A NULL map gives NULL and an empty map an empty array; rows and ids are not merged. A rule table of more than
    ``max_rules`` rows, or too large in bytes for every task to hold, is joined instead, with the same result.
    """
    if not is_small(rules, max_rules):
        return route_rows_by_join(scores, rules, id_col, map_col)
    buckets = max(1, rules.count())
    items = F.transform(
        F.map_entries(F.col(map_col)),
        lambda e: F.struct(
            e["key"].alias("intent"),
            e["value"].alias("score"),
            label_in_buckets(F.col("_rules"), buckets, e["key"]).alias("system_name"),
        ),
    )
    # Spark takes no subquery inside a lambda, so the rules come in as a column. The lambda names it
    # only once: then Spark merges both projections, and no row carries the rules.
    with_rules = scores.select(id_col, map_col, rules_in_buckets(rules, buckets).alias("_rules"))
    return with_rules.select(F.col(id_col), items.alias("product_intents"))


def route_null_default(df: DataFrame, rules: DataFrame, key_col: str = "intent", out_col: str = "system_name") -> DataFrame:
    """Like :func:`route_by_rules`, but keys without a matching rule get NULL."""
    return route_by_rules(df, rules, key_col=key_col, out_col=out_col, default=None)


def rule_table_problems(rules: DataFrame) -> DataFrame:
    """One row per (distinct rule row, problem): ``priority, intent, system_name, problem``.

    The rule table is small and bounded, so the per-key windows below stay cheap.
    """
    distinct = rules.select("priority", "intent", "system_name").distinct()
    by_key = Window.partitionBy("intent")
    by_key_priority = Window.partitionBy("intent", "priority")
    by_folded = Window.partitionBy(F.lower(F.col("intent")))
    key = F.col("intent")
    target_marker = F.struct(F.col("system_name"))
    flagged = distinct.select(
        "priority",
        "intent",
        "system_name",
        F.array(
            F.when(key.isNull(), F.lit("null_key")),
            F.when(F.col("system_name").isNull(), F.lit("null_target")),
            F.when(key.isNotNull() & (F.min("priority").over(by_key) < F.col("priority")), F.lit("shadowed")),
            F.when(
                key.isNotNull() & (F.size(F.collect_set(target_marker).over(by_key_priority)) > 1),
                F.lit("tie"),
            ),
            F.when(key.isNotNull() & (F.size(F.collect_set(key).over(by_folded)) > 1), F.lit("case_collision")),
            F.when(F.regexp_like(key, F.lit(r"^\s|\s$")), F.lit("padded")),
            F.when(F.regexp_like(key, F.lit(r"[^\x00-\x7F]")), F.lit("non_ascii")),
        ).alias("_problems"),
    )
    return flagged.select("priority", "intent", "system_name", F.explode(F.array_compact("_problems")).alias("problem"))
