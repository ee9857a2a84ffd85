"""What a rule table catches, and what changes for entities and systems when another one takes its place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreroute.operators.joins import bounded_broadcast
from scoreroute.operators.rules import effective_rules
from scoreroute.schemas import UNMATCHED_LABEL


def _usage(items: DataFrame, by: DataFrame, *columns: str) -> DataFrame:
    """Per value of ``columns`` in the rules ``by``: items routed there, and their distinct non-NULL entities."""
    per_entity = items.join(by, "intent").groupBy(*columns, "epk_id").agg(F.count(F.lit(1)).alias("n"))
    return per_entity.groupBy(*columns).agg(F.sum("n").alias("n_items"), F.count("epk_id").alias("n_entities"))


def changed_targets(old: DataFrame, new: DataFrame, default: str | None = UNMATCHED_LABEL) -> DataFrame:
    """``intent, old_system_name, new_system_name`` of keys whose target differs between two rule tables.

    A key without a rule has the target ``default``. NULL equals only NULL, and case counts.
    """

    def targets(rules: DataFrame, name: str) -> DataFrame:
        return effective_rules(rules).select("intent", F.struct("system_name").alias(name))

    def target(name: str) -> Column:
        return F.when(F.col(name).isNull(), F.lit(default).cast("string")).otherwise(F.col(f"{name}.system_name")).alias(f"{name}_system_name")

    both = targets(old, "old").join(targets(new, "new"), "intent", "full").select("intent", target("old"), target("new"))
    return both.where(~F.col("old_system_name").eqNullSafe(F.col("new_system_name")))


def rule_table_diff(old: DataFrame, new: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`changed_targets` with the number of ``items`` (``epk_id, intent``) and entities that each change reroutes."""
    changed = bounded_broadcast(changed_targets(old, new), bound_by=old.unionByName(new))
    counts = _usage(items, changed, "intent")
    return changed.join(counts, "intent", "left").fillna(0, ["n_items", "n_entities"])


def rule_change_handover(old: DataFrame, new: DataFrame, items: DataFrame) -> DataFrame:
    """``system_name, epk_id, gained, lost``: the keys each system takes over or gives up, per entity.

    A NULL or empty target is no system. A key appears once however many items have it, so an
    entity's arrays are bounded by the vocabulary of changed keys.
    """
    systems = [r.withColumn("system_name", F.nullif("system_name", F.lit(""))) for r in map(effective_rules, (old, new))]
    changed = bounded_broadcast(changed_targets(*systems, default=None), bound_by=old.unionByName(new))
    pairs = items.join(changed, "intent").distinct()
    sides = F.array(
        F.struct(F.col("new_system_name").alias("system_name"), F.col("intent").alias("gained"), F.lit(None).cast("string").alias("lost")),
        F.struct(F.col("old_system_name").alias("system_name"), F.lit(None).cast("string").alias("gained"), F.col("intent").alias("lost")),
    )
    moves = pairs.select("epk_id", F.explode(sides).alias("side")).select("epk_id", "side.*").where("system_name is not null")
    return moves.groupBy("system_name", "epk_id").agg(*[F.sort_array(F.collect_list(c)).alias(c) for c in ("gained", "lost")])


def rule_branches(rules: DataFrame, items: DataFrame) -> DataFrame:
    """``priority, system_name, intents, n_items, n_entities``: the rule table as branches with key lists.

    Rows that share priority and target form a branch. An item belongs to the first branch that
    lists its key; branches that catch nothing have counts of 0.
    """
    branch = F.struct("priority", "system_name").alias("branch")
    listed = rules.where("intent is not null").groupBy(branch).agg(F.sort_array(F.collect_set("intent")).alias("intents"))
    winners = bounded_broadcast(effective_rules(rules).select("intent", branch), bound_by=rules)
    caught = listed.join(_usage(items, winners, "branch"), "branch", "left").fillna(0, ["n_items", "n_entities"])
    return caught.select("branch.*", "intents", "n_items", "n_entities")
