"""Routed items as flat or bounded records, so that no record and no task holds a whole hot entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.operators.numbering import number_within_cells

# An entity with more items is spread over many tasks. At most the 1,000 largest are; any other holds less than 0.1% of all items.
MAX_ITEMS_TOGETHER = 100_000
MAX_SPREAD_ENTITIES = 1_000


def split_large_entities(routed: DataFrame, max_together: int = MAX_ITEMS_TOGETHER) -> tuple[DataFrame, DataFrame | None]:
    """The items of ordinary entities, and those of entities with more than ``max_together`` items (None without any)."""
    counts = routed.groupBy("epk_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_together)
    large = [r.epk_id for r in counts.orderBy(F.desc("n")).limit(MAX_SPREAD_ENTITIES).collect()]
    if not large:
        return routed, None
    known = F.col("epk_id").isin([e for e in large if e is not None])
    is_large = F.when(F.col("epk_id").isNull(), None in large).otherwise(known)
    return routed.where(~is_large), routed.where(is_large)


def numbered_items(routed: DataFrame, max_together: int = MAX_ITEMS_TOGETHER) -> DataFrame:
    """``entity_id, pos, intent, score, system_name`` with ``pos`` the item's index in its entity's message.

    An entity with at most ``max_together`` items is numbered in one task; a larger one is spread over many.
    """
    ordinary, large = split_large_entities(routed, max_together)
    numbered = number_within_cells(ordinary, ["epk_id"], [], ["pos", "intent", "score", "system_name"], out_col="_number")
    if large is not None:
        spread = number_within_cells(large, ["epk_id"], ["pos", "intent"], ["score", "system_name"], out_col="_number")
        numbered = numbered.unionByName(spread)
    index = (F.col("_number") - 1).cast("int").alias("pos")
    return numbered.select(F.col("epk_id").alias("entity_id"), index, "intent", "score", "system_name")


def feed_parts(routed: DataFrame, part_size: int = 100, max_together: int = MAX_ITEMS_TOGETHER) -> DataFrame:
    """``system_name, epk_id, part, n_parts, items``: each system's items of an entity, cut into parts.

    Items keep the order of :func:`numbered_items`. Parts count from 1, and only the last one of a
    system and entity may hold fewer than ``part_size`` items. NULL ids are one entity. An entity with
    at most ``max_together`` items is numbered and cut where its items meet; a larger one is spread over many tasks.
    """
    group = ["system_name", "epk_id"]

    def cut(items: DataFrame, cells: list[str], order: list[str]) -> DataFrame:
        numbered = number_within_cells(items, group, cells, order, out_col="_number", total_col="_total")
        part = F.ceil(F.col("_number") / part_size).cast("int").alias("part")
        n_parts = F.ceil(F.col("_total") / part_size).cast("int").alias("n_parts")
        in_order = F.sort_array(F.collect_list(F.struct("_number", F.struct("intent", "score").alias("item"))))
        return numbered.groupBy(*group, part, n_parts).agg(F.transform(in_order, lambda x: x["item"]).alias("items"))

    ordinary, large = split_large_entities(routed, max_together)
    # In ranges, each task holds few systems, so a feed that is written by system has few files.
    parts = cut(ordinary.repartitionByRange(*group), [], ["pos", "intent", "score"])
    return parts if large is None else parts.unionByName(cut(large, ["pos", "intent"], ["score"]))
