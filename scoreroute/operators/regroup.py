"""Regroup routed items per entity and wrap them in the message envelope.

Item order is fixed without relying on shuffle order: each item carries its 0-based position in
its own map, and the collected list is sorted on (position, intent, score, system_name), with NULL
first and NaN above every number (Spark's ordering of structs and doubles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreroute.schemas import DEFAULT_MESSAGE_ID

_ORDER_FIELDS = ("pos", "intent", "score", "system_name")


def _strip_position(items: Column) -> Column:
    return F.transform(
        items,
        lambda x: F.struct(x["intent"].alias("intent"), x["score"].alias("score"), x["system_name"].alias("system_name")),
    )


def collect_items(routed: DataFrame, id_col: str = "epk_id", out_col: str = "product_intents") -> DataFrame:
    """One row per id (NULL ids one group) with every routed item, repeats kept, in item order.

    ``routed`` needs ``pos, intent, score, system_name``. One hash shuffle on the id; the list is
    built with partial (map-side) aggregation before the shuffle.
    """
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in _ORDER_FIELDS])))
    return routed.groupBy(id_col).agg(ordered.alias("_items")).select(
        F.col(id_col), _strip_position(F.col("_items")).alias(out_col)
    )


def message_envelope(grouped: DataFrame, id_col: str = "epk_id", message_id: int = DEFAULT_MESSAGE_ID) -> DataFrame:
    """``message_id, key, data{product_intents, epk_id}`` with key = data.epk_id = the entity id."""
    return grouped.select(
        F.lit(message_id).cast("int").alias("message_id"),
        F.col(id_col).alias("key"),
        F.struct(F.col("product_intents"), F.col(id_col).alias("epk_id")).alias("data"),
    )
