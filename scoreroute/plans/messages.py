"""Message jobs: route score maps and emit one nested message per entity.

The flagship plan is scan -> posexplode -> broadcast-join routing -> one hash shuffle on the
entity id with partial aggregation -> envelope -> JSON Lines. Only the id, the map and (where a
job needs it) a timestamp are read from Parquet.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreroute.functions.maps import explode_scores, item_struct, singleton_items
from scoreroute.operators.feeds import feed_parts, numbered_items
from scoreroute.operators.latest import latest_scores
from scoreroute.operators.payloads import payload_batches as wrap_payloads
from scoreroute.operators.payloads import payload_chunks
from scoreroute.operators.regroup import collect_items as regroup_items
from scoreroute.operators.regroup import message_envelope
from scoreroute.operators.rules import (
    route_by_rules,
    route_in_place as label_in_place,
    route_null_default,
    route_single_rule,
    single_rule,
)
from scoreroute.schemas import DEFAULT_MESSAGE_ID, ITEMS_TYPE, MESSAGE_SCHEMA
from scoreroute.sources.sinks import read_json_lines, write_json_lines, write_payload_documents, write_table
from scoreroute.sources.tables import read_scores, read_table
from scoreroute.storage import ensure_checkpoint_dir, new_folder

INTENT_MESSAGES_SQL = (Path(__file__).with_name("intent_messages.sql")).read_text()

RECORD_SCHEMA = T.StructType([T.StructField("epk_id", T.LongType()), T.StructField("product_intents", ITEMS_TYPE)])
PAYLOAD_SCHEMA = T.StructType([T.StructField("payload", T.ArrayType(MESSAGE_SCHEMA))])


def rules_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table ``priority, intent, system_name`` from ``tables_dir``."""
    return read_table(spark, tables_dir, "routing_rules", ["priority", "intent", "system_name"])


def routed_items(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Every map entry routed: ``epk_id, pos, intent, score, system_name``."""
    return route_by_rules(explode_scores(scores), rules)


def build_messages(scores: DataFrame, rules: DataFrame, message_id: int = DEFAULT_MESSAGE_ID) -> DataFrame:
    """The flagship result: one message per entity with at least one item (NULL ids one entity)."""
    return message_envelope(regroup_items(routed_items(scores, rules)), message_id=message_id)


def emit_messages(spark: SparkSession, messages: DataFrame, out_dir: str | None = None, label: str = "messages") -> DataFrame:
    """Write messages as JSON Lines into a new folder and return them read back under the message schema."""
    path = out_dir or new_folder(spark, label)
    write_json_lines(messages, path)
    return read_json_lines(spark, path, MESSAGE_SCHEMA)


# ---- jobs taking (spark, tables_dir) ----


def intent_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every intent of every score map and write one nested message per entity as JSON Lines."""
    scores = read_scores(spark, tables_dir)
    return emit_messages(spark, build_messages(scores, rules_of(spark, tables_dir)), out_dir, "intent-messages")


def write_json_lines_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flagship messages to a new folder and return the files read back losslessly."""
    scores = read_scores(spark, tables_dir)
    return emit_messages(spark, build_messages(scores, rules_of(spark, tables_dir)), out_dir, "json-lines")


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship routing as SQL text over temporary views.

    The views are ``scoreroute_score_maps`` and ``scoreroute_routing_rules``, so that a session's own
    ``score_maps`` stays as it is.
    """
    read_scores(spark, tables_dir).createOrReplaceTempView("scoreroute_score_maps")
    rules_of(spark, tables_dir).createOrReplaceTempView("scoreroute_routing_rules")
    return spark.sql(INTENT_MESSAGES_SQL)


def grouped_single_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per entity labelled by one single rule (smallest priority); other keys get ''."""
    rules = rules_of(spark, tables_dir)
    routed = route_single_rule(explode_scores(read_scores(spark, tables_dir)), single_rule(rules))
    return regroup_items(routed)


def routed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per map entry: ``epk_id, pos, intent, score, system_name``."""
    return routed_items(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def routed_rows_null_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`routed_rows`, with NULL for keys no rule matches."""
    return route_null_default(explode_scores(read_scores(spark, tables_dir)), rules_of(spark, tables_dir))


def collect_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed items grouped per entity, repeats kept, without the envelope."""
    return regroup_items(routed_items(read_scores(spark, tables_dir), rules_of(spark, tables_dir)))


def message_items_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship messages flattened to one scalar row per item with its index."""
    return numbered_items(routed_rows(spark, tables_dir))


def per_intent_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON record per map entry holding a one-item array; written as JSON Lines and read back."""
    routed = routed_items(read_scores(spark, tables_dir), rules_of(spark, tables_dir))
    records = routed.select("epk_id", singleton_items(item_struct()).alias("product_intents"))
    path = out_dir or new_folder(spark, "per-intent-records")
    write_json_lines(records, path)
    return read_json_lines(spark, path, RECORD_SCHEMA)


def route_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score row with its entries labelled in map order, without exploding or regrouping."""
    return label_in_place(read_scores(spark, tables_dir), rules_of(spark, tables_dir))


def intent_messages_from_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build each entity's map from the long log (latest score per intent), then route and emit messages.

    Redelivered copies collapse in the latest-score aggregate. Map order is intent order, so the
    regroup sorts items by intent; each entity holds at most one item per intent.
    """
    entries = read_table(
        spark, tables_dir, "score_entries", ["entry_id", "epk_id", "intent", "score", "scored_at", "ingested_at"]
    )
    kept = latest_scores(entries).select("epk_id", "intent", "score")
    routed = route_by_rules(kept, rules_of(spark, tables_dir))
    grouped = routed.groupBy("epk_id").agg(
        F.sort_array(F.collect_list(item_struct())).alias("product_intents")
    )
    return emit_messages(spark, message_envelope(grouped), out_dir, "messages-from-entries")


def payload_batches(
    spark: SparkSession, tables_dir: str, buckets: int = 16, max_messages: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Flagship messages wrapped into payload documents of at most ``max_messages`` in ``buckets`` buckets.

    Payloads are chosen by entity key before any message is built. The messages are then written
    once, as ``{"payload": [...]}`` documents, and read back with their bucket and chunk.
    """
    ensure_checkpoint_dir(spark)
    scores, rules = read_scores(spark, tables_dir), rules_of(spark, tables_dir)
    keys = scores.where(F.size("calibrated_score_array") > 0).select(F.col("epk_id").alias("key")).distinct()
    chunks = payload_chunks(keys.checkpoint(), buckets, max_messages).checkpoint()
    path = out_dir or new_folder(spark, "payload-documents")
    write_payload_documents(wrap_payloads(build_messages(scores, rules), chunks=chunks), path)
    documents = read_json_lines(spark, path, PAYLOAD_SCHEMA)
    placed = documents.withColumn("_key", F.struct(F.col("payload")[0]["key"].alias("key"))).join(chunks, "_key")
    return placed.select("bucket", "chunk", "payload")


def system_feeds(spark: SparkSession, tables_dir: str, part_size: int = 100, out_dir: str | None = None) -> DataFrame:
    """Each target system's own feed of entities and scores, in parts of at most ``part_size`` items.

    ``feeds`` holds one folder for each system; items that no system takes go to ``set_aside``.
    """
    root = out_dir or new_folder(spark, "system-feeds")
    routed = routed_rows_null_default(spark, tables_dir)
    taken = F.coalesce(F.col("system_name"), F.lit("")) != ""
    write_table(routed.where(~taken).select("epk_id", "intent", "score"), f"{root}/set_aside")
    feeds = feed_parts(routed.where(taken), part_size)
    feeds.write.mode("errorifexists").partitionBy("system_name").parquet(f"{root}/feeds")
    # The declared schema keeps system names text; Spark would read a folder named 007 as a number.
    return spark.read.schema(feeds.schema).parquet(f"{root}/feeds").select(*feeds.columns)
