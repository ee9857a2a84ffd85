"""Streaming jobs over a stream of score rows (``epk_id, calibrated_score_array, scored_at,
ingested_at``) or raw JSON lines (``line_id, file_name, line``).

Each ``start_*`` function takes a streaming DataFrame, the static rule table where routing is
needed, an output root and a checkpoint location, and returns the started ``StreamingQuery``.
Progress (source offsets) and aggregation state live in the checkpoint, so a stopped job resumes
where it left off; outputs go through the replay-safe sink of :mod:`scoreroute.streaming.sinks`
or Spark's exactly-once file sink. Each ``read_*`` function returns the current result table.

Routing against the static rules is a stream-static broadcast join, so it adds no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreroute.functions.maps import explode_scores
from scoreroute.functions.time import MICROS_PER_DAY, floor_div, lag_micros, utc_hour_start
from scoreroute.operators.regroup import collect_items, message_envelope
from scoreroute.operators.rules import route_by_rules
from scoreroute.sources.json_lines import classify_lines
from scoreroute.streaming.sinks import batch_writer, current_rows, read_batches

SCORE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("epk_id", T.LongType()),
        T.StructField("calibrated_score_array", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LINE_STREAM_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())]
)


def read_score_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of score rows from Parquet files landing in ``path``, oldest files first."""
    return spark.readStream.schema(SCORE_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of raw JSON score lines from Parquet files landing in ``path``."""
    return spark.readStream.schema(LINE_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- routed messages kept current ----


ROUTED_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("epk_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("intent", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("system_name", T.StringType()),
    ]
)


def start_intent_messages(
    scores: DataFrame, rules: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each entity's routed message current by appending the items that arrive.

    The job keeps no state, and a micro-batch writes its own items only, however large the messages
    of their entities have grown. :func:`read_intent_messages` assembles the messages.
    """
    routed = route_by_rules(explode_scores(scores), rules).select(ROUTED_ITEM_SCHEMA.names)
    return _start(routed, "append", batch_writer(out_root), checkpoint, available_now)


def read_intent_messages(spark: SparkSession, out_root: str) -> DataFrame:
    """One message per entity, built from all items committed so far."""
    return message_envelope(collect_items(read_batches(spark, out_root, ROUTED_ITEM_SCHEMA)))


# ---- running counts per target system ----

PAIR_COUNT_SCHEMA = T.StructType(
    [T.StructField("system_name", T.StringType()), T.StructField("epk_id", T.LongType()), T.StructField("n_items", T.LongType())]
)


def start_routed_counts(
    scores: DataFrame, rules: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running item counts per (target system, entity); the reader sums them per system.

    Distinct counts are not mergeable in a streaming aggregate, so the state is keyed by (label,
    entity): its size is the number of distinct pairs, not of rows.
    """
    routed = route_by_rules(explode_scores(scores), rules)
    pairs = routed.groupBy("system_name", "epk_id").agg(F.count(F.lit(1)).alias("n_items"))
    return _start(pairs, "update", batch_writer(out_root), checkpoint, available_now)


def read_routed_counts(spark: SparkSession, out_root: str) -> DataFrame:
    pairs = current_rows(spark, out_root, PAIR_COUNT_SCHEMA, ["system_name", "epk_id"])
    return pairs.groupBy("system_name").agg(
        F.sum("n_items").cast("bigint").alias("n_items"), F.count("epk_id").alias("n_entities")
    )


# ---- hourly counts per target system ----

HOURLY_SCHEMA = T.StructType(
    [T.StructField("hour_start", T.TimestampType()), T.StructField("system_name", T.StringType()), T.StructField("n_items", T.LongType())]
)


def start_hourly_system_counts(
    scores: DataFrame, rules: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly item counts per system by scoring hour; late rows update their hour, nothing dropped."""
    routed = route_by_rules(explode_scores(scores.withColumn("hour_start", utc_hour_start("scored_at")), keep=("hour_start",)), rules)
    counts = routed.groupBy("hour_start", "system_name").agg(F.count(F.lit(1)).alias("n_items"))
    return _start(counts, "update", batch_writer(out_root), checkpoint, available_now)


def read_hourly_system_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return current_rows(spark, out_root, HOURLY_SCHEMA, ["hour_start", "system_name"])


def start_hourly_counts_watermark(
    scores: DataFrame,
    rules: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly counts per system that close an hour once the watermark passes it.

    Rows later than ``lateness`` behind the latest scoring time seen are dropped; closed hours are
    appended once to a Parquet table by Spark's exactly-once file sink, and their state is freed.
    """
    watermarked = scores.withWatermark("scored_at", lateness)
    exploded = watermarked.select("epk_id", "scored_at", F.explode("calibrated_score_array").alias("intent", "score"))
    routed = route_by_rules(exploded, rules)
    counts = routed.groupBy(F.window("scored_at", "1 hour").alias("w"), "system_name").agg(F.count(F.lit(1)).alias("n_items"))
    out = counts.select(F.col("w.start").alias("hour_start"), "system_name", "n_items")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly_counts_watermark(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_path)


# ---- newest map per entity ----

LATEST_MAP_SCHEMA = T.StructType(
    [
        T.StructField("epk_id", T.LongType()),
        T.StructField("calibrated_score_array", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)


def start_latest_maps(scores: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the newest map per entity (latest scored_at, then ingested_at); late older rows lose."""
    newest = F.max_by(
        F.struct(F.col("calibrated_score_array").alias("m"), F.col("scored_at").alias("t")), F.struct("scored_at", "ingested_at")
    )
    latest = (
        scores.where(F.col("epk_id").isNotNull())
        .groupBy("epk_id")
        .agg(newest.alias("_n"))
        .select("epk_id", F.col("_n.m").alias("calibrated_score_array"), F.col("_n.t").alias("scored_at"))
    )
    return _start(latest, "update", batch_writer(out_root), checkpoint, available_now)


def read_latest_maps(spark: SparkSession, out_root: str) -> DataFrame:
    return current_rows(spark, out_root, LATEST_MAP_SCHEMA, ["epk_id"])


# ---- entities that fall silent ----

SILENCE_MICROS = 7 * MICROS_PER_DAY
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("epk_id", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
    ]
)


def start_silence_watch(scores: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first and last scoring of each entity in every period of seven days.

    Two scorings in one period are less than seven days apart, so these rows hold all that silences depend on, and a late row only
    changes its own period. Rows without an entity or without scores share one group, which only tells how far the stream has come.
    """
    counts = F.col("epk_id").isNotNull() & (F.size("calibrated_score_array") > 0)
    week = floor_div(F.unix_micros("scored_at"), SILENCE_MICROS)
    activity = (
        scores.select(F.when(counts, F.col("epk_id")).alias("epk_id"), F.when(counts, week).alias("week"), "scored_at")
        .groupBy("epk_id", "week")
        .agg(F.min("scored_at").alias("first"), F.max("scored_at").alias("last"))
    )
    return _start(activity, "update", batch_writer(out_root), checkpoint, available_now)


def read_silences(spark: SparkSession, out_root: str) -> DataFrame:
    """``epk_id, silent_since, resumed_at``: stretches of more than seven days without scores, as of the latest scoring seen so far.

    May be read while the stream runs. A silence shows as soon as its week has passed, with a NULL ``resumed_at`` until
    scores resume; rows that arrive late shorten, split or remove it.
    """
    activity = current_rows(spark, out_root, ACTIVITY_SCHEMA, ["epk_id", "week"])
    now = activity.agg(F.max("last")).first()[0]
    after = F.lead("first").over(Window.partitionBy("epk_id").orderBy("week"))
    gaps = activity.where("epk_id is not null").select("epk_id", F.col("last").alias("silent_since"), after.alias("resumed_at"))
    return gaps.where(lag_micros(F.coalesce("resumed_at", F.lit(now)), "silent_since") > SILENCE_MICROS)


# ---- raw JSON line ingestion ----

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("epk_id", T.LongType()),
        T.StructField("calibrated_score_array", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _classify(batch: DataFrame) -> DataFrame:
    return classify_lines(batch).where(~F.col("_blank"))


def _split_lines(classified: DataFrame) -> dict[str, DataFrame]:
    ok = F.col("_reason").isNull()
    return {
        "parsed": classified.where(ok).select(
            "line_id", F.col("_parsed.epk_id").alias("epk_id"), F.col("_parsed.calibrated_score_array").alias("calibrated_score_array")
        ),
        "quarantine": classified.where(~ok).select("line_id", "file_name", "line", F.col("_reason").alias("reason")),
    }


def start_json_ingest(lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append valid lines as typed rows and invalid lines to a quarantine, once each across restarts.

    Each micro-batch is parsed once and both tables are written from the persisted result.
    """
    return _start(lines, "append", batch_writer(out_root, _split_lines, prepare=_classify), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root, PARSED_SCHEMA, "parsed").drop("batch_id")


def read_ingest_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root, QUARANTINE_SCHEMA, "quarantine").drop("batch_id")
