"""Ingest raw JSON score lines: typed rows for valid lines, a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.plans.messages import build_messages, emit_messages, rules_of
from scoreroute.sources.json_lines import classify_lines
from scoreroute.sources.tables import read_table
from scoreroute.storage import new_folder

PARSED = "parsed"
QUARANTINE = "quarantine"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_score_lines", ["line_id", "file_name", "line"])


def ingest_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Parse every line once and write both outputs in one pass; return the output root.

    The root holds two tables as partitions: ``table=parsed`` (``line_id, epk_id,
    calibrated_score_array``) and ``table=quarantine`` (``line_id, file_name, line, reason``).
    Blank lines are in neither.
    """
    root = out_dir or new_folder(spark, "score-lines")
    classified = classify_lines(_lines(spark, tables_dir)).where(~F.col("_blank"))
    ok = F.col("_reason").isNull()
    rows = classified.select(
        "line_id",
        F.when(ok, F.col("_parsed.epk_id")).alias("epk_id"),
        F.when(ok, F.col("_parsed.calibrated_score_array")).alias("calibrated_score_array"),
        F.when(~ok, F.col("file_name")).alias("file_name"),
        F.when(~ok, F.col("line")).alias("line"),
        F.col("_reason").alias("reason"),
        F.when(ok, F.lit(PARSED)).otherwise(F.lit(QUARANTINE)).alias("table"),
    )
    rows.write.mode("errorifexists").partitionBy("table").parquet(root)
    return root


def read_ingested(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the two tables written by :func:`ingest_lines` (partition pruning skips the other)."""
    columns = ["line_id", "epk_id", "calibrated_score_array"] if table == PARSED else ["line_id", "file_name", "line", "reason"]
    return spark.read.parquet(root).where(F.col("table") == F.lit(table)).select(*columns)


def parse_json_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed score rows of the valid lines: ``line_id, epk_id, calibrated_score_array``."""
    return read_ingested(spark, ingest_lines(spark, tables_dir, out_dir), PARSED)


def json_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid lines with their origin: ``line_id, file_name, line`` (the table also holds the reason)."""
    root = ingest_lines(spark, tables_dir, out_dir)
    return read_ingested(spark, root, QUARANTINE).select("line_id", "file_name", "line")


def intent_messages_from_json_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines, quarantine the invalid ones, then route and emit one message per entity."""
    root = ingest_lines(spark, tables_dir, out_dir and f"{out_dir}/lines")
    scores = read_ingested(spark, root, PARSED).select("epk_id", "calibrated_score_array")
    return emit_messages(spark, build_messages(scores, rules_of(spark, tables_dir)), out_dir and f"{out_dir}/messages", "messages-from-lines")
