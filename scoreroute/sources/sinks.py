"""Writers: JSON Lines messages, Parquet tables and bounded payload documents.

Every writer refuses an existing folder (``errorifexists``), so a rerun never mixes its files
with an earlier run's. Spark's JSON writer leaves NULL fields out, writes NaN and infinities as
the strings ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` and writes 64-bit ids as exact integers;
reading back under the declared schema restores every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreroute.schemas import MESSAGE_SCHEMA


# Largest number of records in one output file, so no file grows with one task's share of the data.
MAX_RECORDS_PER_FILE = 1_000_000


def write_json_lines(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Write one JSON object per row into a folder that must not exist yet."""
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("ignoreNullFields", "true")
        .json(path)
    )
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Read JSON Lines back under an explicit schema (inference would type a "NaN" score as text)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("allowNonNumericNumbers", "true").json(path)


def write_table(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Write a Parquet table into a folder that must not exist yet."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return path


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_payload_documents(payloads: DataFrame, path: str, payload_col: str = "payload") -> str:
    """Write each payload row as one JSON document ``{"payload": [...]}`` per line."""
    payloads.select(payload_col).write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    return path
