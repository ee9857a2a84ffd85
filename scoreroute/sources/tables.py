"""Read the input tables with only the columns a job needs, so the Parquet scan prunes the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreroute.schemas import SCORE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; ``columns`` limits the scan to what the job uses."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def scan_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load score rows under the declared two-column schema; other stored columns are not read.

    NULL and empty maps, entry order and non-finite scores are kept exactly as stored.
    ``fmt`` may be ``parquet`` or ``json`` (JSON Lines with the same two fields).
    """
    return spark.read.schema(SCORE_SCHEMA).format(fmt).load(path)


def read_scores(spark: SparkSession, tables_dir: str, name: str = "score_maps") -> DataFrame:
    return scan_scores(spark, table_path(tables_dir, name))
