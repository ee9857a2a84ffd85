"""DuckDB SQL stating the expected result of each batch job over the same Parquet tables.

Each ``<job>.sql`` file runs over views named after the tables (``score_maps``,
``routing_rules``, ...). The test suite runs the job on Spark and the SQL on DuckDB and compares
the rows; the SQL is a check of the Spark plans, not a second implementation to deploy.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(job: str) -> str:
    """The SQL text stating the result of ``job``."""
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
