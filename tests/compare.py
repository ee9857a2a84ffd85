"""Row comparison between Spark results and DuckDB results, as multisets of canonical values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

TABLES = ("score_maps", "score_entries", "score_snapshot", "raw_score_lines", "routing_rules", "routing_rules_previous")


def canon(v):
    if isinstance(v, Row):
        return tuple((k, canon(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, dict):
        return tuple((canon(k), canon(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def map_columns(df: DataFrame) -> set[str]:
    """Top-level map columns: compared as ordered entry arrays, since collect() loses map order."""
    return {f.name for f in df.schema.fields if isinstance(f.dataType, MapType)}


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    maps = map_columns(df)
    cols = [F.map_entries(c).alias(c) if c in maps else F.col(c) for c in columns]
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.select(*cols).collect())


def duck_rows(tables_dir: str, sql: str, columns: list[str], maps: set[str] = frozenset()) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    select = ", ".join(f"map_entries({c}) AS {c}" if c in maps else c for c in columns)
    cur = con.execute(f"SELECT {select} FROM ({sql})")
    return Counter(tuple(canon(x) for x in row) for row in cur.fetchall())


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def close(a, b, rel: float = 1e-9) -> bool:
    """Equal values, with floats equal to a relative tolerance (summation order differs by engine)."""
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(got: Counter, want: Counter) -> bool:
    """Multiset equality, pairing rows that differ only by float rounding."""
    left = list((got - want).elements())
    right = list((want - got).elements())
    if len(left) != len(right):
        return False
    for row in left:
        for i, other in enumerate(right):
            if close(row, other):
                del right[i]
                break
        else:
            return False
    return True
