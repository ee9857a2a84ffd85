"""Broadcast a join side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast to every executor; above either limit the join shuffles.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes of JSON text; reads ``max_rows + 1`` rows at most."""
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return n <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    bound_by: DataFrame | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``df`` marked for broadcast when :func:`is_small` holds for it.

    ``bound_by`` may name a cheaper input that holds at least as much as ``df`` (for
    example the raw table ``df`` aggregates), which proves the same bound without running the
    aggregation. A larger side is returned unmarked and Spark plans a shuffle join, whose skewed
    partitions adaptive execution splits.
    """
    return F.broadcast(df) if is_small(bound_by if bound_by is not None else df, max_rows, max_bytes) else df
