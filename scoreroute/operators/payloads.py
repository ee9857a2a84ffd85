"""Wrap messages into bounded payload documents spread over hash buckets.

One global ``{"payload": [...]}`` document would put every message in one row. Instead each
message goes to ``bucket = key mod buckets`` (non-negative; NULL key to bucket 0), messages are
numbered by key within their bucket, and every ``max_messages`` consecutive numbers form a chunk.
Each payload therefore holds at most ``max_messages`` messages, and only a bucket's last chunk may
be short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreroute.operators.numbering import number_within_groups


def payload_chunks(keys: DataFrame, buckets: int = 16, max_messages: int = 100) -> DataFrame:
    """``_key, bucket, chunk`` for distinct ``key`` values: the payload that each key's message goes to.

    ``_key`` is a struct of the key, so that a join on it matches the NULL key too.
    """
    if buckets < 1 or max_messages < 1:
        raise ValueError("buckets and max_messages must be positive")
    bucketed = keys.select("key", F.coalesce(F.pmod(F.col("key"), F.lit(buckets)), F.lit(0)).cast("int").alias("bucket"))
    # Bucket ids come from pmod, so there are at most ``buckets`` groups.
    numbered = number_within_groups(bucketed, "bucket", "key", out_col="_number", groups_bound=buckets)
    chunk = F.floor((F.col("_number") - 1) / F.lit(max_messages)).cast("int")
    return numbered.select(F.struct("key").alias("_key"), "bucket", chunk.alias("chunk"))


def payload_batches(
    messages: DataFrame, buckets: int = 16, max_messages: int = 100, chunks: DataFrame | None = None
) -> DataFrame:
    """``bucket, chunk, payload`` with each payload's messages ordered by key ascending, NULL first.

    Keys must be unique, as they are with one message per entity. Only keys are numbered; messages
    move once. Pass ``chunks`` from :func:`payload_chunks` where the keys come from a cheaper input.
    """
    if chunks is None:
        chunks = payload_chunks(messages.select("key"), buckets, max_messages)
    placed = messages.withColumn("_key", F.struct("key")).join(chunks, "_key")
    ordered = F.sort_array(F.collect_list(F.struct("key", F.struct("message_id", "key", "data").alias("m"))))
    return placed.groupBy("bucket", "chunk").agg(F.transform(ordered, lambda x: x["m"]).alias("payload"))
