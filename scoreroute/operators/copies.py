"""Compare two stored copies of a snapshot by checksums, reading only the parts that differ.

A stored copy is dealt into parts by a hash of the entity, one folder each, with a small table of checksums beside them. Copies with as
many parts are compared part by part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreroute.functions.maps import entry_set
from scoreroute.sources.sinks import read_table_at, write_table

#: Folders of one copy at most, and rows that are worth a folder of their own.
MAX_PARTS, ROWS_PER_PART = 10_000, 2_000


def part_count(rows: int) -> int:
    return min(MAX_PARTS, max(16, rows // ROWS_PER_PART))


def state_hash(seed: int) -> Column:
    """Hash of an entity's state; the order of its map's entries does not matter."""
    return F.xxhash64(F.lit(seed), "epk_id", "updated_at", F.isnull("calibrated_score_array"), entry_set(F.col("calibrated_score_array")))


def store_copy(snapshot: DataFrame, path: str, parts: int) -> str:
    """Write ``epk_id, calibrated_score_array, updated_at`` under ``path`` in parts, with their checksums."""
    dealt = snapshot.withColumn("part", F.pmod(F.xxhash64("epk_id"), F.lit(parts)).cast("int"))
    dealt.repartition("part").write.mode("errorifexists").partitionBy("part").parquet(f"{path}/rows")
    sums = [F.sum(state_hash(seed).cast("decimal(38, 0)")).alias(f"sum{seed}") for seed in (1, 2)]
    stored = read_table_at(snapshot.sparkSession, f"{path}/rows")
    write_table(stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), *sums).coalesce(1), f"{path}/checksums")
    return path


def differing_parts(spark: SparkSession, current: str, copy: str) -> list[int]:
    """Parts whose checksums differ or that only one copy has; at most as many as there are parts."""
    sides = [read_table_at(spark, f"{path}/checksums").select("part", F.struct("n", "sum1", "sum2").alias(name)) for path, name in ((current, "new"), (copy, "old"))]
    return [r.part for r in sides[0].join(sides[1], "part", "full").where("not (new <=> old)").select("part").collect()]


def entities_to_copy(spark: SparkSession, current: str, copy: str) -> DataFrame:
    """``epk_id, updated_at, copy_updated_at``: entities that ``copy`` lacks or holds in another state than ``current``."""
    parts = differing_parts(spark, current, copy)
    new, old = (read_table_at(spark, f"{path}/rows").where(F.col("part").isin(parts)) for path in (current, copy))
    state = F.struct("updated_at", entry_set(F.col("calibrated_score_array")).alias("scores"))
    both = new.select("epk_id", state.alias("new")).join(old.select("epk_id", state.alias("old")), "epk_id", "left")
    return both.where("not (new <=> old)").select("epk_id", "new.updated_at", F.col("old.updated_at").alias("copy_updated_at"))
