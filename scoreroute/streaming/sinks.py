"""A replay-safe table sink for ``foreachBatch`` and readers of its current state.

Each micro-batch is written into a fresh attempt folder, then a small commit record naming that
folder is written. Readers only use committed folders, one per batch id, so a batch that Spark
replays after a failure (same batch id, same input, same state version, hence the same rows) is
read once, and a write cut off before its commit is never read. Nothing is deleted.

Update-mode streams emit the new value of every key they touched; the current table is the row
of each key from its latest committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def batch_writer(
    root: str,
    parts: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch under ``root`` with a commit record.

    ``prepare`` transforms the micro-batch once (for example parsing lines); ``parts`` splits the
    result into named tables written in the same attempt (for example parsed rows and quarantined
    lines). When there are several tables the prepared batch is persisted while they are written,
    so it is computed once. By default the batch is one table named ``rows``. Table ``name`` of
    batch ``b`` lands in ``root/data/name/batch_id=b/attempt=<token>``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        token = uuid.uuid4().hex
        data = prepare(batch) if prepare else batch
        tables = parts(data) if parts else {"rows": data}
        cached = len(tables) > 1
        if cached:
            data.persist()
        try:
            for name, df in tables.items():
                df.write.mode("errorifexists").parquet(f"{root}/data/{name}/batch_id={batch_id}/attempt={token}")
        finally:
            if cached:
                data.unpersist()
        record = batch.sparkSession.createDataFrame([(int(batch_id), token)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/batch_id={batch_id}/attempt={token}")

    return write


def _records(spark: SparkSession, folder: str, schema: T.StructType, after: int = -1) -> list:
    """The commit records in ``folder``, whose first field numbers them, from those numbered above ``after``."""
    number = schema.names[0]
    try:
        # The number is in the path too, so records up to ``after`` are not opened.
        return spark.read.schema(schema).json(folder).where(F.col(number) > after).collect()
    except Exception as exc:  # nothing has been committed yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise


def committed_attempts(spark: SparkSession, root: str, after: int = -1) -> list[tuple[int, str]]:
    """(batch id, attempt token) of every batch committed after batch ``after``, one attempt per batch id."""
    found = sorted(((r["batch_id"], r["attempt"]) for r in _records(spark, f"{root}/commits", COMMIT_SCHEMA, after)), reverse=True)
    return sorted(dict(found).items())


BASE_SCHEMA = T.StructType([T.StructField("upto", T.LongType()), T.StructField("attempt", T.StringType()), T.StructField("after", T.LongType())])


def _bases(spark: SparkSession, root: str, table: str) -> list[tuple[int, str]]:
    """(last batch id covered, attempt token) of the bases that make up the compacted part of ``table``, newest first."""
    found = {r["upto"]: r for r in sorted(_records(spark, f"{root}/base_commits/{table}", BASE_SCHEMA), key=lambda r: r["attempt"])}
    bases, upto = [], max(found, default=-1)
    while upto >= 0:
        bases.append((upto, found[upto]["attempt"]))
        upto = -1 if found[upto]["after"] is None else found[upto]["after"]
    return bases


def _stored(spark: SparkSession, folder: str, number: str, attempts: list[tuple[int, str]], schema: T.StructType) -> DataFrame:
    """The rows of some attempts under ``folder``, with the number of their batch as ``batch_id``."""
    columns = T.StructType([*schema.fields, T.StructField(number, T.LongType()), T.StructField("attempt", T.StringType())])
    if not attempts:
        return spark.createDataFrame([], columns).drop("attempt").withColumnRenamed(number, "batch_id")
    paths = [f"{folder}/{number}={n}/attempt={a}" for n, a in attempts]
    return spark.read.schema(columns).option("basePath", folder).parquet(*paths).drop("attempt").withColumnRenamed(number, "batch_id")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, table: str = "rows") -> DataFrame:
    """All committed rows of one table, with the ``batch_id`` they were written in.

    After a compaction the rows come from its base table (tagged with the last batch id it
    covers) plus the batches committed after it.
    """
    bases = _bases(spark, root, table)
    later = committed_attempts(spark, root, bases[0][0] if bases else -1)
    return _stored(spark, f"{root}/base/{table}", "upto", bases, schema).unionByName(_stored(spark, f"{root}/data/{table}", "batch_id", later, schema))


def current_rows(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], table: str = "rows") -> DataFrame:
    """Each key's row from its latest committed batch (the table an update-mode stream keeps)."""
    rows = read_batches(spark, root, schema, table)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] = (), table: str = "rows") -> int | None:
    """Gather the batches committed so far in a base; return the last batch id covered.

    With ``keys`` the table is an update-mode one: the new base holds the current row of each key and replaces earlier
    bases. Without, rows are only ever appended: the new base holds those of the batches since the last
    base and stands beside it, so no row is rewritten twice. Readers then open the bases and later batches only. A base is
    written to a fresh folder and committed by a record written after it; earlier files are left in place.
    """
    bases = _bases(spark, root, table)
    last = bases[0][0] if bases else -1
    later = committed_attempts(spark, root, last)
    if not later:
        return last if bases else None
    upto = later[-1][0]
    rows = current_rows(spark, root, schema, keys, table) if keys else _stored(spark, f"{root}/data/{table}", "batch_id", later, schema)
    token = uuid.uuid4().hex
    rows.select(*schema.names).write.mode("errorifexists").parquet(f"{root}/base/{table}/upto={upto}/attempt={token}")
    record = spark.createDataFrame([(upto, token, -1 if keys else last)], BASE_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{root}/base_commits/{table}/upto={upto}/attempt={token}")
    return upto
