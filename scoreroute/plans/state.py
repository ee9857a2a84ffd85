"""Stateful batch jobs: snapshot upserts, changed-entity messages and incremental message runs.

All state lives in tables and folders under paths the caller owns; nothing is kept on the driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreroute.operators.copies import entities_to_copy, part_count, store_copy
from scoreroute.operators.latest import merge_snapshot
from scoreroute.operators.regroup import message_envelope
from scoreroute.operators.rules import route_in_place as label_in_place
from scoreroute.plans.messages import build_messages, emit_messages, rules_of
from scoreroute.schemas import MESSAGE_SCHEMA
from scoreroute.sources.sinks import read_json_lines, read_table_at, write_json_lines, write_table
from scoreroute.sources.tables import read_table
from scoreroute.storage import claim_file, ensure_checkpoint_dir, new_folder

SNAPSHOT_COLUMNS = ["epk_id", "calibrated_score_array", "updated_at"]
BATCH_COLUMNS = ["epk_id", "calibrated_score_array", "scored_at", "ingested_at"]


def _merge(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, str]:
    """Merge the batch into the snapshot, write the new snapshot table and the set-aside rows.

    Returns the merged state (with the ``changed`` flag, checkpointed) and the snapshot path.
    """
    ensure_checkpoint_dir(spark)
    snapshot = read_table(spark, tables_dir, "score_snapshot", SNAPSHOT_COLUMNS)
    batch = read_table(spark, tables_dir, "score_maps", BATCH_COLUMNS)
    merged = merge_snapshot(snapshot, batch).checkpoint()
    root = out_dir or new_folder(spark, "snapshot-upsert")
    snapshot_path = write_table(merged.select(*SNAPSHOT_COLUMNS), f"{root}/snapshot")
    write_table(batch.where(F.col("epk_id").isNull()), f"{root}/set_aside_null_ids")
    return merged, snapshot_path


def snapshot_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the newest score map per entity into the snapshot; return the new snapshot table."""
    _, snapshot_path = _merge(spark, tables_dir, out_dir)
    return read_table_at(spark, snapshot_path)


def changed_entity_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages for entities whose map changed in the snapshot upsert (new ids included).

    After the merge each id holds one map, so the items are labelled in place in map order, with
    no explode and no regroup shuffle.
    """
    merged, _ = _merge(spark, tables_dir, out_dir)
    changed = merged.where(F.col("changed") & (F.size("calibrated_score_array") > 0))
    labelled = label_in_place(changed, rules_of(spark, tables_dir))
    messages = message_envelope(labelled)
    return emit_messages(spark, messages, out_dir and f"{out_dir}/messages", "changed-entity-messages")


# Moment up to which the lagging copy of the snapshot was fed: 2026-03-29 00:00:00 UTC in epoch microseconds.
COPY_FED_UNTIL_MICROS = 1_774_742_400_000_000


def snapshot_check(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, fed_until_micros: int = COPY_FED_UNTIL_MICROS
) -> DataFrame:
    """Entities to copy anew into a copy of the snapshot that only got the score rows ingested before ``fed_until_micros``.

    Both copies are stored in parts with checksums, and only parts with different checksums are read again.
    """
    snapshot = read_table(spark, tables_dir, "score_snapshot", SNAPSHOT_COLUMNS)
    batch = read_table(spark, tables_dir, "score_maps", BATCH_COLUMNS)
    root, parts = out_dir or new_folder(spark, "snapshot-check"), part_count(snapshot.count())
    early = batch.where(F.col("ingested_at") < F.timestamp_micros(F.lit(fed_until_micros)))
    current, copy = (
        store_copy(merge_snapshot(snapshot, rows).select(*SNAPSHOT_COLUMNS), f"{root}/{name}", parts)
        for name, rows in (("current", batch), ("copy", early))
    )
    return entities_to_copy(spark, current, copy)


# ---- incremental runs behind a stored high-water mark ----

MARK_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("mark_micros", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


def _marks(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(MARK_SCHEMA).json(f"{state_dir}/marks/*").where("run is not null")


def read_mark(spark: SparkSession, state_dir: str) -> tuple[int, int | None, str | None]:
    """The latest committed run: (run number, mark in epoch microseconds, output folder)."""
    try:
        last = _marks(spark, state_dir).orderBy(F.col("run").desc()).limit(1).collect()
    except Exception as exc:  # an empty state folder has no marks yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return 0, None, None
        raise
    if not last:
        return 0, None, None
    return int(last[0]["run"]), int(last[0]["mark_micros"]), last[0]["output"]


def commit_run(spark: SparkSession, state_dir: str, run: int, mark_micros: int, output: str | None) -> bool:
    """Store a run's mark and output under its number; False if another run has taken the number."""
    record = json.dumps({"run": run, "mark_micros": mark_micros, "output": output})
    return claim_file(spark, f"{state_dir}/marks/run-{run}.json", record)


def incremental_messages(
    spark: SparkSession, scores: DataFrame, rules: DataFrame, state_dir: str, initial_mark_micros: int
) -> DataFrame:
    """Emit messages for score rows ingested after the stored mark, then commit the new mark.

    A new state folder starts with ``initial_mark_micros`` as its stored mark. Each run writes its
    messages into a fresh folder and then commits a record naming that folder and the latest
    ``ingested_at`` it covered. A run that stops before the commit leaves only a folder that no
    reader uses, and the next run starts again from the last mark. Of runs that overlap, one commits
    and the others start again behind its mark. So no row is lost or emitted twice. Returns this run's
    messages (empty when nothing new arrived); :func:`committed_messages` has those of all runs.
    """
    if read_mark(spark, state_dir)[1] is None:
        commit_run(spark, state_dir, 0, initial_mark_micros, None)
    while True:
        run, mark, _ = read_mark(spark, state_dir)
        # The column itself is compared, so that the filter reaches the Parquet scan.
        arrived = F.col("ingested_at")
        pending = scores.where(arrived > F.timestamp_micros(F.lit(mark)))
        upper = pending.agg(F.unix_micros(F.max(arrived))).first()[0]
        if upper is None:
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        batch = pending.where(arrived <= F.timestamp_micros(F.lit(upper)))
        output = f"{state_dir}/messages/{uuid.uuid4().hex}"
        write_json_lines(build_messages(batch, rules), output)
        if commit_run(spark, state_dir, run + 1, int(upper), output):
            return read_json_lines(spark, output, MESSAGE_SCHEMA)


def committed_messages(spark: SparkSession, state_dir: str, after_run: int = 0) -> DataFrame:
    """The messages of all committed runs later than ``after_run``, with their ``run``.

    A consumer that remembers the last run it took gets every message, also those of a run whose caller was lost after its commit.
    """
    if read_mark(spark, state_dir)[0] <= after_run:
        return spark.createDataFrame([], MESSAGE_SCHEMA).withColumn("run", F.lit(None).cast("long"))
    runs = _marks(spark, state_dir).where((F.col("run") > after_run) & F.col("output").isNotNull())
    outputs = {r["output"]: r["run"] for r in runs.collect()}
    stored = spark.read.schema(MESSAGE_SCHEMA).json(list(outputs)).withColumn("_folder", F.element_at(F.split("_metadata.file_path", "/"), -2))
    numbers = spark.createDataFrame([(path.rsplit("/", 1)[1], run) for path, run in outputs.items()], "_folder string, run long")
    return stored.join(F.broadcast(numbers), "_folder").select(*MESSAGE_SCHEMA.names, "run")


# Mark used when no run has been committed yet: 2026-03-16 00:00:00 UTC in epoch microseconds.
DEFAULT_INITIAL_MARK_MICROS = 1_773_619_200_000_000


def incremental_intent_messages(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, initial_mark_micros: int = DEFAULT_INITIAL_MARK_MICROS
) -> DataFrame:
    """Messages for score rows that arrived after the stored high-water mark (restartable)."""
    scores = read_table(spark, tables_dir, "score_maps", ["epk_id", "calibrated_score_array", "ingested_at"])
    state = state_dir or new_folder(spark, "incremental-state")
    return incremental_messages(spark, scores, rules_of(spark, tables_dir), state, initial_mark_micros)
