"""Where jobs put the tables and files they write.

On a cluster every write must land in shared storage. Jobs take explicit output paths; when a
caller does not give one, the job makes a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which the cluster points at shared storage.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    When none is set, a local session (``local[...]`` master, as in tests) gets a fresh temporary
    folder; any other master must name shared storage in ``spark.checkpoint.dir``, because a
    folder on one machine is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to shared storage; jobs write their outputs under it")
    local = tempfile.mkdtemp(prefix="scoreroute-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the checkpoint directory, for one run's output."""
    return f"{checkpoint_root(spark)}/scoreroute/{label}-{uuid.uuid4().hex}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are checkpointed and no longer referred to.

    Spark deletes them once the driver's JVM has collected the plans that wrote them. Python's references to a plan are cyclic, so
    Python has to collect them first. A driver with little to do rarely does either on its own, so plans would fill
    its memory and files the executors' disks until the end.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def claim_file(spark: SparkSession, path: str, text: str) -> bool:
    """Store ``text`` as the file ``path`` unless it exists; return whether this call stored it.

    The text is written beside the target and then renamed without overwriting, so readers never see half of it. Of several
    calls for one path only one succeeds, as far as the storage renames atomically (HDFS does).
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    draft = hadoop.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = draft.getFileSystem(conf).create(draft, False)
    stream.write(text.encode())
    stream.close()
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(draft.getFileSystem(conf).getUri(), conf).rename(draft, target, no_overwriting)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True
