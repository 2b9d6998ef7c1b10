"""Spark session settings and the shared storage folder for stored tables."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings every pricelens job relies on.  ANSI mode makes bad casts raise
# (a price that is not a number must fail the load), UTC pins the ISO week of
# delivery timestamps, and AQE re-plans joins and partition counts from the
# real sizes seen at run time, which is how a dimension side gets broadcast
# only when it is actually small.
SESSION_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (one winner per snapshot key) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for pricelens jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs store tables and cut lineage.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with
    no such setting gets a fresh folder of its own, so that tests and local
    runs work; on a cluster a missing setting is an error, because a
    machine-local folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pricelens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one run of a job."""
    root = storage_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


# Tells Spark to remove a query's shuffle files when it ends, not when their last reference is collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

@contextmanager
def reading_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this block, queries that run read at most ``size`` bytes of their source files in each task.

    Rows take many times their room in a compressed file, and a task that sorts
    them spills what does not fit its memory.
    """
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


_working_copies: list[str] = []


def store_working_copy(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` once under the storage root and return the stored rows.

    Later steps read the copy instead of recomputing ``df``, and a lost
    executor costs a re-read only.  The copy is removed when this Python
    process ends, so results that depend on it stay readable until then.  The
    shuffle files behind it are of no more use and are removed at once.
    """
    folder = fresh_folder(df.sparkSession, name)
    if not _working_copies:
        atexit.register(_remove_working_copies)
    _working_copies.append(folder)
    conf = df.sparkSession.conf
    cleanup = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        (df.write.partitionBy(partition) if partition else df.write).parquet(f"{folder}/rows")
    finally:
        conf.unset(SHUFFLE_CLEANUP) if cleanup is None else conf.set(SHUFFLE_CLEANUP, cleanup)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _remove_working_copies() -> None:
    """Delete the folders that ``store_working_copy`` made in this process."""
    jvm = SparkContext._jvm
    if jvm is None:
        return
    conf = jvm.org.apache.hadoop.conf.Configuration()
    while _working_copies:
        path = jvm.org.apache.hadoop.fs.Path(_working_copies.pop())
        path.getFileSystem(conf).delete(path, True)
