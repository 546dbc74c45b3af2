"""Session construction and shared storage locations.

Jobs that write (snapshots, new log versions, quarantines) place their output
under one shared root: the session option ``holdfast.storage.dir`` when set,
otherwise a ``holdfast`` folder inside the cluster's checkpoint directory
(``spark.checkpoint.dir``).  Each write goes to a fresh version folder, so
earlier versions are never touched.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STORAGE_OPTION = "holdfast.storage.dir"
STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "holdfast", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(STATE_STORE_OPTION, ROCKSDB)
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session uses.

    A stream takes over its session's settings when it starts.  Live balances need several tables of state,
    which Spark's default store does not offer, and that store holds all state in memory.
    """
    before = spark.conf.get(STATE_STORE_OPTION, None)
    spark.conf.set(STATE_STORE_OPTION, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_OPTION)
        else:
            spark.conf.set(STATE_STORE_OPTION, before)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory the cluster names.

    On a cluster this is ``spark.checkpoint.dir`` (a shared folder).  Only a
    ``local`` master, whose single machine is the whole cluster, falls back to
    a fresh folder of its own when none is named.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-ckpt-"))
        return sc.getCheckpointDir()
    return None


def storage_root(spark: SparkSession) -> str:
    """Root folder for job outputs; requires a shared location to be configured."""
    explicit = spark.conf.get(STORAGE_OPTION, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"No shared storage configured: set {STORAGE_OPTION} or spark.checkpoint.dir"
        )
    return ckpt.rstrip("/") + "/holdfast"


def new_version_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one new version of the named output."""
    return f"{storage_root(spark)}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
