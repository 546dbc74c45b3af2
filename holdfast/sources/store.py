"""Versioned Parquet outputs and idempotent log appends.

``write_version`` never replaces data: every call writes a new version folder
under the shared storage root.  ``append_batch`` adds one batch to a log
folder exactly once: the batch is written under a hidden attempt folder and
renamed to ``batch-<id>``; a batch id already present is skipped, so a
retried batch adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from holdfast.session import new_version_dir, storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_version(df: DataFrame, name: str) -> str:
    """Write ``df`` as a new version of the named output and return its folder."""
    path = new_version_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def latest_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest complete version of the named output; it replaces all earlier ones."""
    folder = f"{storage_root(spark)}/{name}"
    fs, p = _fs(spark, folder)
    found = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    complete = [v for v in found if v.startswith("v") and path_exists(spark, f"{folder}/{v}/_SUCCESS")]
    return f"{folder}/{complete[-1]}" if complete else None


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version and read it back: a plan with no lineage behind it.

    Iterative jobs use this between rounds; unlike ``checkpoint()``, the
    result carries no reference to the plan that produced it, so planning
    time stays flat however many rounds run.
    """
    path = write_version(df, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_folder(log_dir: str, batch_id: int | str) -> str:
    return f"{log_dir.rstrip('/')}/batch-{batch_id}"


def rename_once(write, spark: SparkSession, target: str) -> bool:
    """Let ``write`` fill a hidden folder and rename that to ``target``; False when ``target`` exists."""
    if path_exists(spark, target):
        return False
    parent, name = target.rsplit("/", 1)
    attempt = f"{parent}/_attempt-{name}-{uuid.uuid4().hex[:8]}"
    write(attempt)
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        if not path_exists(spark, target):
            raise RuntimeError(f"could not publish {target}")
        return False
    return True


def append_batch(df: DataFrame, log_dir: str, batch_id: int | str) -> bool:
    """Append ``df`` to ``log_dir`` as batch ``batch_id``; False when already there."""
    return rename_once(df.write.parquet, df.sparkSession, batch_folder(log_dir, batch_id))


def read_batches(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """All published batches of a log folder (empty when none)."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], schema)
    fs, p = _fs(spark, log_dir)
    if not [s for s in fs.listStatus(p) if s.getPath().getName().startswith("batch-")]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{log_dir.rstrip('/')}/batch-*")
