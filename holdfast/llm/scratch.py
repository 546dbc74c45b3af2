"""Intermediate tables in the shared folder the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import checkpoint_dir


class Scratch:
    """A fresh folder for the intermediate tables of one run.

    ``keep`` writes a DataFrame as Parquet and reads it back, which cuts its
    lineage and survives the loss of any executor.  ``drop`` deletes a table
    this object wrote earlier in the same run, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0

    def path(self) -> str:
        self._count += 1
        return f"{self.root}/{self._count}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.path()
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self._paths.pop(id(kept))
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
