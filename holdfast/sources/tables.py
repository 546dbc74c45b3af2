"""Load the stored tables with their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import TABLE_SCHEMAS
from holdfast.session import checkpoint_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; the project's own tables get their fixed schema.

    Jobs over these tables cut long lineages with ``checkpoint()``, so the
    session's checkpoint folder is resolved here once.
    """
    checkpoint_dir(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
