"""Log to table: latest record per key, compaction and retention.

The latest record is chosen by log position (``seq``), never by time stamp.
Choosing is a grouped ``max`` over ``(seq, ...)`` structs: map-side partial
aggregation collapses repeats before the shuffle on ``key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schemas import ORDER_FIELDS


def last_per_key(log: DataFrame) -> DataFrame:
    """The greatest-seq record of every non-null key, delete markers included.

    Columns: key, ts, seq, value (value null for a delete marker).
    """
    best = F.max(F.struct("seq", "ts", "value")).alias("r")
    return (
        log.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(best)
        .select("key", F.col("r.ts").alias("ts"), F.col("r.seq").alias("seq"), F.col("r.value").alias("value"))
    )


def latest_records(log: DataFrame) -> DataFrame:
    """State table with the winning record's envelope: key, ts, seq, value."""
    return last_per_key(log).filter(F.col("value").isNotNull())


def latest_orders(log: DataFrame) -> DataFrame:
    """Each order's current row: key and the seven order fields."""
    return latest_records(log).select("key", *[F.col("value")[f].alias(f) for f in ORDER_FIELDS])


def list_orders(state: DataFrame) -> DataFrame:
    """Every stored order value, without the key, unfiltered and unsorted."""
    return state.select(*ORDER_FIELDS)


def compact_log(log: DataFrame) -> DataFrame:
    """The log reduced to its last record per key; still a log."""
    return last_per_key(log).select("key", "ts", "seq", "value")


def expire_log(log: DataFrame, as_of: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """Rows stamped at or after ``as_of - retention``; the filter reaches the scan."""
    cutoff = as_of - retention
    return log.filter(F.col("ts") >= F.lit(cutoff))
