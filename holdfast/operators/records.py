"""Record-level views of a log.

Rows of a log that share ``seq`` are identical copies of one record, so every
count starts from one row per ``seq``.  The deduplication is one shuffle on
``seq``, which spreads evenly whatever the skew of keys or accounts.  Copies
are few, so records are not sorted to find some before the shuffle: that would
hold a whole file split in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schemas import NEW, ORDER_FIELDS


def one_per_seq(log: DataFrame) -> DataFrame:
    """One row per record (copies sharing a seq collapse)."""
    return log.repartition("seq").dropDuplicates(["seq"])


def with_value(log: DataFrame) -> DataFrame:
    """Records that carry an order (delete markers dropped)."""
    return log.filter(F.col("value").isNotNull())


def flatten(log: DataFrame, keep=("key", "ts", "seq")) -> DataFrame:
    """Envelope columns plus the seven order fields as top-level columns."""
    return log.select(*keep, *[F.col("value")[f].alias(f) for f in ORDER_FIELDS])


def status_is(*statuses: str):
    """Exact, case-sensitive status test on the nested value."""
    if len(statuses) == 1:
        return F.col("value.status") == statuses[0]
    return F.col("value.status").isin(*statuses)


def new_orders(log: DataFrame, require_key: bool = True) -> DataFrame:
    """NEW records, one per seq, flattened."""
    cond = F.col("value").isNotNull() & status_is(NEW)
    if require_key:
        cond = cond & F.col("key").isNotNull()
    return one_per_seq(flatten(log.filter(cond)))


def replies(reply_log: DataFrame) -> DataFrame:
    """Replies with a key and a value, one per seq, flattened."""
    return one_per_seq(flatten(reply_log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())))
