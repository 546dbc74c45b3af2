"""The funds and stock services as ledger replays over the orders log.

Each service routes a record by exact status: NEW reserves, CONFIRMED
commits, ROLLBACK releases unless the outcome names this side, and other
statuses change nothing.  Records that would fail in the service (null
status, null account, ROLLBACK without a source, unknown account) are set
aside with a reason instead of changing anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.status import releases_on
from holdfast.operators import ledger as L
from holdfast.schemas import CONFIRMED, NEW, ROLLBACK


@dataclass(frozen=True)
class Side:
    name: str          # 'payment' or 'stock'
    ledger: str        # 'customer' or 'product'
    account: str       # order column naming the account
    amount: str        # order column holding the amount
    stamp: str | None  # source written on replies, or None to pass it through


PAYMENT = Side("payment", "customer", "customer_id", "price", "payment")
STOCK = Side("stock", "product", "product_id", "product_count", None)
SIDES = {"payment": PAYMENT, "stock": STOCK}

PAYLOAD = ["key", "ts", "id", "customer_id", "product_id", "product_count", "price", "status", "source"]
REPLY_COLUMNS = ["seq", "key", "customer_id", "product_id", "product_count", "price", "status", "source"]


def judge_records(records: DataFrame, side: Side, compensation: str = "holder") -> DataFrame:
    """Add the ledger ``op`` of each flattened log record, and a ``reason`` where it cannot be handled."""
    status, source, account = F.col("status"), F.col("source"), F.col(side.account)
    reason = (
        F.when(status.isNull(), F.lit("null_status"))
        .when(account.isNull(), F.lit("null_account"))
        .when((status == ROLLBACK) & source.isNull(), F.lit("null_source"))
    )
    op = (
        F.when(status == NEW, F.lit(L.OP_RESERVE))
        .when(status == CONFIRMED, F.lit(L.OP_COMMIT))
        .when((status == ROLLBACK) & releases_on(side.name, source, compensation), F.lit(L.OP_RELEASE))
        .otherwise(F.lit(L.OP_NOOP))
    )
    return records.withColumn("reason", reason).withColumn("op", op)


def listener_events(records: DataFrame, side: Side, compensation: str = "holder") -> tuple[DataFrame, DataFrame]:
    """Split flattened log records into (ledger events, set-aside records)."""
    judged = judge_records(records, side, compensation)
    events = judged.filter(F.col("reason").isNull()).select(
        F.col(side.account).alias("account"), "seq", "op", F.col(side.amount).alias("amount"), *PAYLOAD
    )
    set_aside = judged.filter(F.col("reason").isNotNull()).select("seq", *PAYLOAD, "reason")
    return events, set_aside


def replies_of(replayed: DataFrame, side: Side, more=()) -> DataFrame:
    """Reply rows (one per applied reservation) of a replayed ledger, with ``more`` columns of their orders."""
    r = replayed.filter((F.col("row_type") == L.ROW_EVENT) & (F.col("op") == L.OP_RESERVE))
    source = F.lit(side.stamp) if side.stamp else F.col("source")
    return r.select(
        "seq", "key", "customer_id", "product_id", "product_count", "price",
        F.col("decision").alias("status"), source.alias("source"), *more,
    )


def unknown_of(replayed: DataFrame) -> DataFrame:
    """Events whose account has no opening balance, as set-aside rows."""
    return replayed.filter(F.col("row_type") == L.ROW_UNKNOWN).select(
        "seq", *PAYLOAD, F.lit("unknown_account").alias("reason")
    )


def confirmed_amounts(replayed: DataFrame) -> DataFrame:
    """Per account: sum of amounts of applied CONFIRMED records."""
    c = replayed.filter((F.col("row_type") == L.ROW_EVENT) & (F.col("op") == L.OP_COMMIT))
    return c.groupBy(F.col("account").alias("id")).agg(F.sum("amount").cast("long").alias("confirmed_amount"))
