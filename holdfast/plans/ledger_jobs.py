"""Replays of the orders log through the funds and stock services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import ledger as L
from holdfast.operators.records import flatten, one_per_seq
from holdfast.operators.services import (
    PAYLOAD, PAYMENT, STOCK, Side, confirmed_amounts, listener_events, replies_of, unknown_of,
)
from holdfast.plans.appends import append_orders, log_reader
from holdfast.schemas import NEW
from holdfast.sources.store import write_version
from holdfast.sources.tables import load

ACCOUNT_TABLES = {"payment": "customer_accounts", "stock": "product_accounts"}


def _records(spark, tables_dir) -> DataFrame:
    log = load(spark, tables_dir, "order_log")
    return one_per_seq(flatten(log.filter(F.col("key").isNotNull() & F.col("value").isNotNull())))


def replay_service(spark: SparkSession, tables_dir: str, side: Side, compensation: str = "holder", payload=PAYLOAD):
    """(replayed ledger with the ``payload`` columns, set-aside records, opening accounts) for one service."""
    accounts = load(spark, tables_dir, ACCOUNT_TABLES[side.name])
    events, set_aside = listener_events(_records(spark, tables_dir), side, compensation)
    replayed = L.replay(events, accounts)
    if payload:  # joined afterwards, so that a busy account's task does not sort them
        replayed = replayed.join(events.select("seq", *payload), "seq", "left")
    return replayed, set_aside, accounts


def _listener(spark, tables_dir, side: Side) -> DataFrame:
    replayed, set_aside, accounts = replay_service(spark, tables_dir, side)
    replayed = replayed.checkpoint()
    replies = replies_of(replayed, side)
    # A replay answers the whole log; only orders after the last one answered before are new.
    reader = log_reader(spark, tables_dir, f"{side.name}_listener")
    last = replies.select(F.max("seq")).first()[0] or 0
    if last > reader.position():
        new = replies_of(replayed, side, ("ts", "id")).filter(F.col("seq") > reader.position())
        append_orders(spark, tables_dir, new, ["seq"], f"{side.name}-through-{last}", f"{side.name}_replies")
        reader.commit(last)
    write_version(L.balances(replayed, accounts), f"{side.ledger}_accounts")
    write_version(set_aside.unionByName(unknown_of(replayed)), f"{side.name}_listener/set_aside")
    return replies


def payment_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds service over the orders log: replies, closing balances, set-asides."""
    return _listener(spark, tables_dir, PAYMENT)


def stock_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock service over the orders log: replies, closing balances, set-asides."""
    return _listener(spark, tables_dir, STOCK)


def _reserve(spark, tables_dir, side: Side) -> DataFrame:
    accounts = load(spark, tables_dir, ACCOUNT_TABLES[side.name])
    log = load(spark, tables_dir, "order_log")
    orders = flatten(one_per_seq(log.filter(
        F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("value.status") == NEW))))
    events = orders.filter(F.col(side.account).isNotNull()).select(
        F.col(side.account).alias("account"), "seq", F.lit(L.OP_RESERVE).alias("op"),
        F.col(side.amount).alias("amount"), *PAYLOAD,
    )
    replayed = L.replay(events, accounts, PAYLOAD).checkpoint()
    nulls = orders.filter(F.col(side.account).isNull()).select("seq", *PAYLOAD, F.lit("null_account").alias("reason"))
    write_version(nulls.unionByName(unknown_of(replayed)), f"reserve_{side.name}/set_aside")
    r = replayed.filter(F.col("row_type") == L.ROW_EVENT)
    source = F.lit(side.stamp) if side.stamp else F.col("source")
    return r.select(
        "seq", "key", side.account, side.amount, F.col("decision").alias("status"), source.alias("source"),
        "available_after", "reserved_after",
    )


def reserve_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserve funds for NEW orders per customer in log order (strict price < available)."""
    return _reserve(spark, tables_dir, PAYMENT)


def reserve_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserve stock for NEW orders per product in log order (strict count < available)."""
    return _reserve(spark, tables_dir, STOCK)


def _closing(spark, tables_dir, compensation="holder"):
    """Both ledgers replayed for their balances alone, so that no order fields are sorted and stored."""
    out = []
    for side in (PAYMENT, STOCK):
        replayed, _, accounts = replay_service(spark, tables_dir, side, compensation, payload=())
        replayed = replayed.checkpoint()
        out.append((side, replayed, accounts))
    return out


def negative_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose closing balance after replaying the log is below zero."""
    parts = []
    for side, replayed, accounts in _closing(spark, tables_dir):
        b = L.balances(replayed, accounts)
        parts.append(
            b.filter((F.col("available") < 0) | (F.col("reserved") < 0)).select(
                F.lit(side.ledger).alias("ledger"), "id", "available", "reserved"
            )
        )
    return parts[0].unionByName(parts[1])


def conservation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: does available + reserved + confirmed equal the opening total?"""
    parts = []
    for side, replayed, accounts in _closing(spark, tables_dir):
        b = L.balances(replayed, accounts).select("id", "available", "reserved")
        opening = accounts.select("id", (F.col("available") + F.col("reserved")).alias("opening_total"))
        j = opening.join(b, "id").join(confirmed_amounts(replayed), "id", "left").fillna(0, ["confirmed_amount"])
        parts.append(
            j.select(
                F.lit(side.ledger).alias("ledger"), "id", "opening_total", "available", "reserved", "confirmed_amount",
                ((F.col("available") + F.col("reserved") + F.col("confirmed_amount")) == F.col("opening_total"))
                .alias("balanced"),
            )
        )
    return parts[0].unionByName(parts[1])
