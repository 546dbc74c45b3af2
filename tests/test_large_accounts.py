"""Jobs whose work must not grow with the square of one customer's orders, nor their memory with unused fields."""

import datetime as dt
import time

from helpers import rows_of
from holdfast.operators import ledger as L
from holdfast.plans import account_jobs, ledger_jobs, order_reports, reply_reports
from holdfast.schemas import ACCOUNT_SCHEMA, LOG_SCHEMA
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_also_ordered_with_a_customer_who_ordered_everything(spark, tmp_path):
    order = lambda customer, product: F.struct(
        F.lit(1).alias("id"), customer.alias("customer_id"), product.alias("product_id"), F.lit(1).alias("product_count"),
        F.lit(1).alias("price"), F.lit("NEW").alias("status"), F.lit(None).cast("string").alias("source"))
    all_products = spark.range(40_000).select(order(F.lit(17), F.col("id")).alias("value"))
    few = [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (3, 5), (3, 7), (4, 7)]
    others = spark.createDataFrame(few, "c long, p long").select(order(F.col("c"), F.col("p")).alias("value"))
    log = all_products.unionByName(others).select(
        F.lit(1).alias("key"), F.lit(T0).alias("ts"), F.monotonically_increasing_id().alias("seq"),
        F.col("value").cast(LOG_SCHEMA["value"].dataType))
    log.write.parquet(f"{tmp_path}/order_log.parquet")
    start = time.monotonic()
    got = rows_of(order_reports.also_ordered(spark, str(tmp_path)))
    # 5 and 6 share 1, 2 and 17 of five customers' orders; 5 and 7 share 2, 3 and 17.
    assert got == [(5, 1, 6, 3, 0.75), (5, 2, 7, 3, 0.6), (6, 1, 5, 3, 0.75), (7, 1, 5, 3, 0.6)]
    assert time.monotonic() - start < 60  # the 800 million pairs of customer 17 alone take longer


def write_orders(spark, folder):
    """Made-up orders of two customers."""
    log = [(k, T0 + dt.timedelta(seconds=3 * k), k, (k, 1 + k % 2, 1, 1, 30, "NEW", None)) for k in range(6)]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{folder}/order_log.parquet")
    for name in ("customer", "product"):
        spark.createDataFrame([(1, "a", 150, 0), (2, "b", 90, 5)], ACCOUNT_SCHEMA).write.parquet(
            f"{folder}/{name}_accounts.parquet")


def test_audits_carry_no_order_fields(spark, tmp_path):
    write_orders(spark, tmp_path)
    for _, replayed, _ in ledger_jobs._closing(spark, str(tmp_path)):
        assert not {"key", "ts", "status", "price"} & set(replayed.columns)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_services_sort_no_order_fields_by_account(spark, tmp_path):
    write_orders(spark, tmp_path)
    for side in (ledger_jobs.PAYMENT, ledger_jobs.STOCK):
        replayed, _, _ = ledger_jobs.replay_service(spark, str(tmp_path), side)
        assert {"key", "ts", "status", "price"} <= set(replayed.columns)
        sort = next(line for line in plan_of(replayed.select("row_type", "seq")).splitlines() if "MapInArrow" in line)
        assert "source" not in sort and "product_id" not in sort


def test_few_rows_are_left_when_copies_are_dropped(spark, tmp_path):
    write_orders(spark, tmp_path)
    for name in ("payment", "stock"):
        spark.read.parquet(f"{tmp_path}/order_log.parquet").write.parquet(f"{tmp_path}/{name}_replies.parquet")
    for job in (reply_reports.orphan_replies, account_jobs.unknown_accounts):
        lines = plan_of(job(spark, str(tmp_path))).splitlines()
        first = {word: next(i for i, line in enumerate(lines) if word in line) for word in ("Aggregate", "LeftAnti")}
        assert first["Aggregate"] < first["LeftAnti"]


def test_a_busy_account_is_sorted_by_runs(spark):
    step = L.STRETCH // 500  # 40 stretches, which share tasks, and a quiet account between them
    events = spark.range(20_000).select(
        F.when(F.col("id") % 1000 == 7, 2).otherwise(1).cast("long").alias("account"), (F.col("id") * step).alias("seq"),
        F.when(F.col("id") % 3 == 2, L.OP_RELEASE).otherwise(L.OP_RESERVE).alias("op"),
        (F.col("id") * 7919 % 101).alias("amount"), F.lit(0).alias("phase"))
    assert L.pack_runs(events).count() < 1000
    accounts = spark.createDataFrame([(1, "a", 500, 0), (2, "b", 90, 5)], ACCOUNT_SCHEMA)
    left, due = {1: 500, 2: 90}, []
    for e in events.orderBy("seq").collect():
        accepted = e.op == L.OP_RESERVE and e.amount < left[e.account]
        left[e.account] += e.amount if e.op == L.OP_RELEASE else -e.amount if accepted else 0
        due.append((e.seq, left[e.account]))
    got = L.replay(events, accounts).filter(F.col("row_type") == L.ROW_EVENT).select("seq", "available_after")
    assert sorted(map(tuple, got.collect())) == due
