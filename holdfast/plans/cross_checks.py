"""Jobs that hold the logs against each other, the broker and the accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.status import outcome_source, outcome_status
from holdfast.functions.time import utc_hour
from holdfast.operators.records import flatten, new_orders, replies
from holdfast.operators.services import PAYMENT, STOCK, replies_of
from holdfast.operators.state import last_per_key
from holdfast.plans.appends import append_orders, appended
from holdfast.plans.ledger_jobs import ACCOUNT_TABLES, replay_service
from holdfast.plans.reply_reports import confirm_orders
from holdfast.schemas import ACCEPT, BUSINESS_FIELDS, NEW, OUTCOME_STATUSES, REJECT
from holdfast.sources.store import write_version
from holdfast.sources.tables import load
from holdfast.sources.wire import decode_records

#: Log positions walked in one task.  Longer stretches are joined from their
#: totals, so neither a busy account nor a long partition ends up in one task.
STRETCH = 1_000_000


def _stretch(position: str) -> Column:
    return F.floor(F.col(position) / STRETCH).alias("stretch")


def reply_lag_by_hour(spark: SparkSession, tables_dir: str, window_seconds: int = 10) -> DataFrame:
    """Per hour, the share of orders whose two replies never come within the window.

    An order counts in the hour of its first reply.  In time order, the
    closest pair is always a reply and the last one of the other side before it.
    """
    def side(name, column):
        log = load(spark, tables_dir, name).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        return log.select("key", "ts", F.unix_micros("ts").alias(column))

    replies = side("payment_replies", "payment").unionByName(side("stock_replies", "stock"), allowMissingColumns=True)
    so_far = Window.partitionBy("key").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.last("payment", True).over(so_far) - F.last("stock", True).over(so_far))
    orders = replies.withColumn("gap", gap).groupBy("key").agg(F.min("ts").alias("first"), F.min("gap").alias("gap"))
    hours = orders.filter(F.col("gap").isNotNull()).groupBy(utc_hour("first").alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("gap") > window_seconds * 1_000_000, 1)).alias("outside"))
    return hours.withColumn("share", F.col("outside") / F.col("orders"))


def balances_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the smallest opening balance that accepts all its new orders.

    An order passes while its amount is below what is left, so the balance
    must exceed the highest running total by one.
    """
    orders = new_orders(load(spark, tables_dir, "order_log"))
    parts = []
    for side in (PAYMENT, STOCK):
        amounts = orders.filter(F.col(side.account).isNotNull()).select(
            F.col(side.account).alias("id"), "seq", F.coalesce(F.col(side.amount).cast("long"), F.lit(0)).alias("amount"),
            _stretch("seq"))
        running = F.sum("amount").over(Window.partitionBy("id", "stretch").orderBy("seq"))
        stretches = amounts.withColumn("running", running).groupBy("id", "stretch").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"), F.max("running").alias("peak"))
        earlier = Window.partitionBy("id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        peak = F.col("peak") + F.coalesce(F.sum("total").over(earlier), F.lit(0))
        needs = stretches.withColumn("peak", peak).groupBy("id").agg(
            F.sum("orders").alias("orders"), (F.max("peak") + 1).alias("needed"))
        parts.append(load(spark, tables_dir, ACCOUNT_TABLES[side.name]).join(needs, "id").select(
            F.lit(side.ledger).alias("ledger"), "id", "orders", "available", "needed",
            F.greatest(F.col("needed") - F.col("available"), F.lit(0)).alias("shortfall")))
    return parts[0].unionByName(parts[1])


def reconcile_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the last outcome in the orders log beside the one its replies call for."""
    outcome = F.struct("status", "source")
    log = load(spark, tables_dir, "order_log").filter(
        F.col("key").isNotNull() & F.col("value.status").isin(*OUTCOME_STATUSES))
    recorded = log.select("key", "seq", "value.status", "value.source").groupBy("key").agg(
        F.max_by(outcome, "seq").alias("recorded"))
    due = confirm_orders(spark, tables_dir, publish=False).filter(F.col("status").isNotNull()).groupBy("key").agg(
        F.max_by(outcome, F.struct("payment_seq", "stock_seq")).alias("due"))
    verdict = (
        F.when(F.col("recorded").isNull(), "missing").when(F.col("due").isNull(), "unexpected")
        .when(F.col("recorded").eqNullSafe(F.col("due")), "agrees").otherwise("differs")
    )
    return recorded.join(due, "key", "full").select(
        "key", *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for side in ("recorded", "due") for f in ("status", "source")],
        verdict.alias("verdict"))


def recover_open_orders(spark: SparkSession, tables_dir: str, with_appended: bool = True,
                        batch_id: str | None = None) -> DataFrame:
    """Decide the open orders that both services answered; list whom to ask again for the rest.

    A reply counts only for the customer and product it was given for, since
    ids get reused.  The outcomes are appended to the orders log, and the
    orders to send again are written per service.  What earlier runs appended
    counts too, so nothing is decided twice; without ``with_appended`` only the
    stored table does.
    """
    log = load(spark, tables_dir, "order_log")
    if with_appended:
        log = log.unionByName(appended(spark, tables_dir))
    orders = flatten(last_per_key(log).filter(F.col("value.status") == NEW), keep=("key", "ts"))
    identity = ["key", "customer_id", "product_id"]
    for side in ("payment", "stock"):
        answers = load(spark, tables_dir, f"{side}_replies").filter(
            F.col("key").isNotNull() & F.col("value.status").isin(ACCEPT, REJECT))
        last = flatten(answers).groupBy(*[F.col(c).alias(f"{side}_{c}") for c in identity]).agg(
            F.max(F.struct("seq", "ts", "status")).alias(side))
        same = [F.col("key") == F.col(f"{side}_key")]
        same += [F.col(c).eqNullSafe(F.col(f"{side}_{c}")) for c in identity[1:]]
        orders = orders.join(last, same, "left")
    pay, stock = F.col("payment.status"), F.col("stock.status")
    decided = pay.isNotNull() & stock.isNotNull()
    step = (
        F.when(decided, "decide").when(pay.isNotNull(), "ask stock").when(stock.isNotNull(), "ask payment")
        .otherwise("ask both")
    )
    judged = orders.select(
        "key", F.greatest("payment.ts", "stock.ts").alias("decided_at"), *BUSINESS_FIELDS, "source",
        pay.alias("payment_status"), stock.alias("stock_status"), step.alias("next_step"),
        F.when(decided, outcome_status(pay, stock)).alias("outcome"),
        F.when(decided, outcome_source(pay, stock)).alias("outcome_source"),
    ).checkpoint()
    outcomes = judged.filter(F.col("next_step") == "decide").select(
        "key", F.col("decided_at").alias("ts"), *BUSINESS_FIELDS, F.col("outcome").alias("status"),
        F.col("outcome_source").alias("source"))
    append_orders(spark, tables_dir, outcomes, ["key"], batch_id)
    for side in ("payment", "stock"):
        again = judged.filter(F.col("next_step").isin(f"ask {side}", "ask both"))
        write_version(again.select("key", *BUSINESS_FIELDS, F.lit(NEW).alias("status"), "source"),
                      f"recover_open_orders/ask_{side}")
    return judged.select("key", "payment_status", "stock_status", "next_step", "outcome", "outcome_source")


def compare_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply that both services would give today beside the one that was recorded.

    Replies of one order stand against each other in turn: the first against the first, and so on.
    """
    compared = ["customer_id", "product_id", "product_count", "price", "status", "source"]
    turn = F.row_number().over(Window.partitionBy("key").orderBy("seq")).cast("long").alias("turn")
    sides = []
    for side in (PAYMENT, STOCK):
        expected = replies_of(replay_service(spark, tables_dir, side)[0], side)
        recorded = replies(load(spark, tables_dir, f"{side.name}_replies"))
        due, found = (r.select("key", turn, F.struct(*compared).alias(name))
                      for r, name in ((expected, "expected"), (recorded, "recorded")))
        sides.append(due.join(found, ["key", "turn"], "full").withColumn("side", F.lit(side.name)))
    both = F.col("expected").isNotNull() & F.col("recorded").isNotNull()
    names = F.array(*[F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"recorded.{c}")), F.lit(c)) for c in compared])
    verdict = (F.when(F.col("recorded").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
               .when(F.size("differing") == 0, "agrees").otherwise("differs"))
    return sides[0].unionByName(sides[1]).withColumn("differing", F.when(both, F.array_compact(names))).select(
        "side", "key", "turn", F.col("expected.status").alias("expected_status"),
        F.col("recorded.status").alias("recorded_status"), "differing", verdict.alias("verdict"))


def load_broker_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table from the broker's three topics: each order's state and each service's last reply.

    Records that cannot be decoded are written to ``load_broker_orders/set_aside``.
    """
    decoded, set_aside = decode_records(load(spark, tables_dir, "broker_records"))
    write_version(set_aside, "load_broker_orders/set_aside")
    fields = [*BUSINESS_FIELDS[1:], "status", "source"]
    record = F.struct("is_delete", *fields)

    def last(topic):
        return F.max_by(record, F.when(F.col("topic") == topic, F.struct("offset", "partition")))

    keys = decoded.filter(F.col("key").isNotNull()).groupBy("key").agg(
        last("orders").alias("order"), last("payment-orders").alias("payment"), last("stock-orders").alias("stock"))
    live = {c: F.when(~F.col(f"{c}.is_delete"), F.col(c)) for c in ("order", "payment", "stock")}
    table = keys.withColumns(live).filter(F.coalesce("order", "payment", "stock").isNotNull()).select(
        "key", *[F.col(f"order.{f}").alias(f) for f in fields],
        F.col("payment.status").alias("payment_status"), F.col("stock.status").alias("stock_status"))
    return spark.read.schema(table.schema).parquet(write_version(table, "load_broker_orders/orders"))


def partition_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition of the broker's logs, what breaks the order that consumers rely on.

    Counts missing offsets, steps back in time, keys that also occur in other
    partitions, and orders whose outcome stands before the order itself.
    """
    records = load(spark, tables_dir, "broker_records")
    place = ["topic", "partition"]
    within = Window.partitionBy(*place, "stretch").orderBy("offset")
    across = Window.partitionBy(*place).orderBy("stretch")
    stretches = records.select(*place, "offset", "timestamp", _stretch("offset")).withColumn(
        "back", F.col("timestamp") < F.lag("timestamp").over(within)
    ).groupBy(*place, "stretch").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first"), F.max("offset").alias("last"),
        F.count_if("back").alias("back"), F.min_by("timestamp", "offset").alias("opens"),
        F.max_by("timestamp", "offset").alias("closes"))
    totals = stretches.withColumn("seam", F.col("opens") < F.lag("closes").over(across)).groupBy(*place).agg(
        F.sum("records").alias("records"),
        (F.max("last") - F.min("first") + 1 - F.sum("records")).alias("missing_offsets"),
        (F.sum("back") + F.count_if("seam")).alias("backward_steps"))
    stray = records.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.collect_set("partition").alias("partitions")).filter(F.size("partitions") > 1).select(
        "topic", F.explode("partitions").alias("partition")).groupBy(*place).agg(F.count(F.lit(1)).alias("stray_keys"))
    decoded, _ = decode_records(records)
    first = lambda *statuses: F.min(F.when(F.col("status").isin(*statuses), F.col("offset")))
    early = decoded.filter(F.col("key").isNotNull()).groupBy(*place, "key").agg(
        first(NEW).alias("placed"), first(*OUTCOME_STATUSES).alias("settled")).filter("settled < placed").groupBy(
        *place).agg(F.count(F.lit(1)).alias("outcome_first"))
    return totals.join(stray, place, "left").join(early, place, "left").fillna(0, ["stray_keys", "outcome_first"])


# Reference SQL (DuckDB dialect, tables as views under their own names).

REPLY_LAG_BY_HOUR_SQL = """
WITH p AS (SELECT key, ts FROM payment_replies WHERE key IS NOT NULL AND "value" IS NOT NULL),
     s AS (SELECT key, ts FROM stock_replies WHERE key IS NOT NULL AND "value" IS NOT NULL),
     g AS (SELECT key, min(abs(epoch_us(p.ts) - epoch_us(s.ts))) AS gap, least(min(p.ts), min(s.ts)) AS first
           FROM p JOIN s USING (key) GROUP BY key)
SELECT date_trunc('hour', first) AS window_start, count(*) AS orders, count(*) FILTER (gap > 10000000) AS outside,
       count(*) FILTER (gap > 10000000) / count(*) AS share
FROM g GROUP BY 1
"""

BALANCES_NEEDED_SQL = """
WITH o AS (SELECT DISTINCT seq, "value" AS v FROM order_log WHERE key IS NOT NULL AND "value".status = 'NEW'),
     a AS (SELECT 'customer' AS ledger, v.customer_id AS id, seq, coalesce(v.price, 0) AS amount FROM o
           UNION ALL SELECT 'product', v.product_id, seq, coalesce(v.product_count, 0) FROM o),
     r AS (SELECT ledger, id, sum(amount) OVER (PARTITION BY ledger, id ORDER BY seq) AS running FROM a),
     n AS (SELECT ledger, id, count(*) AS orders, (max(running) + 1)::BIGINT AS needed FROM r GROUP BY ALL),
     b AS (SELECT 'customer' AS ledger, id, available FROM customer_accounts
           UNION ALL SELECT 'product', id, available FROM product_accounts)
SELECT ledger, id, orders, available, needed, greatest(needed - available, 0) AS shortfall
FROM b JOIN n USING (ledger, id)
"""
