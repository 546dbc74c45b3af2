"""Jobs over the payment and stock reply logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.status import outcome_source, outcome_status
from holdfast.functions.time import seconds_between
from holdfast.operators.records import flatten, one_per_seq, replies, status_is
from holdfast.operators.replies import decide, nearest_gap, pair_replies
from holdfast.plans.appends import append_orders
from holdfast.schemas import ACCEPT, BUSINESS_FIELDS, NEW, OUTCOME_STATUSES, REJECT
from holdfast.sources.store import write_version
from holdfast.sources.tables import load


def _replies(spark, tables_dir, name) -> DataFrame:
    return replies(load(spark, tables_dir, name))


def join_replies(spark: SparkSession, tables_dir: str, window_seconds: int = 10) -> DataFrame:
    """Payment and stock reply pairs of one order at most ten seconds apart."""
    pairs = pair_replies(_replies(spark, tables_dir, "payment_replies"), _replies(spark, tables_dir, "stock_replies"),
                         window_seconds)
    return pairs.select(
        "payment_seq", "stock_seq", "key", "payment_ts", "stock_ts", "ts", "payment_status", "stock_status"
    )


def _outcome_rows(decided: DataFrame) -> DataFrame:
    return decided.select(
        "payment_seq", "stock_seq", "key", "ts", *BUSINESS_FIELDS, "status", "source"
    )


def confirm_orders(spark: SparkSession, tables_dir: str, window_seconds: int = 10,
                   publish: bool = True, batch_id: str | None = None) -> DataFrame:
    """Pair replies within the window, decide outcomes, append them to the orders log.

    Pairs with a null reply status are set aside.  Outcome records take the
    positions after the last one in use, and are counted by outcome.  A retry
    passes the same ``batch_id``.
    """
    pairs = pair_replies(_replies(spark, tables_dir, "payment_replies"), _replies(spark, tables_dir, "stock_replies"),
                         window_seconds)
    valid = F.col("payment_status").isNotNull() & F.col("stock_status").isNotNull()
    decided = decide(pairs)
    outcomes = _outcome_rows(decided.filter(valid))
    if publish:
        decided = decided.checkpoint()
        outcomes = _outcome_rows(decided.filter(valid))
        write_version(decided.filter(~valid).select("payment_seq", "stock_seq", "key",
                                                    "payment_status", "stock_status"), "confirm_orders/set_aside")
        placed = outcomes.withColumn("_t", F.unix_micros("ts"))
        append_orders(spark, tables_dir, placed, ["_t", "payment_seq", "stock_seq"], batch_id)
        counts = outcomes.groupBy("status", "source").agg(F.count(F.lit(1)).alias("outcomes"))
        write_version(counts, "confirm_orders/counts")
    return outcomes


def decide_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome from each key's latest payment and latest stock reply, ignoring time.

    Keys where either reply has no status are written to ``decide_outcome/set_aside``.
    """
    def latest(name):
        r = load(spark, tables_dir, name).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        return r.groupBy("key").agg(F.max(F.struct("seq", "value")).alias("r")).select(
            "key", F.col("r.value").alias("v")
        )

    p = latest("payment_replies").withColumnRenamed("v", "p")
    s = latest("stock_replies").withColumnRenamed("v", "s")
    j = p.join(s, "key")
    known = F.col("p.status").isNotNull() & F.col("s.status").isNotNull()
    write_version(j.filter(~known).select("key", F.col("p.status").alias("payment_status"),
                                          F.col("s.status").alias("stock_status")), "decide_outcome/set_aside")
    ok = j.filter(known)
    ps, ss = F.col("p.status"), F.col("s.status")
    return ok.select(
        "key",
        ps.alias("payment_status"),
        ss.alias("stock_status"),
        *[F.col("p")[f].alias(f) for f in BUSINESS_FIELDS],
        outcome_status(ps, ss).alias("status"),
        outcome_source(ps, ss).alias("source"),
    )


def replies_outside_window(spark: SparkSession, tables_dir: str, window_seconds: int = 10) -> DataFrame:
    """Keys with both replies but no pair inside the window, with the closest gap."""
    g = nearest_gap(_replies(spark, tables_dir, "payment_replies"), _replies(spark, tables_dir, "stock_replies"))
    return g.filter(
        F.col("has_payment") & F.col("has_stock") & (F.col("min_gap_micros") > window_seconds * 1_000_000)
    ).select("key", (F.col("min_gap_micros").cast("double") / 1e6).alias("min_gap_seconds"))


def reply_disagreements(spark: SparkSession, tables_dir: str, window_seconds: int = 10) -> DataFrame:
    """Joined pairs whose two replies differ on a business field."""
    pairs = pair_replies(_replies(spark, tables_dir, "payment_replies"), _replies(spark, tables_dir, "stock_replies"),
                         window_seconds)
    names = F.array(
        *[
            F.when(~F.col(f"payment_{f}").eqNullSafe(F.col(f"stock_{f}")), F.lit(f))
            for f in BUSINESS_FIELDS
        ]
    )
    diff = pairs.select("payment_seq", "stock_seq", "key", F.filter(names, lambda x: x.isNotNull()).alias("differing"))
    return diff.filter(F.size("differing") > 0)


def _order_keys(spark, tables_dir) -> DataFrame:
    log = load(spark, tables_dir, "order_log")
    return log.filter(F.col("key").isNotNull() & F.col("value").isNotNull() & status_is(NEW)).select("key").distinct()


def missing_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NEW orders lacking a payment reply, a stock reply, or both."""
    orders = _order_keys(spark, tables_dir)

    def keys(name, flag):
        r = load(spark, tables_dir, name).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        return r.select("key").distinct().withColumn(flag, F.lit(True))

    j = orders.join(keys("payment_replies", "has_payment"), "key", "left").join(
        keys("stock_replies", "has_stock"), "key", "left"
    )
    j = j.fillna(False, subset=["has_payment", "has_stock"])
    return j.filter(~(F.col("has_payment") & F.col("has_stock")))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose key never appears as a NEW order in the orders log."""
    orders = _order_keys(spark, tables_dir)

    def side(name):
        log = load(spark, tables_dir, f"{name}_replies").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
        return log.select(F.lit(name).alias("side"), "seq", "key", F.col("value.status").alias("status"))

    # Copies are dropped last, when few replies are left.
    orphans = side("payment").unionByName(side("stock")).join(orders, "key", "left_anti")
    return orphans.dropDuplicates(["side", "seq"]).select("side", "seq", "key", "status")


def open_holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, accepted funds whose order never received an outcome."""
    holds = _replies(spark, tables_dir, "payment_replies").filter(
        (F.col("status") == ACCEPT) & F.col("customer_id").isNotNull()
    )
    log = load(spark, tables_dir, "order_log")
    decided = log.filter(F.col("value").isNotNull() & status_is(*OUTCOME_STATUSES)).select("key").distinct()
    open_ = holds.join(decided, "key", "left_anti")
    return open_.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum(F.col("price").cast("long")).alias("held_amount")
    )


def rejection_rate_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: funds-side replies, accepts, rejects and reject rate."""
    r = flatten(one_per_seq(load(spark, tables_dir, "payment_replies").filter(
        F.col("value").isNotNull() & F.col("value.customer_id").isNotNull())))
    g = r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("status") == ACCEPT, 1)).alias("accepts"),
        F.count(F.when(F.col("status") == REJECT, 1)).alias("rejects"),
    )
    decided = F.col("accepts") + F.col("rejects")
    return g.withColumn("reject_rate", F.when(decided > 0, F.col("rejects") / decided).cast("double"))


def top_rejected_products(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The products whose orders the stock side rejects most often."""
    r = flatten(one_per_seq(load(spark, tables_dir, "stock_replies").filter(
        F.col("value").isNotNull() & F.col("value.product_id").isNotNull())))
    g = r.groupBy("product_id").agg(
        F.count(F.when(F.col("status") == REJECT, 1)).alias("rejects"), F.count(F.lit(1)).alias("replies")
    ).filter(F.col("rejects") > 0)
    t = g.orderBy(F.desc("rejects"), F.asc("product_id")).limit(top)
    return t.select(
        F.row_number().over(Window.orderBy(F.desc("rejects"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id", "rejects", "replies",
    )


def approx_reply_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 reply delay after the order's first NEW record, per side."""
    log = load(spark, tables_dir, "order_log")
    order_time = (
        log.filter(F.col("key").isNotNull() & F.col("value").isNotNull() & status_is(NEW))
        .groupBy("key")
        .agg(F.min(F.struct("seq", "ts")).alias("o"))
        .select("key", F.col("o.ts").alias("order_ts"))
    )

    def side(name, label):
        r = one_per_seq(load(spark, tables_dir, name).filter(F.col("value").isNotNull()))
        return r.select(F.lit(label).alias("side"), "key", "ts")

    delays = (
        side("payment_replies", "payment").unionByName(side("stock_replies", "stock"))
        .join(order_time, "key")
        .select("side", seconds_between("ts", "order_ts").alias("delay"))
    )
    g = delays.groupBy("side").agg(
        F.count(F.lit(1)).alias("replies"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("side", "replies", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the reports above return; the test suite compares each job with it.

JOIN_REPLIES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_replies WHERE key IS NOT NULL AND "value" IS NOT NULL),
s AS (SELECT DISTINCT * FROM stock_replies WHERE key IS NOT NULL AND "value" IS NOT NULL)
SELECT p.seq AS payment_seq, s.seq AS stock_seq, p.key AS key, p.ts AS payment_ts, s.ts AS stock_ts,
       greatest(p.ts, s.ts) AS ts, p."value".status AS payment_status, s."value".status AS stock_status
FROM p JOIN s ON p.key = s.key
 AND s.ts BETWEEN p.ts - INTERVAL 10 SECOND AND p.ts + INTERVAL 10 SECOND
"""

REJECTION_RATE_BY_CUSTOMER_SQL = """
WITH r AS (SELECT DISTINCT * FROM payment_replies WHERE "value" IS NOT NULL AND "value".customer_id IS NOT NULL),
c AS (
  SELECT "value".customer_id AS customer_id, count(*) AS replies,
         count(*) FILTER (WHERE "value".status = 'ACCEPT') AS accepts,
         count(*) FILTER (WHERE "value".status = 'REJECT') AS rejects
  FROM r GROUP BY 1)
SELECT customer_id, replies, accepts, rejects,
       CASE WHEN accepts + rejects = 0 THEN NULL ELSE rejects / (accepts + rejects) END AS reject_rate
FROM c
"""

TOP_REJECTED_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stock_replies WHERE "value" IS NOT NULL AND "value".product_id IS NOT NULL),
c AS (
  SELECT "value".product_id AS product_id, count(*) FILTER (WHERE "value".status = 'REJECT') AS rejects,
         count(*) AS replies
  FROM r GROUP BY 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY rejects DESC, product_id) AS INTEGER) AS rank, product_id, rejects, replies
  FROM c WHERE rejects > 0)
SELECT * FROM ranked WHERE rank <= 10
"""

MISSING_REPLIES_SQL = """
WITH o AS (SELECT DISTINCT key FROM order_log
           WHERE key IS NOT NULL AND "value" IS NOT NULL AND "value".status = 'NEW'),
p AS (SELECT DISTINCT key FROM payment_replies WHERE "value" IS NOT NULL),
s AS (SELECT DISTINCT key FROM stock_replies WHERE "value" IS NOT NULL)
SELECT o.key AS key, p.key IS NOT NULL AS has_payment, s.key IS NOT NULL AS has_stock
FROM o LEFT JOIN p ON p.key = o.key LEFT JOIN s ON s.key = o.key
WHERE p.key IS NULL OR s.key IS NULL
"""

ORPHAN_REPLIES_SQL = """
WITH o AS (SELECT DISTINCT key FROM order_log
           WHERE key IS NOT NULL AND "value" IS NOT NULL AND "value".status = 'NEW'),
r AS (
  SELECT DISTINCT 'payment' AS side, seq, key, "value".status AS status FROM payment_replies
  WHERE key IS NOT NULL AND "value" IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'stock' AS side, seq, key, "value".status AS status FROM stock_replies
  WHERE key IS NOT NULL AND "value" IS NOT NULL)
SELECT side, seq, key, status FROM r WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.key = r.key)
"""

OPEN_HOLDS_SQL = """
WITH h AS (SELECT DISTINCT * FROM payment_replies
           WHERE key IS NOT NULL AND "value" IS NOT NULL AND "value".status = 'ACCEPT'
             AND "value".customer_id IS NOT NULL),
d AS (SELECT DISTINCT key FROM order_log WHERE "value".status IN ('CONFIRMED', 'REJECTED', 'ROLLBACK'))
SELECT "value".customer_id AS customer_id, count(*) AS open_orders, CAST(sum("value".price) AS BIGINT) AS held_amount
FROM h WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.key = h.key) GROUP BY 1
"""

DECIDE_OUTCOME_SQL = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM payment_replies
                 WHERE key IS NOT NULL AND "value" IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM stock_replies
                 WHERE key IS NOT NULL AND "value" IS NOT NULL) WHERE rn = 1),
j AS (SELECT p.key, p."value".status AS ps, s."value".status AS ss, p."value" AS v FROM p JOIN s ON p.key = s.key)
SELECT key, ps AS payment_status, ss AS stock_status, v.id AS id, v.customer_id AS customer_id,
       v.product_id AS product_id, v.product_count AS product_count, v.price AS price,
       CASE WHEN ps = 'ACCEPT' AND ss = 'ACCEPT' THEN 'CONFIRMED'
            WHEN ps = 'REJECT' AND ss = 'REJECT' THEN 'REJECTED'
            WHEN ps = 'REJECT' OR ss = 'REJECT' THEN 'ROLLBACK' END AS status,
       CASE WHEN ps = 'REJECT' AND ss <> 'REJECT' THEN 'PAYMENT'
            WHEN ss = 'REJECT' AND ps <> 'REJECT' THEN 'STOCK' END AS source
FROM j WHERE ps IS NOT NULL AND ss IS NOT NULL
"""
