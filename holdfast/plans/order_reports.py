"""Reports over the orders log: traffic, history, timing and current state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.time import seconds_between, utc_date, utc_hour
from holdfast.operators.positions import prior_max
from holdfast.operators.records import new_orders, one_per_seq, status_is
from holdfast.operators.state import latest_records
from holdfast.schemas import CONFIRMED, NEW, OUTCOME_STATUSES
from holdfast.sources.store import materialize
from holdfast.sources.tables import load


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "order_log")


def _new_records(log: DataFrame) -> DataFrame:
    return one_per_seq(log.filter(F.col("value").isNotNull() & status_is(NEW)))


def _ranked_top(counts: DataFrame, id_col: str, count_col: str, k: int) -> DataFrame:
    """Top ``k`` by count desc, id asc, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (per-partition heaps
    merged into k rows), so only k rows ever reach the final ranking.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(id_col)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(id_col))))


def hot_accounts(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Customers and products receiving the most NEW orders, with their share."""
    recs = _new_records(_log(spark, tables_dir)).select("seq", "value.customer_id", "value.product_id")
    parts = []
    for ledger, col in (("customer", "customer_id"), ("product", "product_id")):
        counts = recs.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("id")).agg(
            F.count(F.lit(1)).alias("orders")
        )
        total = counts.select(F.sum("orders")).scalar()
        ranked = _ranked_top(counts, "id", "orders", top)
        parts.append(
            ranked.select(
                F.lit(ledger).alias("ledger"),
                F.col("rank").cast("int").alias("rank"),
                "id",
                "orders",
                (F.col("orders") / total).cast("double").alias("share"),
            )
        )
    return parts[0].unionByName(parts[1])


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's statuses in log order, with its first and last time stamps."""
    recs = one_per_seq(_log(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    g = recs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("seq", F.col("value.status").alias("status")))).alias("h"),
        F.min(F.struct("seq", "ts")).alias("first"),
        F.max(F.struct("seq", "ts")).alias("last"),
    )
    return g.select(
        "key",
        F.transform("h", lambda x: x["status"]).alias("statuses"),
        F.size("h").cast("long").alias("records"),
        F.col("first.ts").alias("first_ts"),
        F.col("last.ts").alias("last_ts"),
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs per key, in log order."""
    recs = one_per_seq(_log(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    w = Window.partitionBy("key").orderBy("seq")
    steps = recs.select(
        F.lag("seq").over(w).alias("prev_seq"),
        F.lag("value.status").over(w).alias("from_status"),
        F.col("value.status").alias("to_status"),
    ).filter(F.col("prev_seq").isNotNull())
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def outcome_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each order's first NEW record to its first later outcome."""
    recs = one_per_seq(_log(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    w = Window.partitionBy("key")
    first_new = F.min(F.when(status_is(NEW), F.struct("seq", "ts"))).over(w)
    marked = recs.withColumn("fn", first_new)
    outs = marked.filter(status_is(*OUTCOME_STATUSES) & F.col("fn").isNotNull() & (F.col("seq") > F.col("fn.seq")))
    g = outs.groupBy("key").agg(
        F.min(F.struct("seq", "ts", F.col("value.status").alias("status"))).alias("o"),
        F.min("fn").alias("fn"),
    )
    return g.select(
        "key", F.col("o.status").alias("status"), seconds_between("o.ts", "fn.ts").alias("latency_seconds")
    )


def late_records(spark: SparkSession, tables_dir: str, lateness: dt.timedelta = dt.timedelta(seconds=10)) -> DataFrame:
    """Records stamped more than ``lateness`` before a record earlier in the log."""
    recs = one_per_seq(_log(spark, tables_dir)).select("seq", "key", "ts")
    marked = prior_max(recs, "seq", "ts", "prior_max_ts")
    late = marked.filter(F.col("ts") < F.col("prior_max_ts") - F.lit(lateness))
    return late.select(
        "seq", "key", "ts", "prior_max_ts", seconds_between("prior_max_ts", "ts").alias("lag_seconds")
    )


def redelivered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NEW orders delivered more than once with identical content."""
    recs = _new_records(_log(spark, tables_dir).filter(F.col("key").isNotNull()))
    g = recs.groupBy("key", "value").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("deliveries"), F.max("seq").alias("last_seq")
    )
    return g.filter(F.col("deliveries") >= 2).select("key", "first_seq", "deliveries", "last_seq")


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose NEW records carry two or more different orders."""
    recs = _new_records(_log(spark, tables_dir).filter(F.col("key").isNotNull()))
    per_value = recs.groupBy("key", "value").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    g = per_value.groupBy("key").agg(
        F.count(F.lit(1)).alias("distinct_orders"), F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq")
    )
    return g.filter(F.col("distinct_orders") >= 2)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: count and value of orders whose current state is CONFIRMED."""
    state = latest_records(_log(spark, tables_dir)).filter(status_is(CONFIRMED))
    return state.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("value.price").cast("long")).alias("revenue")
    )


def product_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and UTC day: NEW orders, units ordered and units confirmed."""
    log = _log(spark, tables_dir)
    recs = one_per_seq(
        log.filter(F.col("value").isNotNull() & F.col("value.product_id").isNotNull() & status_is(NEW, CONFIRMED))
    )
    units = F.col("value.product_count").cast("long")
    g = recs.groupBy(F.col("value.product_id").alias("product_id"), utc_date("ts").alias("day")).agg(
        F.count(F.when(status_is(NEW), 1)).alias("orders"),
        F.coalesce(F.sum(F.when(status_is(NEW), units)), F.lit(0)).cast("long").alias("units_ordered"),
        F.coalesce(F.sum(F.when(status_is(CONFIRMED), units)), F.lit(0)).cast("long").alias("units_confirmed"),
    )
    return g


def customer_spend_top(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The customers with the highest value of currently confirmed orders."""
    state = latest_records(_log(spark, tables_dir)).filter(
        status_is(CONFIRMED) & F.col("value.customer_id").isNotNull()
    )
    spend = state.groupBy(F.col("value.customer_id").alias("customer_id")).agg(
        F.sum(F.col("value.price").cast("long")).alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    ranked = _ranked_top(spend, "customer_id", "spend", top)
    accounts = load(spark, tables_dir, "customer_accounts").select(F.col("id").alias("customer_id"), "name")
    names = accounts.join(F.broadcast(ranked.select("customer_id")), "customer_id")
    return ranked.join(names, "customer_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "name", "spend", "orders"
    )


def outcome_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome records and their value per UTC hour, status and source."""
    recs = one_per_seq(_log(spark, tables_dir).filter(F.col("value").isNotNull() & status_is(*OUTCOME_STATUSES)))
    return recs.groupBy(
        utc_hour("ts").alias("window_start"),
        F.col("value.status").alias("status"),
        F.col("value.source").alias("source"),
    ).agg(F.count(F.lit(1)).alias("outcomes"), F.sum(F.col("value.price").cast("long")).alias("value"))


def stuck_orders(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                 threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Orders still NEW whose winning record is older than ``as_of - threshold``."""
    log = _log(spark, tables_dir)
    ref = F.lit(as_of) if as_of is not None else log.select(F.max("ts")).scalar()
    state = latest_records(log).filter(status_is(NEW))
    return state.filter(F.col("ts") < ref - F.lit(threshold)).select(
        "key",
        F.col("value.customer_id").alias("customer_id"),
        F.col("value.product_id").alias("product_id"),
        F.col("value.price").alias("price"),
        "ts",
    )


def order_burst_sessions(spark: SparkSession, tables_dir: str, gap: str = "10 minutes") -> DataFrame:
    """Each customer's NEW orders grouped into sessions split by quiet gaps.

    ``session_window`` keeps records at most ``gap`` apart together.
    """
    recs = _new_records(_log(spark, tables_dir).filter(F.col("value.customer_id").isNotNull()))
    g = recs.groupBy(F.col("value.customer_id").alias("customer_id"), F.session_window("ts", gap)).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("value.price").cast("long")).alias("value"),
    )
    return g.select("customer_id", "session_start", "session_end", "orders", "value")


def approx_distinct_customers_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per UTC hour."""
    log = _log(spark, tables_dir)
    recs = log.filter(F.col("value").isNotNull() & F.col("value.customer_id").isNotNull() & status_is(NEW))
    return recs.groupBy(utc_hour("ts").alias("window_start")).agg(
        F.approx_count_distinct("value.customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order value per current status."""
    state = latest_records(_log(spark, tables_dir))
    g = state.groupBy(F.col("value.status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("value.price"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "status",
        "orders",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers placing at least ``share`` of all NEW orders, with their counts.

    Counts are exact: a grouped count with map-side combining costs one row
    per customer and partition, and exact counts are within any error bound.
    """
    recs = _new_records(_log(spark, tables_dir).filter(F.col("value.customer_id").isNotNull()))
    counts = recs.groupBy(F.col("value.customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("approx_orders")
    )
    total = counts.select(F.sum("approx_orders")).scalar()
    return counts.filter(F.col("approx_orders") >= total * F.lit(share))


def underpriced_orders(spark: SparkSession, tables_dir: str, below: float = 0.5) -> DataFrame:
    """Orders whose unit price is less than ``below`` times the median of their product.

    Clients send the price themselves.  The median counts equal prices together, so a product with very many
    orders needs no more room than its different prices.
    """
    orders = new_orders(load(spark, tables_dir, "order_log")).filter(
        F.col("product_id").isNotNull() & (F.col("product_count") > 0)).select(
        "seq", "key", "customer_id", "product_id", "product_count", F.coalesce("price", F.lit(0)).alias("price"))
    unit = F.col("price") / F.col("product_count")
    usual = orders.groupBy("product_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price / product_count)").alias("usual_price")
    ).filter("usual_price > 0")
    return orders.join(usual, "product_id").filter(unit < below * F.col("usual_price")).select(
        "seq", "key", "customer_id", "product_id", "product_count", "price", "usual_price",
        (F.col("usual_price") * F.col("product_count") - F.col("price")).alias("shortfall"))


def also_ordered(spark: SparkSession, tables_dir: str, least_common: int = 3, best: int = 10) -> DataFrame:
    """For each product, the products that share most of its customers.

    Similarity is the share of customers who ordered both among those who ordered either.  A pair of products
    needs ``least_common`` common customers, so one of them is not among the ``least_common - 1`` customers with
    the most products.  Pairs are therefore formed from the other customers alone, and those few, who may have
    ordered everything, are only added to the counts.  Each pair is counted once, from the smaller id.
    """
    log = load(spark, tables_dir, "order_log").filter(
        status_is(NEW) & F.col("value.customer_id").isNotNull() & F.col("value.product_id").isNotNull())
    bought = materialize(log.select("value.customer_id", "value.product_id").distinct(), "also_ordered/bought")
    most = bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(
        min(max(least_common - 1, 0), 62)).collect()
    few = [r.customer_id for r in most]
    mark = F.lit(0).cast("long")
    for i, customer in enumerate(few):  # one bit for each of them
        mark = F.when(F.col("customer_id") == customer, F.lit(1 << i).cast("long")).otherwise(mark)
    size = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"), F.sum(mark).alias("few")).filter(
        F.col("customers") >= least_common)
    baskets = bought.filter(~F.col("customer_id").isin(few)).join(size.select("product_id", "few"), "product_id").groupBy(
        "customer_id").agg(F.sort_array(F.collect_list(F.struct("product_id", "few"))).alias("basket"))
    # A product goes to its task with the greater ones of the basket as one row, and is counted with them there.
    greater = baskets.select(F.col("basket.product_id").alias("products"), F.posexplode("basket").alias("at", "p")).select(
        "p.product_id", "p.few", F.slice("products", F.col("at") + 2, F.size("products")).alias("others"))
    # Many pairs come from few bytes, so the number of tasks is set here instead of by size.
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = greater.filter(F.size("others") > 0).repartition(tasks, "product_id").select(
        "product_id", "few", F.explode("others").alias("other_product_id")).groupBy(
        "product_id", "few", "other_product_id").agg(F.count(F.lit(1)).alias("common")).filter(
        F.col("common") + F.bit_count("few") >= least_common)
    either = F.col("customers") + F.col("other_customers") - F.col("common_customers")
    rated = pairs.join(size.select("product_id", "customers"), "product_id").join(
        size.select(F.col("product_id").alias("other_product_id"), F.col("customers").alias("other_customers"),
                    F.col("few").alias("other_few")), "other_product_id").withColumn(
        "common_customers", F.col("common") + F.bit_count(F.col("few").bitwiseAND(F.col("other_few")))).filter(
        F.col("common_customers") >= least_common).withColumn("similarity", F.col("common_customers") / either)
    side = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
    both = rated.select(F.explode(F.array(side("product_id", "other_product_id"), side("other_product_id", "product_id")))
                        .alias("p"), "common_customers", "similarity")
    order = Window.partitionBy("p.product_id").orderBy(F.desc("similarity"), "p.other_product_id")
    return both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "p.product_id", "rank", "p.other_product_id", "common_customers", "similarity")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the reports above return; the test suite compares each job with it.

STATUS_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE key IS NOT NULL AND "value" IS NOT NULL),
t AS (
  SELECT lag("value".status) OVER (PARTITION BY key ORDER BY seq) AS from_status,
         "value".status AS to_status,
         row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM r)
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE rn > 1 GROUP BY 1, 2
"""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM order_log WHERE key IS NOT NULL)
  WHERE rn = 1 AND "value" IS NOT NULL)
"""

DAILY_REVENUE_SQL = f"""
WITH {_LATEST}
SELECT CAST(ts AS DATE) AS day, count(*) AS orders, CAST(sum("value".price) AS BIGINT) AS revenue
FROM latest WHERE "value".status = 'CONFIRMED' GROUP BY 1
"""

PRODUCT_DEMAND_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".product_id IS NOT NULL)
SELECT "value".product_id AS product_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE "value".status = 'NEW') AS orders,
       CAST(coalesce(sum("value".product_count) FILTER (WHERE "value".status = 'NEW'), 0) AS BIGINT)
         AS units_ordered,
       CAST(coalesce(sum("value".product_count) FILTER (WHERE "value".status = 'CONFIRMED'), 0) AS BIGINT)
         AS units_confirmed
FROM r WHERE "value".status IN ('NEW', 'CONFIRMED') GROUP BY 1, 2
"""

CUSTOMER_SPEND_TOP_SQL = f"""
WITH {_LATEST},
s AS (
  SELECT "value".customer_id AS customer_id, CAST(sum("value".price) AS BIGINT) AS spend, count(*) AS orders
  FROM latest WHERE "value".status = 'CONFIRMED' AND "value".customer_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, * FROM s)
SELECT rank, ranked.customer_id, c.name, spend, orders
FROM ranked LEFT JOIN customer_accounts c ON c.id = ranked.customer_id WHERE rank <= 100
"""

OUTCOME_COUNTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log
           WHERE "value" IS NOT NULL AND "value".status IN ('CONFIRMED', 'REJECTED', 'ROLLBACK'))
SELECT date_trunc('hour', ts) AS window_start, "value".status AS status, "value".source AS source,
       count(*) AS outcomes, CAST(sum("value".price) AS BIGINT) AS value
FROM r GROUP BY 1, 2, 3
"""

REDELIVERED_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log
           WHERE key IS NOT NULL AND "value" IS NOT NULL AND "value".status = 'NEW')
SELECT key, min(seq) AS first_seq, count(DISTINCT seq) AS deliveries, max(seq) AS last_seq
FROM r GROUP BY key, "value" HAVING count(DISTINCT seq) >= 2
"""

ID_COLLISIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log
           WHERE key IS NOT NULL AND "value" IS NOT NULL AND "value".status = 'NEW')
SELECT key, count(DISTINCT "value") AS distinct_orders, min(seq) AS first_seq, max(seq) AS last_seq
FROM r GROUP BY key HAVING count(DISTINCT "value") >= 2
"""

LATEST_ORDERS_SQL = f"""
WITH {_LATEST}
SELECT key, "value".id AS id, "value".customer_id AS customer_id, "value".product_id AS product_id,
       "value".product_count AS product_count, "value".price AS price, "value".status AS status,
       "value".source AS source
FROM latest
"""

HOT_ACCOUNTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'NEW'),
c AS (
  SELECT 'customer' AS ledger, "value".customer_id AS id, count(*) AS orders FROM r
  WHERE "value".customer_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'product' AS ledger, "value".product_id AS id, count(*) AS orders FROM r
  WHERE "value".product_id IS NOT NULL GROUP BY 2),
ranked AS (
  SELECT ledger, CAST(row_number() OVER (PARTITION BY ledger ORDER BY orders DESC, id) AS INTEGER) AS rank, id,
         orders, orders / sum(orders) OVER (PARTITION BY ledger) AS share
  FROM c)
SELECT * FROM ranked WHERE rank <= 20
"""

OUTCOME_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE key IS NOT NULL AND "value" IS NOT NULL),
n AS (SELECT key, min(seq) AS nseq FROM r WHERE "value".status = 'NEW' GROUP BY key),
nt AS (SELECT n.key, n.nseq, r.ts AS nts FROM n JOIN r ON r.key = n.key AND r.seq = n.nseq),
o AS (
  SELECT nt.key, nt.nts, r.ts, r."value".status AS status,
         row_number() OVER (PARTITION BY nt.key ORDER BY r.seq) AS rn
  FROM nt JOIN r ON r.key = nt.key AND r.seq > nt.nseq
  WHERE r."value".status IN ('CONFIRMED', 'REJECTED', 'ROLLBACK'))
SELECT key, status, (epoch_us(ts) - epoch_us(nts)) / 1e6 AS latency_seconds FROM o WHERE rn = 1
"""

ORDER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE key IS NOT NULL AND "value" IS NOT NULL)
SELECT key, list("value".status ORDER BY seq) AS statuses, count(*) AS records,
       arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts
FROM r GROUP BY key
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log),
m AS (SELECT seq, key, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM r)
SELECT seq, key, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM m WHERE ts < prior_max_ts - INTERVAL 10 SECOND
"""

STUCK_ORDERS_SQL = f"""
WITH {_LATEST}
SELECT key, "value".customer_id AS customer_id, "value".product_id AS product_id, "value".price AS price, ts
FROM latest
WHERE "value".status = 'NEW' AND ts < (SELECT max(ts) FROM order_log) - INTERVAL 1 HOUR
"""

UNDERPRICED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT seq, key, "value".customer_id AS customer_id, "value".product_id AS product_id,
                  "value".product_count AS product_count, coalesce("value".price, 0) AS price
           FROM order_log WHERE key IS NOT NULL AND "value".status = 'NEW' AND "value".product_id IS NOT NULL
                            AND "value".product_count > 0),
     r AS (SELECT product_id, price / product_count AS unit,
                  row_number() OVER (PARTITION BY product_id ORDER BY price / product_count) AS place,
                  count(*) OVER (PARTITION BY product_id) AS orders FROM o),
     u AS (SELECT product_id, unit AS usual_price FROM r WHERE place = (orders + 1) // 2 AND unit > 0)
SELECT seq, key, customer_id, product_id, product_count, price, usual_price,
       usual_price * product_count - price AS shortfall
FROM o JOIN u USING (product_id) WHERE price / product_count < usual_price / 2
"""

ALSO_ORDERED_SQL = """
WITH b AS (SELECT DISTINCT "value".customer_id AS c, "value".product_id AS p FROM order_log
           WHERE "value".status = 'NEW' AND "value".customer_id IS NOT NULL AND "value".product_id IS NOT NULL),
     n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
     j AS (SELECT x.p, y.p AS q, count(*) AS common FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p
           GROUP BY ALL HAVING count(*) >= 3),
     s AS (SELECT j.p, q, common, common / (a.n + z.n - common) AS similarity
           FROM j JOIN n a ON a.p = j.p JOIN n z ON z.p = q)
SELECT p AS product_id, row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS rank,
       q AS other_product_id, common AS common_customers, similarity
FROM s QUALIFY rank <= 10
"""
