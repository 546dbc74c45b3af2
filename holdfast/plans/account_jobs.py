"""Jobs joining orders to the customer and product account tables.

Account tables are joined by primary key.  Spark broadcasts an account table
only while its size estimate stays under ``spark.sql.autoBroadcastJoinThreshold``
(and AQE re-checks the runtime size); larger tables use a shuffle join with
AQE skew splitting, so a hot account never lands whole in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.status import releases_on
from holdfast.operators.positions import number_rows
from holdfast.operators.records import flatten, new_orders, one_per_seq, status_is
from holdfast.schemas import CONFIRMED, NEW, ROLLBACK
from holdfast.sources.store import write_version
from holdfast.sources.tables import load

SIDES = {
    "payment": ("customer_accounts", "customer_id", "price"),
    "stock": ("product_accounts", "product_id", "product_count"),
}


def _lookup(spark, tables_dir, side):
    table, id_col, amount = SIDES[side]
    orders = new_orders(load(spark, tables_dir, "order_log"), require_key=False)
    accounts = load(spark, tables_dir, table)
    return orders.join(accounts.withColumnRenamed("id", id_col), id_col).select(
        "seq", "key", id_col, amount, "name", "available", "reserved"
    )


def lookup_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each NEW order with its customer's opening funds balance."""
    return _lookup(spark, tables_dir, "payment")


def lookup_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each NEW order with its product's opening stock balance."""
    return _lookup(spark, tables_dir, "stock")


def unknown_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NEW orders whose customer or product is null or absent, per side."""
    orders = flatten(load(spark, tables_dir, "order_log").filter(F.col("value").isNotNull() & status_is(NEW)))
    parts = []
    for side, (table, id_col, _) in SIDES.items():
        ids = load(spark, tables_dir, table).select(F.col("id").alias("account_id"))
        asked = orders.select("seq", F.lit(side).alias("side"), "key", F.col(id_col).alias("account_id"))
        parts.append(asked.filter(F.col("account_id").isNull()).withColumn("reason", F.lit("null")))
        parts.append(asked.filter(F.col("account_id").isNotNull()).join(ids, "account_id", "left_anti").withColumn(
            "reason", F.lit("missing")))
    # Copies are dropped last, when few orders are left.
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["seq", "side"]).select("seq", "side", "key", "account_id", "reason")


def _settle(spark, tables_dir, side, kind, compensation="holder"):
    """Balances after all commits or releases of one side; records that name no account to settle are set aside."""
    table, id_col, amount = SIDES[side]
    accounts = load(spark, tables_dir, table)
    log = load(spark, tables_dir, "order_log").filter(
        F.col("value").isNotNull() & status_is(CONFIRMED if kind == "commit" else ROLLBACK))
    source = F.col("value.source")
    if kind == "release":
        log = log.filter(source.isNull() | releases_on(side, source, compensation))
    records = flatten(one_per_seq(log))
    no_source = F.col("source").isNull() if kind == "release" else F.lit(False)
    unknown = records.join(accounts.select(F.col("id").alias(id_col)), id_col, "left_anti").select(
        *records.columns, F.when(no_source, "null_source").otherwise("unknown_account").alias("reason"))
    sourceless = records.filter(no_source).join(accounts.select(F.col("id").alias(id_col)), id_col, "left_semi").select(
        *records.columns, F.lit("null_source").alias("reason"))
    write_version(unknown.unionByName(sourceless), f"{kind}_{side}/set_aside")
    sums = records.filter(~no_source).groupBy(F.col(id_col).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(amount).cast("long")).alias("amt")
    )
    j = accounts.join(sums, "id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    amt = F.coalesce(F.col("amt"), F.lit(0)).cast("long")
    if kind == "commit":
        return j.select("id", "available", (F.col("reserved") - amt).alias("reserved"),
                        n.alias("confirmed_records"), amt.alias("confirmed_amount"))
    return j.select("id", (F.col("available") + amt).alias("available"), (F.col("reserved") - amt).alias("reserved"),
                    n.alias("released_records"), amt.alias("released_amount"))


def commit_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer balances after CONFIRMED records lower their reserved funds."""
    return _settle(spark, tables_dir, "payment", "commit")


def commit_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product balances after CONFIRMED records lower their reserved stock."""
    return _settle(spark, tables_dir, "stock", "commit")


def release_payment(spark: SparkSession, tables_dir: str, compensation: str = "holder") -> DataFrame:
    """Customer balances after rollbacks the funds side did not reject are released."""
    return _settle(spark, tables_dir, "payment", "release", compensation)


def release_stock(spark: SparkSession, tables_dir: str, compensation: str = "holder") -> DataFrame:
    """Product balances after rollbacks the stock side did not reject are released."""
    return _settle(spark, tables_dir, "stock", "release", compensation)


def apply_saves(accounts: DataFrame, saves: DataFrame) -> DataFrame:
    """Apply account saves: rows with an id replace that row, rows without get new ids.

    ``saves``: id (nullable), name, available, reserved, save_order (unique).
    New ids continue after the greatest existing id, in ``save_order``.
    """
    with_id = saves.filter(F.col("id").isNotNull()).select("id", "name", "available", "reserved")
    inserts = saves.filter(F.col("id").isNull())
    top = accounts.select(F.max("id")).first()[0] or 0
    numbered = number_rows(inserts, "save_order", start=top + 1, out_col="new_id").select(
        F.col("new_id").alias("id"), "name", "available", "reserved"
    )
    kept = accounts.join(with_id.select("id"), "id", "left_anti")
    return kept.unionByName(with_id).unionByName(numbered)


def upsert_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a batch of account saves and write the table as a new version.

    The batch: every customer with a non-zero hold saved with the hold moved
    back to available, then one empty account per customer id seen in the
    orders log but absent from the table (ascending), which gets a new id.
    """
    accounts = load(spark, tables_dir, "customer_accounts")
    releases = accounts.filter(F.col("reserved") != 0).select(
        "id", "name", (F.col("available") + F.col("reserved")).alias("available"), F.lit(0).cast("long").alias("reserved"),
        F.lit(None).cast("long").alias("save_order"),
    )
    seen = load(spark, tables_dir, "order_log").filter(
        F.col("value").isNotNull() & F.col("value.customer_id").isNotNull()
    ).select(F.col("value.customer_id").alias("cid")).distinct()
    absent = seen.join(accounts.select(F.col("id").alias("cid")), "cid", "left_anti")
    inserts = absent.select(
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("name"),
        F.lit(0).cast("long").alias("available"), F.lit(0).cast("long").alias("reserved"),
        F.col("cid").alias("save_order"),
    )
    result = apply_saves(accounts, releases.unionByName(inserts))
    path = write_version(result, "customer_accounts")
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the account jobs above return; the test suite compares each job with it.

LOOKUP_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'NEW')
SELECT o.seq, o.key, "value".customer_id AS customer_id, "value".price AS price, c.name, c.available, c.reserved
FROM o JOIN customer_accounts c ON c.id = "value".customer_id
"""

UNKNOWN_ACCOUNTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'NEW')
SELECT seq, 'payment' AS side, key, "value".customer_id AS account_id,
       CASE WHEN "value".customer_id IS NULL THEN 'null' ELSE 'missing' END AS reason
FROM o WHERE "value".customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_accounts c WHERE c.id = "value".customer_id)
UNION ALL
SELECT seq, 'stock' AS side, key, "value".product_id AS account_id,
       CASE WHEN "value".product_id IS NULL THEN 'null' ELSE 'missing' END AS reason
FROM o WHERE "value".product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_accounts p WHERE p.id = "value".product_id)
"""

COMMIT_PAYMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'CONFIRMED'),
s AS (SELECT "value".customer_id AS id, count(*) AS n, sum("value".price) AS amount FROM r GROUP BY 1)
SELECT c.id, c.available, CAST(c.reserved - coalesce(s.amount, 0) AS BIGINT) AS reserved,
       coalesce(s.n, 0) AS confirmed_records, CAST(coalesce(s.amount, 0) AS BIGINT) AS confirmed_amount
FROM customer_accounts c LEFT JOIN s ON s.id = c.id
"""

RELEASE_PAYMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log
           WHERE "value" IS NOT NULL AND "value".status = 'ROLLBACK' AND lower("value".source) <> 'payment'),
s AS (SELECT "value".customer_id AS id, count(*) AS n, sum("value".price) AS amount FROM r GROUP BY 1)
SELECT c.id, CAST(c.available + coalesce(s.amount, 0) AS BIGINT) AS available,
       CAST(c.reserved - coalesce(s.amount, 0) AS BIGINT) AS reserved,
       coalesce(s.n, 0) AS released_records, CAST(coalesce(s.amount, 0) AS BIGINT) AS released_amount
FROM customer_accounts c LEFT JOIN s ON s.id = c.id
"""

LOOKUP_PRODUCT_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'NEW')
SELECT o.seq, o.key, "value".product_id AS product_id, "value".product_count AS product_count,
       p.name, p.available, p.reserved
FROM o JOIN product_accounts p ON p.id = "value".product_id
"""

COMMIT_STOCK_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log WHERE "value" IS NOT NULL AND "value".status = 'CONFIRMED'),
s AS (SELECT "value".product_id AS id, count(*) AS n, sum("value".product_count) AS amount FROM r GROUP BY 1)
SELECT p.id, p.available, CAST(p.reserved - coalesce(s.amount, 0) AS BIGINT) AS reserved,
       coalesce(s.n, 0) AS confirmed_records, CAST(coalesce(s.amount, 0) AS BIGINT) AS confirmed_amount
FROM product_accounts p LEFT JOIN s ON s.id = p.id
"""

RELEASE_STOCK_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log
           WHERE "value" IS NOT NULL AND "value".status = 'ROLLBACK' AND lower("value".source) <> 'stock'),
s AS (SELECT "value".product_id AS id, count(*) AS n, sum("value".product_count) AS amount FROM r GROUP BY 1)
SELECT p.id, CAST(p.available + coalesce(s.amount, 0) AS BIGINT) AS available,
       CAST(p.reserved - coalesce(s.amount, 0) AS BIGINT) AS reserved,
       coalesce(s.n, 0) AS released_records, CAST(coalesce(s.amount, 0) AS BIGINT) AS released_amount
FROM product_accounts p LEFT JOIN s ON s.id = p.id
"""
