"""Reading, writing, routing, validating and compacting the orders log."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.status import route, validation_reason
from holdfast.operators import state
from holdfast.operators.records import one_per_seq
from holdfast.schemas import KNOWN_STATUSES, LOG_SCHEMA, ORDER_FIELDS
from holdfast.session import new_version_dir
from holdfast.plans.appends import appended, log_reader
from holdfast.sources.store import append_batch, read_batches, write_version
from holdfast.sources.tables import load

DEFAULT_AS_OF = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)


def read_log(spark: SparkSession, tables_dir: str, name: str = "order_log", reader: str | None = None,
             limit: int | None = None) -> DataFrame:
    """Every record of a stored log once, flattened, delete markers included.

    A named ``reader`` gets what comes after its own read position, at most ``limit`` positions of it, and what
    jobs have appended to the log as well.  ``log_reader(...).commit(position)`` moves its position on.
    """
    log = log_reader(spark, tables_dir, reader, name).read(limit) if reader else one_per_seq(load(spark, tables_dir, name))
    return log.select(
        "seq", "key", "ts", F.col("value").isNull().alias("is_delete"),
        *[F.col("value")[f].alias(f) for f in ORDER_FIELDS],
    )


def write_log(spark: SparkSession, tables_dir: str, batch_id: str = "0") -> DataFrame:
    """Append the orders log to a new log folder as one batch and read it back.

    Appending the same batch id again is a no-op, so a retried write adds nothing.
    """
    folder = new_version_dir(spark, "write_log")
    log = load(spark, tables_dir, "order_log")
    append_batch(log, folder, batch_id)
    append_batch(log, folder, batch_id)
    return read_batches(spark, folder, LOG_SCHEMA)


def route_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each record goes: reserve, settle, ignore or invalid."""
    log = one_per_seq(load(spark, tables_dir, "order_log"))
    v = F.col("value")
    return log.select("seq", "key", v["status"].alias("status"), route(v, v["status"], v["source"]).alias("route"))


def observe_orders(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    """Counts of records per exact status; the records themselves pass on unchanged.

    The records are written to ``observe_orders/records``.  That write also
    fills ``observation`` with the job's metrics: all records, those without
    a status, and those of each known status.
    """
    log = one_per_seq(load(spark, tables_dir, "order_log"))
    status, given = F.col("value.status"), F.col("value").isNotNull()
    metrics = [F.count(F.when(given, 1)).alias("records"), F.count(F.when(given & status.isNull(), 1)).alias("null_status")]
    metrics += [F.count(F.when(status == s, 1)).alias(s) for s in KNOWN_STATUSES]
    path = write_version(log.observe(observation or Observation("orders_by_status"), *metrics), "observe_orders/records")
    passed = spark.read.schema(LOG_SCHEMA).parquet(path)
    return passed.filter(given).groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("records"))


def validate_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine records breaking the record rules; write valid ones to a clean log."""
    log = one_per_seq(load(spark, tables_dir, "order_log"))
    judged = log.withColumn("reason", validation_reason(F.col("key"), F.col("value"))).checkpoint()
    write_version(judged.filter(F.col("reason").isNull()).drop("reason"), "validate_order_log/clean")
    bad = judged.filter(F.col("reason").isNotNull()).select("seq", "key", "reason")
    path = write_version(bad, "validate_order_log/quarantine")
    return spark.read.parquet(path)


def _orders_log(spark: SparkSession, tables_dir: str, with_appended: bool) -> DataFrame:
    log = load(spark, tables_dir, "order_log")
    return log.unionByName(appended(spark, tables_dir)) if with_appended else log


def latest_orders(spark: SparkSession, tables_dir: str, with_appended: bool = False) -> DataFrame:
    """Each order's latest row, written as a snapshot and read back; on request with what jobs have appended."""
    snap = state.latest_orders(_orders_log(spark, tables_dir, with_appended))
    path = write_version(snap, "latest_orders")
    return spark.read.parquet(path)


def list_orders(spark: SparkSession, tables_dir: str, with_appended: bool = False) -> DataFrame:
    """Every stored order value of the current state, without its key."""
    return state.list_orders(state.latest_orders(_orders_log(spark, tables_dir, with_appended)))


def compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders log compacted to its last record per key, as a new version."""
    compacted = state.compact_log(load(spark, tables_dir, "order_log"))
    path = write_version(compacted, "order_log_compacted")
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def expire_log(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               retention: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """The orders log without records older than the retention, as a new version."""
    kept = state.expire_log(load(spark, tables_dir, "order_log"), as_of, retention)
    path = write_version(kept, "order_log_retained")
    return spark.read.schema(LOG_SCHEMA).parquet(path)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the log jobs above return; the test suite compares each job with it.

COMPACT_LOG_SQL = """
SELECT key, ts, seq, "value" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM order_log WHERE key IS NOT NULL)
WHERE rn = 1
"""

EXPIRE_LOG_SQL = """
SELECT key, ts, seq, "value" FROM order_log WHERE ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

LIST_ORDERS_SQL = """
SELECT "value".id AS id, "value".customer_id AS customer_id, "value".product_id AS product_id,
       "value".product_count AS product_count, "value".price AS price, "value".status AS status,
       "value".source AS source
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM order_log WHERE key IS NOT NULL)
WHERE rn = 1 AND "value" IS NOT NULL
"""

ROUTE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log)
SELECT seq, key, "value".status AS status,
       CASE WHEN "value" IS NULL OR "value".status IS NULL THEN 'invalid'
            WHEN "value".status = 'NEW' THEN 'reserve'
            WHEN "value".status = 'CONFIRMED' THEN 'settle'
            WHEN "value".status = 'ROLLBACK' AND "value".source IS NOT NULL THEN 'settle'
            WHEN "value".status = 'ROLLBACK' THEN 'invalid'
            ELSE 'ignore' END AS route
FROM r
"""

VALIDATE_ORDER_LOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_log)
SELECT seq, key, reason FROM (
  SELECT seq, key,
         CASE WHEN key IS NULL THEN 'null_key'
              WHEN "value" IS NULL THEN NULL
              WHEN "value".id IS NULL OR "value".id <> key THEN 'key_mismatch'
              WHEN "value".status IS NULL THEN 'null_status'
              WHEN "value".status NOT IN ('NEW', 'CONFIRMED', 'REJECTED', 'ROLLBACK') THEN 'unknown_status'
              WHEN "value".status = 'ROLLBACK' AND coalesce("value".source NOT IN ('PAYMENT', 'STOCK'), TRUE)
                THEN 'bad_source'
              WHEN "value".customer_id IS NULL THEN 'null_customer'
              WHEN "value".product_id IS NULL THEN 'null_product'
         END AS reason
  FROM r)
WHERE reason IS NOT NULL
"""
