"""Broker record conversion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.records import flatten, one_per_seq
from holdfast.operators.state import latest_orders
from holdfast.sources.store import write_version
from holdfast.sources.tables import load
from holdfast.sources.wire import decode_records, encode_orders


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders from raw broker records; undecodable records set aside."""
    decoded, set_aside = decode_records(load(spark, tables_dir, "broker_records"))
    write_version(set_aside, "decode_orders/set_aside")
    return decoded


def encode_order_log(spark: SparkSession, tables_dir: str, with_header: bool = False) -> DataFrame:
    """The orders log as broker key and value bytes, one row per record."""
    log = one_per_seq(load(spark, tables_dir, "order_log"))
    flat = flatten(log.withColumn("is_delete", F.col("value").isNull()), keep=("seq", "key", "is_delete"))
    out = encode_orders(flat, with_header=with_header)
    cols = ["seq", "key", "value"] + (["headers"] if with_header else [])
    return out.select(*cols)


def export_latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every order as broker records.

    The export replaces the one before: readers take ``latest_version(spark, "exports/latest_orders")``.
    """
    state = latest_orders(load(spark, tables_dir, "order_log"))
    records = encode_orders(state).select("key", "value")
    path = write_version(records, "exports/latest_orders")
    return spark.read.parquet(path)
