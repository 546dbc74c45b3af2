"""Streams fed in two parts with a stop in between must equal their batch jobs.

Each table is rewritten as several files in ``seq`` order and read one file
per micro-batch.  The first run sees the first half; then the second half is
added, together with repeated copies of early records, and the stream is
started again on the same checkpoint folder.
"""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, tables
from holdfast.plans import log_jobs, reply_reports
from holdfast.sources.tables import load
from holdfast.streaming import jobs as S

SRC = tables("odd")
ACCOUNTS = ["customer_accounts", "product_accounts"]


def _halves(spark, name, order_col="seq"):
    df = load(spark, SRC, name)
    mid, quarter = df.select(F.percentile_approx(order_col, [0.5, 0.25], 10_000)).first()[0]
    first = df.filter(F.col(order_col) <= mid)
    # Second half plus copies of some early records, delivered again late.
    second = df.filter(F.col(order_col) > mid).unionByName(df.filter(F.col(order_col) <= quarter))
    return first, second


def _write_parts(df, path, parts, order_col, mode):
    """Write ``df`` as ``parts`` files one after another, so file age follows ``order_col``."""
    cuts = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 10_000)).first()[0]
    bounds = [None, *cuts, None]
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = df
        if lo is not None:
            part = part.filter(F.col(order_col) > lo)
        if hi is not None:
            part = part.filter(F.col(order_col) <= hi)
        part.coalesce(1).sortWithinPartitions(order_col).write.mode(mode if i == 0 else "append").parquet(path)
        time.sleep(0.05)


def staged(spark, names, order_col="seq"):
    """A tables folder where ``names`` hold their first half; returns (folder, add_rest)."""
    d = tempfile.mkdtemp(prefix="holdfast-stage-")
    for a in ACCOUNTS:
        load(spark, SRC, a).write.parquet(os.path.join(d, f"{a}.parquet"))
    rests = {}
    for n in names:
        first, second = _halves(spark, n, order_col)
        _write_parts(first, os.path.join(d, f"{n}.parquet"), 3, order_col, "error")
        rests[n] = second

    def add_rest():
        for n, second in rests.items():
            _write_parts(second, os.path.join(d, f"{n}.parquet"), 3, order_col, "append")
    return d, add_rest


def test_latest_orders_restart(spark):
    d, add_rest = staged(spark, ["order_log"])
    out = tempfile.mkdtemp(prefix="holdfast-stream-")
    S.start_latest_orders(spark, d, out, max_files=1)
    half = S.current_orders(spark, out).count()
    add_rest()
    S.start_latest_orders(spark, d, out, max_files=1)
    got = S.current_orders(spark, out)
    assert rows_of(got) == rows_of(log_jobs.latest_orders(spark, SRC)) and 0 < half < got.count()


def test_validate_restart(spark):
    d, add_rest = staged(spark, ["order_log"])
    out = tempfile.mkdtemp(prefix="holdfast-stream-")
    S.start_validate_order_log(spark, d, out, max_files=1)
    add_rest()
    S.start_validate_order_log(spark, d, out, max_files=1)
    got = spark.read.parquet(f"{out}/quarantine/batch-*")
    assert rows_of(got) == rows_of(log_jobs.validate_order_log(spark, SRC))


def test_confirm_orders_restart(spark):
    d, add_rest = staged(spark, ["payment_replies", "stock_replies"])
    out = tempfile.mkdtemp(prefix="holdfast-stream-")
    S.start_confirm_orders(spark, d, out, max_files=1)
    add_rest()
    S.start_confirm_orders(spark, d, out, max_files=1)
    got = spark.read.parquet(f"{out}/outcomes/batch-*")
    want = reply_reports.confirm_orders(spark, SRC, publish=False)
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_validation_keeps_no_raw_batch_in_memory(spark, monkeypatch):
    d = tempfile.mkdtemp(prefix="holdfast-stage-")
    load(spark, SRC, "order_log").limit(50).write.parquet(f"{d}/order_log.parquet")
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *a: kept.append(self.columns) or persist(self, *a))
    S.start_validate_order_log(spark, d, tempfile.mkdtemp(prefix="holdfast-stream-"))
    assert kept and all("reason" in columns for columns in kept)
