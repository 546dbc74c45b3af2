"""Records that settle no account, and exports that replace the last, on rows made up for the test."""

import datetime as dt

import pytest

from holdfast.plans import account_jobs, wire_jobs
from holdfast.schemas import ACCOUNT_SCHEMA, LOG_SCHEMA
from holdfast.sources.store import latest_version

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log(spark, folder, rows):
    made = [(seq, T0, seq, (seq, customer, 1, 2, 10, status, source)) for seq, customer, status, source in rows]
    spark.createDataFrame(made, LOG_SCHEMA).write.mode("append").parquet(f"{folder}/order_log.parquet")


@pytest.mark.parametrize("job, name, balance, aside", [
    (account_jobs.commit_payment, "commit_payment", (100, 40, 1, 10), {(2, "unknown_account"), (3, "unknown_account")}),
    (account_jobs.release_payment, "release_payment", (110, 40, 1, 10),
     {(5, "null_source"), (7, "unknown_account"), (8, "null_source")})])
def test_who_cannot_be_settled_is_set_aside(spark, tmp_path, job, name, balance, aside):
    log(spark, tmp_path, [(1, 1, "CONFIRMED", None), (2, 9, "CONFIRMED", None), (3, None, "CONFIRMED", None),
                          (4, 1, "ROLLBACK", "STOCK"), (5, 1, "ROLLBACK", None), (6, 1, "ROLLBACK", "PAYMENT"),
                          (7, 9, "ROLLBACK", "STOCK"), (8, 9, "ROLLBACK", None), (9, 1, "confirmed", None)])
    spark.createDataFrame([(1, "a", 100, 50)], ACCOUNT_SCHEMA).write.parquet(f"{tmp_path}/customer_accounts.parquet")
    assert [tuple(r) for r in job(spark, str(tmp_path)).collect()] == [(1, *balance)]
    written = spark.read.parquet(latest_version(spark, f"{name}/set_aside")).collect()
    assert {(r.seq, r.reason) for r in written} == aside and len(written) == len(aside)


def test_an_export_replaces_the_one_before(spark, tmp_path):
    log(spark, tmp_path, [(1, 1, "NEW", None)])
    wire_jobs.export_latest_orders(spark, str(tmp_path))
    log(spark, tmp_path, [(2, 1, "NEW", None)])
    now = wire_jobs.export_latest_orders(spark, str(tmp_path))
    current = spark.read.parquet(latest_version(spark, "exports/latest_orders"))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, now.collect())) and current.count() == 2
