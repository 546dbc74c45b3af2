"""Jobs that compare logs: against reference SQL on stored tables, and on hand-worked rows made up for the test."""

import datetime as dt
import json
import os

import pytest

from helpers import duck_rows, rows_of, tables
from holdfast.plans import cross_checks as C, order_reports
from holdfast.plans.reply_reports import replies_outside_window
from holdfast.schemas import BROKER_SCHEMA, LOG_SCHEMA
from holdfast.streaming import jobs as S

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def record(key, seconds, seq, status, source=None, price=5, customer=1, product=2):
    return key, at(seconds), seq, (key, customer, product, 1, price, status, source)


def write_logs(spark, folder, **logs):
    for name in ("order_log", "payment_replies", "stock_replies"):
        spark.createDataFrame(logs.get(name, []), LOG_SCHEMA).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job, sql", [(C.reply_lag_by_hour, C.REPLY_LAG_BY_HOUR_SQL),
                                      (C.balances_needed, C.BALANCES_NEEDED_SQL)])
@pytest.mark.parametrize("stretch", [100, 1_000_000])
def test_reports_match_their_sql(spark, monkeypatch, job, sql, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    got = job(spark, tables("odd"))
    assert rows_of(got) == duck_rows(tables("odd"), sql, got.columns)


@pytest.mark.parametrize("job, sql", [(order_reports.underpriced_orders, order_reports.UNDERPRICED_ORDERS_SQL),
                                      (order_reports.also_ordered, order_reports.ALSO_ORDERED_SQL)])
def test_product_reports_match_their_sql(spark, job, sql):
    got = job(spark, tables("sf0.01"))
    assert rows_of(got) == duck_rows(tables("sf0.01"), sql, got.columns) != []


def test_services_are_compared_reply_by_reply(spark, tmp_path):
    write_logs(
        spark, str(tmp_path), order_log=[record(k, 0, seq, "NEW") for seq, k in enumerate((1, 1, 2, 3))],
        payment_replies=[record(1, 0, 1, "ACCEPT", "payment"), record(1, 0, 2, "ACCEPT", price=6),
                         record(2, 0, 3, "ACCEPT", "payment"), record(9, 0, 4, None)],
        stock_replies=[record(k, 0, seq, "ACCEPT") for seq, k in enumerate((1, 1, 2, 3))])
    for name, rows in (("customer", [(1, "a", 11, 0)]), ("product", [(2, "b", 9, 0)])):
        spark.createDataFrame(rows, "id long, name string, available long, reserved long").write.parquet(
            f"{tmp_path}/{name}_accounts.parquet")
    rows = rows_of(C.compare_services(spark, str(tmp_path)))
    assert [r for r in rows if r[0] == "payment"] == sorted([
        ("payment", 1, 1, "ACCEPT", "ACCEPT", (), "agrees"),
        ("payment", 1, 2, "ACCEPT", "ACCEPT", ("price", "source"), "differs"),
        ("payment", 2, 1, "REJECT", "ACCEPT", ("status",), "differs"),
        ("payment", 3, 1, "REJECT", None, None, "missing"), ("payment", 9, 1, None, None, None, "unexpected")], key=repr)
    assert {r[-1] for r in rows if r[0] == "stock"} == {"agrees"}


def test_late_orders_are_those_outside_the_window(spark):
    outside = sum(r.outside for r in C.reply_lag_by_hour(spark, tables("odd")).collect())
    assert outside == replies_outside_window(spark, tables("odd")).count()


def test_outcomes_are_reconciled(spark, tmp_path):
    write_logs(
        spark, str(tmp_path),
        order_log=[record(1, 0, 1, "CONFIRMED"), record(2, 0, 2, "REJECTED"), record(4, 0, 3, "CONFIRMED"),
                   record(4, 0, 4, "NEW")],
        payment_replies=[record(k, 0, k, "ACCEPT") for k in (1, 2, 3)],
        stock_replies=[record(1, 10, 1, "ACCEPT"), record(2, 0, 2, "ACCEPT"), record(3, 0, 3, "REJECT"),
                       record(4, 0, 4, "REJECT")])
    found = {r.key: (r.verdict, r.due_status, r.due_source) for r in C.reconcile_outcomes(spark, str(tmp_path)).collect()}
    assert found == {1: ("agrees", "CONFIRMED", None), 2: ("differs", "CONFIRMED", None),
                     3: ("missing", "ROLLBACK", "STOCK"), 4: ("unexpected", None, None)}


def test_open_orders_are_decided_once(spark, tmp_path):
    folder = str(tmp_path)
    write_logs(
        spark, folder, order_log=[record(k, 0, k, "NEW") for k in (1, 2, 3, 4)],
        payment_replies=[record(1, 0, 1, "ACCEPT"), record(1, 99, 2, "REJECT"), record(2, 0, 3, "ACCEPT"),
                         record(3, 0, 4, "ACCEPT", customer=9)],
        stock_replies=[record(1, 500, 1, "ACCEPT"), record(3, 0, 2, "ACCEPT")])
    steps = lambda df: {r.key: (r.next_step, r.outcome, r.outcome_source) for r in df.collect()}
    waiting = {2: ("ask stock", None, None), 3: ("ask payment", None, None), 4: ("ask both", None, None)}
    first = C.recover_open_orders(spark, folder, with_appended=True)
    assert steps(first) == {1: ("decide", "ROLLBACK", "PAYMENT"), **waiting}
    assert steps(C.recover_open_orders(spark, folder, with_appended=True)) == waiting


def test_broker_logs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "STRETCH", 2)

    def raw(key, topic, partition, offset, seconds, status):
        body = None if status is None else json.dumps({"id": key, "customerId": 7, "status": status}).encode()
        return key.to_bytes(8, "big"), body, topic, partition, offset, at(seconds), 0, None

    spark.createDataFrame([
        raw(1, "orders", 0, 0, 5, "CONFIRMED"), raw(1, "orders", 0, 1, 4, "NEW"), raw(2, "orders", 0, 2, 3, "NEW"),
        raw(2, "orders", 0, 5, 9, None), raw(1, "orders", 1, 7, 0, "NEW"), raw(2, "stock-orders", 0, 0, 0, "ACCEPT"),
        raw(3, "payment-orders", 0, 0, 0, "ACCEPT"), raw(3, "payment-orders", 0, 1, 0, None),
    ], BROKER_SCHEMA).write.parquet(f"{tmp_path}/broker_records.parquet")
    audit = C.partition_order_audit(spark, str(tmp_path))
    assert rows_of(audit) == sorted([
        ("orders", 0, 4, 2, 2, 1, 1), ("orders", 1, 1, 0, 0, 1, 0), ("payment-orders", 0, 2, 0, 0, 0, 0),
        ("stock-orders", 0, 1, 0, 0, 0, 0)], key=repr)
    orders = C.load_broker_orders(spark, str(tmp_path))
    assert rows_of(orders) == sorted([
        (1, 7, None, 0, 0, "NEW", None, None, None), (2, None, None, None, None, None, None, None, "ACCEPT")], key=repr)


def test_continuous_saga_reuses_releases_and_takes_late_orders(spark, tmp_path):
    """Order 2 passes only because order 1 of the day before was rolled back; order 3 is stamped 30 days back."""
    day, folder = 86_400, str(tmp_path / "tables")
    os.mkdir(folder)
    spark.createDataFrame([record(1, 0, 1, "NEW", price=60, product=2), record(2, day, 2, "NEW", price=60, product=3),
                           record(3, -30 * day, 3, "NEW", price=10, product=3)],
                          LOG_SCHEMA).write.parquet(f"{folder}/order_log.parquet")
    for name, rows in (("customer", [(1, "a", 100, 0)]), ("product", [(2, "none", 0, 0), (3, "some", 9, 0)])):
        spark.createDataFrame(rows, "id long, name string, available long, reserved long").write.parquet(
            f"{folder}/{name}_accounts.parquet")
    found = {r.key: r.status for r in S.stream_saga(spark, folder).collect()}
    assert found == {1: "ROLLBACK", 2: "CONFIRMED", 3: "CONFIRMED"}
