"""The balance fold against a plain sequential replay written out in the test."""

from pyspark.sql import functions as F

from helpers import tables
from holdfast.operators import ledger as L
from holdfast.operators.services import PAYLOAD, PAYMENT, STOCK, listener_events
from holdfast.plans import ledger_jobs
from holdfast.sources.tables import load


def brute_force(events, accounts):
    """Per account in (phase, seq) order: strict reserve test, commit, release."""
    bal = {a["id"]: [a["available"], a["reserved"]] for a in accounts}
    decisions, unknown = {}, set()
    ordered = sorted(events, key=lambda e: (e["account"], e.get("phase") or 0, e["seq"]))
    for e in ordered:
        b = bal.get(e["account"])
        if b is None:
            unknown.add(e["seq"])
            continue
        x = e["amount"] or 0
        if e["op"] == L.OP_RESERVE:
            if x < b[0]:
                b[0] -= x
                b[1] += x
                decisions[e["seq"]] = "ACCEPT"
            else:
                decisions[e["seq"]] = "REJECT"
        elif e["op"] == L.OP_COMMIT:
            b[1] -= x
        elif e["op"] == L.OP_RELEASE:
            b[1] -= x
            b[0] += x
    return decisions, unknown, {k: tuple(v) for k, v in bal.items()}


def fold_results(replayed):
    rows = replayed.collect()
    decisions = {r["seq"]: r["decision"] for r in rows if r["row_type"] == L.ROW_EVENT and r["op"] == L.OP_RESERVE}
    unknown = {r["seq"] for r in rows if r["row_type"] == L.ROW_UNKNOWN}
    bal = {r["account"]: (r["available_after"], r["reserved_after"]) for r in rows if r["row_type"] == L.ROW_BALANCE}
    return decisions, unknown, bal


def test_fold_small_cases(spark):
    # Made-up accounts and events covering ties, unknown accounts, null amounts and phases.
    accounts = [{"id": 1, "name": "a", "available": 10, "reserved": 0},
                {"id": 2, "name": "b", "available": 5, "reserved": 3},
                {"id": 3, "name": "c", "available": 0, "reserved": 0}]
    events = [
        {"account": 1, "seq": 1, "op": L.OP_RESERVE, "amount": 4, "phase": 0},
        {"account": 1, "seq": 2, "op": L.OP_RESERVE, "amount": 6, "phase": 0},   # equals available: rejected
        {"account": 1, "seq": 3, "op": L.OP_RESERVE, "amount": 5, "phase": 0},
        {"account": 1, "seq": 4, "op": L.OP_RELEASE, "amount": 4, "phase": 1},
        {"account": 1, "seq": 0, "op": L.OP_COMMIT, "amount": 5, "phase": 1},
        {"account": 2, "seq": 5, "op": L.OP_RESERVE, "amount": None, "phase": 0},
        {"account": 2, "seq": 6, "op": L.OP_NOOP, "amount": 100, "phase": 0},
        {"account": 2, "seq": 7, "op": L.OP_RESERVE, "amount": -3, "phase": 0},
        {"account": 3, "seq": 8, "op": L.OP_RESERVE, "amount": 0, "phase": 0},
        {"account": 9, "seq": 9, "op": L.OP_RESERVE, "amount": 1, "phase": 0},
    ]
    ev = spark.createDataFrame(events, "account bigint, seq bigint, op int, amount bigint, phase int")
    acc = spark.createDataFrame(accounts, "id bigint, name string, available bigint, reserved bigint")
    assert fold_results(L.replay(ev, acc)) == brute_force(events, accounts)


def test_fold_on_orders_log(spark):
    d = tables("odd")
    for side, name in ((PAYMENT, "customer_accounts"), (STOCK, "product_accounts")):
        events, _ = listener_events(ledger_jobs._records(spark, d), side)
        accounts = load(spark, d, name)
        replayed = L.replay(events, accounts, PAYLOAD)
        ev_rows = [r.asDict() for r in events.select("account", "seq", "op", "amount").collect()]
        acc_rows = [r.asDict() for r in accounts.collect()]
        assert fold_results(replayed) == brute_force(ev_rows, acc_rows)


def test_fold_spreads_accounts(spark):
    """The fold shuffles on the account only; every account is folded in one place."""
    d = tables("sf0.001")
    events, _ = listener_events(ledger_jobs._records(spark, d), PAYMENT)
    replayed = L.replay(events, load(spark, d, "customer_accounts"), PAYLOAD)
    per_account = replayed.filter(F.col("row_type") == L.ROW_BALANCE).groupBy("account").count()
    assert per_account.filter(F.col("count") > 1).count() == 0
