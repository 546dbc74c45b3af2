"""Reports checked against their reference SQL run by DuckDB on the same tables."""

import pytest

from helpers import duck_rows, rows_of, tables
from holdfast.plans import account_jobs as A, log_jobs, order_reports as O, reply_reports as R
from holdfast.streaming import jobs as S

CASES = {
    "status_transitions": (O.status_transitions, O.STATUS_TRANSITIONS_SQL),
    "daily_revenue": (O.daily_revenue, O.DAILY_REVENUE_SQL),
    "product_demand_daily": (O.product_demand_daily, O.PRODUCT_DEMAND_DAILY_SQL),
    "customer_spend_top": (O.customer_spend_top, O.CUSTOMER_SPEND_TOP_SQL),
    "outcome_counts_hourly": (O.outcome_counts_hourly, O.OUTCOME_COUNTS_HOURLY_SQL),
    "redelivered_orders": (O.redelivered_orders, O.REDELIVERED_ORDERS_SQL),
    "id_collisions": (O.id_collisions, O.ID_COLLISIONS_SQL),
    "latest_orders": (log_jobs.latest_orders, O.LATEST_ORDERS_SQL),
    "join_replies": (R.join_replies, R.JOIN_REPLIES_SQL),
    "rejection_rate_by_customer": (R.rejection_rate_by_customer, R.REJECTION_RATE_BY_CUSTOMER_SQL),
    "top_rejected_products": (R.top_rejected_products, R.TOP_REJECTED_PRODUCTS_SQL),
    "missing_replies": (R.missing_replies, R.MISSING_REPLIES_SQL),
    "orphan_replies": (R.orphan_replies, R.ORPHAN_REPLIES_SQL),
    "open_holds": (R.open_holds, R.OPEN_HOLDS_SQL),
    "decide_outcome": (R.decide_outcome, R.DECIDE_OUTCOME_SQL),
    "hot_accounts": (O.hot_accounts, O.HOT_ACCOUNTS_SQL),
    "outcome_latency": (O.outcome_latency, O.OUTCOME_LATENCY_SQL),
    "compact_log": (log_jobs.compact_log, log_jobs.COMPACT_LOG_SQL),
    "expire_log": (log_jobs.expire_log, log_jobs.EXPIRE_LOG_SQL),
    "list_orders": (log_jobs.list_orders, log_jobs.LIST_ORDERS_SQL),
    "lookup_customer": (A.lookup_customer, A.LOOKUP_CUSTOMER_SQL),
    "unknown_accounts": (A.unknown_accounts, A.UNKNOWN_ACCOUNTS_SQL),
    "commit_payment": (A.commit_payment, A.COMMIT_PAYMENT_SQL),
    "release_payment": (A.release_payment, A.RELEASE_PAYMENT_SQL),
    "lookup_product": (A.lookup_product, A.LOOKUP_PRODUCT_SQL),
    "commit_stock": (A.commit_stock, A.COMMIT_STOCK_SQL),
    "release_stock": (A.release_stock, A.RELEASE_STOCK_SQL),
    "route_orders": (log_jobs.route_orders, log_jobs.ROUTE_ORDERS_SQL),
    "validate_order_log": (log_jobs.validate_order_log, log_jobs.VALIDATE_ORDER_LOG_SQL),
    "order_history": (O.order_history, O.ORDER_HISTORY_SQL),
    "late_records": (O.late_records, O.LATE_RECORDS_SQL),
    "stuck_orders": (O.stuck_orders, O.STUCK_ORDERS_SQL),
}

STREAM_CASES = {
    "stream_outcome_counts": (S.stream_outcome_counts, O.OUTCOME_COUNTS_HOURLY_SQL),
    "stream_latest_orders": (S.stream_latest_orders, O.LATEST_ORDERS_SQL),
    "stream_join_replies": (S.stream_join_replies, R.JOIN_REPLIES_SQL),
    "stream_validate_order_log": (S.stream_validate_order_log, log_jobs.VALIDATE_ORDER_LOG_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = tables(folder)
    got = job(spark, d)
    assert rows_of(got) == duck_rows(d, sql, got.columns)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_sql(spark, name):
    job, sql = STREAM_CASES[name]
    d = tables("odd")
    got = job(spark, d)
    assert rows_of(got) == duck_rows(d, sql, got.columns)
