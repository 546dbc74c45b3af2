"""Routing, outcome and validation rules as column expressions.

Statuses are free text and compared exactly: ``'new'`` and ``'NEW '`` are not
``'NEW'``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.schemas import ACCEPT, CONFIRMED, KNOWN_STATUSES, NEW, REJECT, REJECTED, ROLLBACK

# Outcome sources name the side that rejected.
SOURCE_PAYMENT = "PAYMENT"
SOURCE_STOCK = "STOCK"


def outcome_status(payment_status: Column, stock_status: Column) -> Column:
    """Outcome of a reply pair; null for non-null pairs outside the table.

    ACCEPT+ACCEPT is CONFIRMED, REJECT+REJECT is REJECTED, one REJECT is a
    ROLLBACK.  Callers set aside pairs with a null status first.
    """
    return (
        F.when((payment_status == ACCEPT) & (stock_status == ACCEPT), F.lit(CONFIRMED))
        .when((payment_status == REJECT) & (stock_status == REJECT), F.lit(REJECTED))
        .when((payment_status == REJECT) | (stock_status == REJECT), F.lit(ROLLBACK))
    )


def outcome_source(payment_status: Column, stock_status: Column) -> Column:
    """Side named by a ROLLBACK: the one that rejected (payment wins a tie)."""
    is_rollback = outcome_status(payment_status, stock_status) == ROLLBACK
    return F.when(
        is_rollback, F.when(payment_status == REJECT, F.lit(SOURCE_PAYMENT)).otherwise(F.lit(SOURCE_STOCK))
    )


def releases_on(side: str, source: Column, compensation: str = "holder") -> Column:
    """Whether a ROLLBACK with ``source`` returns the held amount on ``side``.

    ``holder`` compares ignoring case, so only the side that held the amount
    releases it.  ``both`` compares with exact case, as the services were
    written: ``'PAYMENT'`` never equals ``'payment'``, so both sides release.
    """
    if compensation == "holder":
        return F.lower(source) != F.lit(side)
    if compensation == "both":
        return source != F.lit(side)
    raise ValueError(f"unknown compensation mode: {compensation!r}")


def route(value: Column, status: Column, source: Column) -> Column:
    """Where a service sends an orders-log record.

    ``reserve`` for NEW; ``settle`` for CONFIRMED and for ROLLBACK with a
    source; ``invalid`` for delete markers, a null status, and ROLLBACK without
    a source; ``ignore`` for anything else.
    """
    return (
        F.when(value.isNull() | status.isNull(), F.lit("invalid"))
        .when(status == NEW, F.lit("reserve"))
        .when(status == CONFIRMED, F.lit("settle"))
        .when((status == ROLLBACK) & source.isNull(), F.lit("invalid"))
        .when(status == ROLLBACK, F.lit("settle"))
        .otherwise(F.lit("ignore"))
    )


def validation_reason(key: Column, value: Column) -> Column:
    """First rule an orders-log record breaks, or null when it is valid."""
    status = value["status"]
    source = value["source"]
    present = value.isNotNull()
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(present & (value["id"].isNull() | (value["id"] != key)), F.lit("key_mismatch"))
        .when(present & status.isNull(), F.lit("null_status"))
        .when(present & ~status.isin(*KNOWN_STATUSES), F.lit("unknown_status"))
        .when(
            present & (status == ROLLBACK) & (source.isNull() | ~source.isin(SOURCE_PAYMENT, SOURCE_STOCK)),
            F.lit("bad_source"),
        )
        .when(present & value["customer_id"].isNull(), F.lit("null_customer"))
        .when(present & value["product_id"].isNull(), F.lit("null_product"))
    )
