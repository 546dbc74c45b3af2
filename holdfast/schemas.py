"""Fixed record layouts.

Every log (orders, payment replies, stock replies) shares one envelope:
``key`` (order id), ``ts`` (writer time stamp), ``seq`` (log position) and a
``value`` struct holding the order, where a null value is a delete marker.
Accounts (customers and products) share one balance layout.
"""

from pyspark.sql import types as T

ORDER_FIELDS = ["id", "customer_id", "product_id", "product_count", "price", "status", "source"]

# The five business fields that identify what was ordered (no status/source).
BUSINESS_FIELDS = ["id", "customer_id", "product_id", "product_count", "price"]

ORDER_STRUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_count", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", ORDER_STRUCT),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("available", T.LongType()),
        T.StructField("reserved", T.LongType()),
    ]
)

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
            ),
        ),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_count", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "order_log": LOG_SCHEMA,
    "payment_replies": LOG_SCHEMA,
    "stock_replies": LOG_SCHEMA,
    "customer_accounts": ACCOUNT_SCHEMA,
    "product_accounts": ACCOUNT_SCHEMA,
    "broker_records": BROKER_SCHEMA,
    "order_submissions": SUBMISSION_SCHEMA,
}

# Status vocabulary written by the services.
NEW = "NEW"
ACCEPT = "ACCEPT"
REJECT = "REJECT"
CONFIRMED = "CONFIRMED"
REJECTED = "REJECTED"
ROLLBACK = "ROLLBACK"
OUTCOME_STATUSES = [CONFIRMED, REJECTED, ROLLBACK]
KNOWN_STATUSES = [NEW, CONFIRMED, REJECTED, ROLLBACK]
