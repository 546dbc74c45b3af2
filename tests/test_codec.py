"""Broker codec: exact round trip of the orders log, and set-aside of bad records."""

from pyspark.sql import functions as F

from helpers import rows_of, tables
from holdfast.operators.records import flatten, one_per_seq
from holdfast.schemas import ORDER_FIELDS
from holdfast.sources.tables import load
from holdfast.sources.wire import decode_records, encode_orders


def test_round_trip(spark):
    log = one_per_seq(load(spark, tables("odd"), "order_log").filter(F.col("key").isNotNull()))
    flat = flatten(log.withColumn("is_delete", F.col("value").isNull()), keep=("seq", "key", "is_delete"))
    encoded = encode_orders(flat).select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"), "key", "value")
    decoded, set_aside = decode_records(encoded)
    assert set_aside.count() == 0
    # Absent amounts decode as 0; a delete marker carries no fields.
    want = flat.select(
        F.col("seq").alias("offset"), "key", "is_delete",
        *[F.when(F.col("is_delete"), F.lit(None)).otherwise(
            F.coalesce(F.col(f), F.lit(0)) if f in ("product_count", "price") else F.col(f)).alias(f)
          for f in ORDER_FIELDS],
    )
    got = decoded.select("offset", "key", "is_delete", *ORDER_FIELDS)
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_bad_records_set_aside(spark):
    # Made-up raw records: a short key, a JSON array, broken JSON and one good record.
    good_key = bytes(7) + b"\x05"
    rows = [
        (b"\x01\x02", b'{"id":1}', 0),
        (good_key, b"[1,2]", 1),
        (good_key, b'{"id":', 2),
        (good_key, b'{"id":5,"customerId":"7","productId":3,"productCount":2.9,"price":100,"status":"NEW"}', 3),
    ]
    raw = spark.createDataFrame(rows, "key binary, value binary, offset bigint").select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), "offset", "key", "value")
    decoded, set_aside = decode_records(raw)
    assert sorted(r["offset"] for r in set_aside.collect()) == [0, 1, 2]
    (row,) = decoded.collect()
    assert (row["key"], row["id"], row["customer_id"], row["product_id"], row["product_count"], row["price"],
            row["status"]) == (5, 5, 7, 3, 2, 100, "NEW")


def test_values_of_the_wrong_form_are_set_aside(spark):
    # Made-up, deliberately malformed values.
    bad = [b'{"status":7}', b'{"status":{"a":1}}', b'{"price":"1.5"}', b'{"id":5} trailing', b'{"id":5}{"id":6}', b'{"id":5},{"id":6}',
           b"{'id':5}", b'{"source":"\xff"}', b'{"id":5}],[', b'{"id":true}', b'{"productCount":3000000000}', b"", b"7", b'"text"']
    good = [b'\n null ', None, b'{"id":"5","price":-2.9,"status":"a ] b","other":[1]}', b'{"ID":4,"id":null}']
    raw = spark.createDataFrame([(bytes(8), v, i) for i, v in enumerate(bad + good)], "key binary, value binary, offset bigint").select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), "offset", "key", "value")
    decoded, set_aside = decode_records(raw)
    assert sorted(r["offset"] for r in set_aside.collect()) == list(range(len(bad)))
    rows = [(r["is_delete"], r["id"], r["price"], r["status"]) for r in decoded.orderBy("offset").collect()]
    assert rows == [(True, None, None, None), (True, None, None, None), (False, 5, -2, "a ] b"), (False, None, 0, None)]
