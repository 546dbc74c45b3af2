"""Whole-log repairs against plain loops over the same records."""

import pytest
from pyspark.sql import functions as F

from holdfast.functions.codec import murmur2
from holdfast.sources.tables import load

FIELDS = ["customer_id", "product_id", "product_count", "price"]


def records(df):
    return sorted({r.seq: r for r in df.collect()}.values(), key=lambda r: r.seq)


def order_of(r):
    return (r.key, *[r.value[f] for f in FIELDS])


def by_hand(logs):
    """New key of each reused id's later orders, and each log's (seq, key) after the repair."""
    top = max(x for log in logs.values() for r in log for x in (r.key, r.value and r.value.id) if x is not None)
    owner, new = {}, {}
    for r in logs["order_log"]:
        if r.key is not None and r.value and r.value.status == "NEW":
            order = order_of(r)
            if owner.setdefault(r.key, order) != order and order not in new:
                new[order] = top + len(new) + 1
    after = {}
    for name, log in logs.items():
        last, after[name] = {}, []
        for r in log:
            if r.value is not None and r.key is not None:
                last[r.key] = new.get(order_of(r), r.key)
            after[name].append((r.seq, last.get(r.key, r.key)))
    return new, after


def hashed(data):
    """MurmurHash2 step by step."""
    h, cut = 0x9747B28C ^ len(data), len(data) // 4 * 4
    for i in range(0, cut, 4):
        k = int.from_bytes(data[i : i + 4], "little") * 0x5BD1E995 & 0xFFFFFFFF
        h = (h * 0x5BD1E995 & 0xFFFFFFFF) ^ ((k ^ k >> 24) * 0x5BD1E995 & 0xFFFFFFFF)
    if data[cut:]:
        h = (h ^ int.from_bytes(data[cut:], "little")) * 0x5BD1E995 & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0x5BD1E995 & 0xFFFFFFFF
    return (h ^ h >> 15) & 0x7FFFFFFF


def test_partition_hash(spark):
    keys = [bytes(range(200, 200 + n)) for n in range(12)] + [(17).to_bytes(8, "big")]
    df = spark.createDataFrame([(bytearray(k),) for k in keys], "key binary")
    found = {bytes(r.key): r.hash for r in df.select("key", murmur2(F.col("key")).alias("hash")).collect()}
    assert found == {k: hashed(k) for k in keys} and found[keys[-1]] % 12 == 5
