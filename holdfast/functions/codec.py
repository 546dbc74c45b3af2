"""Broker wire format: 8-byte big-endian keys and camelCase JSON order values.

Keys are signed 64-bit integers in two's complement, big-endian.  Values are
UTF-8 JSON objects with the order fields in camelCase; null fields are left
out and the two integer amounts default to 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON field name of each order column, in the order they are written.
JSON_FIELDS = [
    ("id", "id"),
    ("customer_id", "customerId"),
    ("product_id", "productId"),
    ("product_count", "productCount"),
    ("price", "price"),
    ("status", "status"),
    ("source", "source"),
]
LONG_FIELDS = {"id", "customer_id", "product_id"}
INT_FIELDS = {"product_count", "price"}

# Record header naming the value's type, as the JSON serializer writes it.
TYPE_HEADER = "__TypeId__"
DEFAULT_TYPE_NAME = "shop.domain.Order"

_INTEGER_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def key_to_bytes(key: Column) -> Column:
    """Signed long to its 8 big-endian bytes; null stays null."""
    return F.unhex(F.lpad(F.hex(key), 16, "0"))


def bytes_to_key(raw: Column) -> Column:
    """8 big-endian bytes to a signed long (callers check the length)."""
    return F.conv(F.hex(raw), 16, -10).cast("long")


def is_integer_text(text: Column) -> Column:
    return text.rlike(_INTEGER_TEXT)


def number_from_text(text: Column, target: str) -> Column:
    """Raw JSON text of a numeric field to ``target`` ('long' or 'int').

    Digits (bare or from a quoted string) read as the number; a fraction or
    exponent is truncated toward zero; out-of-range or non-numeric text
    gives null (callers treat that as a decode failure).
    """
    exact = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("decimal(38,0)"))
    frac = F.when(~text.rlike(_INTEGER_TEXT) & text.rlike(_NUMBER_TEXT), text.try_cast("decimal(38,10)"))
    longval = F.coalesce(exact.try_cast("long"), frac.try_cast("long"))
    return longval.try_cast(target) if target == "int" else longval


def order_json(id_, customer_id, product_id, product_count, price, status, source) -> Column:
    """Compact JSON text of an order; nulls left out, amounts default to 0."""
    return F.to_json(
        F.struct(
            id_.alias("id"),
            customer_id.alias("customerId"),
            product_id.alias("productId"),
            F.coalesce(product_count, F.lit(0)).alias("productCount"),
            F.coalesce(price, F.lit(0)).alias("price"),
            status.alias("status"),
            source.alias("source"),
        )
    )


def murmur2(data: Column) -> Column:
    """The 32-bit MurmurHash2 of binary data by which producers choose a partition, its top bit set to 0."""
    low = lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF))
    times = lambda x: low(x * 0x5BD1E995)
    fold = lambda x, bits: x.bitwiseXOR(F.shiftright(x, bits))
    byte = lambda at: F.coalesce(F.conv(F.hex(F.substring(data, at + 1, F.lit(1))), 16, 10).cast("long"), F.lit(0).cast("long"))
    word = lambda at: byte(at) + byte(at + 1) * 256 + byte(at + 2) * 65536 + byte(at + 3) * 16777216
    size = F.octet_length(data)
    words = F.floor(size / 4).cast("int")
    starts = F.when(words > 0, F.sequence(F.lit(0), (words - 1) * 4, F.lit(4))).otherwise(F.array().cast("array<int>"))
    start = F.lit(0x9747B28C).bitwiseXOR(size.cast("long"))
    body = F.aggregate(starts, start, lambda h, at: times(h).bitwiseXOR(times(fold(times(word(at)), 24))))
    # Bytes past the end count as 0, so the rest is one more, shorter word.
    mixed = F.when(size % 4 == 0, body).otherwise(times(body.bitwiseXOR(word(words * 4))))
    return fold(times(fold(mixed, 13)), 15).bitwiseAND(F.lit(0x7FFFFFFF))
