"""Decode broker records into typed orders and encode orders as records.

Decoding parses each value once, strictly, into a variant, which keeps the
type each field was written with: digit strings read as numbers, fractions
truncate toward zero, and anything else of the wrong type sets the record
aside.  Records are never dropped silently: every record is either a decoded
row or a set-aside row with its raw bytes and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.codec import (
    DEFAULT_TYPE_NAME,
    INT_FIELDS,
    JSON_FIELDS,
    LONG_FIELDS,
    TYPE_HEADER,
    bytes_to_key,
    key_to_bytes,
    is_integer_text,
    number_from_text,
    order_json,
)

DECODED_COLUMNS = ["topic", "partition", "offset", "key", "is_delete", "id", "customer_id", "product_id",
                   "product_count", "price", "status", "source"]


def _elements(text: Column) -> Column:
    """The JSON values in a text, as variants: one for a proper value; null for anything malformed.

    The parser stops after the first value it completes, so the text is
    wrapped in an array.  A text that closes the array itself is told by a
    second wrapping, which it cannot close too.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    whole = ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.when(F.is_valid_utf8(text) & whole, elements)


def _raw_fields(elements: Column) -> Column:
    """What the value is, and each order field's text and the type it was written with."""
    value = F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))
    fields = []
    for col, name in JSON_FIELDS:
        fields.append(F.try_variant_get(value, f"$.{name}", "string").alias(col))
        fields.append(F.coalesce(F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")), F.lit("VOID")).alias(f"{col}_kind"))
    return F.struct(F.coalesce(F.schema_of_variant(value), F.lit("")).alias("kind"), *fields)


def _judge(records: DataFrame) -> DataFrame:
    # Exploding an array of one row keeps the optimizer from repeating the parse in every expression below.
    parsed = F.explode_outer(F.transform(F.array(_elements(F.col("value").cast("string"))), _raw_fields))
    df = records.select(
        "topic", "partition", "offset", F.col("key").alias("raw_key"), F.col("value").alias("raw_value"),
        (F.col("key").isNull() | (F.length("key") == 8)).alias("key_ok"), parsed.alias("j"),
    ).withColumn("is_delete", F.col("raw_value").isNull() | (F.col("j.kind") == "VOID"))
    typed = []
    bad = []
    for col, _ in JSON_FIELDS:
        v, kind = F.col("j")[col], F.col("j")[f"{col}_kind"]
        if col in LONG_FIELDS or col in INT_FIELDS:
            is_number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") | ((kind == "STRING") & is_integer_text(v))
            v = number_from_text(v, "long" if col in LONG_FIELDS else "int")
            bad.append((kind != "VOID") & ~(is_number & v.isNotNull()))
            if col in INT_FIELDS:
                v = F.coalesce(v, F.lit(0))
        else:
            bad.append(~kind.isin("STRING", "VOID"))
        typed.append(F.when(~F.col("is_delete"), v).alias(col))
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    reason = (
        F.when(~F.col("key_ok"), F.lit("bad_key"))
        .when(F.col("is_delete"), F.lit(None))
        .when(~F.col("j.kind").startswith("OBJECT"), F.lit("not_json_object"))
        .when(any_bad, F.lit("bad_field_type"))
    )
    return df.select(
        "topic", "partition", "offset", "raw_key", "raw_value", "is_delete",
        F.when(F.col("key_ok") & F.col("raw_key").isNotNull(), bytes_to_key(F.col("raw_key"))).alias("key"),
        reason.alias("reason"),
        *typed,
    )


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split broker records into (decoded orders, set-aside records)."""
    judged = _judge(records)
    decoded = judged.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)
    set_aside = judged.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason"
    )
    return decoded, set_aside


def encode_orders(orders: DataFrame, with_header: bool = False, type_name: str = DEFAULT_TYPE_NAME) -> DataFrame:
    """Key and value bytes of flattened orders (``is_delete`` rows get a null value).

    Input columns: key, the seven order fields and optionally ``is_delete``.
    Other columns are kept in front.
    """
    delete = F.col("is_delete") if "is_delete" in orders.columns else F.lit(False)
    fields = [F.col(c) for c, _ in JSON_FIELDS]
    value = F.when(~delete, F.encode(order_json(*fields), "UTF-8"))
    keep = [c for c in orders.columns if c not in {"key", "is_delete"} and c not in dict(JSON_FIELDS)]
    out = orders.select(*keep, key_to_bytes(F.col("key")).alias("key"), value.alias("value"))
    if with_header:
        out = out.withColumn(
            "headers",
            F.array(F.struct(F.lit(TYPE_HEADER).alias("key"), F.encode(F.lit(type_name), "UTF-8").alias("value"))),
        )
    return out
