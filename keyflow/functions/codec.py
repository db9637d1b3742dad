"""JSON codecs for the records carried in topic logs.

Decoding parses each value once, takes its fields out as ``VARIANT`` values and
checks the JSON type of each before casting it.  Spark's ``from_json`` quietly accepts
a quoted number for a decimal field or a number for a string field; the
variant keeps the JSON type visible, so such records can be rejected.  Each
decoder returns the input rows with typed columns and an ``error`` column
that is null for a good record and names the first broken rule otherwise.
Nothing is dropped here: callers split good from bad with ``error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.schemas import (
    ADDRESS_FIELDS,
    LINE_ITEM_DDL,
    LINE_ITEM_FIELDS,
    ORDER_FIELDS,
    ORDER_TYPES,
)

# A local date-time without zone: yyyy-MM-ddTHH:mm:ss with an optional fraction.
LOCAL_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
# The common type of line items that have all fields, no others, and amounts within range, as Spark writes it.
PLAIN_LINES = r"^ARRAY<OBJECT<amount: DECIMAL\((\d|1[0-6]),\d+\), count: BIGINT, item: STRING>>$"

_V = "_v"


def _parse_once(df: DataFrame, value: str, fields: Sequence[str], keep: bool = False) -> DataFrame:
    """Add ``_v``, a struct of the object's fields as variants, or null if the value isn't one JSON object.

    The parse runs inside a generator, which a later filter on the checks
    cannot be pushed through; a plain projection would be inlined into
    every check and re-parse the value each time.  The parser ignores what
    follows a value, so the value is parsed as the first element of an array
    whose second is the value's own hash: no text can close the array itself
    and go on.  ``keep`` leaves the parsed array in ``_pair``.
    """
    digest = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), digest, F.lit("]")))
    parsed = df.select("*", F.explode(F.array(pair)).alias("_pair"))
    whole = F.try_variant_get("_pair", "$[1]", "bigint") == digest
    found = F.when(whole, F.try_variant_get("_pair", "$[0]", f"struct<{','.join(f'{f}:variant' for f in fields)}>"))
    return parsed.select(*df.columns, *["_pair"] * keep, F.explode(F.array(found)).alias(_V))


def _get(v: Column, kind: str) -> Column:
    return F.try_variant_get(v, "$", kind)


def _is_null(v: Column) -> Column:
    """Whether a field is absent or null."""
    return v.isNull() | F.is_variant_null(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _is_integer(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "BIGINT", F.lit(False))


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def _local_datetime(v: Column) -> tuple[Column, Column]:
    """(ok, value) for an optional local date-time text."""
    text = F.when(_is_string(v), _get(v, "string"))
    parsed = F.when(text.rlike(LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    return _is_null(v) | parsed.isNotNull(), parsed


def _line_item_ok(x: Column) -> Column:
    item, count, amount = (x[f] for f in LINE_ITEM_FIELDS)
    return (
        x.isNotNull()
        & (_is_null(item) | _is_string(item))
        & (_is_null(count) | (_is_integer(count) & _get(count, "int").isNotNull()))
        & (_is_null(amount) | (_is_number(amount) & _get(amount, "decimal(18,2)").isNotNull()))
    )


def _lines_ok(items: Column) -> Column:
    """Whether ``items`` is null or a list of good line items.

    The common type of all lines and the size of their counts settle it for
    nearly every order; only in others is each field of each line checked.
    """
    lines = _get(items, f"array<struct<{','.join(f'{f}:variant' for f in LINE_ITEM_FIELDS)}>>")
    plain = F.schema_of_variant(items).rlike(PLAIN_LINES) & F.forall(lines, lambda x: _get(x["count"], "int").isNotNull())
    return _is_null(items) | F.when(plain, True).otherwise(F.coalesce(F.forall(lines, _line_item_ok), F.lit(False)))


def _only_fields(keys: Column, allowed: Sequence[str]) -> Column:
    return F.coalesce(F.forall(keys, lambda k: k.isin(*allowed)), F.lit(True))


def decode_orders(df: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """Decode order JSON into typed columns plus ``error``.

    A good order is one JSON object with ``orderId`` an integer within 32
    bits, ``locationId`` a string, ``finalAmount`` a number (rounded half up
    to two decimals), ``orderType`` exactly GENERAL or RESTAURANT,
    ``orderLineItems`` absent, null or a list of objects with string item,
    integer count and numeric amount, and ``orderedDateTime`` absent, null or
    a local date-time text.  Unknown fields are allowed unless ``strict``.
    """
    order_id, location, amount, order_type, items, ordered = (F.col(f"{_V}.{f}") for f in ORDER_FIELDS)
    time_ok, time_value = _local_datetime(ordered)
    checked = _parse_once(df, value, ORDER_FIELDS, keep=strict).select(
        "*",
        _get(order_id, "int").alias("orderId"),
        _get(location, "string").alias("locationId"),
        _get(amount, "decimal(18,2)").alias("finalAmount"),
        _get(order_type, "string").alias("orderType"),
        _get(items, f"array<{LINE_ITEM_DDL}>").alias("orderLineItems"),
        time_value.alias("orderedDateTime"),
    )
    error = (
        F.when(F.col(value).isNull(), F.lit("null value"))
        .when(F.col(_V).isNull(), F.lit("not one JSON object"))
        .when(~_is_integer(order_id), F.lit("orderId is not an integer"))
        .when(F.col("orderId").isNull(), F.lit("orderId out of range"))
        .when(~_is_string(location), F.lit("locationId is not a string"))
        .when(~_is_number(amount), F.lit("finalAmount is not a number"))
        .when(F.col("finalAmount").isNull(), F.lit("finalAmount out of range"))
        .when(~(_is_string(order_type) & F.col("orderType").isin(*ORDER_TYPES)), F.lit("unknown orderType"))
        .when(~_lines_ok(items), F.lit("bad orderLineItems"))
        .when(~time_ok, F.lit("bad orderedDateTime"))
    )
    if strict:
        own = F.map_keys(F.try_variant_get("_pair", "$[0]", "map<string,variant>"))
        of_lines = F.try_variant_get("_pair", "$[0].orderLineItems", "array<map<string,variant>>")
        known = _only_fields(own, ORDER_FIELDS) & F.coalesce(F.forall(of_lines, lambda x: _only_fields(F.map_keys(x), LINE_ITEM_FIELDS)), F.lit(True))
        error = error.when(~known, F.lit("unknown field"))
    return checked.withColumn("error", error).drop("_pair", _V)


def decode_stores(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode store JSON: an object of string fields with an object ``address``.

    Adds ``locationId`` (from the value), the address fields, ``contactNum``
    and ``error``.  A null value is a delete, not an error; callers decide.
    """
    location, contact, address = (F.col(f"{_V}.{f}") for f in ("locationId", "contactNum", "address"))
    parts = [F.try_variant_get(address, f"$.{f}", "variant") for f in ADDRESS_FIELDS]
    fields_ok = _is_null(address) | F.schema_of_variant(address).startswith("OBJECT")
    for text in (location, contact, *parts):
        fields_ok = fields_ok & (_is_null(text) | _is_string(text))
    out = _parse_once(df, value, ("locationId", "contactNum", "address")).select(
        "*",
        _get(location, "string").alias("value_locationId"),
        *[_get(part, "string").alias(f) for part, f in zip(parts, ADDRESS_FIELDS, strict=True)],
        _get(contact, "string").alias("contactNum"),
        F.when(F.col(value).isNull(), F.lit(None).cast("string"))
        .when(F.col(_V).isNull(), F.lit("not one JSON object"))
        .when(~fields_ok, F.lit("field is not a string"))
        .alias("error"),
    )
    return out.drop(_V)


def decode_greetings(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode greeting JSON into a ``greeting`` struct (message, timeStamp) and ``error``.

    The payload stays in a struct because Spark resolves names without regard
    to case, so ``timeStamp`` would clash with the envelope's ``timestamp``.
    """
    message, sent = F.col(f"{_V}.message"), F.col(f"{_V}.timeStamp")
    time_ok, time_value = _local_datetime(sent)
    out = _parse_once(df, value, ("message", "timeStamp")).select(
        "*",
        F.struct(_get(message, "string").alias("message"), time_value.alias("timeStamp")).alias("greeting"),
        F.when(F.col(value).isNull(), F.lit("null value"))
        .when(F.col(_V).isNull(), F.lit("not one JSON object"))
        .when(~(_is_null(message) | _is_string(message)), F.lit("message is not a string"))
        .when(~time_ok, F.lit("bad timeStamp"))
        .alias("error"),
    )
    return out.drop(_V)


def iso_local_text(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus a fraction only when non-zero, trailing zeros removed."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.regexp_replace(ts.cast("string"), " ", "T")


def encode_orders(df: DataFrame) -> DataFrame:
    """Add ``encoded``: compact order JSON in the source's exact text form.

    Fields keep the declared order, amounts keep two decimals, nulls are
    written, the time has no zone and no trailing zero fraction, and
    non-ASCII text stays as UTF-8.
    """
    record = F.struct(
        F.col("orderId"),
        F.col("locationId"),
        F.col("finalAmount"),
        F.col("orderType"),
        F.col("orderLineItems"),
        iso_local_text("orderedDateTime").alias("orderedDateTime"),
    )
    return df.withColumn("encoded", F.to_json(record, {"ignoreNullFields": "false"}))
