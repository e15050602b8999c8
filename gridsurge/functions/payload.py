"""Column expressions that decode record payloads.

A record's value is meant to be UTF-8 JSON such as
``{"driver_id": 7, "lat": 37.77, "lon": -122.42, "status": "AVAILABLE", "timestamp": 1704067200000}``.
Decoding is deliberately lenient about values and strict about syntax:

* The bytes are decoded as UTF-8; each maximal invalid byte sequence becomes one
  U+FFFD, so invalid bytes inside a JSON string survive while those outside
  strings make the text invalid JSON.
* The text must be standard JSON (no single quotes, no bare NaN) whose root is
  an object; leading white space and anything after the root object are
  ignored, and a key given twice takes its last value.
* A record is valid when the object has both ``lat`` and ``lon`` keys (exact
  case). Their values are coerced leniently: numbers as they are, strings that
  spell a decimal number or NaN, true as 1.0 and false as 0.0, everything else
  (null, other text, arrays, objects) as 0.0.

Everything is a built-in Spark expression, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings accepted as numbers: optional sign, decimal digits with an optional
# fraction and exponent, or NaN, surrounded by optional white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?NaN\s*$"

JSON_WS_THEN_OBJECT = r"^[ \t\n\r]*\{"


def payload_text(value: Column | str = "value") -> Column:
    """Value bytes as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def parse_payload(payload: Column | str = "payload") -> Column:
    """The payload as a VARIANT, or null when it is not standard JSON."""
    return F.try_parse_json(F.col(payload) if isinstance(payload, str) else payload)


def json_field(node: Column, key: str) -> Column:
    """The value of a top-level key as a VARIANT.

    SQL NULL means the key is absent (or the root is not an object); a JSON
    null is a VARIANT null, which is not SQL NULL.
    """
    return F.try_variant_get(node, f'$["{key}"]', "variant")


def has_field(node: Column, key: str) -> Column:
    """Whether the object has ``key`` (a JSON null counts as present)."""
    return json_field(node, key).isNotNull()


def lenient_double(node: Column, key: str) -> Column:
    """Read ``key`` as a double with the lenient coercion described above.

    Only called on records that have the key. ``as_double`` covers numbers,
    booleans and numeric strings, and is null for null, containers and other
    text. Strings must also spell a decimal number or NaN: Spark's cast would
    accept more (``'inf'``, ``'1.5d'``, hex), which count as text here.
    """
    as_double = F.try_variant_get(node, f'$["{key}"]', "double")
    is_text = F.schema_of_variant(json_field(node, key)) == F.lit("STRING")
    as_text = F.try_variant_get(node, f'$["{key}"]', "string")
    return (
        F.when(as_double.isNull(), F.lit(0.0))
        .when(~is_text, as_double)
        .when(as_text.rlike(NUMERIC_TEXT), as_double)
        .otherwise(F.lit(0.0))
    )


def json_integer(node: Column, key: str) -> Column:
    """``key`` as a BIGINT when it holds a JSON integer, else null.

    Numbers written as text, numbers written with a fraction or exponent (even
    ``1.0``), booleans and null do not count. The variant parser stores integer
    literals as BIGINT and every other number as DECIMAL or DOUBLE.
    """
    field = json_field(node, key)
    return F.when(F.schema_of_variant(field) == F.lit("BIGINT"),
                  F.try_variant_get(node, f'$["{key}"]', "bigint"))


def json_text(node: Column, key: str) -> Column:
    """``key`` as text when it holds a JSON string, else null."""
    return F.when(F.schema_of_variant(json_field(node, key)) == F.lit("STRING"),
                  F.try_variant_get(node, f'$["{key}"]', "string"))


def reject_reason(value: Column, payload: Column, node: Column) -> Column:
    """Why a record is not valid, or null when it is.

    The first that applies of null_value, not_json, not_object, missing_lat,
    missing_lon.
    """
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(node.isNull(), F.lit("not_json"))
        .when(~payload.rlike(JSON_WS_THEN_OBJECT), F.lit("not_object"))
        .when(~has_field(node, "lat"), F.lit("missing_lat"))
        .when(~has_field(node, "lon"), F.lit("missing_lon"))
    )


def epoch_millis(node: Column, key: str) -> Column:
    """The integer at ``key`` if it is an instant of the years 1 to 9999 in epoch milliseconds, else null."""
    value = json_integer(node, key)
    return F.when(value.between(-62_135_596_800_000, 253_402_300_799_999), value)
