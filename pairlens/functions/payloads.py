"""Typed access to raw JSON payloads through Spark's VARIANT type.

``try_parse_json`` parses each payload once into a binary variant (null when the
text is not JSON), and ``schema_of_variant`` tells the JSON type of a value, so a
field of the wrong type can be told apart from a missing one. All of it runs as
native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parsed(payload: str | Column = "payload") -> Column:
    """The payload as a variant, null when it is null or not valid JSON.

    The parser ignores what follows a complete value, so the payload is parsed as
    the first of two array elements; anything else around it breaks that shape.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    both = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"end of payload"]')))
    whole = ((F.try_variant_get(both, "$[1]", "string") == "end of payload")
             & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """The JSON type of a variant: ``OBJECT``, ``ARRAY``, ``STRING``, ``VOID``
    (JSON null), a number type, ``BOOLEAN``; null for SQL null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def payload_reason(payload: str | Column, shape: str) -> Column:
    """Why a payload cannot be used, or null when it is a JSON ``shape``
    (``OBJECT`` or ``ARRAY``): ``null``, ``invalid_json`` or ``wrong_shape``."""
    col = F.col(payload) if isinstance(payload, str) else payload
    v = parsed(col)
    return (F.when(col.isNull(), F.lit("null"))
            .when(v.isNull(), F.lit("invalid_json"))
            .when(json_kind(v) != shape, F.lit("wrong_shape")))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant (null when absent)."""
    return F.variant_get(v, f"$.{key}", "variant")


def text_field(v: Column, key: str) -> Column:
    """A JSON string value exactly as given; null when missing, null or not a string."""
    f = field(v, key)
    return F.when(json_kind(f) == "STRING", F.variant_get(f, "$", "string"))


def double_field(v: Column, key: str) -> Column:
    """A JSON number as a double; null when missing, null or not a number."""
    f = field(v, key)
    kind = json_kind(f)
    numeric = kind.isin(*INTEGER_TYPES, *FLOAT_TYPES, "DECIMAL")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def whole_field(v: Column, key: str) -> Column:
    """A JSON number as a whole number: integers as given, other numbers with
    the fraction truncated (``1.5e9`` gives 1500000000); null otherwise."""
    f = field(v, key)
    kind = json_kind(f)
    return (F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))
            .when(kind.isin(*FLOAT_TYPES), F.try_variant_get(f, "$", "double").try_cast("bigint"))
            .when(kind == "DECIMAL",
                  F.try_variant_get(f, "$", "decimal(38,6)").try_cast("bigint")))


def epoch_seconds_field(v: Column, key: str) -> Column:
    """A JSON number of seconds since the epoch as a UTC timestamp."""
    f = field(v, key)
    kind = json_kind(f)
    return (F.when(kind.isin(*INTEGER_TYPES), F.timestamp_seconds(F.try_variant_get(f, "$", "bigint")))
            .when(kind.isin(*FLOAT_TYPES, "DECIMAL"),
                  F.timestamp_seconds(F.try_variant_get(f, "$", "double"))))


def array_elements(v: Column) -> Column:
    """A JSON array variant as an array of variants."""
    return F.try_variant_get(v, "$", "array<variant>")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
