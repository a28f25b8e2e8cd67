"""Helpers for JSON values held as Variant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(v: Column) -> Column:
    """Kind of a Variant value: 'missing', 'object', 'array', 'string',
    'number' or 'boolean'. SQL null and JSON null are both 'missing'."""
    first = F.substring(F.to_json(v), 1, 1)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("missing"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when((first == "t") | (first == "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def variant_text(v: Column) -> Column:
    """Text of a Variant value: strings as written, numbers by value, objects
    and arrays as JSON; null for SQL or JSON null."""
    return v.cast("string")
