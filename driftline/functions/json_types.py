"""Strict JSON type checks on VARIANT values (a JSON string "true" is not a boolean)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def json_type(v: Column, path: str) -> Column:
    """The JSON type at ``path``: 'STRING', 'BOOLEAN', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'OBJECT<...>', 'ARRAY<...>', 'VOID' for null, or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_boolean(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("BOOLEAN"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(F.exists(F.array(*[F.lit(p) for p in NUMERIC_PREFIXES]), lambda p: t.startswith(p)), F.lit(False))
