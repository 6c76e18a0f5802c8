"""Access to shape-shifting vendor JSON through the VARIANT type.

A vendor field may be a number, a numeric string, an object or a list, so one
``from_json`` schema cannot hold it.  The body is parsed once with
``try_parse_json`` and fields are read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def vget(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, path, typ)


def vtype(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, double/decimal/bigint..., null."""
    return F.when(v.isNull(), F.lit(None)).otherwise(F.schema_of_variant(v))


def is_number(v: Column) -> Column:
    """True only for JSON numbers (a numeric string is not a number)."""
    t = F.schema_of_variant(v)
    return v.isNotNull() & (
        t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL")
    )


def is_string(v: Column) -> Column:
    return v.isNotNull() & (F.schema_of_variant(v) == "STRING")


def is_object(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return v.isNotNull() & F.schema_of_variant(v).startswith("ARRAY")


def num(v: Column, path: str) -> Column:
    """A number at ``path``; numeric strings read as numbers, anything else null."""
    return F.try_variant_get(v, path, "double")
