"""Display mappings: threshold bands and state-code labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, steps: Sequence[tuple[float | None, str]], maximum: Column | None = None) -> Column:
    """The highest step reached by ``value`` (or by its % of ``maximum``).

    ``steps`` is ordered ascending; the first entry's threshold may be None
    (the base colour).  A null value gives null.
    """
    v = value if maximum is None else F.try_divide(value, maximum) * 100
    expr = None
    for threshold, name in steps:
        cond = F.lit(True) if threshold is None else v >= F.lit(threshold)
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)


def decode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by labels; unknown codes pass through unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)
