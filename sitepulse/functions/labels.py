"""Series labels as the dashboard shows them.

``concat`` (not ``concat_ws``) on purpose: a null part makes the whole label
null, which is how the dashboard's string concatenation behaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def site_source_label(site="site", source="source") -> Column:
    """``site (source)`` with the site name exactly as stored."""
    return F.concat(_c(site), F.lit(" ("), _c(source), F.lit(")"))


def series_label(base: Column, suffix: str) -> Column:
    return F.concat(base, F.lit(suffix))


def zone_label(zone_name="zone_name", zone_number="zone_number") -> Column:
    """Zone display name: its name, else ``Zone N``."""
    return F.coalesce(_c(zone_name), F.concat(F.lit("Zone "), _c(zone_number).cast("string")))
