"""Column expressions shared by the queries; all are built-in Spark functions."""

from sitepulse.functions.labels import series_label, site_source_label
from sitepulse.functions.timeutil import minute_of, utc_day

__all__ = ["series_label", "site_source_label", "minute_of", "utc_day"]
