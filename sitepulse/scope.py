"""The immutable query scope: time range, site and source selection, now."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc


def utc(*args: int) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


@dataclass(frozen=True)
class Scope:
    """What a dashboard query honours.

    start, end  inclusive time range (None: unbounded)
    sites       selected site names (None: all)
    sources     selected power sources (None: all)
    as_of       "now"; facts after it are ignored by queries that use it
    tz          the dashboard zone for "today" in the energy queries
    """

    start: dt.datetime | None = None
    end: dt.datetime | None = None
    sites: tuple[str, ...] | None = None
    sources: tuple[str, ...] | None = None
    as_of: dt.datetime | None = None
    tz: str = "America/New_York"
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **kw) -> "Scope":
        return replace(self, **kw)


# The replay scope the named jobs use by default: the whole recorded history
# (range 2026-01-05 .. 2026-04-05, both ends inclusive), "now" fixed at
# 2026-04-04 18:00 UTC so results are reproducible, dashboard zone New York.
DEFAULT_SCOPE = Scope(
    start=utc(2026, 1, 5),
    end=utc(2026, 4, 5),
    as_of=utc(2026, 4, 4, 18, 0, 0),
    tz="America/New_York",
)
