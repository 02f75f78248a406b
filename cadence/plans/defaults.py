"""Default parameters of the analytics.

``as_of`` replaces "today", so that every result is reproducible; the history range spans the
tables' calendar.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2024, 12, 29)
HISTORY_FROM = dt.date(2023, 1, 2)
HISTORY_TO = dt.date(2024, 12, 29)
FULL_HISTORY_START = dt.date(2010, 1, 1)
DEFAULT_WINDOW_DAYS = 30


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_day(value, as_of=AS_OF) -> dt.date:
    """'today', 'yesterday' or an ISO date; empty gives as_of."""
    as_of = as_date(as_of)
    if value is None or value == "" or value == "today":
        return as_of
    if value == "yesterday":
        return as_of - dt.timedelta(days=1)
    return as_date(value)
