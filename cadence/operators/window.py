"""The sync window: which normalised records a sync run takes in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.plans.defaults import AS_OF, DEFAULT_WINDOW_DAYS, FULL_HISTORY_START, as_date


def resolve_window(since=None, until=None, full_history: bool = False, as_of=AS_OF) -> tuple[dt.date, dt.date]:
    """(start, end), both included.

    End is ``until``, else ``as_of``.  Start is 2010-01-01 for a full-history run (this beats
    ``since``), else ``since``, else ``as_of`` minus 30 days.
    """
    as_of = as_date(as_of)
    end = as_date(until) or as_of
    if full_history:
        start = FULL_HISTORY_START
    else:
        start = as_date(since) or (as_of - dt.timedelta(days=DEFAULT_WINDOW_DAYS))
    return start, end


def instant_in(ts: Column, start: dt.date, end: dt.date) -> Column:
    """A UTC instant within [start 00:00, end + 1 day 00:00)."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def day_in(d: Column, start: dt.date, end: dt.date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def activities_in_window(versions: DataFrame, start: dt.date, end: dt.date, day_platforms=("garmin",)) -> DataFrame:
    """Activity versions inside the window.

    Platforms in ``day_platforms`` are tested on their local day; the others on their start instant
    in UTC.  A record without a start instant is dropped; an empty window keeps nothing.
    """
    if start > end:
        return versions.where(F.lit(False))
    by_day = F.col("platform").isin(list(day_platforms))
    keep = F.when(by_day, day_in(F.col("date"), start, end)).otherwise(instant_in(F.col("start_instant"), start, end))
    return versions.where(F.coalesce(keep, F.lit(False)))


def days_in_window(versions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily-table versions whose day lies in the window."""
    if start > end:
        return versions.where(F.lit(False))
    return versions.where(day_in(F.col("date"), start, end))
