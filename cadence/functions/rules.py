"""Column rules used by the normalisers, the dedup and the analytics.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_literal(mapping: Mapping) -> Column:
    """A literal MAP column built from a Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


# Follows every parsed text, to show that the text ended where its value did.
AFTER_JSON = "after the value"


def json_items(text: Column) -> Column:
    """The text parsed as the first item of an array that ends with a marker: see `whole_json`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{AFTER_JSON}"]')))


def whole_json(items: Column) -> Column:
    """The VARIANT of a text parsed by `json_items`, or NULL unless the whole text is one JSON value.

    The parser stops after the first value and ignores what follows.  As the first item of an array, a text that ends
    early or goes on is invalid.  Of repeated keys the last one counts.  The items are used twice, so scans keep them
    in a column of their own and parse each text once.
    """
    return F.when(F.try_variant_get(items, "$[1]", "string") == AFTER_JSON, F.try_variant_get(items, "$[0]", "variant"))


def parse_json(text: Column) -> Column:
    """A text as VARIANT, or NULL unless the whole text is one JSON value."""
    return whole_json(json_items(text))


def blank_to_null(c: Column) -> Column:
    """An empty string counts as absent."""
    return F.when(c != F.lit(""), c)


def zero_to_null(c: Column) -> Column:
    return F.when(c != F.lit(0), c)


def first_present_number(*cs: Column) -> Column:
    """``a or b or ..`` for numbers: the first that is neither NULL nor 0, else the last as it is."""
    *head, last = cs
    return F.coalesce(*[zero_to_null(c) for c in head], last)


def first_present_text(*cs: Column) -> Column:
    """``a or b or ..`` for text: the first that is neither NULL nor empty, else the last as it is."""
    *head, last = cs
    return F.coalesce(*[blank_to_null(c) for c in head], last)


def truncate_int(c: Column) -> Column:
    """Truncate a double toward zero into an INT (NULL when out of range)."""
    return c.try_cast("int")


def truncate_nonzero_int(c: Column) -> Column:
    """Truncate toward zero; a value equal to 0 (or NULL) gives NULL."""
    return F.when(c != F.lit(0.0), c.try_cast("int"))


def round_half_even_int(c: Column) -> Column:
    return F.bround(c, 0).try_cast("int")


def round2_like_python(c: Column) -> Column:
    """Round a double to 2 decimals the way Python's ``round`` does, from the exact binary value."""
    return F.call_function("format_number", c, F.lit("0.00")).try_cast("double")


def round4_like_python(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit("0.0000")).try_cast("double")


def round_half_away(c: Column) -> Column:
    """SQL ROUND to a whole number: half away from zero."""
    return F.round(c, 0)


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_ms_to_utc(ms: Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def epoch_ns_to_utc(ns: Column) -> Column:
    """Epoch nanoseconds to a UTC wall-clock TIMESTAMP_NTZ (microsecond precision)."""
    return F.timestamp_add("MICROSECOND", F.floor(ns / F.lit(1000)), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def instant_to_utc_wall(ts: Column) -> Column:
    """A TIMESTAMP instant as UTC wall clock (TIMESTAMP_NTZ), whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def within_pct(a: Column, b: Column, pct: float) -> Column:
    """True if either is NULL, both are 0, or |a - b| / max(|a|, |b|) <= pct."""
    a = a.cast("double")
    b = b.cast("double")
    rel = F.try_divide(F.abs(a - b), F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce(rel <= F.lit(pct), F.lit(True))


def platform_matches(platform_col: Column, platform: str | None) -> Column:
    """'all', empty or None means no filter; anything else is an exact, case-sensitive match."""
    if platform is None or platform == "" or platform == "all":
        return F.lit(True)
    return platform_col == F.lit(platform)


def date_in(d: Column, date_from, date_to) -> Column:
    """Both ends included; a None bound is open."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (d >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (d <= F.lit(date_to).cast("date"))
    return cond


# HRV status words to a 0-100 score, matched case-insensitively after upper-casing.
HRV_STATUS_SCORE = {"POOR": 25, "UNBALANCED": 50, "LOW": 50, "BALANCED": 80, "GOOD": 90}


def hrv_status_score(status: Column) -> Column:
    return F.try_element_at(map_literal(HRV_STATUS_SCORE), F.upper(status))
