"""Helpers shared by the platform normalisers: typed reads from a VARIANT record, sport names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.rules import blank_to_null, map_literal

RECORD_COLUMN = "rec"


def _r(rec: Column | None) -> Column:
    return F.col(RECORD_COLUMN) if rec is None else rec


def get(path: str, type_: str, rec: Column | None = None) -> Column:
    """The value at ``path`` cast to ``type_``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get(_r(rec), path, type_)


def text(path: str, rec: Column | None = None) -> Column:
    return get(path, "string", rec)


def number(path: str, rec: Column | None = None) -> Column:
    """A numeric value as DOUBLE; numeric strings are accepted."""
    return get(path, "double", rec)


def strict_number(path: str, rec: Column | None = None) -> Column:
    """A numeric value as DOUBLE, or NULL when it is text, a boolean, an object or an array."""
    raw = F.to_json(F.try_variant_get(_r(rec), path, "variant"))
    is_num = raw.rlike(r"^-?[0-9]")
    return F.when(is_num, get(path, "double", rec))


def epoch_ms(path: str, rec: Column | None = None) -> Column:
    """Epoch milliseconds given as a number or as decimal text."""
    return get(path, "bigint", rec)


def decimal_text(path: str, rec: Column | None = None) -> Column:
    """An id as text: numbers in decimal, strings as they are."""
    return text(path, rec)


def sport_from_name(name: Column, vocabulary: Mapping[str, str]) -> Column:
    """Lower-case the name and map it; unknown names pass through lower-cased; empty is NULL."""
    key = F.lower(blank_to_null(name))
    return F.coalesce(F.try_element_at(map_literal(vocabulary), key), key)


def sport_from_code(code: Column, vocabulary: Mapping[int, str]) -> Column:
    """Map a numeric activity code; unknown codes become their decimal text; NULL stays NULL."""
    c = code.cast("bigint")
    return F.coalesce(F.try_element_at(map_literal(vocabulary), c), c.cast("string"))


def platform_id(platform: str, external_id: Column) -> Column:
    """The record key ``platform:external_id``."""
    return F.concat(F.lit(f"{platform}:"), external_id)
