"""Cross-platform duplicate workouts.

A workout recorded by two platforms appears twice: once from the primary platform (garmin) and once
from the secondary one (strava).  Two rows are the same workout when they belong to the same
athlete, day and sport (NULL sports match each other) and their duration and distance are each
within a relative tolerance; a missing measure matches anything.  Matching is many-to-many.

The matching never compares every primary row of a day with every secondary row.  Two values
within the tolerance lie in the same or in adjacent buckets of width ``-ln(1 - pct)`` on a log
scale, so a measure present on both sides becomes an equi-join key: the primary side is
replicated to the neighbouring buckets and the exact tolerance test remains as the residual
condition.  Pairs are split by which measures are present on both sides, so each pair is found by
exactly one sub-join:

* both measures present on both sides: keys (duration bucket, distance bucket);
* only duration (or only distance) present on both sides: that measure's bucket;
* neither: every such pair matches by definition, so the key is the day alone.

Each row carries one join key per case it can take part in (a primary row with both measures, for
instance, nine bucket pairs for the first case and three buckets for each one-measure case), and a
single equi-join on ``(athlete_id, date, sport_type, key)`` with the exact tolerance test as its
residual finds every pair exactly once.  A hot athlete is spread over their days and, within a
day, over the measure buckets; the dedup needs only a semi join, which stops at the first match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import parse_json, within_pct

DEFAULT_PCT = 0.05
PRIMARY = "garmin"
SECONDARY = "strava"
A = "athlete_id"


def _bucket(x: Column, width: float) -> Column:
    """(sign, log-bucket) of a value; 0 is its own bucket.  Values of opposite sign never match."""
    k = F.when(x != 0, F.floor(F.log(F.abs(x)) / F.lit(width))).otherwise(F.lit(0))
    return F.struct(F.signum(x).cast("int").alias("s"), k.cast("bigint").alias("k"))


def _neighbours(b: Column) -> list[Column]:
    """The buckets a value matching bucket ``b`` can fall in: ``b`` and the two adjacent ones."""
    return [F.struct(b["s"].alias("s"), (b["k"] + d).alias("k")) for d in (-1, 0, 1)]


def _width(pct: float) -> float:
    # Slightly wider than -ln(1 - pct), so that rounding never separates two matching values by
    # more than one bucket; the residual test stays exact.
    return -math.log(1.0 - pct) * 1.0001


KEY_TYPE = "array<struct<c:string,b1:struct<s:int,k:bigint>,b2:struct<s:int,k:bigint>>>"


def _keys(cases) -> Column:
    """One (case, bucket, bucket) join key per case the row takes part in, as an array.

    Built from plain array and struct constructors so that it stays in generated code.
    """
    none = [F.struct(F.lit(0).alias("s"), F.lit(0).cast("bigint").alias("k"))]
    parts = []
    for cond, name, b1, b2 in cases:
        combos = [
            F.struct(F.lit(name).alias("c"), x.alias("b1"), y.alias("b2"))
            for x in (b1 or none) for y in (b2 or none)
        ]
        parts.append(F.when(cond, F.array(*combos)).otherwise(F.array().cast(KEY_TYPE)))
    return F.concat(*parts)


def _keyed_sides(activities: DataFrame, pct: float, primary: str, secondary: str):
    """Both sides with their join keys exploded; see the module docstring for the cases."""
    w = _width(pct)
    dur, dist = F.col("duration_sec"), F.col("distance_m")
    has_dur, has_dist = dur.isNotNull(), dist.isNotNull()
    # Buckets are computed once per row, in a projection below the key construction.
    own_dur, own_dist = [F.col("b_dur")], [F.col("b_dist")]
    near_dur, near_dist = _neighbours(F.col("b_dur")), _neighbours(F.col("b_dist"))
    # Primary side: (condition on the primary row, case, buckets).
    g_cases = [
        (has_dur & has_dist, "both", near_dur, near_dist),
        (has_dur & ~has_dist, "dur_g", near_dur, None),
        (has_dur & has_dist, "dur_s", near_dur, None),
        (has_dist & ~has_dur, "dist_g", near_dist, None),
        (has_dist & has_dur, "dist_s", near_dist, None),
        (~has_dur & ~has_dist, "none_g", None, None),
        (~has_dur & has_dist, "none_dist", None, None),
        (has_dur & ~has_dist, "none_dur", None, None),
        (has_dur & has_dist, "none_s", None, None),
    ]
    # Secondary side: the same cases seen from the other row.
    s_cases = [
        (has_dur & has_dist, "both", own_dur, own_dist),
        (has_dur, "dur_g", own_dur, None),
        (has_dur & ~has_dist, "dur_s", own_dur, None),
        (has_dist, "dist_g", own_dist, None),
        (has_dist & ~has_dur, "dist_s", own_dist, None),
        (F.lit(True), "none_g", None, None),
        (~has_dist, "none_dist", None, None),
        (~has_dur, "none_dur", None, None),
        (~has_dur & ~has_dist, "none_s", None, None),
    ]
    cols = [A, "date", "sport_type", "id", "duration_sec", "distance_m"]

    def side(platform: str, cases, prefix: str) -> DataFrame:
        rows = activities.where(F.col("platform") == F.lit(platform)).select(
            *cols, _bucket(dur, w).alias("b_dur"), _bucket(dist, w).alias("b_dist")
        )
        return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in cols],
                           F.explode(_keys(cases)).alias(f"{prefix}_key"))

    return side(primary, g_cases, "g"), side(secondary, s_cases, "s")


def _match(pct: float) -> Column:
    return (
        (F.col("g_athlete_id") == F.col("s_athlete_id"))
        & (F.col("g_date") == F.col("s_date"))
        & F.col("g_sport_type").eqNullSafe(F.col("s_sport_type"))
        & (F.col("g_key") == F.col("s_key"))
        & within_pct(F.col("g_duration_sec"), F.col("s_duration_sec"), pct)
        & within_pct(F.col("g_distance_m"), F.col("s_distance_m"), pct)
    )


def duplicate_pairs(
    activities: DataFrame, pct: float = DEFAULT_PCT, primary: str = PRIMARY, secondary: str = SECONDARY
) -> DataFrame:
    """Every (primary row, secondary row) pair recording the same workout.

    Columns: athlete_id, garmin_id, strava_id.  One equi-join on (athlete, day, sport, case,
    buckets); every pair is produced by exactly one case.
    """
    g, s = _keyed_sides(activities, pct, primary, secondary)
    return g.join(s, _match(pct), "inner").select(
        F.col("g_athlete_id").alias(A), F.col("g_id").alias("garmin_id"), F.col("s_id").alias("strava_id")
    )


def _removed_keys(activities: DataFrame, pct: float, primary: str, secondary: str) -> DataFrame:
    """(athlete_id, id) of the secondary rows that duplicate at least one primary row.

    A row matching through several cases appears once per case.  For semi and anti joins repeats make no
    difference, so no aggregation is spent on them here.
    """
    g, s = _keyed_sides(activities, pct, primary, secondary)
    return s.join(g, _match(pct), "left_semi").select(F.col("s_athlete_id").alias(A), F.col("s_id").alias("id"))


def flag_removed(
    activities: DataFrame, pct: float = DEFAULT_PCT, primary: str = PRIMARY, secondary: str = SECONDARY
) -> DataFrame:
    """The activities with a boolean ``removed``: true for secondary rows duplicating a primary row."""
    removed = _removed_keys(activities, pct, primary, secondary).distinct().withColumn("removed", F.lit(True))
    flagged = activities.join(removed, [A, "id"], "left")
    return flagged.select(*activities.columns, F.coalesce("removed", F.lit(False)).alias("removed"))


def dedup_activities(
    activities: DataFrame, pct: float = DEFAULT_PCT, primary: str = PRIMARY, secondary: str = SECONDARY
) -> DataFrame:
    """The activities without the secondary rows that duplicate a primary workout.

    Primary rows are kept unchanged; no measure is copied over.  Idempotent.
    """
    removed = _removed_keys(activities, pct, primary, secondary)
    # Only rows that can be duplicates go through the join.
    can_repeat = F.col("platform").eqNullSafe(secondary)
    kept = activities.where(can_repeat).join(removed, [A, "id"], "left_anti").select(*activities.columns)
    return activities.where(~can_repeat).unionByName(kept)


def merge_json_key(raw_json: Column, key: str, value: Column) -> Column:
    """Add or replace one top-level key of a JSON object; NULL or invalid JSON counts as ``{}``."""
    entries = F.coalesce(
        F.try_variant_get(parse_json(raw_json), "$", "map<string,variant>"), F.create_map().cast("map<string,variant>")
    )
    kept = F.map_filter(entries, lambda k, v: k != F.lit(key))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(key), value.cast("variant"))))


def dedup_lineage(
    activities: DataFrame, pct: float = DEFAULT_PCT, primary: str = PRIMARY, secondary: str = SECONDARY
) -> DataFrame:
    """Primary rows that absorbed a duplicate, tagged with the greatest absorbed secondary id.

    Columns: athlete_id, id, merged_strava_id, raw_json (with ``merged_strava_id`` set).
    The pairs are reduced to one row per primary id (partial aggregation before the shuffle)
    before the payloads are joined back, so a primary row matched many times is not multiplied.
    """
    merged = (
        duplicate_pairs(activities, pct, primary, secondary)
        .groupBy(A, "garmin_id")
        .agg(F.max("strava_id").alias("merged_strava_id"))
    )
    primary_rows = activities.where(F.col("platform") == F.lit(primary)).select(
        A, F.col("id").alias("garmin_id"), "raw_json"
    )
    return merged.join(primary_rows, [A, "garmin_id"], "inner").select(
        A,
        F.col("garmin_id").alias("id"),
        "merged_strava_id",
        merge_json_key(F.col("raw_json"), "merged_strava_id", F.col("merged_strava_id")).alias("raw_json"),
    )
