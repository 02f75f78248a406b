"""Strava activity responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import first_present_number, first_present_text, instant_to_utc_wall, truncate_int, truncate_nonzero_int
from cadence.operators.platforms.common import decimal_text, number, platform_id, sport_from_name, text
from cadence.plans.defaults import AS_OF

PLATFORM = "strava"

# Strava activity types (lower-cased) and the sport each one is reported as.
SPORTS = {
    "run": "running",
    "trailrun": "running",
    "virtualrun": "running",
    "ride": "cycling",
    "virtualride": "cycling",
    "mountainbikeride": "cycling",
    "gravelride": "cycling",
    "swim": "swimming",
    "walk": "walking",
    "hike": "hiking",
    "weighttraining": "strength",
    "workout": "crossfit",
    "crossfit": "crossfit",
}


def activities(records: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Strava activity records in the common activity shape, one row per record version.

    ``start_time`` is the local start as written (a trailing zone is ignored); a record without
    one is dated ``as_of``.  ``start_instant`` is the UTC instant of ``start_date``.
    """
    start_text = first_present_text(text("$.start_date_local"), text("$.start_date"))
    start_time = start_text.try_cast("timestamp_ntz")
    speed = number("$.average_speed")
    external_id = decimal_text("$.id")
    return records.select(
        "athlete_id",
        platform_id(PLATFORM, external_id).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        external_id.alias("external_id"),
        F.coalesce(F.to_date(start_time), F.lit(as_of)).alias("date"),
        start_time.alias("start_time"),
        sport_from_name(first_present_text(text("$.sport_type"), text("$.type")), SPORTS).alias("sport_type"),
        text("$.name").alias("title"),
        truncate_int(first_present_number(number("$.moving_time"), number("$.elapsed_time"))).alias("duration_sec"),
        number("$.distance").alias("distance_m"),
        number("$.total_elevation_gain").alias("elevation_gain_m"),
        truncate_nonzero_int(number("$.average_heartrate")).alias("avg_hr"),
        truncate_nonzero_int(number("$.max_heartrate")).alias("max_hr"),
        truncate_nonzero_int(number("$.calories")).alias("calories"),
        F.when(speed != 0, F.lit(1000.0) / speed).alias("avg_pace_sec_km"),
        number("$.average_watts").alias("avg_power_w"),
        number("$.suffer_score").alias("training_load"),
        F.lit(None).cast("double").alias("vo2max_estimate"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
        instant_to_utc_wall(text("$.start_date").try_cast("timestamp")).alias("start_instant"),
    )
