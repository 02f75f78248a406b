"""Suunto workout responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import (
    epoch_ms_to_utc,
    first_present_number,
    first_present_text,
    round_half_even_int,
    truncate_int,
    truncate_nonzero_int,
)
from cadence.operators.platforms.common import epoch_ms, get, number, platform_id, sport_from_code, strict_number, text

PLATFORM = "suunto"

# Suunto activity ids and the sport each one is reported as.
SPORTS = {
    1: "running",
    2: "cycling",
    3: "cycling",
    5: "swimming",
    11: "running",
    13: "hiking",
    23: "strength",
    63: "crossfit",
}


def heart_rate(v: Column, numeric: Column) -> Column:
    """Beats per minute; a numeric value strictly between 0 and 6 is in hertz (× 60, half to even)."""
    hz = numeric.isNotNull() & (numeric > 0) & (numeric < 6)
    return F.when(hz, round_half_even_int(numeric * F.lit(60.0))).otherwise(truncate_nonzero_int(v))


def activities(records: DataFrame, as_of=None) -> DataFrame:
    """Suunto workouts in the common activity shape, one row per record version."""
    start_ms = first_present_number(epoch_ms("$.startTime"), epoch_ms("$.startTimeMillis"), F.lit(0).cast("bigint"))
    start = epoch_ms_to_utc(start_ms)
    total_time = number("$.totalTime")
    distance = number("$.totalDistance")
    external_id = first_present_text(
        *[F.when(text(p) != F.lit("0"), text(p)) for p in ("$.workoutKey", "$.workoutId")], text("$.id")
    )
    avg_raw = first_present_number(number("$.hravg"), number("$.avgHr"))
    avg_num = first_present_number(strict_number("$.hravg"), strict_number("$.avgHr"))
    max_raw = first_present_number(number("$.hrmax"), number("$.maxHr"))
    max_num = first_present_number(strict_number("$.hrmax"), strict_number("$.maxHr"))
    return records.select(
        "athlete_id",
        platform_id(PLATFORM, external_id).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        external_id.alias("external_id"),
        F.to_date(start).alias("date"),
        start.alias("start_time"),
        sport_from_code(get("$.activityId", "bigint"), SPORTS).alias("sport_type"),
        first_present_text(text("$.workoutName"), text("$.activityName")).alias("title"),
        truncate_int(total_time).alias("duration_sec"),
        distance.alias("distance_m"),
        number("$.totalAscent").alias("elevation_gain_m"),
        heart_rate(avg_raw, avg_num).alias("avg_hr"),
        heart_rate(max_raw, max_num).alias("max_hr"),
        truncate_nonzero_int(number("$.energyConsumption")).alias("calories"),
        F.when((total_time > 0) & (distance != 0), F.lit(1000.0) * total_time / distance).alias("avg_pace_sec_km"),
        F.lit(None).cast("double").alias("avg_power_w"),
        F.lit(None).cast("double").alias("training_load"),
        F.lit(None).cast("double").alias("vo2max_estimate"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
        start.alias("start_instant"),
    )
