"""Garmin responses: activities, nightly sleep, HRV with body battery, weight with stress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.rules import (
    epoch_ms_to_utc,
    first_present_text,
    hrv_status_score,
    round2_like_python,
    round_half_even_int,
    truncate_int,
    zero_to_null,
)
from cadence.operators.platforms.common import (
    decimal_text,
    get,
    number,
    platform_id,
    sport_from_name,
    strict_number,
    text,
)

PLATFORM = "garmin"

# Garmin activity type keys and the sport each one is reported as.
SPORTS = {
    "running": "running",
    "trail_running": "running",
    "treadmill_running": "running",
    "track_running": "running",
    "cycling": "cycling",
    "road_biking": "cycling",
    "mountain_biking": "cycling",
    "indoor_cycling": "cycling",
    "virtual_ride": "cycling",
    "lap_swimming": "swimming",
    "open_water_swimming": "swimming",
    "swimming": "swimming",
    "strength_training": "strength",
    "indoor_cardio": "crossfit",
    "fitness_equipment": "crossfit",
    "hiit": "crossfit",
    "walking": "walking",
    "hiking": "hiking",
    "basketball": "basketball",
}


def activities(records: DataFrame, as_of=None) -> DataFrame:
    """Garmin activity records in the common activity shape, one row per record version.

    The day is the first 10 characters of the local start (else the GMT start); records without
    a day are dropped.  ``start_instant`` (UTC) is the GMT start, used by the sync window.
    """
    local = text("$.startTimeLocal")
    day_text = first_present_text(local, text("$.startTimeGMT"))
    speed = number("$.averageSpeed")
    external_id = decimal_text("$.activityId")
    out = records.select(
        "athlete_id",
        platform_id(PLATFORM, external_id).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        external_id.alias("external_id"),
        F.when(day_text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(day_text, 1, 10).try_cast("date")).alias("date"),
        local.try_cast("timestamp_ntz").alias("start_time"),
        sport_from_name(text("$.activityType.typeKey"), SPORTS).alias("sport_type"),
        text("$.activityName").alias("title"),
        truncate_int(number("$.duration")).alias("duration_sec"),
        number("$.distance").alias("distance_m"),
        number("$.elevationGain").alias("elevation_gain_m"),
        truncate_int(number("$.averageHR")).alias("avg_hr"),
        truncate_int(number("$.maxHR")).alias("max_hr"),
        truncate_int(number("$.calories")).alias("calories"),
        F.when(speed > 0, F.lit(1000.0) / speed).alias("avg_pace_sec_km"),
        number("$.avgPower").alias("avg_power_w"),
        number("$.activityTrainingLoad").alias("training_load"),
        number("$.vO2MaxValue").alias("vo2max_estimate"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
        text("$.startTimeGMT").try_cast("timestamp_ntz").alias("start_instant"),
    )
    return out.where(F.col("date").isNotNull())


def _minutes(path: str):
    return round_half_even_int(strict_number(path) / F.lit(60.0))


def _epoch_or_null(path: str):
    ms = get(path, "bigint")
    return F.when(zero_to_null(ms).isNotNull(), epoch_ms_to_utc(ms))


def sleep(records: DataFrame) -> DataFrame:
    """Nightly sleep rows keyed by the requested day, one per response with a non-empty summary."""
    dto = get("$.dailySleepDTO", "map<string,variant>")
    day = F.col("request_date")
    rows = records.where((F.size(dto) > 0) & day.isNotNull())
    return rows.select(
        "athlete_id",
        platform_id(PLATFORM, F.date_format(day, "yyyy-MM-dd")).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        day.alias("date"),
        _epoch_or_null("$.dailySleepDTO.sleepStartTimestampGMT").alias("sleep_start"),
        _epoch_or_null("$.dailySleepDTO.sleepEndTimestampGMT").alias("sleep_end"),
        _minutes("$.dailySleepDTO.sleepTimeSeconds").alias("duration_min"),
        truncate_int(number("$.dailySleepDTO.sleepScores.overall.value")).alias("score"),
        _minutes("$.dailySleepDTO.deepSleepSeconds").alias("deep_min"),
        _minutes("$.dailySleepDTO.remSleepSeconds").alias("rem_min"),
        _minutes("$.dailySleepDTO.lightSleepSeconds").alias("light_min"),
        _minutes("$.dailySleepDTO.awakeSleepSeconds").alias("awake_min"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
    )


def body_battery(records: DataFrame) -> DataFrame:
    """First and last body-battery level of each daily response, by position in the value array.

    The day object is the response, or its first element when the response is an array.  Levels
    are the second items of entries that are arrays of two or more items with a numeric second item.
    """
    first = F.try_element_at(F.try_variant_get(F.col("rec"), "$", "array<variant>"), F.lit(1))
    day_obj = F.coalesce(first, F.col("rec"))
    entries = F.coalesce(
        F.try_variant_get(day_obj, "$.bodyBatteryValuesArray", "array<variant>"), F.array().cast("array<variant>")
    )
    pairs = F.transform(entries, lambda e: F.try_variant_get(e, "$", "array<variant>"))
    levels = F.filter(
        F.transform(
            F.filter(pairs, lambda p: F.coalesce(F.size(p) >= 2, F.lit(False))),
            lambda p: strict_number("$", F.element_at(p, 2)),
        ),
        lambda x: x.isNotNull(),
    )
    return records.select(
        "athlete_id",
        F.col("request_date").alias("date"),
        "fetched_at",
        "seq",
        truncate_int(F.try_element_at(levels, F.lit(1))).alias("body_battery_start"),
        truncate_int(F.try_element_at(levels, F.lit(-1))).alias("body_battery_end"),
    )


def _latest_per_fetch(df: DataFrame) -> DataFrame:
    """Within each (athlete, requested day, fetch time), the response with the greatest seq."""
    keys = ["athlete_id", "request_date", "fetched_at"]
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return df.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def hrv(hrv_records: DataFrame, battery_records: DataFrame) -> DataFrame:
    """HRV rows: each fetch's HRV summary combined with the same fetch's body-battery levels."""
    h = _latest_per_fetch(
        hrv_records.select("athlete_id", "request_date", "fetched_at", "seq", F.col("rec").alias("hrv_rec"))
    )
    b = _latest_per_fetch(
        body_battery(battery_records).withColumnRenamed("date", "request_date").withColumnRenamed("seq", "bb_seq")
        .withColumn("seq", F.col("bb_seq"))
    ).drop("seq")
    j = h.join(b, ["athlete_id", "request_date", "fetched_at"], "full")
    summary = get("$.hrvSummary", "map<string,variant>", F.col("hrv_rec"))
    keep = F.coalesce(F.size(summary) > 0, F.lit(False)) | F.col("body_battery_start").isNotNull() | F.col(
        "body_battery_end"
    ).isNotNull()
    day = F.col("request_date")
    raw = F.to_json(
        F.struct(
            F.col("hrv_rec").alias("hrv"),
            F.struct(F.col("body_battery_start").alias("start"), F.col("body_battery_end").alias("end")).alias(
                "body_battery"
            ),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.where(keep & day.isNotNull()).select(
        "athlete_id",
        platform_id(PLATFORM, F.date_format(day, "yyyy-MM-dd")).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        day.alias("date"),
        number("$.hrvSummary.lastNightAvg", F.col("hrv_rec")).alias("rmssd"),
        F.lit(None).cast("double").alias("sdnn"),
        hrv_status_score(text("$.hrvSummary.status", F.col("hrv_rec"))).alias("hrv_score"),
        "body_battery_start",
        "body_battery_end",
        raw.alias("raw_json"),
        "fetched_at",
        F.greatest(F.col("seq"), F.col("bb_seq")).alias("seq"),
        F.lit(0).alias("pos"),
    )


def body_metrics(weight_records: DataFrame, stress_records: DataFrame) -> DataFrame:
    """Body rows: a day's first weigh-in (grams to kg, 2 decimals) with its average stress."""
    first = F.try_element_at(F.try_variant_get(F.col("rec"), "$.dateWeightList", "array<variant>"), F.lit(1))
    grams = number("$.weight", first)
    w = _latest_per_fetch(
        weight_records.select(
            "athlete_id", "request_date", "fetched_at", "seq",
            F.when(zero_to_null(grams).isNotNull(), round2_like_python(grams / F.lit(1000.0))).alias("weight_kg"),
            number("$.bmi", first).alias("bmi"),
        ).withColumnRenamed("seq", "w_seq").withColumn("seq", F.col("w_seq"))
    )
    s = _latest_per_fetch(
        stress_records.select(
            "athlete_id", "request_date", "fetched_at", "seq",
            truncate_int(number("$.avgStressLevel")).alias("stress_avg"),
        ).withColumnRenamed("seq", "s_seq").withColumn("seq", F.col("s_seq"))
    )
    j = w.drop("seq").join(s.drop("seq"), ["athlete_id", "request_date", "fetched_at"], "full")
    day = F.col("request_date")
    keep = F.col("weight_kg").isNotNull() | F.col("bmi").isNotNull() | F.col("stress_avg").isNotNull()
    return j.where(keep & day.isNotNull()).select(
        "athlete_id",
        platform_id(PLATFORM, F.date_format(day, "yyyy-MM-dd")).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        day.alias("date"),
        "weight_kg",
        "bmi",
        "stress_avg",
        F.lit(None).cast("double").alias("respiration_avg"),
        F.lit(None).cast("double").alias("spo2_avg"),
        F.lit("{}").alias("raw_json"),
        "fetched_at",
        F.greatest(F.col("w_seq"), F.col("s_seq")).alias("seq"),
        F.lit(0).alias("pos"),
    )
