"""Whether late training costs sleep: each night beside the last workout before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

A = "athlete_id"
# Platforms whose start times are UTC; those of all others are local to the athlete.
UTC_PLATFORMS = ("google_fit", "suunto")
HOURS_BEFORE = 24


def _micros(ts: Column) -> Column:
    """A wall-clock time as microseconds, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def workout_ends(activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """When each workout ended in UTC, as microseconds; those without a start or a duration are left out.

    A local time that a clock change skips or repeats takes the offset before the change.  A time zone that is missing
    or unknown counts as UTC.  Needs a session in UTC.
    """
    known = list(activities.sparkSession._jvm.java.time.ZoneId.getAvailableZoneIds())
    zones = athletes.select(A, F.when(F.col("time_zone").isin(known), F.col("time_zone")).alias("zone")).where("zone is not null")
    zone = F.when(F.col("platform").isin(*UTC_PLATFORMS), "UTC").otherwise(F.coalesce("zone", F.lit("UTC")))
    start = F.to_utc_timestamp(F.col("start_time").cast("timestamp"), zone).cast("timestamp_ntz")
    timed = activities.where("start_time is not null and duration_sec is not null").join(zones, A, "left")
    return timed.select(A, F.col("id").alias("activity_id"), "training_load", (_micros(start) + F.col("duration_sec").cast("long") * 1_000_000).alias("ended"))


def training_before_sleep(sleep: DataFrame, activities: DataFrame, athletes: DataFrame) -> DataFrame:
    """Every night with a start, the workout that ended last in the 24 hours before it, and the minutes in between.

    Nights and workouts meet on the day that a workout ended, so a night is compared with those of two days only.
    """
    day = lambda micros: F.floor(micros / (86_400 * 1_000_000))
    nights = sleep.where("sleep_start is not null").select(A, F.col("id").alias("sleep_id"), "date", _micros(F.col("sleep_start")).alias("asleep"), "duration_min", "deep_min", "score")
    ends = workout_ends(activities, athletes).withColumn("day", day(F.col("ended")))
    asked = nights.select(A, "sleep_id", "asleep", F.explode(F.array(day(F.col("asleep")), day(F.col("asleep")) - 1)).alias("day"))
    before = F.col("asleep") - F.col("ended")
    last = asked.join(ends, [A, "day"]).where(before.between(0, HOURS_BEFORE * 3_600_000_000)).groupBy(A, "sleep_id").agg(
        F.min(F.struct(before.alias("before"), "activity_id", "training_load")).alias("last"))
    return nights.join(last, [A, "sleep_id"], "left").select(
        A, "sleep_id", "date", "last.activity_id", (F.col("last.before") / 60_000_000).alias("rest_min"), "last.training_load", "duration_min", "deep_min", "score")
