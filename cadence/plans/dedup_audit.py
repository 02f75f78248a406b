"""Workouts that the cross-platform dedup gets wrong: still counted twice, or removed although they were separate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import within_pct
from cadence.operators.dedup import DEFAULT_PCT, PRIMARY, SECONDARY, duplicate_pairs

A = "athlete_id"
# Two watches started within so many seconds of each other record the same workout.
NEAR_SECONDS = 120
OWN = ["date", "sport_type", "duration_sec", "distance_m", "training_load"]


def dedup_audit(activities: DataFrame, near_seconds: int = NEAR_SECONDS, pct: float = DEFAULT_PCT) -> DataFrame:
    """One row per strava activity with a verdict, beside the garmin activity that it is judged by.

    ``counted_twice``: it is kept although a garmin activity starts at nearly the same time, on whatever day and of
    whatever sport or length.  ``differs`` names the columns that kept the two from being paired.  ``wrongly_removed``:
    it is removed although it does not overlap in time with any activity it is paired with, and none starts near it.
    Where a missing time leaves that open there is no verdict.

    Start times meet in buckets of ``near_seconds``, so an activity is compared with those around it only.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("start_time"))
    row = F.struct("id", micros.alias("start"), *OWN)
    garmin = activities.where(F.col("platform") == PRIMARY).select(A, row.alias("g"))
    strava = activities.where(F.col("platform") == SECONDARY).select(A, row.alias("s"))
    apart, near = F.abs(F.col("g.start") - F.col("s.start")), near_seconds * 1_000_000
    nearest = F.min(F.struct(apart.alias("apart"), F.col("g.id").alias("garmin_id"), "g", "s")).alias("best")

    bucket = F.floor(F.col("g.start") / near)
    around = garmin.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    close = strava.withColumn("bucket", F.floor(F.col("s.start") / near)).join(around, [A, "bucket"]).where(apart <= near)
    close = close.groupBy(A, F.col("s.id").alias("strava_id")).agg(nearest)

    pairs = duplicate_pairs(activities, pct)
    both = pairs.join(garmin.withColumn("garmin_id", F.col("g.id")), [A, "garmin_id"]).join(strava.withColumn("strava_id", F.col("s.id")), [A, "strava_id"])
    end = lambda side: F.col(f"{side}.start") + F.col(f"{side}.duration_sec").cast("long") * 1_000_000
    separate = (end("g") < F.col("s.start")) | (end("s") < F.col("g.start"))
    removed = both.groupBy(A, "strava_id").agg(nearest, F.bool_and(F.coalesce(separate, F.lit(False))).alias("separate"))

    g, s = F.col("best.g"), F.col("best.s")
    broken = [F.when(g["date"] != s["date"], "date"), F.when(~within_pct(g["distance_m"], s["distance_m"], pct), "distance_m"),
              F.when(~within_pct(g["duration_sec"], s["duration_sec"], pct), "duration_sec"), F.when(~g["sport_type"].eqNullSafe(s["sport_type"]), "sport_type")]
    twice = close.join(pairs, [A, "strava_id"], "left_anti").withColumn("verdict", F.lit("counted_twice")).withColumn("differs", F.array_compact(F.array(*broken)))
    wrong = removed.where("separate").drop("separate").join(close, [A, "strava_id"], "left_anti").withColumn("verdict", F.lit("wrongly_removed")).withColumn(
        "differs", F.array().cast("array<string>"))
    return twice.unionByName(wrong).select(A, "strava_id", "best.garmin_id", "verdict", "differs", *[s[c].alias(c) for c in OWN])
