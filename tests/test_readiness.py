"""Gaps, outages and overtraining weeks on small hand-made rows.  All of them are made up for the test."""

import datetime as dt

from cadence import schemas
from cadence.plans import readiness, status

D = dt.date


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_backfill_gaps(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(1, "garmin", "sleep", D(2024, 1, 1), "{}", None), (1, "garmin", "sleep", D(2024, 1, 2), "{broken", None),
            (1, "garmin", "sleep", D(2024, 1, 2), None, "timeout"), (1, "garmin", "sleep", D(2024, 1, 4), "null", None),
            (1, "garmin", "sleep", D(2024, 1, 5), None, "timeout"), (1, "garmin", "sleep", D(2024, 1, 5), "[]", None),
            (1, "garmin", "hrv", D(2024, 1, 6), None, "timeout"), (1, "strava", "sleep", D(2023, 1, 1), "{}", None)]
    landing = spark.createDataFrame(rows, "athlete_id long, platform string, dataset string, request_date date, payload string, error string")
    whole = (D(2024, 1, 1), D(2024, 1, 6), 6)
    assert as_rows(status.backfill_gaps(landing.union(landing))) == sorted([
        (1, "sleep", D(2024, 1, 2), D(2024, 1, 3), 2, 1), (1, "sleep", D(2024, 1, 6), D(2024, 1, 6), 1, 0), (1, "hrv", *whole, 1),
        (1, "body_battery", *whole, 0), (1, "weight", *whole, 0), (1, "stress", *whole, 0)], key=str)


def test_sync_outages(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "garmin", at(1), "error", None), (1, "garmin", at(2), "error", "timeout"), (1, "garmin", at(3), "ok", None),
            (1, "garmin", at(3), "error", "timeout"), (1, "garmin", at(4), "error", "auth failed: 401"), (1, "strava", at(1), "ok", None)]
    log = spark.createDataFrame(rows, "athlete_id long, platform string, last_sync_at timestamp_ntz, status string, error_message string")
    assert as_rows(status.sync_outages(log.union(log))) == [
        (1, "garmin", at(1), at(2), 2, None, at(3), False), (1, "garmin", at(4), at(4), 1, at(3), None, True)]


def test_overtraining_weeks(spark):
    table = lambda name, rows, columns: spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.schema(name)) for r in (dict(zip(columns, r)) for r in rows)], schemas.schema(name))
    tables = {
        "activities": table("activities", [(1, D(2024, 1, 3), 50.0), (1, D(2024, 1, 10), 100.0)], ["athlete_id", "date", "training_load"]),
        "sleep": table("sleep", [(1, D(2024, 1, 6 + i), 40) for i in range(4)], ["athlete_id", "date", "score"]),
        "hrv": table("hrv", [(1, D(2024, 1, 1 + i), 60.0 + i % 2) for i in range(10)] + [(1, D(2024, 1, 11), 20.0)], ["athlete_id", "date", "rmssd"]),
    }
    athletes = spark.createDataFrame([(1,), (2,)], "athlete_id long")
    assert as_rows(readiness.overtraining_weeks(tables, athletes, "2024-01-02", "2024-01-08")) == [
        (1, D(2024, 1, 1), False, 0, 0, 0, 2, 1), (1, D(2024, 1, 8), True, 0, 1, 0, 2, 3),
        (2, D(2024, 1, 1), False, 0, 0, 0, 0, 0), (2, D(2024, 1, 8), False, 0, 0, 0, 0, 0)]
