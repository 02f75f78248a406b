"""The last workout before each night against a plain search.  The rows of the first test are made up."""

import datetime as dt
import os
from zoneinfo import ZoneInfo, available_timezones

import pytest

from cadence import schemas
from cadence.operators.dedup import dedup_activities
from cadence.plans.evenings import training_before_sleep
from cadence.plans.jobs import training_before_sleep_job
from cadence.session import configure
from cadence.sources.tables import read_table
from tests.test_examples import act_row, activities_df

UTC = dt.timezone.utc


def test_zones_ties_and_limits(spark):
    configure(spark)
    night = dt.datetime(2024, 3, 31, 20, 0)
    at = lambda *hm, day=31: dt.datetime(2024, 3, day, *hm)
    workouts = [
        act_row("garmin:late", "garmin", athlete=1, start_time=at(21, 0), duration=3600, training_load=7.0),  # ends 20:00 UTC in Berlin
        act_row("garmin:equal", "garmin", athlete=1, start_time=at(21, 30), duration=1800, training_load=8.0),
        act_row("suunto:after", "suunto", athlete=1, start_time=at(19, 30), duration=1801),
        act_row("garmin:skipped", "garmin", athlete=2, start_time=at(2, 30), duration=0),  # this clock time was skipped: 01:30 UTC
        act_row("strava:day", "strava", athlete=3, start_time=at(20, 0, day=30), duration=0),
        act_row("strava:old", "strava", athlete=4, start_time=at(19, 59, day=30), duration=59),
        act_row("strava:open", "strava", athlete=4, start_time=at(12, 0)),
    ]
    sleep = spark.createDataFrame([(a, "n", "garmin", night.date(), night) + (None,) * 9 for a in (1, 2, 3, 4)], schemas.schema("sleep"))
    athletes = spark.createDataFrame([(1, None, "Europe/Berlin", [], night), (2, None, "Europe/Berlin", [], night), (3, None, "Mars/Base", [], night)], schemas.schema("athletes"))
    got = {r.athlete_id: (r.activity_id, r.rest_min, r.training_load) for r in training_before_sleep(sleep, activities_df(spark, workouts), athletes).collect()}
    assert got == {1: ("garmin:equal", 0.0, 8.0), 2: ("garmin:skipped", 1110.0, None), 3: ("strava:day", 1440.0, None), 4: (None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_night_against_a_plain_search(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.athlete_id, r.sleep_id): (r.activity_id, r.rest_min) for r in training_before_sleep_job(spark, root).collect()}
    zones = {r.athlete_id: r.time_zone for r in read_table(spark, root, "athletes").collect() if r.time_zone in available_timezones()}
    ends = {}
    for r in dedup_activities(read_table(spark, root, "activities")).collect():
        if r.start_time is not None and r.duration_sec is not None:
            zone = UTC if r.platform in ("google_fit", "suunto") else ZoneInfo(zones.get(r.athlete_id, "UTC"))
            ends.setdefault(r.athlete_id, []).append((r.start_time.replace(tzinfo=zone).astimezone(UTC) + dt.timedelta(seconds=r.duration_sec), r.id))
    nights = [r for r in read_table(spark, root, "sleep").collect() if r.sleep_start is not None]
    assert len(got) == len(nights)
    for r in nights:
        start = r.sleep_start.replace(tzinfo=UTC)
        before = min(((start - end, key) for end, key in ends.get(r.athlete_id, []) if dt.timedelta(0) <= start - end <= dt.timedelta(hours=24)), default=None)
        want = (before[1], pytest.approx(before[0].total_seconds() / 60)) if before else (None, None)
        assert got[r.athlete_id, r.id] == want
