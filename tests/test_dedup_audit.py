"""The audit of the dedup against a plain search over all pairs.  The rows of the first test are made up."""

import datetime as dt
import os

import pytest

from cadence.operators.dedup import duplicate_pairs
from cadence.plans.dedup_audit import dedup_audit
from cadence.session import configure
from cadence.sources.tables import read_table
from tests.test_examples import T, act_row, activities_df


def test_each_verdict(spark):
    configure(spark)
    at = lambda hour, minute=0: dt.datetime(2025, 6, 1, hour, minute)
    rows = [
        act_row("garmin:1", "garmin", start_time=at(7), duration=3000, distance=9000.0), act_row("garmin:0", "garmin", start_time=at(7, 4), duration=9, distance=1.0),
        act_row("strava:twice", "strava", start_time=at(7, 2), duration=3600, distance=9000.0, sport="hiking", day=T + dt.timedelta(days=1)),
        act_row("strava:paired", "strava", start_time=at(7, 1), duration=3000, distance=9000.0),
        act_row("strava:evening", "strava", start_time=at(19), duration=3000, distance=9000.0, training_load=5.0),
        act_row("strava:unknown", "strava", duration=3000, distance=9000.0), act_row("strava:alone", "strava", start_time=at(12), duration=60, distance=1.0),
    ]
    got = {r.strava_id: (r.garmin_id, r.verdict, r.differs, r.training_load) for r in dedup_audit(activities_df(spark, rows)).collect()}
    assert got == {"strava:twice": ("garmin:0", "counted_twice", ["date", "distance_m", "duration_sec", "sport_type"], None),
                   "strava:evening": ("garmin:1", "wrongly_removed", [], 5.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_all_pairs(spark, data_dir, folder):
    activities = read_table(spark, os.path.join(data_dir, folder), "activities")
    got = {(r.athlete_id, r.strava_id): (r.garmin_id, r.verdict) for r in dedup_audit(activities).collect()}
    pairs, garmin, rows = {}, {}, activities.drop("raw_json").collect()
    for r in duplicate_pairs(activities).collect():
        pairs.setdefault((r.athlete_id, r.strava_id), set()).add(r.garmin_id)
    for r in rows:
        if r.platform == "garmin":
            garmin.setdefault(r.athlete_id, []).append(r)
    want = {}
    apart = lambda a, b: abs((a.start_time - b.start_time).total_seconds())
    ends_before = lambda a, b: a.duration_sec is not None and a.start_time + dt.timedelta(seconds=a.duration_sec) < b.start_time
    for s in (r for r in rows if r.platform == "strava" and r.start_time is not None):
        others = garmin.get(s.athlete_id, [])
        near = [(apart(g, s), g.id) for g in others if g.start_time is not None and apart(g, s) <= 120]
        own = [g for g in others if g.id in pairs.get((s.athlete_id, s.id), ())]
        if near and not own:
            want[s.athlete_id, s.id] = min(near)[1], "counted_twice"
        elif own and not near and all(g.start_time is not None and (ends_before(g, s) or ends_before(s, g)) for g in own):
            want[s.athlete_id, s.id] = min((apart(g, s), g.id) for g in own)[1], "wrongly_removed"
    assert got == want
