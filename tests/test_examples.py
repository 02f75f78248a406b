"""Small hand-built cases: the documented examples and edge cases of each rule.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import dedup
from cadence.operators.platforms import garmin, google_fit, strava, suunto
from cadence.plans import activities as act
from cadence.plans import metrics
from cadence.plans.adhoc import adhoc_sql
from cadence.sources.landing import landing_rejects, payload_records, read_payloads

T = dt.date(2025, 6, 1)
FETCH = dt.datetime(2025, 6, 2, 8, 0, 0)


def activities_df(spark, rows):
    cols = schemas.columns("activities")
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.schema("activities"))


def act_row(id_, platform, day=T, sport="running", duration=None, distance=None, athlete=1, **kw):
    return dict(athlete_id=athlete, id=id_, platform=platform, external_id=id_.split(":")[1], date=day,
                sport_type=sport, duration_sec=duration, distance_m=distance, **kw)


def landing_df(spark, rows):
    cols = schemas.columns("landing")
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.schema("landing"))


def response(platform, dataset, payload, seq=1, athlete=1, request_date=None, error=None, fetched_at=FETCH):
    return dict(athlete_id=athlete, platform=platform, dataset=dataset, request_date=request_date,
                fetched_at=fetched_at, seq=seq, payload=None if payload is None else json.dumps(payload)
                if not isinstance(payload, str) else payload, error=error)


# -- dedup ---------------------------------------------------------------------------------------

def test_a_workout_of_two_watches_is_kept_once_and_tagged(spark):
    rows = [
        act_row("garmin:run-a", "garmin", sport="hiking", duration=5400, distance=7100.0, raw_json='{"mood": "fine"}'),
        act_row("strava:walk-b", "strava", sport="hiking", duration=5521, distance=7044.0),
        act_row("garmin:swim-c", "garmin", day=T + dt.timedelta(days=4), sport="swimming", duration=1980, distance=1500.0),
    ]
    df = activities_df(spark, rows)
    assert [tuple(r) for r in dedup.duplicate_pairs(df).collect()] == [(1, "garmin:run-a", "strava:walk-b")]
    assert sorted(r.id for r in dedup.dedup_activities(df).collect()) == ["garmin:run-a", "garmin:swim-c"]
    tag = dedup.dedup_lineage(df).collect()
    assert [(r.id, r.merged_strava_id) for r in tag] == [("garmin:run-a", "strava:walk-b")]
    assert json.loads(tag[0].raw_json) == {"mood": "fine", "merged_strava_id": "strava:walk-b"}


@pytest.mark.parametrize("g,s,match", [
    ((100, 1000.0), (95, 1000.0), True), ((100, 1000.0), (94, 1000.0), False),
    ((100, 1000.0), (104, 1000.0), True), ((100, 1000.0), (110, 1000.0), False),
    ((None, 1000.0), (100, 1000.0), True), ((0, 1000.0), (0, 1000.0), True),
])
def test_tolerance(spark, g, s, match):
    df = activities_df(spark, [act_row("garmin:1", "garmin", duration=g[0], distance=g[1]),
                               act_row("strava:1", "strava", duration=s[0], distance=s[1])])
    assert (dedup.duplicate_pairs(df).count() == 1) is match


def test_null_sports_match_and_other_platforms_never_do(spark):
    df = activities_df(spark, [
        act_row("garmin:1", "garmin", sport=None, duration=100), act_row("strava:1", "strava", sport=None, duration=100),
        act_row("suunto:1", "suunto", sport=None, duration=100),
    ])
    assert [r.strava_id for r in dedup.duplicate_pairs(df).collect()] == ["strava:1"]


def test_many_to_many_removes_once_and_tags_both(spark):
    df = activities_df(spark, [
        act_row("garmin:1", "garmin", duration=100), act_row("garmin:2", "garmin", duration=101),
        act_row("strava:1", "strava", duration=100),
    ])
    assert dedup.duplicate_pairs(df).count() == 2
    assert dedup.dedup_activities(df).count() == 2
    assert sorted(r.id for r in dedup.dedup_lineage(df).collect()) == ["garmin:1", "garmin:2"]
    once = dedup.dedup_activities(df)
    assert sorted(map(tuple, dedup.dedup_activities(once).collect())) == sorted(map(tuple, once.collect()))


# -- normalisers ---------------------------------------------------------------------------------

def records(spark, rows, pairs):
    return payload_records(landing_df(spark, rows), pairs)


def test_garmin_activity_fields(spark):
    rec = {"activityId": 70707, "activityName": "Lap of the lake", "activityType": {"typeKey": "road_biking"},
           "startTimeLocal": "2025-06-01 18:05:09", "duration": 4321.9, "distance": 31250.5, "averageSpeed": 8.0,
           "averageHR": 131.7, "maxHR": 166.2, "calories": 812.4}
    partial = [rec | {"activityId": 1, "startTimeLocal": day} for day in ("2025", "2025-6-1 10:00", "2025-06")]
    rows = garmin.activities(records(spark, [response("garmin", "activities", [rec, *partial])], [("garmin", "activities")])).collect()
    assert len(rows) == 1
    out = rows[0]
    assert (out.id, out.duration_sec, out.avg_pace_sec_km, out.date, out.avg_hr, out.max_hr, out.calories) == (
        "garmin:70707", 4321, 125.0, T, 131, 166, 812)
    assert out.start_time == dt.datetime(2025, 6, 1, 18, 5, 9)


def test_strava_activity_fields(spark):
    rec = {"id": 31, "name": "To the market", "type": "Walk", "start_date_local": "2025-06-03T23:59:00Z",
           "moving_time": 0, "elapsed_time": 1250, "average_watts": 95.5, "suffer_score": 7,
           "average_heartrate": 0, "max_heartrate": 101.2}
    out = strava.activities(records(spark, [response("strava", "activities", [rec])], [("strava", "activities")])).first()
    assert (out.sport_type, out.date, out.duration_sec, out.training_load, out.avg_hr, out.max_hr) == (
        "walking", dt.date(2025, 6, 3), 1250, 7.0, None, 101)


def test_suunto_heart_rates(spark):
    recs = [
        {"workoutKey": "hz", "activityId": 1, "totalTime": 2000, "totalDistance": 8000, "hravg": 2.25, "hrmax": 2.75,
         "startTime": 1748764800000},
        {"workoutKey": "edge", "activityId": 77, "totalTime": 45, "hravg": 5.9, "hrmax": 6, "energyConsumption": 0},
        {"workoutKey": "none", "activityId": 0, "hravg": 0, "hrmax": 155},
    ]
    out = {r.external_id: r for r in suunto.activities(
        records(spark, [response("suunto", "workouts", {"payload": recs})], [("suunto", "workouts")])).collect()}
    assert (out["hz"].sport_type, out["hz"].avg_hr, out["hz"].max_hr, out["hz"].avg_pace_sec_km) == ("running", 135, 165, 250.0)
    assert (out["edge"].avg_hr, out["edge"].max_hr, out["edge"].sport_type, out["edge"].calories) == (354, 6, "77", None)
    assert (out["none"].avg_hr, out["none"].max_hr, out["none"].date) == (None, 155, dt.date(1970, 1, 1))


def test_google_fit_points_count_for_the_session_they_start_in(spark):
    ride_from, ride_to, bed, up = 1_720_000_000_000, 1_720_002_700_000, 1_720_040_000_000, 1_720_062_800_000
    ride = {"id": "ride", "name": "", "description": "To the lake", "activityType": 1, "startTimeMillis": str(ride_from), "endTimeMillis": str(ride_to)}
    night = {"id": "night", "activityType": 72, "startTimeMillis": str(bed), "endTimeMillis": str(up)}

    def points(*found):
        return {"bucket": [{"dataset": [{"point": [
            {"startTimeNanos": str(ms * 1_000_000), "endTimeNanos": str((ms + seconds * 1000) * 1_000_000), "value": [value]} for ms, seconds, value in found]}]}]}

    rows = [
        response("google_fit", "sessions", {"session": [night, ride]}, seq=11),
        response("google_fit", "distance", points((ride_from - 1, 9, {"fpVal": 64.0}), (ride_from, 60, {"fpVal": 4200.5}), (ride_to - 1, 60, {"fpVal": 3100.25}),
                                                  (ride_to, 60, {"fpVal": 512.0})), seq=12),
        response("google_fit", "calories", points((ride_from + 5000, 30, {"fpVal": 310.9})), seq=13),
        response("google_fit", "sleep_segments", points((bed, 240, {"intVal": 4}), (bed + 240_000, 360, {"intVal": 4}), (bed + 600_000, 120, {"intVal": 6}),
                                                        (bed + 720_000, 600, {"intVal": 2})), seq=14),
    ]
    recs = records(spark, rows, [("google_fit", d) for d in ("sessions", "distance", "calories", "sleep_segments")])
    sessions = recs.where(F.col("dataset") == "sessions")
    activity = google_fit.activities(sessions, google_fit.session_totals(sessions, recs)).collect()
    assert [(r.id, r.sport_type, r.duration_sec, r.distance_m, r.calories) for r in activity] == [("google_fit:ride", "cycling", 2700, 7300.75, 310)]
    slept = google_fit.sleep(sessions, google_fit.sleep_stage_minutes(sessions, recs)).collect()
    assert [(r.id, r.duration_min, r.light_min, r.rem_min, r.deep_min, r.awake_min, r.score) for r in slept] == [("google_fit:night", 380, 10, 2, None, None, None)]


def test_garmin_sleep_minutes_round_half_to_even(spark):
    dto = {"dailySleepDTO": {"sleepTimeSeconds": 30, "deepSleepSeconds": 90, "remSleepSeconds": 150,
                             "lightSleepSeconds": "600", "sleepStartTimestampGMT": 0}}
    rows = [response("garmin", "sleep", dto, request_date=T), response("garmin", "sleep", {"dailySleepDTO": {}}, request_date=T, seq=2),
            response("garmin", "sleep", "null", request_date=T, seq=3)]
    out = garmin.sleep(records(spark, rows, [("garmin", "sleep")])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.duration_min, r.deep_min, r.rem_min, r.light_min, r.sleep_start) == ("garmin:2025-06-01", 0, 2, 2, None, None)


def test_body_battery_ragged_pairs(spark):
    payload = [{"bodyBatteryValuesArray": [[1, None], [9, 30], 5, [3], [2, 85]]}]
    out = garmin.body_battery(records(spark, [response("garmin", "body_battery", payload, request_date=T)],
                                      [("garmin", "body_battery")])).first()
    assert (out.body_battery_start, out.body_battery_end) == (30, 85)


def test_garmin_weight_rounding_and_empty_day(spark):
    rows = [
        response("garmin", "weight", {"dateWeightList": [{"weight": 70025, "bmi": 22.1}, {"weight": 1}]}, seq=1, request_date=T),
        response("garmin", "stress", {"avgStressLevel": -1}, seq=2, request_date=T),
        response("garmin", "weight", {"dateWeightList": [{"weight": 0}]}, seq=3, request_date=T + dt.timedelta(days=1)),
    ]
    recs = records(spark, rows, [("garmin", "weight"), ("garmin", "stress")])
    out = garmin.body_metrics(recs.where(F.col("dataset") == "weight"), recs.where(F.col("dataset") == "stress")).collect()
    assert [(r.date, r.weight_kg, r.bmi, r.stress_avg) for r in out] == [(T, 70.03, 22.1, -1)]


def test_hrv_status_and_battery_combined(spark):
    rows = [
        response("garmin", "hrv", {"hrvSummary": {"lastNightAvg": 55.0, "status": "balanced"}}, seq=1, request_date=T),
        response("garmin", "body_battery", {"bodyBatteryValuesArray": [[1, 30], [2, 85]]}, seq=2, request_date=T),
    ]
    recs = records(spark, rows, [("garmin", "hrv"), ("garmin", "body_battery")])
    out = garmin.hrv(recs.where(F.col("dataset") == "hrv"), recs.where(F.col("dataset") == "body_battery")).first()
    assert (out.rmssd, out.hrv_score, out.body_battery_start, out.body_battery_end) == (55.0, 80, 30, 85)
    assert json.loads(out.raw_json)["body_battery"] == {"start": 30, "end": 85}


def test_rejects_reasons_and_payload_positions(spark):
    rows = [
        response("garmin", "auth", None, seq=1, error="auth failed: HTTP 401"),
        response("strava", "activities", None, seq=2, error="timeout"),
        response("strava", "activities", "[{\"id\": 1", seq=3),
        response("strava", "activities", [{"id": 5}, {"name": "no id"}, {"id": None}], seq=4),
    ]
    landing = landing_df(spark, rows)
    got = sorted((r.seq, r.reason, r.pos) for r in landing_rejects(landing).collect())
    assert got == [(1, "auth_failed", None), (2, "fetch_error", None), (3, "bad_json", None),
                   (4, "missing_id", 1), (4, "missing_id", 2)]
    assert [r.pos for r in read_payloads(landing).collect()] == [0, 1, 2]


# -- analytics -----------------------------------------------------------------------------------

def test_pearson_of_lines_constants_and_single_days(spark):
    series = {
        11: [(4.5, -1.0), (7.0, -6.0), (-2.0, 12.0), (0.5, 7.0)],  # y = 8 - 2x
        12: [(10.0, 0.25), (30.0, 0.75), (20.0, 0.5)],
        13: [(0.0, 1.0), (1.0, 0.0), (0.0, -1.0), (-1.0, 0.0)],  # a circle
        14: [(3.0, 8.0)],
        15: [(3.0, 8.0), (9.0, 8.0), (27.0, 8.0)],
    }
    rows = [(athlete, T + dt.timedelta(days=i), x, y) for athlete, found in series.items() for i, (x, y) in enumerate(found)]
    df = spark.createDataFrame(rows, "athlete_id bigint, date date, x double, y double")
    got = {r.athlete_id: r.c for r in df.groupBy("athlete_id").agg(metrics.pearson(F.col("x"), F.col("y")).alias("c")).collect()}
    assert got == {11: -1.0, 12: 1.0, 13: 0.0, 14: None, 15: None}


def test_daily_series_drops_null_days_trend_keeps_them(spark):
    df = activities_df(spark, [act_row("garmin:1", "garmin", training_load=None), act_row("garmin:2", "garmin", day=T + dt.timedelta(days=1), training_load=5.0)])
    tables = {"activities": df}
    series = metrics.daily_series(tables, "training_load", T, T + dt.timedelta(days=1)).collect()
    assert [(r.date, r.value) for r in series] == [(T + dt.timedelta(days=1), 5.0)]
    trend = sorted((r.period, r.value) for r in metrics.metric_trend(tables, "training_load", "day", T, T + dt.timedelta(days=1)).collect())
    assert trend == [(T, None), (T + dt.timedelta(days=1), 5.0)]
    with pytest.raises(ValueError):
        metrics.daily_series(tables, "steps")


def test_weekly_load_by_platform_shares(spark):
    rows = [
        act_row("garmin:a", "garmin", duration=600, distance=1.0, training_load=30.0), act_row("strava:a", "strava", duration=600, distance=1.0, training_load=99.0),
        act_row("suunto:b", "suunto", duration=50, training_load=10.0), act_row("suunto:c", "suunto", day=T + dt.timedelta(days=7)),
    ]
    got = act.weekly_load_by_platform(dedup.dedup_activities(activities_df(spark, rows))).collect()
    monday = dt.date(2025, 5, 26)
    assert {(r.week, r.platform): (r.activities, r.total_load, r.total_duration_sec, r.load_share) for r in got} == {
        (monday, "garmin"): (1, 30.0, 600, 0.75), (monday, "suunto"): (1, 10.0, 50, 0.25),
        (monday + dt.timedelta(days=7), "suunto"): (1, 0.0, 0, None)}


def test_weekly_summary_empty_week_gives_zeros(spark):
    athletes = spark.createDataFrame([(1,), (2,)], "athlete_id bigint")
    df = activities_df(spark, [act_row("garmin:1", "garmin", duration=100, sport=None), act_row("garmin:2", "garmin", duration=300)])
    out = {r.athlete_id: r for r in act.weekly_summary(df, athletes, 0, T).collect()}
    assert (out[2].activities, out[2].total_duration_sec, out[2].by_sport) == (0, 0, [])
    assert [(s["sport_type"], s["count"], s["duration_sec"]) for s in out[1].by_sport] == [("running", 1, 300), (None, 1, 100)]


def test_activities_page_ranks_and_offsets(spark):
    rows = [act_row(f"garmin:{i}", "garmin", day=T - dt.timedelta(days=i // 2), start_time=None if i == 3 else
                    dt.datetime(2025, 1, 1, i)) for i in range(7)]
    df = activities_df(spark, rows)
    page = act.activities_page(df, None, None, limit=3, offset=2).orderBy("rank").collect()
    full = sorted(rows, key=lambda r: (-r["date"].toordinal(), r.get("start_time") is None,
                                       -(r["start_time"].timestamp() if r.get("start_time") else 0), r["id"]))
    assert [r.id for r in page] == [r["id"] for r in full[2:5]]
    assert [r.rank for r in page] == [3, 4, 5]


def test_adhoc_sql_guard(spark):
    tables = {"activities": activities_df(spark, [act_row("garmin:1", "garmin")])}
    assert adhoc_sql(spark, tables, "SELECT count(*) AS n FROM activities;").first().n == 1
    assert adhoc_sql(spark, tables, "WITH a AS (SELECT 1 AS x) SELECT x FROM a -- note").first().x == 1
    for bad in ("", "  ;", "DELETE FROM activities", "SELECT 1; DROP TABLE activities",
                "INSERT INTO activities SELECT * FROM activities", "UPDATE activities SET id = 'x'"):
        with pytest.raises(Exception):
            adhoc_sql(spark, tables, bad).collect()
