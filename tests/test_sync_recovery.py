"""Syncs that are repeated, interrupted or fed with broken values.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.rules import parse_json
from cadence.operators import dedup, platforms
from cadence.operators.platforms import google_fit
from cadence.plans.sync import Warehouse, run_sync, sync_summary
from cadence.session import configure
from cadence.sources.landing import payload_records
from tests.test_examples import act_row, activities_df, landing_df, response

DAY = dt.date(2024, 11, 20)


def garmin_run(key, day, duration=3000, seq=1):
    record = {"activityId": key, "activityType": {"typeKey": "running"}, "startTimeLocal": f"{day} 07:00:00", "duration": duration, "distance": 9000.0}
    return response("garmin", "activities", [record], seq=seq, fetched_at=dt.datetime(2024, 12, 20, 6, seq % 60))


@pytest.fixture()
def warehouse(spark, tmp_path):
    configure(spark)
    tables = {k: spark.createDataFrame([], schemas.schema(k)) for k in ("sleep", "hrv", "body_metrics", "sync_log")}
    first = [act_row("garmin:1", "garmin", day=DAY, duration=3000, distance=9000.0)]
    return Warehouse(spark, str(tmp_path / "warehouse")).initialise(tables | {"activities": activities_df(spark, first)})


def test_json_is_valid_only_as_a_whole(spark):
    configure(spark)
    texts = ['{"a":1} junk', '{"a":1}}', "[1] [2", "1,2", "", None, '{"a":1,"a":2}', " [3] ", "null"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(parse_json(F.col("t"))).alias("v"))
    assert [r.v for r in df.collect()] == [None] * 6 + ['{"a":2}', "[3]", "null"]


def test_lineage_keeps_the_last_of_repeated_keys(spark):
    configure(spark)
    df = spark.createDataFrame([('{"a":1,"a":2}',), ("broken",)], "raw string")
    got = df.select(dedup.merge_json_key(F.col("raw"), "tag", F.lit("x")).alias("j")).collect()
    assert [json.loads(r.j) for r in got] == [{"a": 2, "tag": "x"}, {"tag": "x"}]


def test_sessions_of_any_length_take_their_points(spark):
    configure(spark)
    hour = 3_600_000
    start = 1_700_000_000_000
    sessions = {
        "short": (start, start + hour), "no start": (None, start + 1), "far end": (start, 253_402_300_799_000),
        "month": (start - 400 * hour, start + 400 * hour), "empty": (start, start),
    }
    listed = [{"id": k, "activityType": 8, "endTimeMillis": str(b)} | ({"startTimeMillis": str(a)} if a else {}) for k, (a, b) in sessions.items()]
    times = [start * 10**6, (start + hour) * 10**6 - 1, (start + hour) * 10**6, (start + 300 * hour) * 10**6]
    points = [{"startTimeNanos": str(t), "endTimeNanos": str(t + 1), "value": [{"fpVal": 10.0**i}]} for i, t in enumerate(times)]
    rows = [response("google_fit", "sessions", {"session": listed}), response("google_fit", "distance", {"bucket": [{"dataset": [{"point": points}]}]}, seq=2)]
    recs = payload_records(landing_df(spark, rows), [("google_fit", "sessions"), ("google_fit", "distance")])
    totals = google_fit.session_totals(recs.where("dataset = 'sessions'"), recs.where("dataset = 'distance'"))
    assert {r.session_id: r.distance_m for r in totals.collect()} == {
        "short": 11.0, "no start": 1.0, "far end": 1111.0, "month": 1111.0, "empty": None}


def test_two_syncs_keep_both_logs_and_rejects(spark, warehouse):
    run_sync(warehouse, landing_df(spark, [garmin_run(5, DAY), response("garmin", "activities", "[", seq=9)]), "garmin", full_history=True)
    run_sync(warehouse, landing_df(spark, [response("strava", "activities", None, error="timeout")]), "strava", full_history=True)
    assert sorted(r.platform for r in warehouse.sync_log().collect()) == ["garmin", "strava"]
    assert sorted(r.reason for r in warehouse.rejects().collect()) == ["bad_json", "fetch_error"]


def test_a_run_stopped_before_the_dedup_is_made_up_for(spark, warehouse, monkeypatch):
    moved = landing_df(spark, [garmin_run(1, "2024-12-03")])
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "refresh_dedup", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run_sync(warehouse, moved, full_history=True)
    run_sync(warehouse, moved, full_history=True)
    for table in (warehouse.current("activities"), warehouse.deduplicated()):
        assert [(r.id, r.date) for r in table.collect()] == [("garmin:1", dt.date(2024, 12, 3))]
    # Any reader of the files sees the emptied month without rows.
    assert spark.read.parquet(warehouse.path("activities")).count() == 1


def test_a_new_platform_delivers_all_kinds(spark, warehouse, monkeypatch):
    monkeypatch.setattr(platforms, "PLATFORMS", dict(platforms.PLATFORMS))
    rows_of = lambda kind, **own: lambda recs: recs.select(
        "athlete_id", F.lit(f"pulse:{kind}").alias("id"), F.lit("pulse").alias("platform"), F.lit(DAY).alias("date"),
        *(F.lit(own.get(f.name)).cast(f.dataType).alias(f.name) for f in schemas.schema(kind) if f.name not in ("athlete_id", "id", "platform", "date", "created_at")),
        "fetched_at", "seq", "pos")
    activity = rows_of("activities", duration_sec=60)
    whole = lambda v: F.array(v)
    platforms.register_platform(platforms.Platform(
        "pulse", ("moves",), lambda recs, as_of: activity(recs).withColumn("start_instant", F.lit(DAY).cast("timestamp_ntz")),
        locations={d: whole for d in ("moves", "nights", "beats", "scales")},
        daily={"sleep": platforms.DailyKind(("nights",), rows_of("sleep", score=80)), "hrv": platforms.DailyKind(("beats",), rows_of("hrv", rmssd=50.0)),
               "body_metrics": platforms.DailyKind(("scales",), rows_of("body_metrics", weight_kg=70.0))}))
    landing = landing_df(spark, [response("pulse", d, {"x": 1}, seq=i) for i, d in enumerate(("moves", "nights", "beats", "scales"))])
    log = run_sync(warehouse, landing, "pulse", full_history=True, batch="pulse").collect()
    assert [(r.platform, r.records_added, r.status) for r in log] == [("pulse", 4, "ok")]
    assert [warehouse.current(k).where("platform = 'pulse'").count() for k in ("activities", "sleep", "hrv", "body_metrics")] == [1, 1, 1, 1]
    summary = sync_summary(warehouse, "pulse").where("kind is not null").collect()
    assert {r.kind: r.records for r in summary} == dict.fromkeys(("activities", "sleep", "hrv", "body_metrics"), 1)
