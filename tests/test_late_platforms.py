"""A platform added by registration, the history of activities, the fields of payloads, and several streams on one
warehouse.  All responses are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from cadence.operators.platforms import PLATFORMS, union_platforms, with_platform
from cadence.operators.platforms.shaped import VELMORA
from cadence.plans.history import activity_history
from cadence.plans.sync import Warehouse, run_sync, sync_summary
from cadence.session import configure
from cadence.sources.landing import landing_rejects, read_payloads
from cadence.sources.profile import payload_field_profile
from tests.test_examples import landing_df, response
from tests.test_sync_recovery import warehouse

REGISTRY = with_platform(VELMORA)


def at(hour):
    return dt.datetime(2024, 12, 1, hour)


def velmora_responses():
    return [
        response("velmora", "activities", [{"id": "a", "date": "2024-11-03", "sport_type": "Running", "duration_sec": 900, "shoe": "red"}, {"id": None, "date": "2024-11-03"},
                                           {"id": "b"}, {"id": "c", "date": "2024-11-04", "distance_m": 12.5}], seq=1, fetched_at=at(1)),
        # Moves the first record to another day and leaves out its duration.
        response("velmora", "activities", [{"id": "a", "date": "2024-12-05", "sport_type": "HIKING"}], seq=2, fetched_at=at(2)),
        response("velmora", "sleep", [{"id": "n", "date": "2024-11-03", "score": 70, "deep_min": 50}], seq=3, fetched_at=at(1)),
        response("velmora", "hrv", None, error="timeout", seq=4, fetched_at=at(1)),
        response("velmora", "hrv", [{"id": "h", "date": "2024-11-03", "rmssd": 41.5}], seq=5, fetched_at=at(3)),
        response("velmora", "body_metrics", "[{", seq=6, fetched_at=at(1)),
        response("suunto", "workouts", {"payload": [{"workoutKey": "s", "activityId": 1, "totalTime": 60}, {"workoutKey": ""}]}, seq=7, fetched_at=at(1)),
    ]


def test_a_registered_platform_reaches_all_tables(spark, tmp_path):
    configure(spark)
    landing = landing_df(spark, velmora_responses() * 2)
    both = Warehouse(spark, str(tmp_path / "both"))
    log = {r.platform: r for r in run_sync(both, landing, registry=REGISTRY, windowed=False, batch="late").collect()}
    found = {r.id: r for r in both.all_records().collect()}
    assert set(found) == {"velmora:a", "velmora:c", "velmora:n", "velmora:h", "suunto:s"}
    moved = found["velmora:a"]
    assert (moved.date, moved.sport_type, moved.duration_sec, moved.kind) == (dt.date(2024, 12, 5), "hiking", None, "activities")
    assert (found["velmora:n"].score, found["velmora:h"].rmssd, found["velmora:c"].distance_m) == (70, 41.5, 12.5)
    assert (log["velmora"].records_added, log["velmora"].status, log["velmora"].error_message) == (4, "error", "hrv: timeout; body_metrics: invalid JSON")
    rejected = sorted((r.platform, r.seq, r.pos, r.reason) for r in both.rejects().distinct().collect() if r.pos is not None)
    assert rejected == [("suunto", 7, 1, "missing_id"), ("velmora", 1, 1, "missing_id"), ("velmora", 1, 2, "missing_id")]
    assert both.rejects().where("reason in ('fetch_error', 'bad_json')").count() == 4
    kinds = {(r.platform, r.kind): r.records for r in sync_summary(both, "late", REGISTRY).collect()}
    assert kinds == {("velmora", "activities"): 2, ("velmora", "sleep"): 1, ("velmora", "hrv"): 1, ("velmora", "body_metrics"): 0, ("suunto", "activities"): 1, (None, None): 5}
    # Without the registration only the new platform's rows are missing.
    alone = Warehouse(spark, str(tmp_path / "alone"))
    run_sync(alone, landing, windowed=False)
    assert sorted(map(tuple, alone.all_records().collect())) == sorted(tuple(r) for r in found.values() if r.platform != "velmora")
    assert "velmora" not in PLATFORMS


def test_history_of_an_activity(spark):
    configure(spark)
    run = {"activityId": 5, "activityType": {"typeKey": "running"}, "startTimeLocal": "2024-11-20 07:00:00", "duration": 3000, "distance": 9000.0}
    versions = [run, run | {"note": "other text, same activity"}, run | {"duration": 3100, "distance": None}, run]
    landing = landing_df(spark, [response("garmin", "activities", [v], seq=i, fetched_at=at(i)) for i, v in enumerate(versions)] * 2)
    rows = activity_history(union_platforms(landing)).orderBy("version").collect()
    assert [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.duration_sec) for r in rows] == [(1, 0, 2, 3000), (2, 2, 3, 3100), (3, 3, None, 3000)]
    assert [r.changed for r in rows] == [[], ["distance_m", "duration_sec"], ["distance_m", "duration_sec"]]


def test_fields_at_any_depth(spark):
    configure(spark)
    payload = '{"a": [{"b": 1}, {"b": "x", "B": null}, []], "a.b": {}, "twice": 1, "twice": true}'
    deep = "[" * 300 + "]" * 300
    landing = landing_df(spark, [response("p", "d", payload, seq=1, fetched_at=at(4)), response("p", "d", payload, seq=1, fetched_at=at(4)),
                                 response("p", "d", {"a": []}, seq=2, fetched_at=at(2)), response("p", "d", "{", seq=3), response("p", "auth", {"a": 1}, seq=4),
                                 response("p", "deep", deep, seq=5)])
    found = payload_field_profile(landing)
    got = {(r.path, r.json_type): (r.occurrences, r.responses, r.first_seen.hour, r.last_seen.hour) for r in found.where("dataset = 'd'").collect()}
    once = (1, 1, 4, 4)
    assert got == {("$", "object"): (2, 2, 2, 4), ("$.a", "array"): (2, 2, 2, 4), ("$.a[]", "object"): (2, 1, 4, 4), ("$.a[]", "array"): once, ("$.a[].b", "number"): once,
                   ("$.a[].b", "string"): once, ("$.a[].B", "null"): once, ("$.a.b", "object"): once, ("$.twice", "boolean"): once}
    assert found.where("dataset = 'deep'").count() == 300


@pytest.mark.parametrize("text, records", [("[1, 2]", 2), ("[1, 2] x", 0), ("{}", 0), ("null", 0)])
def test_one_parse_gives_records_and_rejects(spark, text, records):
    configure(spark)
    landing = landing_df(spark, [response("google_fit", "sessions", json.dumps({"session": []})), response("garmin", "activities", text)])
    assert read_payloads(landing).count() == records
    assert landing_rejects(landing).select(F.count_if(F.col("reason") == "bad_json")).first()[0] == (text.endswith("x"))
