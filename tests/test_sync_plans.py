"""The steps of a sync read the normalised records from files instead of carrying their normalisation with them."""
from cadence.plans.sync import Warehouse, run_sync
from cadence.session import configure
from tests.test_examples import landing_df, response
from tests.test_sync_recovery import DAY, garmin_run


def test_each_platform_is_normalised_by_a_query_of_its_own(spark, tmp_path, monkeypatch):
    configure(spark)
    plans, set_aside = {}, Warehouse.set_aside

    def noted(warehouse, name, *parts):
        plans[name] = [part._jdf.queryExecution().optimizedPlan().toString() for part in parts]
        return set_aside(warehouse, name, *parts)

    monkeypatch.setattr(Warehouse, "set_aside", noted)
    warehouse = Warehouse(spark, str(tmp_path))
    strava = response("strava", "activities", [{"id": 7, "type": "Ride", "start_date": "2024-11-20T07:00:00Z"}], seq=2)
    run_sync(warehouse, landing_df(spark, [garmin_run(5, DAY), strava]), full_history=True)
    assert sorted(r.platform for r in warehouse.current("activities").collect()) == ["garmin", "strava"]
    assert {kind: len(found) for kind, found in plans.items()} == {"activities": 4, "sleep": 2, "hrv": 1, "body_metrics": 2}
    assert not any("Union" in plan for found in plans.values() for plan in found)


def test_records_of_a_batch_are_counted_without_its_partners(spark, tmp_path, monkeypatch):
    configure(spark)
    plans, set_aside = {}, Warehouse.set_aside

    def noted(warehouse, name, *parts):
        plans[name] = [part._jdf.queryExecution().optimizedPlan().toString() for part in parts]
        return set_aside(warehouse, name, *parts)

    monkeypatch.setattr(Warehouse, "set_aside", noted)
    start = 1_700_000_000_000
    session = {"id": "a", "activityType": 8, "startTimeMillis": str(start), "endTimeMillis": str(start + 3_600_000)}
    point = {"startTimeNanos": str((start + 1) * 10**6), "endTimeNanos": str((start + 2) * 10**6), "value": [{"fpVal": 10.0}]}
    earlier = landing_df(spark, [response("google_fit", "sessions", {"session": [session]})])
    batch = landing_df(spark, [response("google_fit", "distance", {"bucket": [{"dataset": [{"point": [point]}]}]}, seq=2), garmin_run(5, DAY, seq=3)])
    warehouse = Warehouse(spark, str(tmp_path))
    log = run_sync(warehouse, batch, full_history=True, partners=earlier).collect()
    assert {r.platform: r.records_added for r in log} == {"garmin": 1, "google_fit": 0}
    assert {r.id: r.distance_m for r in warehouse.current("activities").collect()} == {"google_fit:a": 10.0, "garmin:5": 9000.0}
    # Each platform is counted by a query of its own, which does not parse the partners again.
    assert len(plans["own_activities"]) == 4 and not any("Union" in plan for plan in plans["own_activities"])
    assert not any("payload" in plan for name, found in plans.items() if name != "partners" for plan in found)
