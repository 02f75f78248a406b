"""Details of single activities.  The rows are made up."""

import datetime as dt

from cadence.plans.jobs import activity_detail_job
from cadence.session import configure
from tests.test_examples import act_row, activities_df


def test_only_the_ids_asked_for(spark, tmp_path):
    configure(spark)
    day = dt.date(2024, 5, 1)
    rows = [
        act_row("garmin:7", "garmin", day=day, duration=600, distance=2000.0, raw_json="{}", title="morning"),
        act_row("strava:7", "strava", day=day, duration=601, distance=2001.0),  # the same workout
        act_row("garmin:7", "garmin", day=day, athlete=2, duration=900),
        act_row("suunto:8", "suunto", day=day + dt.timedelta(days=1), athlete=2),
    ]
    activities_df(spark, rows).write.parquet(str(tmp_path / "activities.parquet"))
    found = lambda ids: sorted((r.athlete_id, r.id, r.raw_json, r.title) for r in activity_detail_job(spark, str(tmp_path), ids).collect())
    assert found(["garmin:7", "garmin:7", "strava:7", "GARMIN:7", "unknown:1"]) == [(1, "garmin:7", "{}", "morning"), (2, "garmin:7", None, None)]
    assert found([]) == []
    # An id stands for the activities of all athletes that have it, so the first one's latest brings the second one's too.
    assert [row[:2] for row in found(None)] == [(1, "garmin:7"), (2, "garmin:7"), (2, "suunto:8")]
