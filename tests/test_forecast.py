"""Race forecasts: which runs they learn from, how they react to changed runs, and how close they come.  The runs of the
small tests are made up."""

import datetime as dt
import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans.forecast import CHECK_FROM, race_time_forecast
from cadence.plans.jobs import deduplicated, race_time_forecast_job
from cadence.session import configure
from tests.test_examples import act_row, activities_df

BEFORE, SINCE = CHECK_FROM - dt.timedelta(days=1), CHECK_FROM


def athletes_df(spark, *ids):
    return spark.createDataFrame([(a, None, None, [], dt.datetime(2023, 1, 1)) for a in ids], schemas.schema("athletes"))


def forecasts(spark, rows, ids=(1, 2, 3), **race):
    configure(spark)
    return {(r.athlete_id, r.id): r for r in race_time_forecast(activities_df(spark, rows), athletes_df(spark, *ids), **race).collect()}


def run(key, athlete, day, duration, distance, **more):
    return act_row(f"garmin:{key}", "garmin", athlete=athlete, day=day, duration=duration, distance=distance, **more)


RUNS = [
    run("a", 1, BEFORE, 3000, 10_000.0), run("b", 1, BEFORE, 300, 1_000.0), run("c", 1, SINCE, 4000, 10_000.0),
    run("d", 2, SINCE, 1500, 5_000.0), run("short", 3, BEFORE, 200, 999.9), run("still", 3, BEFORE, 0, 5_000.0),
]


def test_what_forecasts_learn_from(spark):
    got = forecasts(spark, RUNS)
    assert set(got) == {(1, "garmin:c"), (2, "garmin:d"), (1, "race"), (2, "race")}
    assert got[1, "garmin:c"].plain_sec == pytest.approx(3000) and got[1, "garmin:c"].actual_sec == 4000
    assert got[2, "garmin:d"].plain_sec is None and got[2, "garmin:d"].forecast_sec > 0
    assert got[1, "race"].plain_sec == pytest.approx(44_000 * 7300 / 21_000) and got[1, "race"].actual_sec is None
    # A later run of anybody changes no forecast of a run.
    changed = forecasts(spark, [*RUNS[:2], run("c", 1, SINCE, 9000, 10_000.0), *RUNS[3:]])
    assert changed[1, "garmin:c"].forecast_sec == got[1, "garmin:c"].forecast_sec and changed[2, "garmin:d"].forecast_sec == got[2, "garmin:d"].forecast_sec
    only_late = forecasts(spark, RUNS[2:4], ids=(1,))
    assert set(only_late) == {(1, "garmin:c"), (2, "garmin:d"), (1, "race")}
    assert only_late[1, "garmin:c"].forecast_sec is None and only_late[1, "race"].forecast_sec > 0
    assert forecasts(spark, []) == {}


@pytest.mark.parametrize("rows", [RUNS[:2], RUNS])
def test_slower_runs_and_longer_races_take_longer(spark, rows):
    before = forecasts(spark, rows)[1, "race"].forecast_sec
    # Ten minutes more change short runs most, which must not make long ones look faster.
    slower = [r | {"duration_sec": r["duration_sec"] + 600} if r["athlete_id"] == 1 else r for r in rows]
    assert forecasts(spark, slower)[1, "race"].forecast_sec > before
    last = 0
    for race_m in (100.0, 20_000.0, 44_000.0, 44_001.0, 200_000.0):
        now = forecasts(spark, rows, race_m=race_m)[1, "race"].forecast_sec
        assert now > last
        last = now


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_closer_than_the_mean_pace(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = race_time_forecast_job(spark, root).collect()
    tested = [r for r in rows if r.actual_sec is not None and r.plain_sec is not None]
    error = lambda column: median(abs(r[column] - r.actual_sec) / r.actual_sec for r in tested)
    assert len(tested) >= 50 and error("forecast_sec") < error("plain_sec")
    runs = deduplicated(spark, root).where("sport_type = 'running' and distance_m >= 1000 and duration_sec > 0")
    assert sum(r.id != "race" for r in rows) == runs.where(F.col("date") >= F.lit(CHECK_FROM)).count()
    assert all(r.forecast_sec is not None for r in rows)
