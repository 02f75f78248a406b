"""Erasing athletes from everything a warehouse stores.  The rows of the small tests are made up."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans.erasure import DELIVERED, MAINTAINED, delivered, erase_athletes, stored_tables, take_over
from cadence.plans.jobs import erase_athletes_job
from cadence.plans.sync import Warehouse
from cadence.session import configure
from cadence.sources.tables import read_table
from tests.test_examples import act_row, activities_df, landing_df, response

DAY = dt.date(2024, 11, 20)


def made_up_tables(spark):
    run = lambda key, day: {"activityId": key, "activityType": {"typeKey": "running"}, "startTimeLocal": f"{day} 07:00:00", "duration": 3000, "activityTrainingLoad": 9}
    rows = [response("garmin", "activities", [run(10 * a, "2024-11-21"), {"note": "no id"}], seq=a, athlete=a) for a in (1, 2, 3)]
    rows += [response("garmin", "hrv", {"hrvSummary": {"lastNightAvg": 50}}, seq=4, athlete=1, request_date=DAY), response("strava", "activities", None, error="timeout", seq=5, athlete=1)]
    # Only athlete 1 has rows in March.
    activities = [act_row("garmin:1", "garmin", day=dt.date(2024, 3, 1), training_load=5.0), act_row("garmin:2", "garmin", athlete=2, day=DAY), act_row("garmin:3", "garmin", athlete=1, day=DAY)]
    empty = {name: spark.createDataFrame([], schemas.schema(name)) for name in ("sleep", "hrv", "body_metrics", "sync_log")}
    athletes = spark.createDataFrame([(a, None, None, [], dt.datetime(2023, 1, 1)) for a in (1, 2, 3)], schemas.schema("athletes"))
    landing = landing_df(spark, rows + rows[:2])
    return empty | {"activities": activities_df(spark, activities), "athletes": athletes, "landing": landing, "late_landing": landing.where("athlete_id = 1")}


def holding(spark, warehouse, athlete):
    """Stored tables that hold rows of an athlete."""
    return {os.path.relpath(path, warehouse.root) for path in stored_tables(spark, warehouse.root)
            if "athlete_id" in (t := spark.read.parquet(path)).columns and not t.where(F.col("athlete_id") == athlete).isEmpty()}


def test_rows_of_others_stay_as_they_were(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    configure(spark)
    tables = {name: read_table(spark, root, name) for name in (*DELIVERED, *MAINTAINED) if name != "late_landing"}
    tables["late_landing"] = spark.read.schema(schemas.schema("landing")).parquet(os.path.join(root, "late_landing.parquet"))
    gone = tables["activities"].groupBy("athlete_id").count().orderBy(F.desc("count")).first()[0]
    warehouse = take_over(Warehouse(spark, str(tmp_path / "warehouse")), tables)
    assert all(r.rows_erased == 0 for r in erase_athletes(warehouse, []).collect())
    erase_athletes(warehouse, [gone])
    for name in DELIVERED:
        rows = lambda table: Counter(map(str, table.where(F.col("athlete_id") != gone).collect()))
        assert rows(delivered(warehouse, name).select(*tables[name].columns)) == rows(tables[name])
    for name in ("activities", "sleep"):
        assert Counter(map(str, warehouse.current(name).collect())) == Counter(map(str, tables[name].where(F.col("athlete_id") != gone).collect()))


def test_an_unfinished_write_is_reported(spark, tmp_path):
    (tmp_path / "warehouse" / "records" / ".spark-staging-1").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="spark-staging"):
        erase_athletes(Warehouse(spark, str(tmp_path / "warehouse")), [1])


def test_report_of_the_whole_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for r in erase_athletes_job(spark, root).collect():
        rows = spark.read.parquet(os.path.join(root, f"{r.table_name}.parquet"))
        assert (r.rows_before, r.rows_erased) == (rows.count(), rows.where("athlete_id = 7000000000001").count())
        assert r.rows_before == r.rows_erased + r.rows_left
