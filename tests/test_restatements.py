"""Weekly totals that are kept current from changes.  All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cadence.plans.sync import months_around
from cadence.session import configure
from tests.test_examples import act_row

# A Monday, and the last week of a month, which the next month shares.
WEEK = dt.date(2024, 9, 30)


def run(key, day, **own):
    return act_row(f"garmin:{key}", "garmin", day=day, **{"duration": 600, "distance": 2000.0, "training_load": 10.0} | own)


def rows_of(df):
    return {(r.athlete_id, r.week): tuple(r)[2:] for r in df.collect()}


def test_neighbours_of_a_month():
    assert months_around("2024-01") == ["2023-12", "2024-01", "2024-02"]
    assert months_around("1999-12") == ["1999-11", "1999-12", "2000-01"]
