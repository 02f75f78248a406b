"""The bucketed dedup join finds exactly the pairs a plain comparison of every pair finds.

Rows are generated at random (made up for the test), with values on both sides of the tolerance,
zeros, negatives, NULLs and repeated values.
"""

import datetime as dt
import random

from cadence import schemas
from cadence.operators import dedup


def _within(a, b, pct=0.05):
    if a is None or b is None:
        return True
    if a == 0 and b == 0:
        return True
    return abs(a - b) / max(abs(a), abs(b)) <= pct


def _value(rng, base):
    r = rng.random()
    if r < 0.1:
        return None
    if r < 0.15:
        return 0
    if r < 0.18:
        return -base
    return base * rng.choice([1.0, 0.95, 0.9499, 1.05, 1.0526, 1.0527, 0.96, 1.2, 0.8]) if r < 0.9 else base * rng.uniform(0.5, 1.5)


def test_banded_pairs_equal_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    day = dt.date(2024, 3, 1)
    for i in range(1500):
        platform = rng.choice(["garmin", "strava", "strava", "suunto"])
        dur = _value(rng, rng.choice([600, 1800, 3600]))
        dist = _value(rng, rng.choice([1000.0, 5000.0, 10000.0]))
        rows.append(dict(
            athlete_id=rng.choice([1, 2]), id=f"{platform}:{i}", platform=platform, external_id=str(i),
            date=day + dt.timedelta(days=rng.choice([0, 1])), sport_type=rng.choice(["running", None]),
            duration_sec=None if dur is None else int(dur), distance_m=None if dist is None else float(dist),
        ))
    cols = schemas.columns("activities")
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.schema("activities"))
    want = set()
    for g in rows:
        if g["platform"] != "garmin":
            continue
        for s in rows:
            if s["platform"] != "strava":
                continue
            if (g["athlete_id"], g["date"], g["sport_type"]) != (s["athlete_id"], s["date"], s["sport_type"]):
                continue
            if _within(g["duration_sec"], s["duration_sec"]) and _within(g["distance_m"], s["distance_m"]):
                want.add((g["athlete_id"], g["id"], s["id"]))
    got = [tuple(r) for r in dedup.duplicate_pairs(df).collect()]
    assert len(got) == len(set(got)), "a pair was found twice"
    assert set(got) == want
    removed = {r.id for r in dedup.flag_removed(df).where("removed").collect()}
    assert removed == {s for _, _, s in want}
