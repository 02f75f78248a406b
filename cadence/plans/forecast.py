"""Finish times of a trail race forecast from past runs, and the same forecasts tested on later runs.

A run takes a time in proportion to a power of its effort: its distance, with every metre climbed counted as several
metres more.  How much a climb counts, and how fast athletes tire, is learned from all other athletes; how fast an
athlete is comes from the athlete's own runs, drawn towards the others while there are few.  What an athlete's times
change is therefore only the athlete's own speed: slower runs always give a slower forecast, and a longer or steeper
race never a shorter one.

All of this needs only counts and sums per athlete, so runs are aggregated where they are read, and a single athlete may hold
most of them.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.plans.defaults import as_date

A = "athlete_id"
RACE_M, RACE_CLIMB_M = 44_000.0, 3_000.0
CHECK_FROM = dt.date(2024, 9, 2)
SHORTEST_RUN_M = 1_000
# Metres on the flat that a metre of climb may count for, and powers of the effort that the time may grow with.  The first of
# each are the usual rules of thumb, which hold while there is nothing to learn from.
CLIMB_FACTORS = (8.0, 4.0, 2.0, 1.0, 0.0)
EXPONENTS = (1.06, 1.0, 0.94)
CHOICES = list(product(CLIMB_FACTORS, EXPONENTS))
# Climb in metres per metre of distance where a device did not record any.
USUAL_CLIMB = 0.01
# The others' speed counts as much as this many runs of one's own.
SHARED_RUNS = 10


def _effort(climb_factor: Column | float, distance: str = "distance_m", climb: str = "climb_m") -> Column:
    """The logarithm of a run's distance with its climb added."""
    climbed = F.greatest(F.coalesce(climb, F.col(distance) * USUAL_CLIMB), F.lit(0.0))
    return F.ln(F.col(distance) + climb_factor * climbed)


def usable_runs(activities: DataFrame) -> DataFrame:
    """Runs of at least a kilometre with a duration."""
    runs = activities.where((F.col("sport_type") == "running") & (F.col("distance_m") >= SHORTEST_RUN_M) & (F.col("duration_sec") > 0))
    return runs.select(A, "id", "date", "distance_m", F.col("elevation_gain_m").alias("climb_m"), "duration_sec")


def _spread(total: Column, squares: Column, n: Column) -> Column:
    """Sum of squared distances from the mean."""
    return squares - total * total / n


def speeds(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is known of each athlete and of all together, for each value of ``for_race``.

    For every choice of climb factor and exponent: the sum of the logarithms of duration over effort (``level``), and how far an
    athlete's runs lie from the athlete's mean (``spread``).
    """
    logs = [F.ln("duration_sec") - exponent * _effort(factor) for factor, exponent in CHOICES]
    rows = runs.select(A, "for_race", "distance_m", "duration_sec", *[log.alias(f"log_{i}") for i, log in enumerate(logs)])
    sums = [F.struct(F.sum(f"log_{i}").alias("level"), F.sum(F.col(f"log_{i}") * F.col(f"log_{i}")).alias("squares")) for i in range(len(CHOICES))]
    own = rows.groupBy(A, "for_race").agg(
        F.count("*").alias("n"), F.sum("distance_m").alias("distance"), F.sum("duration_sec").alias("duration"), F.array(*sums).alias("sums"))
    own = own.withColumn("sums", F.transform("sums", lambda s: F.struct(s["level"], _spread(s["level"], s["squares"], F.col("n")).alias("spread"))))
    both = [F.struct(F.sum(F.col("sums")[i]["level"]).alias("level"), F.sum(F.col("sums")[i]["spread"]).alias("spread")) for i in range(len(CHOICES))]
    return own, own.groupBy("for_race").agg(F.sum("n").alias("all_n"), F.array(*both).alias("all_sums"))


def race_time_forecast(activities: DataFrame, athletes: DataFrame, race_m: float = RACE_M, race_climb_m: float = RACE_CLIMB_M,
                       check_from=CHECK_FROM) -> DataFrame:
    """A forecast for every run since ``check_from``, and for the race one for each athlete who ever ran.

    ``activities`` are free of duplicates.  Forecasts of runs learn from the runs before ``check_from`` only, so that they can be
    held against ``actual_sec``; those of the race, in the rows with id ``race``, learn from all.  ``plain_sec`` is the
    distance at the athlete's mean pace over the same runs, NULL without any.  ``forecast_sec`` is NULL only if nobody has any
    run to learn from.
    """
    runs = usable_runs(activities)
    early = F.col("date") < F.lit(as_date(check_from))
    learned = runs.withColumn("for_race", F.explode(F.when(early, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    own, everyone = speeds(learned)
    asked = runs.where(~early).select(A, "id", "distance_m", "climb_m", F.col("duration_sec").alias("actual_sec"), F.lit(False).alias("for_race"))
    races = athletes.select(A).distinct().join(own.where("for_race"), A, "left_semi").select(
        A, F.lit("race").alias("id"), F.lit(float(race_m)).alias("distance_m"), F.lit(float(race_climb_m)).alias("climb_m"),
        F.lit(None).cast("int").alias("actual_sec"), F.lit(True).alias("for_race"))

    # The choice that fits the other athletes best; rounding keeps a perfect fit of all choices a tie, which the first wins.
    known = everyone.join(own, "for_race").select(A, "for_race", "n", "distance", "duration", "sums", "all_n", "all_sums")
    known = known.unionByName(everyone.withColumn(A, F.lit(None).cast("long")), allowMissingColumns=True)
    mine = lambda i, field: F.coalesce(F.col("sums")[i][field], F.lit(0.0))
    fits = F.array(*[
        F.struct(F.round(F.col("all_sums")[i]["spread"] - mine(i, "spread"), 6).alias("spread"), F.lit(i).alias("choice"),
                 F.lit(factor).alias("factor"), F.lit(exponent).alias("exponent"),
                 mine(i, "level").alias("own"), (F.col("all_sums")[i]["level"] - mine(i, "level")).alias("others"))
        for i, (factor, exponent) in enumerate(CHOICES)])
    n = F.coalesce("n", F.lit(0))
    others = F.try_divide(F.col("fit.others"), F.col("all_n") - n)
    level = F.when(others.isNull(), F.col("fit.own") / n).otherwise((F.col("fit.own") + SHARED_RUNS * others) / (n + SHARED_RUNS))
    known = known.withColumn("fit", F.array_min(fits)).select(
        A, "for_race", (F.col("duration") / F.col("distance")).alias("pace"), level.alias("level"), "fit.factor", "fit.exponent")

    # Athletes without a run of their own to learn from take what is known of all.
    strangers = known.where(f"{A} is null").select("for_race", *[F.col(c).alias(f"any_{c}") for c in ("level", "factor", "exponent")])
    rows = asked.unionByName(races).join(known, [A, "for_race"], "left").join(F.broadcast(strangers), "for_race", "left")
    use = lambda name: F.coalesce(name, f"any_{name}")
    forecast = F.exp(use("level") + use("exponent") * _effort(use("factor")))
    return rows.select(A, "id", "distance_m", "climb_m", "actual_sec", (F.col("distance_m") * F.col("pace")).alias("plain_sec"), forecast.alias("forecast_sec"))
