"""Readiness reports: sleep debt, HRV bands, signs of overtraining, and how recovery follows load.

Windows run over daily series, at most one row per athlete and calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.rules import week_start
from cadence.plans.coaching import load_spikes, metric_anomalies, poor_sleep_streaks, week_grid
from cadence.plans.defaults import FULL_HISTORY_START, HISTORY_FROM, HISTORY_TO
from cadence.plans.metrics import daily_series

A = "athlete_id"

# Differences below this come from floating-point sums only.
NEGLIGIBLE = 1e-6


def _last_days(days: int):
    """The calendar days up to and including the row's own."""
    return Window.partitionBy(A).orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)


def sleep_debt(sleep: DataFrame, days: int = 7, usual_days: int = 28) -> DataFrame:
    """Minutes slept in the last week against the athlete's own median night; nights without a value are skipped."""
    nights = daily_series({"sleep": sleep}, "sleep_duration", None, None).select(
        A, "date", F.count("value").over(_last_days(days)).cast("int").alias("nights"),
        F.sum("value").over(_last_days(days)).cast("double").alias("slept_min"),
        F.percentile("value", 0.5).over(_last_days(usual_days)).alias("median_min"),
    )
    debt = F.col("nights") * F.col("median_min") - F.col("slept_min")
    return nights.withColumn("debt_min", F.when(F.abs(debt) <= NEGLIGIBLE, 0.0).otherwise(debt))


def hrv_baseline_bands(hrv: DataFrame, width: float = 1.0, days: int = 7, usual_days: int = 60, min_count: int = 7) -> DataFrame:
    """The mean HRV of the last week against the athlete's normal band, once that rests on ``min_count`` values."""
    usual = _last_days(usual_days)
    values = daily_series({"hrv": hrv}, "hrv", None, None).select(
        A, "date", F.col("value").alias("hrv"), F.avg("value").over(_last_days(days)).alias("mean_7d"),
        F.count("value").over(usual).cast("int").alias("n_60d"),
        F.avg("value").over(usual).alias("mean"), F.stddev_samp("value").over(usual).alias("sd"),
    )
    known = F.col("n_60d") >= min_count
    bands = values.withColumn("band_low", F.when(known, F.col("mean") - width * F.col("sd"))).withColumn(
        "band_high", F.when(known, F.col("mean") + width * F.col("sd")))
    status = F.when(F.col("band_low") - F.col("mean_7d") >= NEGLIGIBLE, "below").when(
        F.col("mean_7d") - F.col("band_high") >= NEGLIGIBLE, "above").when(known, "within")
    return bands.withColumn("status", status).drop("mean", "sd")


def overtraining_weeks(tables: dict[str, DataFrame], athletes: DataFrame, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Load spikes, unusual heart rate, HRV and body battery, and poor sleep, side by side per athlete and week.

    ``tables`` hold the whole history, with activities deduplicated, so that baselines and runs of poor nights are
    complete.  ``signals`` counts how many of the five show.
    """
    grid, _, _ = week_grid(athletes, date_from, date_to)
    spikes = load_spikes(tables["activities"], athletes, date_from, date_to).select(A, "week", F.col("spike").alias("load_spike"))
    counts = {"high_hr_days": "avg_hr", "low_hrv_days": "hrv", "low_battery_days": "body_battery"}
    unusual = metric_anomalies(tables).groupBy(A, week_start(F.col("date")).alias("week")).agg(
        *[F.count_if(F.col("metric") == metric).alias(name) for name, metric in counts.items()])
    poor = poor_sleep_streaks(tables["sleep"]).select(A, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    poor = poor.groupBy(A, week_start(F.col("date")).alias("week")).agg(F.count(F.lit(1)).alias("poor_sleep_days"))
    weeks = grid.join(spikes, [A, "week"], "left").join(unusual, [A, "week"], "left").join(poor, [A, "week"], "left")
    days = [*counts, "poor_sleep_days"]
    filled = weeks.select(A, "week", F.coalesce("load_spike", F.lit(False)).alias("load_spike"),
                          *[F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in days])
    signals = F.col("load_spike").cast("int")
    for name in days:
        signals = signals + (F.col(name) > 0).cast("int")
    return filled.withColumn("signals", signals)


def load_recovery_lag(tables: dict[str, DataFrame], athletes: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of each day's training load with HRV, body battery and sleep score up to a week later.

    Rest days between an athlete's first and last activity count as a load of 0.
    """
    activities = tables["activities"].where(F.col("date") >= F.lit(FULL_HISTORY_START))
    daily = activities.groupBy(A, "date").agg(F.coalesce(F.sum("training_load"), F.lit(0.0)).alias("load"))
    spans = daily.groupBy(A).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    loads = spans.select(A, F.explode(F.sequence("first", "last")).alias("date")).join(daily, [A, "date"], "left").select(
        A, "date", F.coalesce("load", F.lit(0.0)).alias("load"))
    names = ["hrv", "body_battery", "sleep_score"]
    series = None
    for name in names:
        one = daily_series(tables, name, None, None).withColumn("metric", F.lit(name))
        series = one if series is None else series.unionByName(one)
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    earlier = series.select(A, "metric", "date", "value", lags).withColumn("date", F.date_sub("date", F.col("lag")))
    varied = (F.min("load") < F.max("load")) & (F.min("value") < F.max("value"))
    r = F.try_divide(F.covar_pop("load", "value"), F.stddev_pop("load") * F.stddev_pop("value"))
    found = earlier.join(loads, [A, "date"]).groupBy(A, "metric", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.when(varied, r).alias("correlation"))
    grid = athletes.select(A, F.explode(F.array(*map(F.lit, names))).alias("metric")).select(A, "metric", lags)
    return grid.join(found, [A, "metric", "lag"], "left").select(
        A, "metric", "lag", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")
