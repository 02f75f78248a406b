"""Activity listings, pages, totals, personal bests and training-load reports.

Inputs are the deduplicated activities (see ``cadence.operators.dedup``) unless stated otherwise.
Every grouping is led by ``athlete_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.rules import date_in, platform_matches, round_half_away, week_start
from cadence.plans.defaults import AS_OF, HISTORY_FROM, HISTORY_TO, as_date
from cadence.schemas import ACTIVITY_LIST_COLUMNS

A = "athlete_id"


def _filtered(activities: DataFrame, date_from, date_to, platform=None, sport_type=None) -> DataFrame:
    return activities.where(
        date_in(F.col("date"), as_date(date_from), as_date(date_to))
        & platform_matches(F.col("platform"), platform)
        & platform_matches(F.col("sport_type"), sport_type)
    )


def list_activities(activities: DataFrame, date_from=HISTORY_FROM, date_to=HISTORY_TO,
                    platform="all", sport_type="all") -> DataFrame:
    """Activities in a date range, optionally one platform and one sport, without payloads."""
    return _filtered(activities, date_from, date_to, platform, sport_type).select(*ACTIVITY_LIST_COLUMNS)


def activity_detail(activities: DataFrame, ids: DataFrame) -> DataFrame:
    """All columns of the activities whose id is in ``ids`` (a DataFrame with an ``id`` column).

    Unknown ids give no row.  A semi join, so a repeated id returns its activity once.
    """
    return activities.join(ids.select("id"), "id", "left_semi").select(*activities.columns)


def activities_page(activities: DataFrame, date_from=HISTORY_FROM, date_to=HISTORY_TO, platform="all",
                    sport_type="all", limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of each athlete's filtered activities, newest first, with its 1-based ``rank``.

    Order: date descending, start_time descending with NULLs last, id ascending.  Instead of ranking
    each athlete's whole history in one window partition, the page is located on per-day counts
    first; only the days that hold page rows are ranked, each in its own (athlete, day) partition.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    rows = list_activities(activities, date_from, date_to, platform, sport_type)
    day_counts = rows.groupBy(A, "date").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy(A).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        day_counts.withColumn("before", F.coalesce(F.sum("n").over(by_day), F.lit(0)))
        .where((F.col("before") < F.lit(offset + limit)) & (F.col("before") + F.col("n") > F.lit(offset)))
        .select(A, "date", "before")
    )
    within_day = Window.partitionBy(A, "date").orderBy(F.col("start_time").desc_nulls_last(), F.col("id").asc())
    ranked = rows.join(days, [A, "date"], "inner").withColumn(
        "rank", (F.col("before") + F.row_number().over(within_day)).cast("int")
    )
    return ranked.where(
        (F.col("rank") > F.lit(offset)) & (F.col("rank") <= F.lit(offset + limit))
    ).select(*ACTIVITY_LIST_COLUMNS, "rank")


def activity_total(activities: DataFrame, athletes: DataFrame, date_from=HISTORY_FROM, date_to=HISTORY_TO,
                   platform="all", sport_type="all") -> DataFrame:
    """Per athlete, the number of activities in range on the platform; the sport is ignored."""
    counts = _filtered(activities, date_from, date_to, platform).groupBy(A).agg(F.count(F.lit(1)).alias("total"))
    return athletes.select(A).join(counts, A, "left").select(A, F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


# The four personal-best measures: (name, column, higher is better, extra qualification).
PERSONAL_BEST_MEASURES = (
    ("longest_distance", "distance_m", True, None),
    ("fastest_pace", "avg_pace_sec_km", False, ("distance_m", 1000.0)),
    ("highest_max_hr", "max_hr", True, None),
    ("most_elevation", "elevation_gain_m", True, None),
)


def personal_bests(activities: DataFrame, athletes: DataFrame, sport_type: str = "running") -> DataFrame:
    """Each athlete's best activity of one sport on four measures, all dates and platforms.

    One aggregation per athlete holds all four top-1 picks (``min_by`` over an ordering struct), so
    the activities are shuffled once.  Ties go to the earliest date, then the smallest id.
    """
    rows = activities.where(F.col("sport_type") == F.lit(sport_type))
    picks = []
    for name, column, higher, qualifier in PERSONAL_BEST_MEASURES:
        value = F.col(column).cast("double")
        ok = value.isNotNull()
        if qualifier is not None:
            ok = ok & (F.col(qualifier[0]) >= F.lit(qualifier[1]))
        key = F.when(ok, F.struct((-value if higher else value).alias("v"), F.col("date"), F.col("id")))
        payload = F.struct(F.col("id"), F.col("date"), value.alias("value"), F.col("title"))
        picks.append(F.min_by(F.when(ok, payload), key).alias(name))
    best = rows.groupBy(A).agg(*picks)
    names = [m[0] for m in PERSONAL_BEST_MEASURES]
    long_best = best.select(
        A,
        F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("pick")) for n in names])).alias("m"),
    ).select(A, "m.measure", "m.pick")
    grid = athletes.select(A, F.explode(F.array(*[F.lit(n) for n in names])).alias("measure"))
    return grid.join(long_best, [A, "measure"], "left").select(
        A, "measure", F.col("pick.id").alias("id"), F.col("pick.date").alias("date"),
        F.col("pick.value").alias("value"), F.col("pick.title").alias("title"),
    )


def vo2max_trend(activities: DataFrame, months: int = 6, as_of=AS_OF) -> DataFrame:
    """Every VO2max estimate since as_of − 31 × months days; later dates count too."""
    since = as_date(as_of) - dt.timedelta(days=31 * months)
    return activities.where(
        F.col("vo2max_estimate").isNotNull() & (F.col("date") >= F.lit(since))
    ).select(A, "id", "date", "vo2max_estimate", "sport_type")


def training_load(activities: DataFrame, weeks: int = 4, platform="all", as_of=AS_OF) -> DataFrame:
    """Weekly count, load and duration since as_of − 7 × weeks days, with no upper bound.

    ``weeks=None`` reports the whole history.
    """
    rows = activities.where(platform_matches(F.col("platform"), platform))
    if weeks is not None:
        rows = rows.where(F.col("date") >= F.lit(as_date(as_of) - dt.timedelta(days=7 * weeks)))
    return _weekly_totals(rows.withColumn("week", week_start(F.col("date"))))


def _weekly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(A, "week").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("training_load"), F.lit(0.0)).alias("total_load"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).cast("bigint").alias("total_duration_sec"),
    )


def weekly_load_deduped(flagged: DataFrame) -> DataFrame:
    """Weekly load over the whole history, each workout counted once.

    ``flagged`` is the activities table with the dedup ``removed`` flag
    (``cadence.operators.dedup.flag_removed``).  One row per athlete and week with any activities
    row; ``removed`` counts the duplicates dropped that week.  Rows dated 1970-01-01 form their own
    week.
    """
    kept = ~F.col("removed")
    return flagged.withColumn("week", week_start(F.col("date"))).groupBy(A, "week").agg(
        F.count_if(kept).alias("activities"),
        F.coalesce(F.sum(F.when(kept, F.col("training_load"))), F.lit(0.0)).alias("total_load"),
        F.coalesce(F.sum(F.when(kept, F.col("duration_sec"))), F.lit(0)).cast("bigint").alias("total_duration_sec"),
        F.count_if(F.col("removed")).alias("removed"),
    )


def weekly_load_by_platform(deduplicated: DataFrame) -> DataFrame:
    """Weekly load per athlete and platform from the deduplicated activities, and its share of the athlete's week.

    A workout that two platforms recorded counts for the one whose row was kept.  The share is NULL in a week
    without load.
    """
    rows = deduplicated.groupBy(A, week_start(F.col("date")).alias("week"), "platform").agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("training_load"), F.lit(0.0)).alias("total_load"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).cast("bigint").alias("total_duration_sec"),
    )
    # One row per platform is left of each week here.
    week = F.sum("total_load").over(Window.partitionBy(A, "week"))
    return rows.withColumn("load_share", F.when(week != 0, F.col("total_load") / week))


BY_SPORT_TYPE = "array<struct<sport_type:string,count:bigint,duration_sec:bigint>>"


def _week_report(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Totals and the per-sport breakdown per ``keys``; sports are aggregated first, then rolled up."""
    per_sport = rows.groupBy(*keys, "sport_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("duration_sec").cast("bigint").alias("sport_duration"),
        F.sum("distance_m").alias("sport_distance"),
        F.sum("training_load").alias("sport_load"),
        F.sum("elevation_gain_m").alias("sport_elevation"),
    )
    entry = F.struct(
        (-F.coalesce(F.col("sport_duration"), F.lit(0))).alias("k1"),
        F.col("sport_type").isNull().alias("k2"),
        F.col("sport_type").alias("k3"),
        F.col("count").alias("count"),
        F.coalesce(F.col("sport_duration"), F.lit(0)).cast("bigint").alias("duration_sec"),
    )
    return per_sport.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("activities"),
        F.coalesce(F.sum("sport_duration"), F.lit(0)).cast("bigint").alias("total_duration_sec"),
        F.coalesce(F.sum("sport_distance"), F.lit(0.0)).alias("total_distance_m"),
        F.coalesce(F.sum("sport_load"), F.lit(0.0)).alias("total_load"),
        F.coalesce(F.sum("sport_elevation"), F.lit(0.0)).alias("total_elevation_m"),
        F.transform(
            F.sort_array(F.collect_list(entry)),
            lambda e: F.struct(
                e["k3"].alias("sport_type"), e["count"].alias("count"), e["duration_sec"].alias("duration_sec")
            ),
        ).alias("by_sport"),
    )


def _zero_filled(grid: DataFrame, report: DataFrame, keys: list[str]) -> DataFrame:
    return grid.join(report, keys, "left").select(
        *keys,
        F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce("total_duration_sec", F.lit(0)).cast("bigint").alias("total_duration_sec"),
        F.coalesce("total_distance_m", F.lit(0.0)).alias("total_distance_m"),
        F.coalesce("total_load", F.lit(0.0)).alias("total_load"),
        F.coalesce("total_elevation_m", F.lit(0.0)).alias("total_elevation_m"),
        F.coalesce("by_sport", F.array().cast(BY_SPORT_TYPE)).alias("by_sport"),
    )


def weekly_summary(activities: DataFrame, athletes: DataFrame, week_offset: int = 0, as_of=AS_OF) -> DataFrame:
    """Totals of one Monday–Sunday week per athlete with a per-sport breakdown; zeros when idle."""
    as_of = as_date(as_of)
    monday = as_of - dt.timedelta(days=as_of.weekday()) + dt.timedelta(days=7 * week_offset)
    rows = activities.where(F.col("date").between(F.lit(monday), F.lit(monday + dt.timedelta(days=6))))
    report = _week_report(rows.withColumn("week", F.lit(monday)), [A, "week"])
    grid = athletes.select(A, F.lit(monday).alias("week"))
    return _zero_filled(grid, report, [A, "week"])


def weekly_report_history(activities: DataFrame, athletes: DataFrame,
                          earliest=None, latest=None) -> DataFrame:
    """The weekly summary of every athlete for every week of the history.

    Weeks run from the week of the earliest activity on or after 2010-01-01 to the week of the
    latest.  The two bounds are one small aggregate; the athlete × week grid is generated per
    athlete with ``sequence`` instead of a cross join.
    """
    rows = activities.where(F.col("date") >= F.lit(dt.date(2010, 1, 1)))
    if earliest is None or latest is None:
        bounds = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        earliest, latest = bounds["lo"], bounds["hi"]
    if earliest is None:
        return _zero_filled(
            athletes.select(A, F.lit(None).cast("date").alias("week")).where(F.lit(False)),
            _week_report(rows.withColumn("week", week_start(F.col("date"))), [A, "week"]),
            [A, "week"],
        )
    lo = earliest - dt.timedelta(days=earliest.weekday())
    hi = latest - dt.timedelta(days=latest.weekday())
    grid = athletes.select(A, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    report = _week_report(rows.withColumn("week", week_start(F.col("date"))), [A, "week"])
    return _zero_filled(grid, report, [A, "week"])


def sport_breakdown(activities: DataFrame, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Per athlete and sport (NULL is a sport): count, duration, distance, mean heart rate."""
    return _filtered(activities, date_from, date_to).groupBy(A, "sport_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("duration_sec"), F.lit(0)).cast("bigint").alias("total_duration_sec"),
        F.coalesce(F.sum("distance_m"), F.lit(0.0)).alias("total_distance_m"),
        round_half_away(F.avg("avg_hr")).alias("avg_hr"),
    )


PLATFORM_METRICS = {
    "activities": lambda: F.count(F.lit(1)).cast("double"),
    "hr": lambda: round_half_away(F.avg("avg_hr")),
    "distance": lambda: round_half_away(F.sum("distance_m")),
}


def compare_platforms(activities: DataFrame, metric: str = "activities", date_from=HISTORY_FROM,
                      date_to=HISTORY_TO) -> DataFrame:
    """One value per athlete and platform: activity count, mean heart rate or total distance."""
    if metric not in PLATFORM_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(PLATFORM_METRICS)}")
    return _filtered(activities, date_from, date_to).groupBy(A, "platform").agg(
        PLATFORM_METRICS[metric]().alias("value")
    )


def cohort_load_percentiles(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of athletes' weekly load, per week.

    Weekly loads come from the per-athlete weekly totals; the percentile sketch merges partial
    aggregates, so no week's values are ever gathered in one place.
    """
    weekly = training_load(activities, weeks=None)
    q = F.percentile_approx("total_load", [0.1, 0.5, 0.9], accuracy)
    return weekly.groupBy("week").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "week", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def daily_active_athletes_approx(activities: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct athletes per day and platform, from mergeable HLL sketches.

    With ``lg_config_k=14`` the sketch is exact for small counts and within about 1% otherwise.
    The per-group sketches are built map-side and merged after the shuffle.
    """
    return activities.groupBy("date", "platform").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(A), lg_config_k)).alias("athletes")
    )
