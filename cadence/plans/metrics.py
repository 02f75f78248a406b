"""Named daily metrics, their trends and their correlations.

A metric is an aggregate over one table; the registry below is the single definition used by the
daily series, the trends, the correlations and the anomaly detection.  Activity metrics read the
deduplicated activities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import date_in, month_start, round4_like_python, week_start
from cadence.plans.defaults import HISTORY_FROM, HISTORY_TO, as_date

A = "athlete_id"


@dataclass(frozen=True)
class Metric:
    name: str
    table: str
    aggregate: str
    column: str

    def expr(self) -> Column:
        c = F.col(self.column).cast("double")
        return F.avg(c) if self.aggregate == "avg" else F.sum(c)


# The eleven metrics, in their listed order: table, aggregate, column.
METRICS = {
    m.name: m
    for m in (
        Metric("sleep_score", "sleep", "avg", "score"),
        Metric("sleep_duration", "sleep", "avg", "duration_min"),
        Metric("hrv", "hrv", "avg", "rmssd"),
        Metric("hrv_score", "hrv", "avg", "hrv_score"),
        Metric("body_battery", "hrv", "avg", "body_battery_end"),
        Metric("training_load", "activities", "sum", "training_load"),
        Metric("distance", "activities", "sum", "distance_m"),
        Metric("duration", "activities", "sum", "duration_sec"),
        Metric("avg_hr", "activities", "avg", "avg_hr"),
        Metric("stress", "body_metrics", "avg", "stress_avg"),
        Metric("weight", "body_metrics", "avg", "weight_kg"),
    )
}
METRIC_ORDER = list(METRICS)
GRANULARITIES = ("day", "week", "month")


def metric(name: str) -> Metric:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; expected one of {METRIC_ORDER}")
    return METRICS[name]


def _period(granularity: str) -> Column:
    if granularity == "day":
        return F.col("date")
    if granularity == "week":
        return week_start(F.col("date"))
    if granularity == "month":
        return month_start(F.col("date"))
    raise ValueError(f"unknown granularity {granularity!r}; expected one of {list(GRANULARITIES)}")


def daily_series(tables: dict[str, DataFrame], name: str, date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """One value per athlete and day over all platforms; days whose value is NULL are left out.

    ``tables`` maps table names to DataFrames; ``activities`` must be the deduplicated view.
    """
    m = metric(name)
    rows = tables[m.table].where(date_in(F.col("date"), as_date(date_from), as_date(date_to)))
    return rows.groupBy(A, "date").agg(m.expr().alias("value")).where(F.col("value").isNotNull())


def correlation_points(tables: dict[str, DataFrame], metric_a: str, metric_b: str,
                       date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Paired daily values of two metrics on the days both have one."""
    a = daily_series(tables, metric_a, date_from, date_to).withColumnRenamed("value", "value_a")
    b = daily_series(tables, metric_b, date_from, date_to).withColumnRenamed("value", "value_b")
    return a.join(b, [A, "date"], "inner").select(A, "date", "value_a", "value_b")


def pearson(x: Column, y: Column) -> Column:
    """Population covariance over the product of population standard deviations, to 4 decimals.

    NULL when fewer than two points or either variance is 0 (``corr`` would raise instead).
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2, round4_like_python(r))


def correlate(tables: dict[str, DataFrame], athletes: DataFrame, metric_a: str, metric_b: str,
              date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Pearson correlation of two daily metrics per athlete, with the number of paired days."""
    pts = correlation_points(tables, metric_a, metric_b, date_from, date_to)
    stats = pts.groupBy(A).agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("value_a"), F.col("value_b")).alias("correlation")
    )
    return athletes.select(A).join(stats, A, "left").select(
        A, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "correlation"
    )


def daily_metrics_wide(tables: dict[str, DataFrame], date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """All eleven daily metrics side by side, one row per athlete and day with any of them.

    Each table is aggregated once by (athlete, day) for all of its metrics, and the four results are
    full-outer joined on the same key, so the joins reuse the aggregation's partitioning.
    """
    parts = []
    for table in ("sleep", "hrv", "activities", "body_metrics"):
        ms = [m for m in METRICS.values() if m.table == table]
        rows = tables[table].where(date_in(F.col("date"), as_date(date_from), as_date(date_to)))
        parts.append(rows.groupBy(A, "date").agg(*[m.expr().alias(m.name) for m in ms]))
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.join(p, [A, "date"], "full")
    return wide


def correlation_matrix(tables: dict[str, DataFrame], athletes: DataFrame,
                       date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """Correlation and paired-day count for each of the 55 metric pairs, per athlete.

    Each athlete-day of the wide daily table yields one (pair, x, y) row per pair of metrics both
    present that day; one grouping by (athlete, pair) then computes every pair's statistics with
    four aggregates, merged map-side before the shuffle.
    """
    wide = daily_metrics_wide(tables, date_from, date_to)
    pairs = [(a, b) for i, a in enumerate(METRIC_ORDER) for b in METRIC_ORDER[i + 1:]]
    points = F.filter(
        F.array(*[
            F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).alias("x"), F.col(b).alias("y"))
            for a, b in pairs
        ]),
        lambda p: p["x"].isNotNull() & p["y"].isNotNull(),
    )
    long = wide.select(A, F.explode(points).alias("p")).select(A, "p.*")
    stats = long.groupBy(A, "metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("correlation")
    )
    grid = athletes.select(A, F.explode(F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b")) for a, b in pairs
    ])).alias("p")).select(A, "p.*")
    return grid.join(stats, [A, "metric_a", "metric_b"], "left").select(
        A, "metric_a", "metric_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "correlation"
    )


def metric_trend(tables: dict[str, DataFrame], name: str, granularity: str = "week",
                 date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """A metric per athlete and period, aggregated over raw rows; NULL periods are kept."""
    m = metric(name)
    period = _period(granularity)
    rows = tables[m.table].where(date_in(F.col("date"), as_date(date_from), as_date(date_to)))
    return rows.groupBy(A, period.alias("period")).agg(m.expr().alias("value"))


def metric_trend_all(tables: dict[str, DataFrame], granularity: str = "week",
                     date_from=HISTORY_FROM, date_to=HISTORY_TO) -> DataFrame:
    """All eleven metrics per athlete and period in one long table.

    Each table is grouped once for all of its metrics; the wide rows are unpivoted.
    """
    period = _period(granularity)
    out = None
    for table in ("sleep", "hrv", "activities", "body_metrics"):
        ms = [m for m in METRICS.values() if m.table == table]
        rows = tables[table].where(date_in(F.col("date"), as_date(date_from), as_date(date_to)))
        grouped = rows.groupBy(A, period.alias("period")).agg(*[m.expr().alias(m.name) for m in ms])
        long = grouped.select(
            A, "period",
            F.explode(F.array(*[F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("value")) for m in ms])).alias("x"),
        ).select(A, "x.metric", "period", "x.value")
        out = long if out is None else out.unionByName(long)
    return out
