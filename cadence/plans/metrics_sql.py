"""Check SQL (DuckDB dialect) for the metric series, trends and correlations.

Built from one definition per metric, like the Spark registry, at the jobs' default parameters.
"""

from cadence.operators.dedup_sql import DEDUP_CTE

# name -> (view, aggregate over that view's rows); activity metrics read the deduplicated view.
METRIC_SQL = {
    "sleep_score": ("sleep", "avg(score)"),
    "sleep_duration": ("sleep", "avg(duration_min)"),
    "hrv": ("hrv", "avg(rmssd)"),
    "hrv_score": ("hrv", "avg(hrv_score)"),
    "body_battery": ("hrv", "avg(body_battery_end)"),
    "training_load": ("dedup", "sum(training_load)"),
    "distance": ("dedup", "sum(distance_m)"),
    "duration": ("dedup", "sum(duration_sec)"),
    "avg_hr": ("dedup", "avg(avg_hr)"),
    "stress": ("body_metrics", "avg(stress_avg)"),
    "weight": ("body_metrics", "avg(weight_kg)"),
}
_RANGE = "date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'"


def _daily(name: str, cte: str) -> str:
    view, agg = METRIC_SQL[name]
    return (f"{cte} AS (SELECT athlete_id, date, ({agg})::DOUBLE AS value FROM {view} "
            f"WHERE {_RANGE} GROUP BY ALL HAVING ({agg}) IS NOT NULL)")


DAILY_SERIES_SQL = DEDUP_CTE + ", " + _daily("training_load", "ds") + " SELECT * FROM ds"

CORRELATION_POINTS_SQL = DEDUP_CTE + ", " + _daily("sleep_score", "a") + ", " + _daily("hrv", "b") + """
SELECT a.athlete_id, a.date, a.value AS value_a, b.value AS value_b FROM a JOIN b USING (athlete_id, date)
"""

_PEARSON = """CASE WHEN count(*) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0
            THEN round(covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), 4) END"""

CORRELATE_SQL = DEDUP_CTE + ", " + _daily("sleep_score", "a") + ", " + _daily("hrv", "b") + f"""
, p AS (SELECT a.athlete_id, a.value AS x, b.value AS y FROM a JOIN b USING (athlete_id, date)),
st AS (SELECT athlete_id, count(*) AS n, {_PEARSON.format(x="x", y="y")} AS correlation FROM p GROUP BY ALL)
SELECT t.athlete_id, coalesce(st.n, 0)::BIGINT AS n, st.correlation
FROM athletes t LEFT JOIN st USING (athlete_id)
"""


def _matrix_sql() -> str:
    names = list(METRIC_SQL)
    ctes = [_daily(n, f"m_{n}") for n in names]
    branches = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            branches.append(
                f"SELECT x.athlete_id, '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS n, "
                f"{_PEARSON.format(x='x.value', y='y.value')} AS correlation "
                f"FROM m_{a} x JOIN m_{b} y USING (athlete_id, date) GROUP BY ALL"
            )
    pairs = ", ".join(f"('{a}', '{b}')" for i, a in enumerate(names) for b in names[i + 1:])
    return (
        DEDUP_CTE + ", " + ", ".join(ctes)
        + ", st AS (" + " UNION ALL ".join(branches) + ")"
        + f", metric_pairs(metric_a, metric_b) AS (VALUES {pairs})"
        + " SELECT t.athlete_id, p.metric_a, p.metric_b, coalesce(st.n, 0)::BIGINT AS n, st.correlation"
        + " FROM athletes t CROSS JOIN metric_pairs p"
        + " LEFT JOIN st ON st.athlete_id = t.athlete_id AND st.metric_a = p.metric_a AND st.metric_b = p.metric_b"
    )


CORRELATION_MATRIX_SQL = _matrix_sql()

METRIC_TREND_SQL = DEDUP_CTE + f"""
SELECT athlete_id, date_trunc('week', date)::DATE AS period, avg(rmssd)::DOUBLE AS value
FROM hrv WHERE {_RANGE} GROUP BY ALL
"""


def _trend_all_sql() -> str:
    branches = [
        f"SELECT athlete_id, '{n}' AS metric, date_trunc('week', date)::DATE AS period, ({agg})::DOUBLE AS value "
        f"FROM {view} WHERE {_RANGE} GROUP BY ALL"
        for n, (view, agg) in METRIC_SQL.items()
    ]
    return DEDUP_CTE + " " + " UNION ALL ".join(branches)


METRIC_TREND_ALL_SQL = _trend_all_sql()
