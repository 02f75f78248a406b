"""Check SQL (DuckDB dialect) for the readiness reports at their default parameters."""

from cadence.operators.dedup_sql import DEDUP_CTE

SLEEP_DEBT_SQL = """
WITH daily AS (SELECT athlete_id, date, avg(duration_min)::DOUBLE AS v FROM sleep GROUP BY ALL HAVING avg(duration_min) IS NOT NULL)
SELECT d.athlete_id, d.date, (count(*) FILTER (p.date > d.date - 7))::INTEGER AS nights,
       sum(p.v) FILTER (p.date > d.date - 7) AS slept_min, median(p.v) AS median_min, nights * median_min - slept_min AS debt_min
FROM daily d JOIN daily p ON p.athlete_id = d.athlete_id AND p.date BETWEEN d.date - 27 AND d.date
GROUP BY d.athlete_id, d.date
"""

HRV_BASELINE_BANDS_SQL = """
WITH daily AS (SELECT athlete_id, date, avg(rmssd)::DOUBLE AS v FROM hrv GROUP BY ALL HAVING avg(rmssd) IS NOT NULL),
b AS (
  SELECT d.athlete_id, d.date, d.v AS hrv, avg(p.v) FILTER (p.date > d.date - 7) AS mean_7d, count(*)::INTEGER AS n_60d,
         CASE WHEN count(*) >= 7 THEN avg(p.v) - stddev_samp(p.v) END AS band_low,
         CASE WHEN count(*) >= 7 THEN avg(p.v) + stddev_samp(p.v) END AS band_high
  FROM daily d JOIN daily p ON p.athlete_id = d.athlete_id AND p.date BETWEEN d.date - 59 AND d.date
  GROUP BY d.athlete_id, d.date, d.v
)
SELECT *, CASE WHEN band_low IS NULL THEN NULL WHEN band_low - mean_7d >= 1e-6 THEN 'below'
               WHEN mean_7d - band_high >= 1e-6 THEN 'above' ELSE 'within' END AS status
FROM b
"""

LOAD_RECOVERY_LAG_SQL = DEDUP_CTE + """
, acts AS (SELECT athlete_id, date, coalesce(sum(training_load), 0)::DOUBLE AS load FROM dedup
           WHERE date >= DATE '2010-01-01' GROUP BY ALL),
span AS (SELECT athlete_id, unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
         FROM acts GROUP BY athlete_id),
loads AS (SELECT athlete_id, date, coalesce(load, 0) AS load FROM span LEFT JOIN acts USING (athlete_id, date)),
series AS (
  SELECT athlete_id, 'hrv' AS metric, date, avg(rmssd)::DOUBLE AS v FROM hrv GROUP BY ALL HAVING avg(rmssd) IS NOT NULL
  UNION ALL SELECT athlete_id, 'body_battery', date, avg(body_battery_end)::DOUBLE FROM hrv GROUP BY ALL
  HAVING avg(body_battery_end) IS NOT NULL
  UNION ALL SELECT athlete_id, 'sleep_score', date, avg(score)::DOUBLE FROM sleep GROUP BY ALL HAVING avg(score) IS NOT NULL
),
grid AS (SELECT athlete_id, metric, lag::INTEGER AS lag FROM athletes, (VALUES ('hrv'), ('body_battery'), ('sleep_score')) m(metric),
         range(8) l(lag)),
lagged AS (SELECT s.athlete_id, s.metric, g.lag, l.load, s.v FROM series s, (SELECT range::INTEGER AS lag FROM range(8)) g, loads l
          WHERE l.athlete_id = s.athlete_id AND l.date = s.date - g.lag)
SELECT g.athlete_id, g.metric, g.lag, count(p.v) AS n,
       CASE WHEN min(p.load) < max(p.load) AND min(p.v) < max(p.v)
            THEN covar_pop(p.load, p.v) / (stddev_pop(p.load) * stddev_pop(p.v)) END AS correlation
FROM grid g LEFT JOIN lagged p ON p.athlete_id = g.athlete_id AND p.metric = g.metric AND p.lag = g.lag
GROUP BY ALL
"""
