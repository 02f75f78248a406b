"""Check SQL (DuckDB dialect) for the coaching analyses at their default parameters."""

from cadence.operators.dedup_sql import DEDUP_CTE
from cadence.plans.health_sql import RECOVERY_COMPOSITE_CTE

ROLLING_LOAD_SQL = DEDUP_CTE + """
, daily AS (SELECT athlete_id, date, coalesce(sum(training_load), 0)::DOUBLE AS daily_load FROM dedup GROUP BY ALL),
spine AS (
  SELECT a.athlete_id, d.day::DATE AS date
  FROM athletes a, generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-29', INTERVAL 1 DAY) d(day)
)
SELECT s.athlete_id, s.date, coalesce(d.daily_load, 0)::DOUBLE AS daily_load,
       coalesce((SELECT sum(x.daily_load) FROM daily x
                 WHERE x.athlete_id = s.athlete_id AND x.date BETWEEN s.date - INTERVAL 6 DAY AND s.date), 0)::DOUBLE
         AS rolling_load
FROM spine s LEFT JOIN daily d USING (athlete_id, date)
"""

LOAD_SPIKES_SQL = DEDUP_CTE + """
, weekly AS (SELECT athlete_id, date_trunc('week', date)::DATE AS week, coalesce(sum(training_load), 0)::DOUBLE AS load
             FROM dedup GROUP BY ALL),
grid AS (
  SELECT a.athlete_id, w.week::DATE AS week
  FROM athletes a, generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-23', INTERVAL 7 DAY) w(week)
),
j AS (
  SELECT g.athlete_id, g.week, coalesce(c.load, 0)::DOUBLE AS load, coalesce(p.load, 0)::DOUBLE AS prev_load
  FROM grid g
  LEFT JOIN weekly c ON c.athlete_id = g.athlete_id AND c.week = g.week
  LEFT JOIN weekly p ON p.athlete_id = g.athlete_id AND p.week = g.week - INTERVAL 7 DAY
)
SELECT athlete_id, week, load, prev_load,
       CASE WHEN prev_load <> 0 THEN (load - prev_load) / prev_load END AS change,
       coalesce(CASE WHEN prev_load <> 0 THEN (load - prev_load) / prev_load END > 0.2, false) AS spike
FROM j
"""

POOR_SLEEP_STREAKS_CTE = """
WITH daily AS (SELECT athlete_id, date, avg(score)::DOUBLE AS value FROM sleep GROUP BY ALL HAVING avg(score) IS NOT NULL),
poor AS (SELECT *, date - (row_number() OVER (PARTITION BY athlete_id ORDER BY date))::INTEGER AS run
         FROM daily WHERE value < 60),
streaks AS (
  SELECT athlete_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days, avg(value) AS avg_score
  FROM poor GROUP BY athlete_id, run HAVING count(*) >= 3
)
"""

POOR_SLEEP_STREAKS_SQL = POOR_SLEEP_STREAKS_CTE + "SELECT * FROM streaks"

METRIC_ANOMALIES_SQL = DEDUP_CTE + """
, series AS (
  SELECT athlete_id, 'avg_hr' AS metric, date, avg(avg_hr)::DOUBLE AS value FROM dedup GROUP BY ALL HAVING avg(avg_hr) IS NOT NULL
  UNION ALL
  SELECT athlete_id, 'hrv', date, avg(rmssd)::DOUBLE FROM hrv GROUP BY ALL HAVING avg(rmssd) IS NOT NULL
  UNION ALL
  SELECT athlete_id, 'body_battery', date, avg(body_battery_end)::DOUBLE FROM hrv GROUP BY ALL
  HAVING avg(body_battery_end) IS NOT NULL
),
base AS (
  SELECT *,
    avg(value) OVER w AS baseline_mean, stddev_samp(value) OVER w AS baseline_sd, count(value) OVER w AS baseline_n
  FROM series
  WINDOW w AS (PARTITION BY athlete_id, metric ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT athlete_id, metric, date, value, baseline_mean, baseline_sd, baseline_n::INTEGER AS baseline_n
FROM base
WHERE baseline_n >= 7
  AND CASE WHEN metric = 'avg_hr' THEN value > baseline_mean + 2 * baseline_sd
           ELSE value < baseline_mean - 2 * baseline_sd END
"""

RACE_READINESS_SQL = DEDUP_CTE + """
, weekly AS (
  SELECT athlete_id, date_trunc('week', date)::DATE AS week,
         max(CASE WHEN sport_type = 'running' THEN distance_m END) AS longest_run_m,
         sum(elevation_gain_m) AS climb_m, sum(distance_m) AS distance_m
  FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29' GROUP BY ALL
),
grid AS (
  SELECT a.athlete_id, w.week::DATE AS week
  FROM athletes a, generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-23', INTERVAL 7 DAY) w(week)
),
f AS (
  SELECT g.athlete_id, g.week, w.longest_run_m, coalesce(w.climb_m, 0)::DOUBLE AS climb_m,
         coalesce(w.distance_m, 0)::DOUBLE AS distance_m
  FROM grid g LEFT JOIN weekly w USING (athlete_id, week)
)
SELECT athlete_id, week, longest_run_m,
       max(longest_run_m) OVER (PARTITION BY athlete_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS best_long_run_m,
       climb_m, distance_m,
       distance_m - lag(distance_m) OVER (PARTITION BY athlete_id ORDER BY week) AS distance_change_m
FROM f
"""

WEIGHT_VS_VOLUME_SQL = DEDUP_CTE + """
, wt AS (SELECT athlete_id, date_trunc('week', date)::DATE AS week, avg(weight_kg) AS mean_weight_kg
         FROM body_metrics WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29' GROUP BY ALL),
vol AS (SELECT athlete_id, date_trunc('week', date)::DATE AS week, sum(duration_sec) AS duration_sec
        FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29' GROUP BY ALL),
wk AS (
  SELECT coalesce(wt.athlete_id, vol.athlete_id) AS athlete_id, coalesce(wt.week, vol.week) AS week,
         wt.mean_weight_kg, vol.duration_sec, vol.athlete_id IS NOT NULL AS has_activity
  FROM wt FULL JOIN vol ON wt.athlete_id = vol.athlete_id AND wt.week = vol.week
)
SELECT wk.athlete_id, wk.week, wk.mean_weight_kg, wk.mean_weight_kg - p.mean_weight_kg AS weight_change_kg,
       coalesce(wk.duration_sec, 0)::BIGINT AS duration_sec
FROM wk LEFT JOIN wt p ON p.athlete_id = wk.athlete_id AND p.week = wk.week - INTERVAL 7 DAY
WHERE wk.mean_weight_kg IS NOT NULL OR wk.has_activity
"""

COACH_DAILY_BRIEF_SQL = RECOVERY_COMPOSITE_CTE.replace("__LO__", "2024-12-29").replace("__HI__", "2024-12-29") + DEDUP_CTE.replace(
    "WITH pairs AS", ", pairs AS", 1
) + """
, last AS (SELECT athlete_id, max(last_sync_at) AS last_sync_at FROM sync_log GROUP BY ALL),
roll AS (SELECT athlete_id, coalesce(sum(training_load), 0)::DOUBLE AS rolling_load FROM dedup
         WHERE date BETWEEN DATE '2024-12-23' AND DATE '2024-12-29' GROUP BY ALL),
wk AS (SELECT athlete_id, coalesce(sum(training_load) FILTER (WHERE date >= DATE '2024-12-23'), 0) AS load,
              coalesce(sum(training_load) FILTER (WHERE date < DATE '2024-12-23'), 0) AS prev_load
       FROM dedup WHERE date BETWEEN DATE '2024-12-16' AND DATE '2024-12-29' GROUP BY ALL),
sdaily AS (SELECT athlete_id, date, avg(score)::DOUBLE AS value FROM sleep GROUP BY ALL HAVING avg(score) IS NOT NULL),
poor AS (SELECT *, date - (row_number() OVER (PARTITION BY athlete_id ORDER BY date))::INTEGER AS run
         FROM sdaily WHERE value < 60),
streaks AS (SELECT athlete_id, max(date) AS end_date, count(*)::INTEGER AS days FROM poor
            GROUP BY athlete_id, run HAVING count(*) >= 3)
SELECT a.athlete_id, l.last_sync_at,
       (l.last_sync_at IS NULL OR l.last_sync_at < TIMESTAMP '2024-12-28 00:00:00') AS stale,
       c.composite, coalesce(r.rolling_load, 0)::DOUBLE AS rolling_load,
       coalesce(CASE WHEN coalesce(w.prev_load, 0) <> 0 THEN (coalesce(w.load, 0) - w.prev_load) / w.prev_load END > 0.2,
                false) AS spike,
       coalesce(s.days, 0)::INTEGER AS poor_sleep_days
FROM athletes a
LEFT JOIN last l USING (athlete_id)
LEFT JOIN composite c ON c.athlete_id = a.athlete_id AND c.date = DATE '2024-12-29'
LEFT JOIN roll r USING (athlete_id)
LEFT JOIN wk w USING (athlete_id)
LEFT JOIN streaks s ON s.athlete_id = a.athlete_id AND s.end_date = DATE '2024-12-29'
"""

ACUTE_CHRONIC_RATIO_SQL = DEDUP_CTE + """
, daily AS (SELECT athlete_id, date, coalesce(sum(training_load), 0)::DOUBLE AS daily_load FROM dedup GROUP BY ALL),
spine AS (
  SELECT a.athlete_id, d.day::DATE AS date
  FROM athletes a, generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-29', INTERVAL 1 DAY) d(day)
),
sums AS (
  SELECT s.athlete_id, s.date,
         coalesce((SELECT sum(x.daily_load) FROM daily x WHERE x.athlete_id = s.athlete_id
                   AND x.date BETWEEN s.date - INTERVAL 6 DAY AND s.date), 0)::DOUBLE AS acute_load,
         coalesce((SELECT sum(x.daily_load) FROM daily x WHERE x.athlete_id = s.athlete_id
                   AND x.date BETWEEN s.date - INTERVAL 27 DAY AND s.date), 0)::DOUBLE * 7.0 / 28 AS chronic_load
  FROM spine s
)
SELECT athlete_id, date, acute_load, chronic_load,
       CASE WHEN chronic_load <> 0 THEN acute_load / chronic_load END AS ratio
FROM sums
"""
