"""Check SQL (DuckDB dialect) for the activity reports at their default parameters.

Used by the tests to check the Spark jobs; each constant is named for the report it computes.
"""

from cadence.operators.dedup_sql import DEDUP_CTE

LIST_COLUMNS = (
    "athlete_id, id, platform, external_id, date, start_time, sport_type, title, duration_sec, distance_m, "
    "elevation_gain_m, avg_hr, max_hr, calories, avg_pace_sec_km, avg_power_w, training_load, vo2max_estimate"
)

LIST_ACTIVITIES_SQL = DEDUP_CTE + f"""
SELECT {LIST_COLUMNS} FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
"""

ACTIVITIES_PAGE_SQL = DEDUP_CTE + f"""
SELECT * FROM (
  SELECT {LIST_COLUMNS},
         row_number() OVER (PARTITION BY athlete_id
                            ORDER BY date DESC, start_time DESC NULLS LAST, id ASC)::INTEGER AS rank
  FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
) WHERE rank BETWEEN 1 AND 50
"""

ACTIVITY_TOTAL_SQL = DEDUP_CTE + """
SELECT a.athlete_id, coalesce(c.total, 0)::BIGINT AS total
FROM athletes a
LEFT JOIN (SELECT athlete_id, count(*) AS total FROM dedup
           WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29' GROUP BY ALL) c USING (athlete_id)
"""

PERSONAL_BESTS_SQL = DEDUP_CTE + """
, d AS (SELECT * FROM dedup WHERE sport_type = 'running'),
m AS (
  SELECT 'longest_distance' AS measure, athlete_id, id, date, distance_m::DOUBLE AS value, title, -distance_m::DOUBLE AS k
  FROM d WHERE distance_m IS NOT NULL
  UNION ALL
  SELECT 'fastest_pace', athlete_id, id, date, avg_pace_sec_km::DOUBLE, title, avg_pace_sec_km::DOUBLE
  FROM d WHERE avg_pace_sec_km IS NOT NULL AND distance_m >= 1000
  UNION ALL
  SELECT 'highest_max_hr', athlete_id, id, date, max_hr::DOUBLE, title, -max_hr::DOUBLE
  FROM d WHERE max_hr IS NOT NULL
  UNION ALL
  SELECT 'most_elevation', athlete_id, id, date, elevation_gain_m::DOUBLE, title, -elevation_gain_m::DOUBLE
  FROM d WHERE elevation_gain_m IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, measure ORDER BY k, date, id) AS rn FROM m)
SELECT a.athlete_id, ms.measure, r.id, r.date, r.value, r.title
FROM athletes a
CROSS JOIN (VALUES ('longest_distance'), ('fastest_pace'), ('highest_max_hr'), ('most_elevation')) ms(measure)
LEFT JOIN r ON r.athlete_id = a.athlete_id AND r.measure = ms.measure AND r.rn = 1
"""

VO2MAX_TREND_SQL = DEDUP_CTE + """
SELECT athlete_id, id, date, vo2max_estimate, sport_type FROM dedup
WHERE vo2max_estimate IS NOT NULL AND date >= DATE '2024-12-29' - INTERVAL 186 DAY
"""

TRAINING_LOAD_SQL = DEDUP_CTE + """
SELECT athlete_id, date_trunc('week', date)::DATE AS week, count(*) AS activities,
       coalesce(sum(training_load), 0)::DOUBLE AS total_load,
       coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec
FROM dedup WHERE date >= DATE '2024-12-01'
GROUP BY ALL
"""

_WEEK_REPORT = """
, per_sport AS (
  SELECT athlete_id, week, sport_type, count(*) AS cnt, sum(duration_sec) AS dur, sum(distance_m) AS dist,
         sum(training_load) AS load, sum(elevation_gain_m) AS elev
  FROM w GROUP BY ALL
),
rep AS (
  SELECT athlete_id, week, sum(cnt)::BIGINT AS activities, coalesce(sum(dur), 0)::BIGINT AS total_duration_sec,
         coalesce(sum(dist), 0)::DOUBLE AS total_distance_m, coalesce(sum(load), 0)::DOUBLE AS total_load,
         coalesce(sum(elev), 0)::DOUBLE AS total_elevation_m,
         list({'sport_type': sport_type, 'count': cnt::BIGINT, 'duration_sec': coalesce(dur, 0)::BIGINT}
              ORDER BY coalesce(dur, 0) DESC, sport_type ASC NULLS LAST) AS by_sport
  FROM per_sport GROUP BY ALL
)
SELECT g.athlete_id, g.week, coalesce(r.activities, 0)::BIGINT AS activities,
       coalesce(r.total_duration_sec, 0)::BIGINT AS total_duration_sec,
       coalesce(r.total_distance_m, 0)::DOUBLE AS total_distance_m,
       coalesce(r.total_load, 0)::DOUBLE AS total_load,
       coalesce(r.total_elevation_m, 0)::DOUBLE AS total_elevation_m,
       coalesce(r.by_sport, []) AS by_sport
FROM grid g LEFT JOIN rep r USING (athlete_id, week)
"""

WEEKLY_SUMMARY_SQL = DEDUP_CTE + """
, w AS (SELECT *, DATE '2024-12-23' AS week FROM dedup WHERE date BETWEEN DATE '2024-12-23' AND DATE '2024-12-29'),
grid AS (SELECT athlete_id, DATE '2024-12-23' AS week FROM athletes)
""" + _WEEK_REPORT

WEEKLY_REPORT_HISTORY_SQL = DEDUP_CTE + """
, w AS (SELECT *, date_trunc('week', date)::DATE AS week FROM dedup WHERE date >= DATE '2010-01-01'),
bounds AS (SELECT min(week) AS lo, max(week) AS hi FROM w),
grid AS (
  SELECT a.athlete_id, s.week::DATE AS week
  FROM athletes a, bounds b, generate_series(b.lo::TIMESTAMP, b.hi::TIMESTAMP, INTERVAL 7 DAY) s(week)
)
""" + _WEEK_REPORT

SPORT_BREAKDOWN_SQL = DEDUP_CTE + """
SELECT athlete_id, sport_type, count(*) AS count, coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec,
       coalesce(sum(distance_m), 0)::DOUBLE AS total_distance_m, round(avg(avg_hr))::DOUBLE AS avg_hr
FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
GROUP BY ALL
"""

COMPARE_PLATFORMS_SQL = DEDUP_CTE + """
SELECT athlete_id, platform, round(sum(distance_m))::DOUBLE AS value
FROM dedup WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
GROUP BY ALL
"""

COHORT_LOAD_PERCENTILES_SQL = DEDUP_CTE + """
, wk AS (
  SELECT athlete_id, date_trunc('week', date)::DATE AS week, coalesce(sum(training_load), 0)::DOUBLE AS total_load
  FROM dedup GROUP BY ALL
),
s AS (SELECT week, count(*) AS n, list_sort(list(total_load)) AS v FROM wk GROUP BY ALL)
SELECT week, n,
       v[greatest(1, ceil(0.1 * n))::BIGINT] AS p10,
       v[greatest(1, ceil(0.5 * n))::BIGINT] AS p50,
       v[greatest(1, ceil(0.9 * n))::BIGINT] AS p90
FROM s
"""

DAILY_ACTIVE_ATHLETES_APPROX_SQL = """
SELECT date, platform, count(DISTINCT athlete_id) AS athletes FROM activities GROUP BY ALL
"""
