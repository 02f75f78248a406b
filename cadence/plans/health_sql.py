"""Check SQL (DuckDB dialect) for the sleep, HRV and recovery views at their default parameters."""

LIST_SLEEP_SQL = "SELECT * FROM sleep WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'"

LIST_HRV_SQL = "SELECT * FROM hrv WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'"

BODY_BATTERY_TREND_SQL = """
SELECT athlete_id, id, date, body_battery_start, body_battery_end FROM hrv
WHERE date BETWEEN DATE '2023-01-02' AND DATE '2024-12-29'
  AND (body_battery_start IS NOT NULL OR body_battery_end IS NOT NULL)
"""

DAY_SPINE_SQL = """
SELECT a.athlete_id, d.day::DATE AS date
FROM athletes a, generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2024-12-29', INTERVAL 1 DAY) d(day)
"""

RECOVERY_STATUS_SQL = """
WITH h AS (
  SELECT athlete_id, arg_min({'rmssd': rmssd, 'hrv_score': hrv_score, 'bs': body_battery_start,
                              'be': body_battery_end}, id) AS r
  FROM hrv WHERE date = DATE '2024-12-29' GROUP BY ALL
),
s AS (SELECT athlete_id, arg_min({'score': score, 'duration_min': duration_min}, id) AS r
      FROM sleep WHERE date = DATE '2024-12-29' GROUP BY ALL),
b AS (SELECT athlete_id, arg_min({'stress_avg': stress_avg, 'weight_kg': weight_kg}, id) AS r
      FROM body_metrics WHERE date = DATE '2024-12-29' GROUP BY ALL)
SELECT a.athlete_id, DATE '2024-12-29' AS date, h.r.rmssd AS rmssd, h.r.hrv_score AS hrv_score,
       h.r.bs AS body_battery_start, h.r.be AS body_battery_end, s.r.score AS sleep_score,
       s.r.duration_min AS duration_min, b.r.stress_avg AS stress_avg, b.r.weight_kg AS weight_kg
FROM athletes a
LEFT JOIN h USING (athlete_id) LEFT JOIN s USING (athlete_id) LEFT JOIN b USING (athlete_id)
"""

RECOVERY_COMPOSITE_CTE = """
WITH h AS (
  SELECT athlete_id, date, arg_min({'hs': hrv_score, 'be': body_battery_end}, id) AS r
  FROM hrv WHERE date BETWEEN DATE '__LO__' AND DATE '__HI__' GROUP BY ALL
),
s AS (SELECT athlete_id, date, arg_min(score, id) AS sleep_score
      FROM sleep WHERE date BETWEEN DATE '__LO__' AND DATE '__HI__' GROUP BY ALL),
j AS (
  SELECT coalesce(h.athlete_id, s.athlete_id) AS athlete_id, coalesce(h.date, s.date) AS date,
         h.r.hs AS hrv_score, h.r.be AS body_battery_end, s.sleep_score
  FROM h FULL JOIN s ON h.athlete_id = s.athlete_id AND h.date = s.date
),
composite AS (
  SELECT *,
    ((hrv_score IS NOT NULL)::INT + (body_battery_end IS NOT NULL)::INT + (sleep_score IS NOT NULL)::INT) AS n_scores,
    CASE WHEN ((hrv_score IS NOT NULL)::INT + (body_battery_end IS NOT NULL)::INT + (sleep_score IS NOT NULL)::INT) >= 2
         THEN (coalesce(hrv_score, 0) + coalesce(body_battery_end, 0) + coalesce(sleep_score, 0))::DOUBLE
              / ((hrv_score IS NOT NULL)::INT + (body_battery_end IS NOT NULL)::INT + (sleep_score IS NOT NULL)::INT)
    END AS composite
  FROM j
)
"""

RECOVERY_COMPOSITE_SQL = RECOVERY_COMPOSITE_CTE.replace("__LO__", "2023-01-02").replace("__HI__", "2024-12-29") + """
SELECT athlete_id, date, hrv_score, body_battery_end, sleep_score, n_scores, composite FROM composite
"""
