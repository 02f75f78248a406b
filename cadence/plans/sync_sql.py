"""Check SQL (DuckDB dialect) for the per-platform sync status of a landing batch."""

SYNC_ERROR_REPORT_SQL = """
WITH present AS (SELECT DISTINCT athlete_id, platform FROM landing),
auth AS (
  SELECT athlete_id, platform, arg_min(error, fetched_at::VARCHAR || lpad(seq::VARCHAR, 20, '0')) AS auth_error
  FROM landing WHERE dataset = 'auth' GROUP BY ALL
),
failed AS (
  SELECT athlete_id, platform, unnest(
           CASE WHEN platform = 'garmin' AND dataset = 'activities' THEN ['activities']
                WHEN platform = 'strava' AND dataset = 'activities' THEN ['activities']
                WHEN platform = 'google_fit' AND dataset = 'sessions' THEN ['activities', 'sleep']
                WHEN platform = 'suunto' AND dataset = 'workouts' THEN ['activities']
                WHEN platform = 'google_fit' AND dataset = 'weight' THEN ['body_metrics']
                ELSE [] END) AS kind,
         coalesce(error, 'invalid JSON') AS message, fetched_at, seq
  FROM landing
  WHERE dataset <> 'auth' AND (error IS NOT NULL OR payload IS NULL OR NOT json_valid(payload))
),
per_kind AS (
  SELECT athlete_id, platform, kind,
         arg_min(message, fetched_at::VARCHAR || lpad(seq::VARCHAR, 20, '0')) AS message
  FROM failed GROUP BY ALL
),
joined AS (
  SELECT athlete_id, platform,
         string_agg(kind || ': ' || message, '; ' ORDER BY
           CASE kind WHEN 'activities' THEN 1 WHEN 'sleep' THEN 2 WHEN 'hrv' THEN 3 ELSE 4 END) AS kind_errors
  FROM per_kind GROUP BY ALL
)
SELECT p.athlete_id, p.platform,
       CASE WHEN coalesce(a.auth_error, j.kind_errors) IS NOT NULL THEN 'error' ELSE 'ok' END AS status,
       coalesce(a.auth_error, j.kind_errors) AS error_message
FROM present p
LEFT JOIN auth a USING (athlete_id, platform)
LEFT JOIN joined j USING (athlete_id, platform)
"""
