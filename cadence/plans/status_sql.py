"""Check SQL (DuckDB dialect) for the bookkeeping views."""

TABLE_STATS_SQL = """
WITH s AS (
  SELECT athlete_id, 'activities' AS table_name, count(*) AS rows, min(date) AS earliest, max(date) AS latest
  FROM activities GROUP BY ALL
  UNION ALL SELECT athlete_id, 'sleep', count(*), min(date), max(date) FROM sleep GROUP BY ALL
  UNION ALL SELECT athlete_id, 'hrv', count(*), min(date), max(date) FROM hrv GROUP BY ALL
  UNION ALL SELECT athlete_id, 'body_metrics', count(*), min(date), max(date) FROM body_metrics GROUP BY ALL
)
SELECT a.athlete_id, t.table_name, coalesce(s.rows, 0)::BIGINT AS rows, s.earliest, s.latest
FROM athletes a
CROSS JOIN (VALUES ('activities'), ('sleep'), ('hrv'), ('body_metrics')) t(table_name)
LEFT JOIN s ON s.athlete_id = a.athlete_id AND s.table_name = t.table_name
"""

RECORD_SYNC_CTE = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY athlete_id, platform
      ORDER BY last_sync_at DESC, last_sync_from DESC NULLS LAST, records_added DESC NULLS LAST,
               status DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
    FROM sync_log)
  WHERE rn = 1
)
"""

RECORD_SYNC_SQL = RECORD_SYNC_CTE + """
SELECT athlete_id, platform, last_sync_at, last_sync_from, records_added, status, error_message FROM latest
"""

SYNC_STATUS_SQL = RECORD_SYNC_CTE + """
SELECT l.athlete_id, l.platform, l.last_sync_at, l.last_sync_from, l.records_added, l.status, l.error_message,
       coalesce(c.n, 0)::BIGINT AS activity_count
FROM latest l
LEFT JOIN (SELECT athlete_id, platform, count(*) AS n FROM activities GROUP BY ALL) c USING (athlete_id, platform)
"""
