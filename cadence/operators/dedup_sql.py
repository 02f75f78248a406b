"""Check SQL (DuckDB dialect) for the dedup jobs, used by the tests to check them.

``DEDUP_CTE`` defines ``pairs`` and ``dedup`` over the ``activities`` view; the other constants
select from it.
"""

_WITHIN_5PCT = """(
      g.{c} IS NULL OR s.{c} IS NULL OR (g.{c} = 0 AND s.{c} = 0)
      OR abs(g.{c}::DOUBLE - s.{c}::DOUBLE) / greatest(abs(g.{c}::DOUBLE), abs(s.{c}::DOUBLE)) <= 0.05)"""

DEDUP_CTE = f"""
WITH pairs AS (
  SELECT g.athlete_id, g.id AS garmin_id, s.id AS strava_id
  FROM activities g
  JOIN activities s
    ON g.athlete_id = s.athlete_id AND g.date = s.date AND g.sport_type IS NOT DISTINCT FROM s.sport_type
  WHERE g.platform = 'garmin' AND s.platform = 'strava'
    AND {_WITHIN_5PCT.format(c="duration_sec")}
    AND {_WITHIN_5PCT.format(c="distance_m")}
),
flagged AS (
  SELECT a.*,
         (a.platform = 'strava' AND EXISTS (
            SELECT 1 FROM pairs p WHERE p.athlete_id = a.athlete_id AND p.strava_id = a.id)) AS removed
  FROM activities a
),
dedup AS (
  SELECT * EXCLUDE (removed) FROM flagged WHERE NOT removed
)
"""

DUPLICATE_PAIRS_SQL = DEDUP_CTE + "SELECT athlete_id, garmin_id, strava_id FROM pairs"

DEDUP_ACTIVITIES_SQL = DEDUP_CTE + "SELECT * FROM dedup"

DEDUP_LINEAGE_SQL = DEDUP_CTE + """
, merged AS (
  SELECT athlete_id, garmin_id, max(strava_id) AS merged_strava_id FROM pairs GROUP BY ALL
)
SELECT m.athlete_id, m.garmin_id AS id, m.merged_strava_id,
       CASE WHEN json_valid(a.raw_json) AND json_type(a.raw_json::JSON) = 'OBJECT'
            THEN json_merge_patch(a.raw_json::JSON, json_object('merged_strava_id', m.merged_strava_id))
            ELSE json_object('merged_strava_id', m.merged_strava_id) END::VARCHAR AS raw_json
FROM merged m
JOIN activities a ON a.athlete_id = m.athlete_id AND a.id = m.garmin_id AND a.platform = 'garmin'
"""

WEEKLY_LOAD_DEDUPED_SQL = DEDUP_CTE + """
SELECT athlete_id, date_trunc('week', date)::DATE AS week,
       count(*) FILTER (WHERE NOT removed) AS activities,
       coalesce(sum(training_load) FILTER (WHERE NOT removed), 0)::DOUBLE AS total_load,
       coalesce(sum(duration_sec) FILTER (WHERE NOT removed), 0)::BIGINT AS total_duration_sec,
       count(*) FILTER (WHERE removed) AS removed
FROM flagged
GROUP BY ALL
"""
