"""Each report job at sf0.01 must equal its check SQL run by DuckDB on the same files."""

import os

import pytest

from cadence.operators import dedup_sql
from cadence.plans import activities_sql, coaching_sql, health_sql, jobs, metrics_sql, readiness_sql, status_sql, sync_sql
from tests.compare import assert_same, duck

A = "athlete_id"
CASES = [
    ("duplicate_pairs", dedup_sql.DUPLICATE_PAIRS_SQL, [A, "garmin_id", "strava_id"]),
    ("dedup_activities", dedup_sql.DEDUP_ACTIVITIES_SQL, [A, "id"]),
    ("dedup_lineage", dedup_sql.DEDUP_LINEAGE_SQL, [A, "id"]),
    ("weekly_load_deduped", dedup_sql.WEEKLY_LOAD_DEDUPED_SQL, [A, "week"]),
    ("list_activities", activities_sql.LIST_ACTIVITIES_SQL, [A, "id"]),
    ("activities_page", activities_sql.ACTIVITIES_PAGE_SQL, [A, "id"]),
    ("activity_total", activities_sql.ACTIVITY_TOTAL_SQL, [A]),
    ("personal_bests", activities_sql.PERSONAL_BESTS_SQL, [A, "measure"]),
    ("vo2max_trend", activities_sql.VO2MAX_TREND_SQL, [A, "id"]),
    ("training_load", activities_sql.TRAINING_LOAD_SQL, [A, "week"]),
    ("weekly_summary", activities_sql.WEEKLY_SUMMARY_SQL, [A]),
    ("weekly_report_history", activities_sql.WEEKLY_REPORT_HISTORY_SQL, [A, "week"]),
    ("sport_breakdown", activities_sql.SPORT_BREAKDOWN_SQL, [A, "sport_type"]),
    ("compare_platforms", activities_sql.COMPARE_PLATFORMS_SQL, [A, "platform"]),
    ("cohort_load_percentiles", activities_sql.COHORT_LOAD_PERCENTILES_SQL, ["week"]),
    ("daily_active_athletes_approx", activities_sql.DAILY_ACTIVE_ATHLETES_APPROX_SQL, ["date", "platform"]),
    ("list_sleep", health_sql.LIST_SLEEP_SQL, [A, "id"]),
    ("list_hrv", health_sql.LIST_HRV_SQL, [A, "id"]),
    ("body_battery_trend", health_sql.BODY_BATTERY_TREND_SQL, [A, "id"]),
    ("day_spine", health_sql.DAY_SPINE_SQL, [A, "date"]),
    ("recovery_status", health_sql.RECOVERY_STATUS_SQL, [A]),
    ("recovery_composite", health_sql.RECOVERY_COMPOSITE_SQL, [A, "date"]),
    ("daily_series", metrics_sql.DAILY_SERIES_SQL, [A, "date"]),
    ("correlation_points", metrics_sql.CORRELATION_POINTS_SQL, [A, "date"]),
    ("correlate", metrics_sql.CORRELATE_SQL, [A]),
    ("correlation_matrix", metrics_sql.CORRELATION_MATRIX_SQL, [A, "metric_a", "metric_b"]),
    ("metric_trend", metrics_sql.METRIC_TREND_SQL, [A, "period"]),
    ("metric_trend_all", metrics_sql.METRIC_TREND_ALL_SQL, [A, "metric", "period"]),
    ("rolling_load", coaching_sql.ROLLING_LOAD_SQL, [A, "date"]),
    ("load_spikes", coaching_sql.LOAD_SPIKES_SQL, [A, "week"]),
    ("poor_sleep_streaks", coaching_sql.POOR_SLEEP_STREAKS_SQL, [A, "start_date"]),
    ("metric_anomalies", coaching_sql.METRIC_ANOMALIES_SQL, [A, "metric", "date"]),
    ("race_readiness", coaching_sql.RACE_READINESS_SQL, [A, "week"]),
    ("weight_vs_volume", coaching_sql.WEIGHT_VS_VOLUME_SQL, [A, "week"]),
    ("coach_daily_brief", coaching_sql.COACH_DAILY_BRIEF_SQL, [A]),
    ("table_stats", status_sql.TABLE_STATS_SQL, [A, "table_name"]),
    ("record_sync", status_sql.RECORD_SYNC_SQL, [A, "platform"]),
    ("sync_status", status_sql.SYNC_STATUS_SQL, [A, "platform"]),
    ("sync_error_report", sync_sql.SYNC_ERROR_REPORT_SQL, [A, "platform"]),
    ("acute_chronic_ratio", coaching_sql.ACUTE_CHRONIC_RATIO_SQL, [A, "date"]),
    ("sleep_debt", readiness_sql.SLEEP_DEBT_SQL, [A, "date"]),
    ("hrv_baseline_bands", readiness_sql.HRV_BASELINE_BANDS_SQL, [A, "date"]),
    ("load_recovery_lag", readiness_sql.LOAD_RECOVERY_LAG_SQL, [A, "metric", "lag"]),
]
TOLERANCE = {"correlate": 1.01e-4, "correlation_matrix": 1.01e-4}
JSON_COLUMNS = {"dedup_lineage": ("raw_json",)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, sql, key):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same(df, duck(root), sql, key=key, tol=TOLERANCE.get(name, 1e-6), json_columns=JSON_COLUMNS.get(name, ()))
