"""Runnable jobs over one warehouse folder.

Each job takes a Spark session and the folder holding the tables (``<name>.parquet``), runs one
analysis with its default parameters and returns the result DataFrame unevaluated.  Jobs that must
persist a table write it under the session's warehouse folder (see ``cadence.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence import session as sess
from cadence.functions.rules import date_in
from cadence.operators import dedup
from cadence.plans import activities as act
from cadence.plans import coaching, evenings, forecast, health, metrics, readiness, status
from cadence.plans.defaults import AS_OF, HISTORY_FROM, HISTORY_TO, as_date
from cadence.sources.tables import read_table


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    sess.configure(spark)
    return read_table(spark, root, name)


def deduplicated(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """The activities table without cross-platform duplicates, optionally for a date range only.

    Duplicate pairs never cross a day, so a date range can be applied before the dedup: a report
    over a few weeks reads and matches only those weeks, whatever the length of the history.
    """
    acts = _read(spark, root, "activities")
    if since is not None or until is not None:
        acts = acts.where(date_in(F.col("date"), as_date(since), as_date(until)))
    return dedup.dedup_activities(acts)


def metric_tables(spark: SparkSession, root: str, since=None, until=None) -> dict[str, DataFrame]:
    """The four fact tables for metric queries, activities deduplicated."""
    return {
        "activities": deduplicated(spark, root, since, until),
        "sleep": _read(spark, root, "sleep"),
        "hrv": _read(spark, root, "hrv"),
        "body_metrics": _read(spark, root, "body_metrics"),
    }


def write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and return the table read back."""
    path = sess.join_path(sess.new_run_dir(spark, name), name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# -- dedup ---------------------------------------------------------------------------------------

def duplicate_pairs_job(spark, root):
    return dedup.duplicate_pairs(_read(spark, root, "activities"))


def dedup_activities_job(spark, root):
    """Write the deduplicated activities next to the untouched source table and return them."""
    return write_and_read(spark, deduplicated(spark, root), "activities_deduped")


def dedup_lineage_job(spark, root):
    return dedup.dedup_lineage(_read(spark, root, "activities"))


def dedup_audit_job(spark, root):
    from cadence.plans.dedup_audit import dedup_audit

    return dedup_audit(_read(spark, root, "activities"))


def weekly_load_deduped_job(spark, root):
    return act.weekly_load_deduped(dedup.flag_removed(_read(spark, root, "activities")))


def weekly_load_deduped_by_platform_job(spark, root):
    return act.weekly_load_by_platform(dedup.dedup_activities(_read(spark, root, "activities")))


# -- activities ----------------------------------------------------------------------------------

def list_activities_job(spark, root):
    return act.list_activities(deduplicated(spark, root, HISTORY_FROM, HISTORY_TO))


def activity_detail_job(spark, root, ids=None):
    """Details of the activities with the given ids, for any athlete; by default the ids of each athlete's latest activity."""
    acts = deduplicated(spark, root)
    if ids is None:
        latest = F.max_by("id", F.struct("date", "start_time", "id"))
        return act.activity_detail(acts, acts.groupBy("athlete_id").agg(latest.alias("id")))
    return act.activity_detail(acts, spark.createDataFrame([(i,) for i in ids], "id string"))


def activities_page_job(spark, root):
    return act.activities_page(deduplicated(spark, root, HISTORY_FROM, HISTORY_TO))


def activity_total_job(spark, root):
    return act.activity_total(deduplicated(spark, root, HISTORY_FROM, HISTORY_TO), _read(spark, root, "athletes"))


def personal_bests_job(spark, root):
    return act.personal_bests(deduplicated(spark, root), _read(spark, root, "athletes"))


def vo2max_trend_job(spark, root):
    return act.vo2max_trend(deduplicated(spark, root, AS_OF - dt.timedelta(days=31 * 6)))


def training_load_job(spark, root):
    return act.training_load(deduplicated(spark, root, AS_OF - dt.timedelta(days=7 * 4)))


def weekly_summary_job(spark, root):
    monday = AS_OF - dt.timedelta(days=AS_OF.weekday())
    return act.weekly_summary(deduplicated(spark, root, monday, monday + dt.timedelta(days=6)), _read(spark, root, "athletes"))


def weekly_report_history_job(spark, root):
    return act.weekly_report_history(deduplicated(spark, root), _read(spark, root, "athletes"))


def sport_breakdown_job(spark, root):
    return act.sport_breakdown(deduplicated(spark, root, HISTORY_FROM, HISTORY_TO))


def compare_platforms_job(spark, root):
    return act.compare_platforms(deduplicated(spark, root, HISTORY_FROM, HISTORY_TO), "distance")


def cohort_load_percentiles_job(spark, root):
    return act.cohort_load_percentiles(deduplicated(spark, root))


def daily_active_athletes_approx_job(spark, root):
    return act.daily_active_athletes_approx(_read(spark, root, "activities"))


# -- health --------------------------------------------------------------------------------------

def list_sleep_job(spark, root):
    return health.list_sleep(_read(spark, root, "sleep"))


def list_hrv_job(spark, root):
    return health.list_hrv(_read(spark, root, "hrv"))


def body_battery_trend_job(spark, root):
    return health.body_battery_trend(_read(spark, root, "hrv"))


def day_spine_job(spark, root):
    return health.day_spine(_read(spark, root, "athletes"))


def recovery_status_job(spark, root):
    return health.recovery_status(
        _read(spark, root, "athletes"), _read(spark, root, "hrv"), _read(spark, root, "sleep"),
        _read(spark, root, "body_metrics"),
    )


def recovery_composite_job(spark, root):
    return health.recovery_composite(_read(spark, root, "hrv"), _read(spark, root, "sleep"))


# -- metrics -------------------------------------------------------------------------------------

def daily_series_job(spark, root):
    return metrics.daily_series(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), "training_load")


def correlation_points_job(spark, root):
    return metrics.correlation_points(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), "sleep_score", "hrv")


def correlate_job(spark, root):
    return metrics.correlate(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), _read(spark, root, "athletes"), "sleep_score", "hrv")


def correlation_matrix_job(spark, root):
    return metrics.correlation_matrix(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), _read(spark, root, "athletes"))


def metric_trend_job(spark, root):
    return metrics.metric_trend(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), "hrv", "week")


def metric_trend_all_job(spark, root):
    return metrics.metric_trend_all(metric_tables(spark, root, HISTORY_FROM, HISTORY_TO), "week")


# -- coaching ------------------------------------------------------------------------------------

def rolling_load_job(spark, root):
    return coaching.rolling_load(deduplicated(spark, root, HISTORY_FROM - dt.timedelta(days=6), HISTORY_TO), _read(spark, root, "athletes"))


def load_spikes_job(spark, root):
    lo, hi = _monday(HISTORY_FROM) - dt.timedelta(days=7), _monday(HISTORY_TO) + dt.timedelta(days=6)
    return coaching.load_spikes(deduplicated(spark, root, lo, hi), _read(spark, root, "athletes"))


def poor_sleep_streaks_job(spark, root):
    return coaching.poor_sleep_streaks(_read(spark, root, "sleep"))


def metric_anomalies_job(spark, root):
    return coaching.metric_anomalies(metric_tables(spark, root))


def race_readiness_job(spark, root):
    lo, hi = _monday(HISTORY_FROM), _monday(HISTORY_TO) + dt.timedelta(days=6)
    return coaching.race_readiness(deduplicated(spark, root, lo, hi), _read(spark, root, "athletes"))


def weight_vs_volume_job(spark, root):
    return coaching.weight_vs_volume(_read(spark, root, "body_metrics"), deduplicated(spark, root, HISTORY_FROM, HISTORY_TO))


def coach_daily_brief_job(spark, root):
    return coaching.coach_daily_brief(
        _read(spark, root, "athletes"), _read(spark, root, "sync_log"),
        deduplicated(spark, root, _monday(AS_OF) - dt.timedelta(days=7), _monday(AS_OF) + dt.timedelta(days=6)),
        _read(spark, root, "sleep"), _read(spark, root, "hrv"),
    )


# -- status --------------------------------------------------------------------------------------

def table_stats_job(spark, root):
    tables = {n: _read(spark, root, n) for n in ("activities", "sleep", "hrv", "body_metrics")}
    return status.table_stats(_read(spark, root, "athletes"), tables)


def record_sync_job(spark, root):
    return status.record_sync(_read(spark, root, "sync_log"))


def sync_status_job(spark, root):
    return status.sync_status(_read(spark, root, "sync_log"), _read(spark, root, "activities"))


# -- landing and normalisers -------------------------------------------------------------------

def _landing(spark, root):
    from cadence.sources.landing import read_landing

    sess.configure(spark)
    return read_landing(spark, root)


def read_payloads_job(spark, root):
    from cadence.sources.landing import read_payloads

    return read_payloads(_landing(spark, root))


def landing_rejects_job(spark, root):
    """Write the rejects table of the landed batch and return it."""
    from cadence.sources.landing import landing_rejects

    return write_and_read(spark, landing_rejects(_landing(spark, root)), "rejects")


def landing_quality_job(spark, root):
    from cadence.sources.landing import landing_quality

    return landing_quality(_landing(spark, root))


def union_platforms_job(spark, root):
    from cadence.operators.platforms import union_platforms

    return union_platforms(_landing(spark, root))


def activity_history_job(spark, root):
    """Every state of every landed activity with the time it was current."""
    from cadence.operators.platforms import union_platforms
    from cadence.plans.history import activity_history

    return activity_history(union_platforms(_landing(spark, root)))


def payload_field_profile_job(spark, root):
    from cadence.sources.profile import payload_field_profile

    return payload_field_profile(_landing(spark, root))


def _view(name):
    from cadence.plans import landing_views

    return getattr(landing_views, name)


def garmin_activities_job(spark, root):
    return _view("garmin_activities")(_landing(spark, root))


def strava_activities_job(spark, root):
    return _view("strava_activities")(_landing(spark, root))


def google_fit_activities_job(spark, root):
    return _view("google_fit_activities")(_landing(spark, root))


def suunto_activities_job(spark, root):
    return _view("suunto_activities")(_landing(spark, root))


def session_totals_job(spark, root):
    return _view("session_totals")(_landing(spark, root))


def sleep_stage_minutes_job(spark, root):
    return _view("sleep_stage_minutes")(_landing(spark, root))


def garmin_sleep_job(spark, root):
    return _view("garmin_sleep")(_landing(spark, root))


def google_fit_sleep_job(spark, root):
    return _view("google_fit_sleep")(_landing(spark, root))


def garmin_body_battery_job(spark, root):
    return _view("garmin_body_battery")(_landing(spark, root))


def garmin_hrv_job(spark, root):
    return _view("garmin_hrv")(_landing(spark, root))


def garmin_body_metrics_job(spark, root):
    return _view("garmin_body_metrics")(_landing(spark, root))


def google_fit_weight_job(spark, root):
    return _view("google_fit_weight")(_landing(spark, root))


def sync_window_filter_job(spark, root):
    return _view("sync_window_filter")(_landing(spark, root))


# -- merges and syncs ----------------------------------------------------------------------------

def _warehouse(spark, root, name, kinds=("activities", "sleep", "hrv", "body_metrics", "sync_log"), dedup_view=True, folder=None):
    """A copy of the tables to work on: in a folder of its own, or in `folder`, where a later run goes on."""
    from cadence.plans.sync import Warehouse

    sess.configure(spark)
    tables = {k: read_table(spark, root, k) for k in kinds}
    return Warehouse(spark, folder or sess.new_run_dir(spark, name)).initialise(tables, dedup_view)


def _upsert_job(spark, root, kind, versions_of):
    from cadence.operators import upsert

    wh = _warehouse(spark, root, f"upsert-{kind}", (kind,), dedup_view=False)
    upsert.upsert(spark, wh.path(kind), kind, versions_of(_landing(spark, root)))
    return wh.current(kind)


def upsert_activities_job(spark, root):
    """Merge every landed activity version into a copy of the activities table."""
    from cadence.operators.platforms import activity_versions

    return _upsert_job(spark, root, "activities", lambda l: activity_versions(l).drop("start_instant"))


def weekly_restatements_job(spark, root):
    """Merge every landed activity version and return the weekly totals that this changes, old beside new."""
    from cadence.operators import upsert
    from cadence.operators.platforms import activity_versions

    wh = _warehouse(spark, root, "restatements", ("activities",)).keep_weekly_totals()
    merged = upsert.upsert(spark, wh.path("activities"), "activities", activity_versions(_landing(spark, root)).drop("start_instant"))
    wh.refresh_dedup(merged, "all of landing")
    return wh.restated("all of landing")


def upsert_sleep_job(spark, root):
    from cadence.operators.platforms import sleep_versions

    return _upsert_job(spark, root, "sleep", sleep_versions)


def upsert_hrv_job(spark, root):
    from cadence.operators.platforms import hrv_versions

    return _upsert_job(spark, root, "hrv", hrv_versions)


def upsert_body_metrics_job(spark, root):
    from cadence.operators.platforms import body_versions

    return _upsert_job(spark, root, "body_metrics", body_versions)


def sync_all_platforms_job(spark, root):
    """Sync the whole landing batch (default window) into a fresh copy of the tables."""
    from cadence.plans.sync import run_sync

    return run_sync(_warehouse(spark, root, "sync-all"), _landing(spark, root), "all")


def sync_one_platform_job(spark, root):
    """Sync only garmin's landed responses, then dedup the touched activities."""
    from cadence.plans.sync import run_sync

    return run_sync(_warehouse(spark, root, "sync-garmin"), _landing(spark, root), "garmin")


def full_history_backfill_job(spark, root):
    """Rebuild from everything landed since 2010-01-01; return the deduplicated activities."""
    from cadence.plans.sync import run_sync

    wh = _warehouse(spark, root, "backfill")
    run_sync(wh, _landing(spark, root), "all", full_history=True)
    return wh.deduplicated()


def _late_landing(spark, root):
    """Responses of accounts that were linked later."""
    sess.configure(spark)
    return spark.read.schema(schemas.schema("landing")).parquet(sess.join_path(root, "late_landing.parquet"))


def custom_platform_job(spark, root):
    """All platforms' activity records with those of a platform that is only registered here."""
    from cadence.operators.platforms import union_platforms, with_platform
    from cadence.operators.platforms.shaped import VELMORA

    return union_platforms(_landing(spark, root).unionByName(_late_landing(spark, root)), registry=with_platform(VELMORA))


def five_platform_sync_job(spark, root):
    """Sync the accounts linked later into an empty warehouse, a fifth platform among them; return all stored records."""
    from cadence.operators.platforms import with_platform
    from cadence.operators.platforms.shaped import VELMORA
    from cadence.plans.sync import Warehouse, run_sync

    wh = Warehouse(spark, sess.new_run_dir(spark, "five-platforms"))
    run_sync(wh, _late_landing(spark, root), registry=with_platform(VELMORA), windowed=False)
    return wh.all_records()


def erase_athletes_job(spark, root, athlete_ids=(7000000000001,)):
    """Store all tables in a fresh warehouse, erase some athletes from it (default: the club account) and report the rows erased."""
    from cadence.plans.erasure import DELIVERED, MAINTAINED, erase_athletes, take_over
    from cadence.plans.sync import Warehouse

    tables = {name: _read(spark, root, name) for name in (*DELIVERED, *MAINTAINED) if name != "late_landing"}
    wh = Warehouse(spark, sess.new_run_dir(spark, "erasure"))
    take_over(wh, tables | {"late_landing": _late_landing(spark, root)})
    return erase_athletes(wh, athlete_ids)


def sync_error_report_job(spark, root):
    from cadence.plans.sync import sync_error_report

    return sync_error_report(_landing(spark, root))


def sync_summary_job(spark, root):
    from cadence.plans.sync import run_sync, sync_summary

    wh = _warehouse(spark, root, "sync-summary")
    run_sync(wh, _landing(spark, root), "all", batch="summarised")
    return sync_summary(wh, "summarised")


# -- streams -------------------------------------------------------------------------------------

def incremental_sync_stream_job(spark, root, folder=None):
    """Stream the landing files into a fresh copy of the tables; return the deduplicated activities."""
    from cadence.streaming import incremental as inc

    wh = _warehouse(spark, root, "stream", folder=folder)
    return inc.incremental_sync_stream(spark, inc.landing_source_path(spark, root), wh, wh.path("stream-checkpoint"))


def rolling_load_stream_job(spark, root, folder=None):
    from cadence.streaming import incremental as inc

    wh = _warehouse(spark, root, "rolling-stream", folder=folder)
    return inc.rolling_load_stream(
        spark, inc.landing_source_path(spark, root), wh, read_table(spark, root, "athletes"), wh.path("stream-checkpoint")
    )


def anomaly_alerts_stream_job(spark, root, folder=None):
    from cadence.streaming import incremental as inc

    wh = _warehouse(spark, root, "alerts-stream", folder=folder)
    return inc.anomaly_alerts_stream(spark, inc.landing_source_path(spark, root), wh, wh.path("stream-checkpoint"))


# -- exports and ad hoc queries ------------------------------------------------------------------

def export_json_job(spark, root):
    """Export the activities table as JSON Lines into a fresh folder; return the documents."""
    from cadence.sources.export import export_json

    return export_json(spark, _read(spark, root, "activities"), sess.join_path(sess.new_run_dir(spark, "export"), "activities"))


# A representative ad hoc question: weekly activity counts per platform beside average sleep score.
ADHOC_EXAMPLE = """
WITH weekly AS (
  SELECT athlete_id, platform, date_trunc('WEEK', date) AS week, count(*) AS activities
  FROM activities GROUP BY athlete_id, platform, date_trunc('WEEK', date)
), nights AS (
  SELECT athlete_id, date_trunc('WEEK', date) AS week, avg(score) AS sleep_score
  FROM sleep GROUP BY athlete_id, date_trunc('WEEK', date)
)
SELECT w.athlete_id, w.platform, CAST(w.week AS DATE) AS week, w.activities, n.sleep_score
FROM weekly w LEFT JOIN nights n ON n.athlete_id = w.athlete_id AND n.week = w.week
"""


def adhoc_sql_job(spark, root):
    from cadence.plans.adhoc import QUERY_TABLES, adhoc_sql

    return adhoc_sql(spark, {t: _read(spark, root, t) for t in QUERY_TABLES}, ADHOC_EXAMPLE)


def acute_chronic_ratio_job(spark, root):
    """Acute-to-chronic training-load ratio of every athlete on every day of the history."""
    return coaching.acute_chronic_ratio(
        deduplicated(spark, root, HISTORY_FROM - dt.timedelta(days=27), HISTORY_TO), _read(spark, root, "athletes")
    )


def sleep_debt_job(spark, root):
    return readiness.sleep_debt(_read(spark, root, "sleep"))


def hrv_baseline_bands_job(spark, root):
    return readiness.hrv_baseline_bands(_read(spark, root, "hrv"))


def overtraining_weeks_job(spark, root):
    return readiness.overtraining_weeks(metric_tables(spark, root), _read(spark, root, "athletes"))


def load_recovery_lag_job(spark, root):
    return readiness.load_recovery_lag(metric_tables(spark, root), _read(spark, root, "athletes"))


def training_before_sleep_job(spark, root):
    return evenings.training_before_sleep(_read(spark, root, "sleep"), deduplicated(spark, root), _read(spark, root, "athletes"))


def race_time_forecast_job(spark, root):
    return forecast.race_time_forecast(deduplicated(spark, root), _read(spark, root, "athletes"))


def sync_outages_job(spark, root):
    return status.sync_outages(_read(spark, root, "sync_log"))


def backfill_gaps_job(spark, root):
    return status.backfill_gaps(_read(spark, root, "landing"))
