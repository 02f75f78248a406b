"""The sync job: landed responses become current fact tables, a run log and a deduplicated view.

A warehouse folder holds the stored tables (month-partitioned, with record versions), the
deduplicated activities, the rejects and the run log.  A sync run over a landing batch:

1. parses the batch once and stores its records by platform and dataset (``records``), which all later steps read,
   and quarantines unusable responses and records without an id (``rejects``);
2. normalises every platform's records and sets aside those inside the sync window (``versions``);
3. merges them into the four fact tables, last version winning, rewriting only touched months;
4. re-runs the cross-platform dedup on the touched months of the activities;
5. appends one run-log row per athlete and platform and returns those rows.

A failure of one platform or kind never stops the others: failed responses are rows of the
rejects table and messages in the run log, not exceptions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.rules import instant_to_utc_wall
from cadence.operators import dedup, upsert
from cadence.operators import platforms as pf
from cadence.operators.window import activities_in_window, days_in_window, resolve_window
from cadence.plans.defaults import AS_OF
from cadence.plans.restatements import RESTATED_DDL, TOTALS_DDL, restated_totals, restatements, weekly_totals
from cadence.session import join_path
from cadence.sources.landing import PARSED_COLUMNS, PARSED_DDL, is_parsed, parsed_landing, rejected

A = "athlete_id"
REJECTS_DDL = (
    "athlete_id BIGINT, platform STRING, dataset STRING, request_date DATE, fetched_at TIMESTAMP, seq BIGINT, "
    "pos INT, reason STRING, error STRING, batch STRING"
)
REFRESH_DDL = "note STRING, month STRING, done BOOLEAN"
OFFERED_DDL = "athlete_id BIGINT, platform STRING, kind STRING, records BIGINT, batch STRING"
KINDS = ("activities", "sleep", "hrv", "body_metrics")
# What `Warehouse.all_records` shows of the four tables.
RECORD_MEASURES = ("sport_type", "title", "duration_sec", "distance_m", "avg_hr", "training_load", "duration_min", "score", "deep_min",
                   "rmssd", "body_battery_end", "weight_kg", "stress_avg")
# The kinds each platform delivers.
DELIVERS = {
    "garmin": ("activities", "sleep", "hrv", "body_metrics"),
    "strava": ("activities",),
    "google_fit": ("activities", "sleep", "body_metrics"),
    "suunto": ("activities",),
}
# Responses whose failure fails a kind: (platform, dataset) -> kinds.  Failures of Garmin's daily
# responses and of Google Fit's distance, calories and sleep segments are silent.
FAILING_KINDS = {
    ("garmin", "activities"): ("activities",),
    ("strava", "activities"): ("activities",),
    ("google_fit", "sessions"): ("activities", "sleep"),
    ("suunto", "workouts"): ("activities",),
    ("google_fit", "weight"): ("body_metrics",),
}


def delivered_kinds(registry: dict[str, pf.Platform] | None = None) -> dict[str, tuple[str, ...]]:
    """The kinds of records that each registered platform delivers."""
    return {name: DELIVERS.get(name, ("activities", *p.daily)) for name, p in (pf.PLATFORMS if registry is None else registry).items()}


def failing_kinds(registry: dict[str, pf.Platform] | None = None) -> dict[tuple[str, str], tuple[str, ...]]:
    """The kinds that fail with each dataset, also for platforms registered later."""
    added = {}
    for name, p in (pf.PLATFORMS if registry is None else registry).items():
        if name not in DELIVERS:
            for kind, datasets in [("activities", p.datasets), *((k, d.datasets) for k, d in p.daily.items())]:
                for dataset in datasets:
                    added[name, dataset] = (*added.get((name, dataset), ()), kind)
    return FAILING_KINDS | added


def _by_name(mapping: dict, *columns: str) -> Column:
    """The list of kinds that a mapping gives for the values of one or two columns."""
    found = F.when(F.lit(False), F.array().cast("array<string>"))
    for key, kinds in mapping.items():
        values = key if isinstance(key, tuple) else (key,)
        found = found.when(reduce(Column.__and__, [F.col(c) == v for c, v in zip(columns, values)]), F.array(*map(F.lit, kinds)))
    return found


def failures(rows: DataFrame, registry: dict[str, pf.Platform] | None = None) -> DataFrame:
    """The error message of every athlete and platform with a failed response, from parsed rows: see `sync_error_report`.

    One pass and one grouping find the login error and the errors of all kinds.
    """
    order, message = F.struct("fetched_at", "seq"), F.coalesce(F.col("error"), F.lit("invalid JSON"))
    kinds = _by_name(failing_kinds(registry), "platform", "dataset")
    failed = rows.where("reason in ('auth_failed', 'fetch_error', 'bad_json')").select(
        A, "platform", "reason", "error", order.alias("at"), message.alias("message"), kinds.alias("kinds"))

    def earliest(value: str, which: Column) -> Column:
        return F.min_by(value, F.when(which, F.col("at")))

    found = failed.groupBy(A, "platform").agg(
        earliest("error", F.col("reason") == "auth_failed").alias("auth_error"),
        *[earliest("message", (F.col("reason") != "auth_failed") & F.array_contains("kinds", kind)).alias(kind) for kind in KINDS])
    by_kind = F.concat_ws("; ", *[F.concat(F.lit(f"{kind}: "), kind) for kind in KINDS])
    return found.select(A, "platform", F.coalesce("auth_error", F.nullif(by_kind, F.lit(""))).alias("error_message"))


def with_status(runs: DataFrame, failed: DataFrame) -> DataFrame:
    """Rows with an athlete and a platform, with the ``status`` and ``error_message`` that their `failures` give."""
    status = F.when(F.col("error_message").isNotNull(), F.lit("error")).otherwise(F.lit("ok")).alias("status")
    return runs.join(failed, [A, "platform"], "left").select(*runs.columns, status, "error_message")


def sync_error_report(landing: DataFrame, registry: dict[str, pf.Platform] | None = None) -> DataFrame:
    """Status and message per athlete and platform, failures isolated by kind, from a landing table or its parse.

    A failed login wins and is reported alone; otherwise each failing kind contributes
    ``kind: message`` (its earliest failure), joined with ``; `` in the order activities, sleep,
    hrv, body_metrics.
    """
    rows = landing if is_parsed(landing) else parsed_landing(landing, locations={})
    return with_status(landing.select(A, "platform").distinct(), failures(rows, registry))


def months_around(month: str) -> list[str]:
    """A month as `yyyy-MM` with its neighbours, which share weeks with it."""
    count = int(month[:-3]) * 12 + int(month[-2:]) - 1
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in (count - 1, count, count + 1)]


class Warehouse:
    """The folder of stored tables one sync pipeline maintains."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def current(self, kind: str) -> DataFrame:
        return upsert.read_current(self.spark, self.path(kind), kind)

    def all_records(self) -> DataFrame:
        """The current rows of all four tables in one shape; columns that a table lacks are NULL."""
        tables = [self.current(kind).withColumn("kind", F.lit(kind)).select(A, "kind", "id", "platform", "date", *[c for c in RECORD_MEASURES if c in schemas.columns(kind)]) for kind in KINDS]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    def deduplicated(self) -> DataFrame:
        return upsert.read_current(self.spark, self.path("activities_deduped"), "activities")

    def sync_log(self) -> DataFrame:
        p = self.path("sync_log")
        if not upsert.exists(self.spark, p):
            return self.spark.createDataFrame([], schemas.schema("sync_log"))
        return self.spark.read.schema(schemas.SYNC_LOG_DDL + ", batch STRING").parquet(p).select(*schemas.columns("sync_log"))

    def rejects(self) -> DataFrame:
        return self.spark.read.schema(REJECTS_DDL).parquet(self.path("rejects"))

    def initialise(self, tables: dict[str, DataFrame], dedup_view: bool = True) -> "Warehouse":
        """Start from existing tables: the fact tables given, the dedup view and the run log.

        The independent writes run as concurrent Spark jobs.
        """
        tasks = [lambda k=kind: upsert.initialise(self.spark, tables[k], self.path(k), k)
                 for kind in KINDS if kind in tables]
        if "activities" in tables and dedup_view:
            tasks.append(lambda: upsert.initialise(self.spark, dedup.dedup_activities(tables["activities"]),
                                                   self.path("activities_deduped"), "activities"))
        if "sync_log" in tables:
            tasks.append(lambda: self._append_log(tables["sync_log"], "initial"))
        run_concurrently(tasks)
        return self

    def records(self, batch: str) -> DataFrame:
        """The parse of a batch's responses: see `parsed_landing`."""
        return self._of_batch("records", PARSED_DDL, batch).select(*PARSED_COLUMNS)

    def _of_batch(self, name: str, ddl: str, batch: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(self.path(name)).where(F.col("batch") == batch)

    def write_batch(self, rows: DataFrame, name: str, batch: str, *by: str) -> None:
        """Rows of one batch; those of an earlier run of the same batch are replaced."""
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch", *by).parquet(self.path(name))

    def set_aside(self, name: str, *parts: DataFrame) -> DataFrame:
        """Rows written below the folder ``versions``, from where the later steps of a run read them.

        Queries on them then have plans of a few lines, where those on cached rows carry the whole normalisation with
        them, which fills the driver's memory.  For the same reason several parts with the same columns are written by
        a query each instead of one over their union.  The next run replaces the rows.
        """
        path = self.path(f"versions/{name}")
        for n, rows in enumerate(parts):
            rows.write.mode("append" if n else "overwrite").parquet(path)
        return self.spark.read.schema(parts[0].schema).parquet(path)

    def _append_log(self, rows: DataFrame, batch: str) -> None:
        self.write_batch(rows.select(*schemas.columns("sync_log")), "sync_log", batch)

    def note_refresh(self, note: str, months: list[str], done: bool) -> None:
        """Write down that months of the dedup view must be refreshed, or that they were."""
        rows = self.spark.createDataFrame([(note, m, done) for m in months], REFRESH_DDL)
        rows.coalesce(1).write.mode("append").parquet(self.path("dedup_refresh"))

    def open_refreshes(self) -> list[tuple[str, str]]:
        """(note, month) still to refresh, also those that an interrupted run left."""
        if not upsert.complete(self.spark, self.path("dedup_refresh")):
            return []
        noted = self.spark.read.schema(REFRESH_DDL).parquet(self.path("dedup_refresh"))
        return [(r[0], r[1]) for r in noted.groupBy("note", "month").agg(F.max("done").alias("done")).where("not done").collect()]

    def keep_weekly_totals(self) -> "Warehouse":
        """From now on keep the weekly totals of the deduplicated activities, and every change of them."""
        if not upsert.complete(self.spark, self.path("weekly_totals")):
            totals = weekly_totals(self.deduplicated())
            upsert.with_month(totals, "week").write.mode("overwrite").partitionBy("month").parquet(self.path("weekly_totals"))
        return self

    def weekly_totals(self) -> DataFrame:
        return self.spark.read.schema(TOTALS_DDL).parquet(self.path("weekly_totals")).drop("month")

    def refresh_dedup(self, months: list[str], batch: str = "refresh") -> None:
        """Recompute the dedup view of the given months; pairs never cross a day."""
        if not months:
            return
        rows = upsert.read_stored(self.spark, self.path("activities"), "activities").where(F.col("month").isin(months))
        present = {r[0] for r in rows.select("month").distinct().collect()}
        kept = dedup.dedup_activities(rows.drop("month"))
        emptied = [m for m in months if m not in present]
        if upsert.complete(self.spark, self.path("weekly_totals")):
            kept = kept.persist()
            self._restate(months, kept, batch)
        upsert.write_months(self.spark, upsert.with_month(kept), self.path("activities_deduped"), emptied)
        kept.unpersist()

    def _restate(self, months: list[str], kept: DataFrame, batch: str) -> None:
        """Bring the weekly totals up to date with the rows that replace some months of the dedup view.

        This comes before the view is rewritten: if a run stops in between, the next one finds the same changes.
        """
        around = sorted({shifted for m in months for shifted in months_around(m)})
        view = upsert.read_stored(self.spark, self.path("activities_deduped"), "activities").where(F.col("month").isin(around))
        after = view.where(~F.col("month").isin(months)).select(*schemas.columns("activities")).unionByName(kept.select(*schemas.columns("activities")))
        self.write_batch(restatements(view, after), "restatements", batch)
        restated = self.restated(batch)
        weeks = sorted(r[0] for r in restated.select(F.date_format("week", "yyyy-MM")).distinct().collect())
        if weeks:
            stored = self.spark.read.schema(TOTALS_DDL).parquet(self.path("weekly_totals")).where(F.col("month").isin(weeks))
            totals = upsert.with_month(restated_totals(stored, restated), "week").persist()
            left = {r[0] for r in totals.select("month").distinct().collect()}
            upsert.write_months(self.spark, totals, self.path("weekly_totals"), [m for m in weeks if m not in left])
            totals.unpersist()

    def restated(self, batch: str) -> DataFrame:
        """The weeks whose totals a batch changed, with the old and new totals."""
        return self._of_batch("restatements", RESTATED_DDL + ", batch STRING", batch).drop("batch")


def _platforms(platform: str | None, registry: dict[str, pf.Platform]) -> list[str]:
    if platform is None or platform in ("all", ""):
        return list(registry)
    if platform not in registry:
        raise ValueError(f"unknown platform {platform!r}; expected one of {sorted(registry)} or 'all'")
    return [platform]


def all_versions(landing: DataFrame, platforms: list[str], as_of=AS_OF, registry: dict[str, pf.Platform] | None = None) -> dict[str, DataFrame]:
    """Each kind's record versions."""
    return {
        "activities": pf.activity_versions(landing, as_of, platforms, registry),
        "sleep": pf.sleep_versions(landing, platforms, registry),
        "hrv": pf.hrv_versions(landing, platforms, registry),
        "body_metrics": pf.body_versions(landing, platforms, registry),
    }


def in_window(versions: dict[str, DataFrame], start, end, registry: dict[str, pf.Platform] | None = None) -> dict[str, DataFrame]:
    """The record versions that fall inside the sync window."""
    day_platforms = [p.name for p in (pf.PLATFORMS if registry is None else registry).values() if p.window_by_day]
    acts = activities_in_window(versions["activities"], start, end, day_platforms)
    return {kind: acts if kind == "activities" else days_in_window(v, start, end) for kind, v in versions.items()}


def _as_stored(versions: DataFrame, kind: str) -> DataFrame:
    """Record versions with the types of their table, whichever platform they come from."""
    types = {f.name: f.dataType for f in schemas.schema(kind)}
    return versions.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in versions.columns])


def offered_records(versions: dict[str, DataFrame]) -> DataFrame:
    """Distinct (athlete, platform, kind, id) records offered to the upserts."""
    parts = [v.select(A, "platform", F.lit(k).alias("kind"), "id") for k, v in versions.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def run_sync(warehouse: Warehouse, landing: DataFrame, platform: str | None = "all", since=None, until=None,
             full_history: bool = False, as_of=AS_OF, batch: str | None = None,
             partners: DataFrame | None = None, registry: dict[str, pf.Platform] | None = None, windowed: bool = True) -> DataFrame:
    """Sync one landing batch into the warehouse; returns the run-log rows it appended.

    ``batch`` names the run.  Only to repeat a run give its name again: its log rows and rejects are then
    replaced, while a run without a name adds its own.

    ``partners`` are earlier responses that records of this batch combine with (see
    ``cadence.streaming.archive``); they are normalised together with the batch.  ``registry`` lists the platforms that
    take part (default: all registered ones).  Without ``windowed`` records of any day, also of unknown ones, are
    taken.
    """
    spark = warehouse.spark
    batch = batch or f"run-{uuid.uuid4().hex}"
    registry = pf.PLATFORMS if registry is None else registry
    names = _platforms(platform, registry)
    if platform not in (None, "", "all"):
        landing = landing.where(F.col("platform") == F.lit(platform))
    start, end = resolve_window(since, until, full_history, as_of)
    warehouse.write_batch(pf.parse(landing, registry), "records", batch, "platform", "dataset")
    records = warehouse.records(batch)
    warehouse.write_batch(rejected(records), "rejects", batch)

    def taken(source: DataFrame, name: str) -> dict[str, DataFrame]:
        found = all_versions(source, [name], as_of, registry)
        found = in_window(found, start, end, registry) if windowed else found
        return found | {"activities": found["activities"].drop("start_instant")}

    def normalised(source: DataFrame, prefix: str = "", *columns: str) -> dict[str, DataFrame]:
        by_platform = {name: taken(source, name) for name in names}
        kinds = {name: {*delivered_kinds(registry)[name], *registry[name].daily} for name in names}
        versions = {}
        for kind in KINDS:
            # A kind that no platform delivers still has its columns.
            parts = [found[kind] for name, found in by_platform.items() if kind in kinds[name]] or [by_platform[names[0]][kind]]
            versions[kind] = warehouse.set_aside(prefix + kind, *[_as_stored(part, kind).select(*columns or part.columns) for part in parts])
        return versions

    source = records if partners is None else records.unionByName(warehouse.set_aside("partners", pf.parse(partners, registry)))
    versions = normalised(source)
    # Months whose dedup view may change.  They are found and stored before the merge rewrites the activities,
    # so that they are also refreshed if this run stops in between.
    warehouse.note_refresh(uuid.uuid4().hex, upsert.touched_months(spark, warehouse.path("activities"), "activities", versions["activities"]), done=False)
    # One after another: the plans and tasks of several merges at once take the driver's memory several times.
    run_concurrently([
        lambda k=kind, v=v: upsert.upsert(spark, warehouse.path(k), k, v) for kind, v in versions.items()
    ], at_once=1)
    noted = warehouse.open_refreshes()
    warehouse.refresh_dedup(sorted({month for _, month in noted}), batch)
    for name in {name for name, _ in noted}:
        warehouse.note_refresh(name, [month for own, month in noted if own == name], done=True)
    own = versions if partners is None else normalised(records, "own_", A, "platform", "id")
    warehouse.write_batch(offered_records(own).groupBy(A, "platform", "kind").agg(F.count(F.lit(1)).alias("records")), "offered", batch)
    counts = warehouse._of_batch("offered", OFFERED_DDL, batch).groupBy(A, "platform").agg(F.sum("records").alias("records_added"))
    last = records.groupBy(A, "platform").agg(F.max("fetched_at").alias("fetched"))
    log = (
        with_status(last, failures(records, registry)).join(counts, [A, "platform"], "left")
        .select(
            A, "platform", instant_to_utc_wall(F.col("fetched")).alias("last_sync_at"),
            F.lit(start if windowed else None).cast("date").alias("last_sync_from"),
            F.coalesce("records_added", F.lit(0)).cast("int").alias("records_added"),
            "status", "error_message",
        )
    )
    warehouse._append_log(log, batch)
    return _log_batch(warehouse, batch)


def _log_batch(warehouse: Warehouse, batch: str) -> DataFrame:
    return warehouse._of_batch("sync_log", schemas.SYNC_LOG_DDL + ", batch STRING", batch).select(*schemas.columns("sync_log"))


def run_concurrently(tasks, at_once: int = 4) -> None:
    """Run independent Spark actions from a few threads, so their small jobs overlap.  One that fails stops no other."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(at_once, len(tasks)))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def sync_summary(warehouse: Warehouse, batch: str, registry: dict[str, pf.Platform] | None = None) -> DataFrame:
    """Figures of the run named ``batch`` per athlete: records per platform and kind, and one total row.

    They come from what the run noted, so nothing is parsed or normalised again.  The total row carries the error
    count and the dedup figures over the updated activities: pairs found, and distinct secondary
    rows removed (pairs may exceed rows removed).
    """
    log = _log_batch(warehouse, batch)
    offered = warehouse._of_batch("offered", OFFERED_DDL, batch).drop("batch")
    grid = log.select(A, "platform", F.explode(_by_name(delivered_kinds(registry), "platform")).alias("kind"))
    none = [F.lit(None).cast("bigint").alias(c) for c in ("errors", "dedup_pairs", "dedup_removed")]
    rows = grid.join(offered, [A, "platform", "kind"], "full").select(
        A, "platform", "kind", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), *none)
    pairs = dedup.duplicate_pairs(warehouse.current("activities")).groupBy(A).agg(
        F.count(F.lit(1)).alias("dedup_pairs"), F.countDistinct("strava_id").alias("dedup_removed")
    )
    total = log.groupBy(A).agg(F.sum("records_added").alias("records"), F.count_if(F.col("status") == "error").alias("errors"))
    totals = total.join(pairs, A, "left").select(
        A, F.lit(None).cast("string").alias("platform"), F.lit(None).cast("string").alias("kind"), "records", "errors",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dedup_pairs", "dedup_removed")])
    return rows.unionByName(totals)
