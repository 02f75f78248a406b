"""Warehouse bookkeeping: table statistics, the last sync per platform, sync status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.rules import parse_json

A = "athlete_id"


def table_stats(athletes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and date range of each fact table per athlete; 0 and NULLs when empty."""
    stats = None
    for name in schemas.FACT_TABLES:
        s = tables[name].groupBy(A).agg(
            F.count(F.lit(1)).alias("rows"), F.min("date").alias("earliest"), F.max("date").alias("latest")
        ).withColumn("table_name", F.lit(name))
        stats = s if stats is None else stats.unionByName(s)
    grid = athletes.select(A, F.explode(F.array(*[F.lit(n) for n in schemas.FACT_TABLES])).alias("table_name"))
    return grid.join(stats, [A, "table_name"], "left").select(
        A, "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "earliest", "latest"
    )


def record_sync(sync_log: DataFrame) -> DataFrame:
    """The whole row of each athlete's latest run per platform, from the append-only run log.

    A failed run replaces a good one and counts never accumulate; among runs sharing the latest
    time any one is returned whole.
    """
    cols = schemas.columns("sync_log")
    # Among runs sharing the latest time, prefer a deterministic one so reruns agree.
    order = F.struct("last_sync_at", "last_sync_from", "records_added", "status", "error_message")
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return sync_log.groupBy(A, "platform").agg(latest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def sync_status(sync_log: DataFrame, activities: DataFrame) -> DataFrame:
    """Each last sync per platform beside the number of activities that platform holds."""
    counts = activities.groupBy(A, "platform").agg(F.count(F.lit(1)).alias("activity_count"))
    return record_sync(sync_log).join(counts, [A, "platform"], "left").select(
        *schemas.columns("sync_log"), F.coalesce("activity_count", F.lit(0)).cast("bigint").alias("activity_count")
    )


# How the message of a failed run begins when the platform refused the login.
LOGIN_REFUSED = "auth failed:"


def sync_outages(sync_log: DataFrame) -> DataFrame:
    """Periods without a good run, per athlete and platform, and which still open ones need a new login.

    Log rows of one time are one run, which failed when all of them did.
    """
    refused = F.coalesce(F.col("error_message").startswith(LOGIN_REFUSED), F.lit(False))
    runs = sync_log.groupBy(A, "platform", F.col("last_sync_at").alias("at")).agg(
        F.bool_and(F.col("status") == "error").alias("failed"), F.bool_or(refused).alias("refused"))
    order, good = Window.partitionBy(A, "platform").orderBy("at"), F.when(~F.col("failed"), F.col("at"))
    placed = runs.withColumn("last_good_at", F.max(good).over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "recovered_at", F.min(good).over(order.rowsBetween(0, Window.unboundedFollowing)))
    outages = placed.where("failed").groupBy(A, "platform", "last_good_at", "recovered_at").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_failed_at"),
        F.count(F.lit(1)).cast("int").alias("failed_runs"), F.max_by("refused", "at").alias("refused"))
    return outages.select(A, "platform", "started_at", "last_failed_at", "failed_runs", "last_good_at", "recovered_at",
                          (F.col("recovered_at").isNull() & F.col("refused")).alias("needs_login"))


# Garmin datasets requested day by day.
DAILY_DATASETS = ("sleep", "hrv", "body_battery", "weight", "stress")


def backfill_gaps(landing: DataFrame) -> DataFrame:
    """Runs of days for which a daily Garmin dataset never arrived intact, within each athlete's landed days.

    Only days with a response are sorted; a gap is what lies between two intact days, however long it is.
    """
    rows = landing.where((F.col("platform") == "garmin") & F.col("dataset").isin(*DAILY_DATASETS) & F.col("request_date").isNotNull())
    intact = F.col("error").isNull() & parse_json(F.col("payload")).isNotNull()
    days = rows.groupBy(A, "dataset", F.col("request_date").alias("date")).agg(F.bool_or(intact).alias("intact"))
    spans = days.groupBy(A).agg(F.date_sub(F.min("date"), 1).alias("before"), F.date_add(F.max("date"), 1).alias("after"))
    # The days around an athlete's span close the first and the last gap.
    edges = spans.select(A, F.explode(F.array(*map(F.lit, DAILY_DATASETS))).alias("dataset"), F.array("before", "after").alias("date"))
    edges = edges.select(A, "dataset", F.explode("date").alias("date"), F.lit(True).alias("intact"))
    order = Window.partitionBy(A, "dataset").orderBy("date")
    counted = days.unionByName(edges).withColumn("failed", F.count_if(~F.col("intact")).over(order)).where("intact")
    between = counted.select(
        A, "dataset", F.date_add(F.lag("date").over(order), 1).alias("from_date"), F.date_sub("date", 1).alias("to_date"),
        (F.col("failed") - F.lag("failed").over(order)).cast("int").alias("failed_days"))
    return between.where("from_date <= to_date").select(
        A, "dataset", "from_date", "to_date", (F.datediff("to_date", "from_date") + 1).alias("days"), "failed_days")
