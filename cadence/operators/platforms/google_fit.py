"""Google Fit responses: sessions (workouts and sleep), data points for distance, calories,
sleep stages and weight.

Points are attributed to sessions by an interval join: a point belongs to a session of the same
athlete when its start lies in ``[start, end)`` of the session.  The join is bucketed by time, with larger
buckets for longer sessions, so it never compares an athlete's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.rules import epoch_ms_to_utc, epoch_ns_to_utc, first_present_text, round2_like_python
from cadence.operators.platforms.common import decimal_text, epoch_ms, get, platform_id, sport_from_code, text

PLATFORM = "google_fit"
SLEEP_TYPE = 72
# Sizes of the time buckets that sessions and points meet in, and how many of one size a session may cover.
BUCKET_HOURS = (1, 32, 1024, 32_768, 1_048_576)
MOST_BUCKETS = 33
# The furthest milliseconds from 1970 that a time in nanoseconds can have.
LAST_POINT_MS = 9_223_372_036_854

# Google Fit activity type codes and the sport each one is reported as.
SPORTS = {
    1: "cycling",
    7: "walking",
    8: "running",
    9: "crossfit",
    35: "hiking",
    82: "swimming",
    97: "strength",
    112: "crossfit",
    116: "strength",
}

# Sleep segment codes and the stage column each one is summed into (2, generic sleep, is not stored).
SLEEP_STAGES = {1: "awake", 3: "awake", 4: "light", 5: "deep", 6: "rem"}

NS_PER_MS = 1_000_000
MS_PER_HOUR = 3_600_000
NS_PER_MIN = 60_000_000_000


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of each key by (fetched_at, seq, pos)."""
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "seq", "pos"))
    return df.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def _activity_type() -> Column:
    return get("$.activityType", "bigint")


def is_sleep_session() -> Column:
    return F.coalesce(_activity_type() == F.lit(SLEEP_TYPE), F.lit(False))


def _session_bounds(sessions: DataFrame) -> DataFrame:
    """Latest version of each session with its id and [start, end) in epoch milliseconds."""
    s = sessions.select(
        "athlete_id", text("$.id").alias("session_id"), "fetched_at", "seq", "pos",
        _activity_type().alias("activity_type"),
        F.coalesce(epoch_ms("$.startTimeMillis"), F.lit(0).cast("bigint")).alias("start_ms"),
        F.coalesce(epoch_ms("$.endTimeMillis"), F.lit(0).cast("bigint")).alias("end_ms"),
    ).where(F.col("session_id").isNotNull())
    return _latest(s, ["athlete_id", "session_id"])


def _points(points: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Latest version of each point per (athlete, dataset, start, end) with its start in ns."""
    p = points.select(
        "athlete_id", "dataset", "fetched_at", "seq", "pos",
        get("$.startTimeNanos", "bigint").alias("start_ns"),
        get("$.endTimeNanos", "bigint").alias("end_ns"),
        *[c.alias(n) for n, c in extra.items()],
    )
    return _latest(p, ["athlete_id", "dataset", "start_ns", "end_ns"])


def _bucket(ms: Column, level: int) -> Column:
    return F.floor(ms / F.lit(BUCKET_HOURS[level] * MS_PER_HOUR))


def session_buckets(start_ms: Column, end_ms: Column) -> Column:
    """The time buckets that ``[start, end)`` covers, at the smallest size where they are few."""
    first, last = F.greatest(start_ms, F.lit(-LAST_POINT_MS)), F.least(end_ms, F.lit(LAST_POINT_MS)) - 1
    found = None
    for level in range(len(BUCKET_HOURS)):
        low, high = _bucket(first, level), _bucket(last, level)
        few = (last >= first) & (high - low < MOST_BUCKETS)
        buckets = F.transform(F.sequence(low, high), lambda b: F.struct(F.lit(level).alias("level"), b.alias("bucket")))
        found = F.when(few, buckets) if found is None else found.when(few, buckets)
    return found


def point_buckets(ms: Column) -> Column:
    """The bucket of every size that a point in time lies in."""
    return F.array(*[F.struct(F.lit(n).alias("level"), _bucket(ms, n).alias("bucket")) for n in range(len(BUCKET_HOURS))])


def _attribute(sessions: DataFrame, points: DataFrame) -> DataFrame:
    """(session, point) pairs where the point starts inside the session.

    A session of any length covers a few buckets of one size, and a point has one bucket per size, so a session
    is only compared with points of its own time, however many an athlete has.
    """
    found = sessions.select("athlete_id", "session_id", "start_ms", "end_ms", F.explode(session_buckets(F.col("start_ms"), F.col("end_ms"))).alias("at"))
    # Whole milliseconds, rounded down: bounds in nanoseconds could overflow.
    point_ms = F.expr(f"(start_ns - pmod(start_ns, {NS_PER_MS})) div {NS_PER_MS}")
    timed = points.where(F.col("start_ns").isNotNull()).withColumn("point_ms", point_ms)
    timed = timed.withColumn("at", F.explode(point_buckets(F.col("point_ms"))))
    inside = (F.col("point_ms") >= F.col("start_ms")) & (F.col("point_ms") < F.col("end_ms"))
    columns = [c for c in points.columns if c != "athlete_id"]
    return found.join(timed, ["athlete_id", "at"]).where(inside).select("athlete_id", "session_id", *columns)


def _fp_values(rec: Column | None = None) -> Column:
    vals = F.coalesce(F.try_variant_get(F.col("rec") if rec is None else rec, "$.value", "array<variant>"), F.array().cast("array<variant>"))
    return F.filter(F.transform(vals, lambda v: F.try_variant_get(v, "$.fpVal", "double")), lambda x: x.isNotNull())


# Point values are summed exactly, as decimals, so a total does not depend on summation order
# (a calorie total truncated to an integer would otherwise flip between orders).
EXACT = "decimal(38,12)"


def _fp_exact(rec: Column | None = None) -> Column:
    vals = F.coalesce(F.try_variant_get(F.col("rec") if rec is None else rec, "$.value", "array<variant>"),
                      F.array().cast("array<variant>"))
    return F.filter(F.transform(vals, lambda v: F.try_variant_get(v, "$.fpVal", EXACT)), lambda x: x.isNotNull())


def _for_all(sessions: DataFrame, found: DataFrame) -> DataFrame:
    """What was found for some sessions, with NULLs for the others."""
    return sessions.select("athlete_id", "session_id").join(found, ["athlete_id", "session_id"], "left")


def session_totals(sessions: DataFrame, points: DataFrame, every_session: bool = True) -> DataFrame:
    """Total distance and calories of every workout session from the points that start inside it.

    ``sessions`` are session records, ``points`` distance and calories point records.  NULL, not 0,
    when no value is found.  A point may count for several overlapping sessions.  Without ``every_session`` those without
    points are left out, which saves a join where the totals are joined to the sessions anyway.
    """
    s = _session_bounds(sessions).where(~F.coalesce(F.col("activity_type") == F.lit(SLEEP_TYPE), F.lit(False)))
    fp = _fp_exact()
    zero = F.lit(0).cast(EXACT)
    p = _points(points.where(F.col("dataset").isin("distance", "calories")),
                {"fp_sum": F.aggregate(fp, zero, lambda a, x: (a + x).cast(EXACT)), "fp_n": F.size(fp)})
    matched = _attribute(s, p).where(F.col("fp_n") > 0)
    totals = matched.groupBy("athlete_id", "session_id").agg(
        F.sum(F.when(F.col("dataset") == "distance", F.col("fp_sum"))).cast("double").alias("distance_m"),
        F.sum(F.when(F.col("dataset") == "calories", F.col("fp_sum"))).alias("calories_exact"),
    ).withColumn("calories", F.col("calories_exact").cast("double"))
    return _for_all(s, totals) if every_session else totals


def session_totals_view(totals: DataFrame) -> DataFrame:
    return totals.select("athlete_id", "session_id", "distance_m", "calories")


def sleep_stage_minutes(sessions: DataFrame, segments: DataFrame, every_session: bool = True) -> DataFrame:
    """Minutes per stage for every sleep session, from the sleep segments that start inside it.

    Each segment is truncated to whole minutes before summing; a stage without segments is NULL.  ``every_session`` is
    that of `session_totals`.
    """
    s = _session_bounds(sessions).where(F.col("activity_type") == F.lit(SLEEP_TYPE))
    vals = F.coalesce(F.try_variant_get(F.col("rec"), "$.value", "array<variant>"), F.array().cast("array<variant>"))
    stage = F.try_element_at(
        F.filter(F.transform(vals, lambda v: F.try_variant_get(v, "$.intVal", "int")), lambda x: x.isNotNull()), F.lit(1)
    )
    p = _points(segments.where(F.col("dataset") == "sleep_segments"), {"stage": stage})
    minutes = F.when(F.col("end_ns") - F.col("start_ns") > 0, F.floor((F.col("end_ns") - F.col("start_ns")) / F.lit(NS_PER_MIN))).otherwise(0)
    matched = _attribute(s, p).withColumn("minutes", minutes)
    sums = []
    for name in ("awake", "light", "deep", "rem"):
        codes = [c for c, n in SLEEP_STAGES.items() if n == name]
        sums.append(F.sum(F.when(F.col("stage").isin(codes), F.col("minutes"))).cast("int").alias(f"{name}_min"))
    per_session = matched.groupBy("athlete_id", "session_id").agg(*sums)
    return _for_all(s, per_session) if every_session else per_session


def activities(sessions: DataFrame, totals: DataFrame, as_of=None) -> DataFrame:
    """Workout sessions in the common activity shape, one row per record version, with totals."""
    start_ms = F.coalesce(epoch_ms("$.startTimeMillis"), F.lit(0).cast("bigint"))
    end_ms = F.coalesce(epoch_ms("$.endTimeMillis"), F.lit(0).cast("bigint"))
    start = epoch_ms_to_utc(start_ms)
    external_id = decimal_text("$.id")
    rows = sessions.where(~is_sleep_session()).select(
        "athlete_id",
        platform_id(PLATFORM, external_id).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        external_id.alias("external_id"),
        F.to_date(start).alias("date"),
        start.alias("start_time"),
        sport_from_code(_activity_type(), SPORTS).alias("sport_type"),
        first_present_text(text("$.name"), text("$.description")).alias("title"),
        F.when(end_ms > start_ms, ((end_ms - start_ms) / F.lit(1000.0)).try_cast("int")).alias("duration_sec"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
        start.alias("start_instant"),
    )
    t = totals.select("athlete_id", F.col("session_id").alias("external_id"), "distance_m", "calories_exact")
    return rows.join(t, ["athlete_id", "external_id"], "left").select(
        "athlete_id", "id", "platform", "external_id", "date", "start_time", "sport_type", "title", "duration_sec",
        "distance_m",
        F.lit(None).cast("double").alias("elevation_gain_m"),
        F.lit(None).cast("int").alias("avg_hr"),
        F.lit(None).cast("int").alias("max_hr"),
        F.col("calories_exact").try_cast("int").alias("calories"),
        F.lit(None).cast("double").alias("avg_pace_sec_km"),
        F.lit(None).cast("double").alias("avg_power_w"),
        F.lit(None).cast("double").alias("training_load"),
        F.lit(None).cast("double").alias("vo2max_estimate"),
        "raw_json", "fetched_at", "seq", "pos", "start_instant",
    )


def sleep(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Sleep sessions as sleep rows keyed by session id, one row per record version, with stages."""
    start_ms = F.coalesce(epoch_ms("$.startTimeMillis"), F.lit(0).cast("bigint"))
    end_ms = F.coalesce(epoch_ms("$.endTimeMillis"), F.lit(0).cast("bigint"))
    start = epoch_ms_to_utc(start_ms)
    external_id = text("$.id")
    rows = sessions.where(is_sleep_session() & external_id.isNotNull()).select(
        "athlete_id",
        platform_id(PLATFORM, external_id).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        F.to_date(start).alias("date"),
        start.alias("sleep_start"),
        epoch_ms_to_utc(end_ms).alias("sleep_end"),
        F.when(end_ms > start_ms, F.floor((end_ms - start_ms) / F.lit(60000)).cast("int")).alias("duration_min"),
        F.lit(None).cast("int").alias("score"),
        F.to_json(F.col("rec")).alias("raw_json"),
        external_id.alias("session_id"),
        "fetched_at", "seq", "pos",
    )
    return rows.join(stages, ["athlete_id", "session_id"], "left").select(
        "athlete_id", "id", "platform", "date", "sleep_start", "sleep_end", "duration_min", "score",
        "deep_min", "rem_min", "light_min", "awake_min", "raw_json", "fetched_at", "seq", "pos",
    )


def weight(points: DataFrame) -> DataFrame:
    """Weight points as body rows keyed by their UTC day; the last value of each point, 2 decimals."""
    last = F.try_element_at(_fp_values(), F.lit(-1))
    ns = F.coalesce(get("$.startTimeNanos", "bigint"), F.lit(0).cast("bigint"))
    day = F.to_date(epoch_ns_to_utc(ns))
    return points.where(last.isNotNull()).select(
        "athlete_id",
        platform_id(PLATFORM, F.date_format(day, "yyyy-MM-dd")).alias("id"),
        F.lit(PLATFORM).alias("platform"),
        day.alias("date"),
        round2_like_python(last).alias("weight_kg"),
        F.lit(None).cast("double").alias("bmi"),
        F.lit(None).cast("int").alias("stress_avg"),
        F.lit(None).cast("double").alias("respiration_avg"),
        F.lit(None).cast("double").alias("spo2_avg"),
        F.to_json(F.col("rec")).alias("raw_json"),
        "fetched_at", "seq", "pos",
    )
