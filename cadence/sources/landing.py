"""The landing table: raw API responses, one row per response, and the records inside them.

`parsed_landing` reads the table once and gives every record and every failure in it.  Payloads become Spark's VARIANT
type, so that ragged shapes (ids as numbers or strings, arrays mixing pairs and scalars, missing keys) survive without
a schema per platform.  What comes after a parse works on its result alone, be it computed on the fly or stored.
Every read of the landing table passes its explicit schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.rules import json_items, parse_json, whole_json
from cadence.session import join_path

LANDING_META = ["athlete_id", "platform", "dataset", "request_date", "fetched_at", "seq"]


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Scan ``<root>/landing.parquet`` with the landing schema, never inferred."""
    return spark.read.schema(schemas.schema("landing")).parquet(join_path(root, "landing.parquet"))


def _array(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _nonnull_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(_array(v, path), F.array().cast("array<variant>"))


def top_level_array(v: Column) -> Column:
    return _array(v)


def key_array(key: str) -> Callable[[Column], Column]:
    return lambda v: _array(v, f"$.{key}")


def key_or_top_array(key: str) -> Callable[[Column], Column]:
    return lambda v: F.coalesce(_array(v, f"$.{key}"), _array(v))


def bucket_points(v: Column) -> Column:
    """Every point of ``bucket[].dataset[].point[]``, in document order."""
    per_bucket = F.transform(
        _nonnull_array(v, "$.bucket"),
        lambda b: F.flatten(F.transform(_nonnull_array(b, "$.dataset"), lambda d: _nonnull_array(d, "$.point"))),
    )
    return F.flatten(per_bucket)


def whole_response(v: Column) -> Column:
    return F.when(v.isNotNull(), F.array(v))


# Where the records of each (platform, dataset) are inside a response.
RECORD_LOCATIONS: dict[tuple[str, str], Callable[[Column], Column]] = {
    ("garmin", "activities"): top_level_array,
    ("strava", "activities"): top_level_array,
    ("suunto", "workouts"): key_or_top_array("payload"),
    ("google_fit", "sessions"): key_array("session"),
    ("google_fit", "distance"): bucket_points,
    ("google_fit", "calories"): bucket_points,
    ("google_fit", "sleep_segments"): bucket_points,
    ("google_fit", "weight"): bucket_points,
    ("garmin", "sleep"): whole_response,
    ("garmin", "hrv"): whole_response,
    ("garmin", "body_battery"): whole_response,
    ("garmin", "weight"): whole_response,
    ("garmin", "stress"): whole_response,
}


# -- record ids ----------------------------------------------------------------------------------

def present(v: Column, path: str) -> Column:
    """The value at ``path`` exists and is not JSON null."""
    x = F.try_variant_get(v, path, "variant")
    return x.isNotNull() & ~F.is_variant_null(x)


def _truthy_id(v: Column, path: str) -> Column:
    """Present, and neither 0 nor the empty string."""
    s = F.try_variant_get(v, path, "string")
    return present(v, path) & (s != F.lit("")) & (s != F.lit("0")) & ~F.coalesce(
        F.try_variant_get(v, path, "double") == F.lit(0.0), F.lit(False)
    )


# Activity records that must carry an id, and the test for it.
ID_RULES = {
    ("garmin", "activities"): lambda r: present(r, "$.activityId"),
    ("strava", "activities"): lambda r: present(r, "$.id"),
    ("google_fit", "sessions"): lambda r: present(r, "$.id"),
    ("suunto", "workouts"): lambda r: _truthy_id(r, "$.workoutKey") | _truthy_id(r, "$.workoutId") | _truthy_id(r, "$.id"),
}


# What a parse gives: records (with `pos` and `rec`), and rows without `pos` for responses that have none.
PARSED_COLUMNS = LANDING_META + ["pos", "rec", "reason", "error"]
PARSED_DDL = ("athlete_id BIGINT, request_date DATE, fetched_at TIMESTAMP, seq BIGINT, pos INT, rec VARIANT, reason STRING, "
              "error STRING, batch STRING, platform STRING, dataset STRING")
REJECT_COLUMNS = LANDING_META + ["pos", "reason", "error"]

Rules = dict[tuple[str, str], Callable[[Column], Column]]


def _by_dataset(rules: Rules, value: str, otherwise: Column) -> Column:
    """The rule of a row's platform and dataset applied to the column `value`."""
    found = F.when(F.lit(False), otherwise)
    for (platform, dataset), rule in rules.items():
        found = found.when((F.col("platform") == platform) & (F.col("dataset") == dataset), rule(F.col(value)))
    return found.otherwise(otherwise)


def parsed_landing(landing: DataFrame, only: list[tuple[str, str]] | None = None, locations: Rules | None = None,
                   id_rules: Rules | None = None) -> DataFrame:
    """Every record of every response, and every failure, from one parse of each payload.

    ``reason`` is set for what cannot be used: ``auth_failed``, ``fetch_error`` and ``bad_json`` for a response, and
    ``missing_id`` for a record that lacks what its platform identifies it by.  A response without records, failed or
    empty, is one row without ``pos``.  ``only`` restricts the (platform, dataset) pairs; that filter is pushed to the
    Parquet scan.  ``locations`` and ``id_rules`` say where records lie and which of them have an id.
    """
    locations = RECORD_LOCATIONS if locations is None else locations
    if only is not None:
        wanted = F.lit(False)
        for platform, dataset in only:
            wanted = wanted | ((F.col("platform") == platform) & (F.col("dataset") == dataset))
        landing = landing.where(wanted)
    fetched = F.col("error").isNull() & (F.col("dataset") != "auth")
    rows = landing.select(*LANDING_META, "error", F.when(fetched, json_items(F.col("payload"))).alias("items"))
    rows = rows.select(*LANDING_META, "error", whole_json(F.col("items")).alias("v"))
    failure = F.when(F.col("dataset") == "auth", "auth_failed").when(F.col("error").isNotNull(), "fetch_error").when(F.col("v").isNull(), "bad_json")
    nothing = F.lit(None).cast("array<variant>")
    rows = rows.select(*LANDING_META, "error", failure.alias("failure"), F.posexplode_outer(_by_dataset(locations, "v", nothing)).alias("pos", "rec"))
    has_id = _by_dataset(ID_RULES if id_rules is None else id_rules, "rec", F.lit(True))
    reason = F.when(F.col("pos").isNull(), F.col("failure")).when(~F.coalesce(has_id, F.lit(False)), "missing_id")
    return rows.select(*LANDING_META, F.col("pos").cast("int").alias("pos"), "rec", reason.alias("reason"), "error")


def is_parsed(rows: DataFrame) -> bool:
    """Whether rows are the result of a parse rather than the landing table itself."""
    return "rec" in rows.columns


def payload_records(landing: DataFrame, only: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per record per usable response, with the record as VARIANT ``rec`` and its 0-based position ``pos``."""
    return parsed_landing(landing, list(RECORD_LOCATIONS) if only is None else only).where("pos is not null").select(*LANDING_META, "pos", "rec")


def read_payloads(landing: DataFrame) -> DataFrame:
    """One row per platform record per landing row, the record as JSON text; repeats kept."""
    return payload_records(landing).select(*LANDING_META, "pos", F.to_json(F.col("rec")).alias("record"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Failed responses and records without an id, each with the first reason that applies."""
    return parsed.where("reason is not null").select(*REJECT_COLUMNS)


def landing_rejects(landing: DataFrame) -> DataFrame:
    """What cannot be used of a landing table: one row per failed response, and one per record without an id."""
    return rejected(parsed_landing(landing))


def landing_quality(landing: DataFrame) -> DataFrame:
    """Validation counts per (platform, dataset): responses, repeats, failures, records, rejects.

    Exact repeats are found by grouping on the response's identifying columns and a hash of its
    payload (responses sharing ``seq`` are copies of one another), so payload text is never shuffled.
    """
    ident = [
        "athlete_id", "platform", "dataset", "request_date", "fetched_at", "seq", "error",
        F.xxhash64("payload").alias("payload_hash"), F.length("payload").alias("payload_len"),
        F.col("payload").isNull().alias("payload_null"),
    ]
    bad_json = F.col("error").isNull() & parse_json(F.col("payload")).isNull()
    flags = landing.select(
        *ident,
        (F.col("error").isNotNull() | (F.col("dataset") == F.lit("auth"))).alias("is_failed"),
        bad_json.alias("is_bad_json"),
    )
    copies = flags.groupBy(*[c for c in flags.columns]).agg(F.count(F.lit(1)).alias("n"))
    responses = copies.groupBy("platform", "dataset").agg(
        F.sum("n").alias("responses"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.when(F.col("is_failed"), F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("is_bad_json"), F.col("n")).otherwise(0)).alias("bad_json"),
    )
    recs = parsed_landing(landing).where("pos is not null").groupBy("platform", "dataset").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("missing_id")
    )
    return responses.join(recs, ["platform", "dataset"], "left").select(
        "platform", "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("responses", "repeated", "failed", "bad_json", "records", "missing_id")],
    )
