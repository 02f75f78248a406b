"""Fixed schemas of the warehouse tables and of the landing table.

Every read passes one of these explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ACTIVITIES_DDL = (
    "athlete_id BIGINT, id STRING, platform STRING, external_id STRING, date DATE, "
    "start_time TIMESTAMP_NTZ, sport_type STRING, title STRING, duration_sec INT, distance_m DOUBLE, "
    "elevation_gain_m DOUBLE, avg_hr INT, max_hr INT, calories INT, avg_pace_sec_km DOUBLE, "
    "avg_power_w DOUBLE, training_load DOUBLE, vo2max_estimate DOUBLE, raw_json STRING, "
    "created_at TIMESTAMP_NTZ"
)
SLEEP_DDL = (
    "athlete_id BIGINT, id STRING, platform STRING, date DATE, sleep_start TIMESTAMP_NTZ, "
    "sleep_end TIMESTAMP_NTZ, duration_min INT, score INT, deep_min INT, rem_min INT, light_min INT, "
    "awake_min INT, raw_json STRING, created_at TIMESTAMP_NTZ"
)
HRV_DDL = (
    "athlete_id BIGINT, id STRING, platform STRING, date DATE, rmssd DOUBLE, sdnn DOUBLE, hrv_score INT, "
    "body_battery_start INT, body_battery_end INT, raw_json STRING, created_at TIMESTAMP_NTZ"
)
BODY_METRICS_DDL = (
    "athlete_id BIGINT, id STRING, platform STRING, date DATE, weight_kg DOUBLE, bmi DOUBLE, "
    "stress_avg INT, respiration_avg DOUBLE, spo2_avg DOUBLE, raw_json STRING, created_at TIMESTAMP_NTZ"
)
SYNC_LOG_DDL = (
    "athlete_id BIGINT, platform STRING, last_sync_at TIMESTAMP_NTZ, last_sync_from DATE, "
    "records_added INT, status STRING, error_message STRING"
)
LANDING_DDL = (
    "athlete_id BIGINT, platform STRING, dataset STRING, request_date DATE, fetched_at TIMESTAMP, "
    "seq BIGINT, payload STRING, error STRING"
)
ATHLETES_DDL = (
    "athlete_id BIGINT, handle STRING, time_zone STRING, platforms ARRAY<STRING>, created_at TIMESTAMP_NTZ"
)

TABLE_DDL = {
    "activities": ACTIVITIES_DDL,
    "sleep": SLEEP_DDL,
    "hrv": HRV_DDL,
    "body_metrics": BODY_METRICS_DDL,
    "sync_log": SYNC_LOG_DDL,
    "landing": LANDING_DDL,
    "athletes": ATHLETES_DDL,
}

FACT_TABLES = ("activities", "sleep", "hrv", "body_metrics")


def schema(name: str) -> StructType:
    if name not in TABLE_DDL:
        raise ValueError(f"unknown table: {name!r}")
    return StructType.fromDDL(TABLE_DDL[name])


def columns(name: str) -> list[str]:
    """Column names in order, read from the DDL text (no session needed)."""
    if name not in TABLE_DDL:
        raise ValueError(f"unknown table: {name!r}")
    names, depth, start, ddl = [], 0, 0, TABLE_DDL[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


# Normalised activity records carry their version: when and in which response they were fetched.
VERSION_COLUMNS = ["fetched_at", "seq", "pos"]
ACTIVITY_RECORD_COLUMNS = [c for c in columns("activities") if c != "created_at"] + VERSION_COLUMNS
# Listing columns: every activity column but the payload and the bookkeeping timestamp.
ACTIVITY_LIST_COLUMNS = [c for c in columns("activities") if c not in ("raw_json", "created_at")]
