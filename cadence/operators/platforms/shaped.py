"""Platforms whose records already have the names and units of the warehouse's tables.

Such a platform needs no normaliser of its own: it is registered by its name and its datasets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.platforms import DailyKind, Platform
from cadence.operators.platforms.common import get, platform_id, text
from cadence.sources.landing import present, top_level_array

# Columns that the record itself does not fill.
GIVEN = ("athlete_id", "id", "platform", "external_id", "date", "raw_json", "created_at")


def _rows(kind: str, platform: str) -> Callable[[DataFrame], DataFrame]:
    """Records as rows of a table: fields by the names of its columns, absent ones NULL, others left out."""

    def normalise(records: DataFrame) -> DataFrame:
        external_id = text("$.id")
        fields = {f.name: get(f"$.{f.name}", f.dataType.simpleString()) for f in schemas.schema(kind) if f.name not in GIVEN}
        if "sport_type" in fields:
            fields["sport_type"] = F.lower(fields["sport_type"])
        return records.select(
            "athlete_id", platform_id(platform, external_id).alias("id"), F.lit(platform).alias("platform"), external_id.alias("external_id"),
            get("$.date", "date").alias("date"), *[value.alias(column) for column, value in fields.items()], F.to_json("rec").alias("raw_json"), "fetched_at", "seq", "pos")

    return normalise


def _has_id_and_date(record: Column) -> Column:
    return present(record, "$.id") & F.try_variant_get(record, "$.date", "date").isNotNull()


def shaped_platform(name: str, datasets: dict[str, str] | None = None) -> Platform:
    """A platform that delivers arrays of records shaped like the tables.

    ``datasets`` names the dataset of each table it delivers (default: all four, each under the table's own name).
    Records without an id or a date are rejected, sport names are lower-cased, and a record's time window is its day.
    """
    datasets = datasets or {kind: kind for kind in schemas.FACT_TABLES}
    activities = _rows("activities", name)
    return Platform(
        name, (datasets["activities"],),
        lambda records, as_of: activities(records).withColumn("start_instant", F.col("start_time")),
        window_by_day=True,
        locations={dataset: top_level_array for dataset in datasets.values()},
        id_rules={dataset: _has_id_and_date for dataset in datasets.values()},
        daily={kind: DailyKind((dataset,), _rows(kind, name)) for kind, dataset in datasets.items() if kind != "activities"},
    )


VELMORA = shaped_platform("velmora")
