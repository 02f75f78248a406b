"""Exports for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.rules import parse_json


def activity_documents(activities: DataFrame) -> DataFrame:
    """One JSON document per activity: every column a key, NULLs kept, ISO dates and timestamps.

    ``raw_json`` is embedded as JSON when it parses, and kept as a string otherwise.
    """
    fields = [
        F.coalesce(parse_json(F.col("raw_json")), F.col("raw_json").cast("variant")).alias("raw_json")
        if c == "raw_json" else F.col(c)
        for c in activities.columns
    ]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})
    return activities.select("athlete_id", "id", doc.alias("doc"))


def export_json(spark: SparkSession, activities: DataFrame, path: str) -> DataFrame:
    """Write the activities as a folder of JSON Lines files and return the documents written."""
    activity_documents(activities).select("doc").write.mode("errorifexists").text(path)
    written = spark.read.text(path)
    return written.select(
        F.get_json_object("value", "$.athlete_id").cast("bigint").alias("athlete_id"),
        F.get_json_object("value", "$.id").alias("id"),
        F.col("value").alias("doc"),
    )
