"""How stored activities changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas

KEY = ["athlete_id", "id"]
VALUES = [c for c in schemas.ACTIVITY_LIST_COLUMNS if c not in KEY]


def activity_history(versions: DataFrame) -> DataFrame:
    """Every state that an activity was in, and from when until when it was current.

    ``versions`` are normalised activity versions (see ``union_platforms``).  A version that repeats the one before it
    is no change.  ``version`` counts the states of an activity from 1; each is valid from the fetch of its version until
    that of the next state, the last one without end.  ``changed`` names the columns that differ from the state before.
    The states at any past time are those with ``valid_from`` up to it and ``valid_to`` after it or NULL.
    """
    order = Window.partitionBy(*KEY).orderBy("fetched_at", "seq", "pos")
    before = F.lag(F.struct(*VALUES)).over(order)
    rows = versions.select(*KEY, *VALUES, "fetched_at", "seq", "pos").withColumn("before", before)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), c) for c in sorted(VALUES)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    states = rows.withColumn("changed", changed).where("before is null or size(changed) > 0")
    return states.select(
        *KEY, F.row_number().over(order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"), "changed", *VALUES)
