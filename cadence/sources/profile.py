"""An inventory of the fields inside landed payloads, to notice when a platform changes its API."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.rules import json_items, whole_json

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FIELD = pa.struct([("path", pa.string()), ("json_type", pa.string()), ("times", pa.int64())])


def fields_of(payload: str) -> Counter:
    """How often each (path, JSON type) occurs in a payload, at any depth and with the payload itself as ``$``."""
    found, waiting = Counter(), [("$", json.loads(payload))]
    while waiting:
        path, value = waiting.pop()
        found[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", item) for item in value]
    return found


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [[{"path": path, "json_type": kind, "times": n} for (path, kind), n in fields_of(payload).items()] for payload in batch["payload"].to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fields, pa.list_(FIELD))], [*batch.schema.names[:-1], "fields"])


def payload_field_profile(landing: DataFrame) -> DataFrame:
    """Every field of the landed payloads by platform, dataset, path and JSON type, with its first and last sighting.

    ``occurrences`` counts values and ``responses`` the responses that have any; copies of a response count once.
    A path enters objects with ``.key`` and arrays with ``[]``.  A payload can be nested to any depth, so a task walks
    it whole and passes on its fields only; the text itself is read once and never moves.
    """
    usable = landing.where((F.col("dataset") != "auth") & F.col("error").isNull())
    meta = ["platform", "dataset", "seq", "fetched_at"]
    # Spark decides what is valid JSON and which of repeated keys counts.
    parsed = usable.select(*meta, json_items(F.col("payload")).alias("items")).select(*meta, F.to_json(whole_json(F.col("items"))).alias("payload"))
    walked = parsed.where("payload is not null").mapInArrow(
        _fields, "platform string, dataset string, seq long, fetched_at timestamp, fields array<struct<path: string, json_type: string, times: long>>")
    field = walked.dropDuplicates(["seq"]).select("platform", "dataset", "fetched_at", F.inline("fields"))
    return field.groupBy("platform", "dataset", "path", "json_type").agg(
        F.sum("times").alias("occurrences"), F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
