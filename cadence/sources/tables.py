"""Typed scans of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.session import join_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's fixed schema; a table never written is empty.

    Parquet column pruning and filter pushdown apply to whatever the caller selects next.
    """
    path = join_path(root, f"{name}.parquet")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return empty_table(spark, name)
    return spark.read.schema(schemas.schema(name)).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that was never written reads as empty."""
    return spark.createDataFrame([], schemas.schema(name))
