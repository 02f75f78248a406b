"""Small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import checkpoint_dir

# ASCII white space separates words; every other character belongs to one.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of bounded size, since a text can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))


def saved(df: DataFrame) -> DataFrame:
    """The rows of `df` written to the shared checkpoint folder: later steps read them from there,
    also after executors were lost, and do not compute them again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo `divisor`: the split into training and held-out rows."""
    return F.crc32(F.col(column).cast("string")) % divisor


def strings(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; null counts as empty."""
    return column.fill_null("").to_pylist() if column.null_count else column.to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and where each begins and ends in it."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]
