"""Token counts by source, language and tokenizer version, kept current from changes alone.

A document that is added counts with a plus, one that is deleted with a minus, and a revised one with both.  Each
batch of changes is summed up and stored under its name; a batch that is committed again replaces itself, so that a
repeated or interrupted commit never counts twice.  The totals are the sums over all batches.

Null sources, languages and tokenizers are groups of their own, and a null count is 0.  Without any document the
totals have no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, n_documents long, n_tokens long, batch string"


def signed_changes(added: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Rows (source, lang, tokenizer, n_tokens) with a `sign`.  A revised document is in both tables, with its old
    values in `deleted`."""
    rows = added.select(*KEY, "n_tokens", F.lit(1).alias("sign"))
    return rows if deleted is None else rows.union(deleted.select(*KEY, "n_tokens", F.lit(-1)))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that lead from one state of a corpus to the next.

    Both have one row per `doc_id` and tokenizer.  Documents that are the same in both give no change.
    """
    columns = ["doc_id", *KEY, "n_tokens"]
    return signed_changes(after.select(columns).exceptAll(before.select(columns)), before.select(columns).exceptAll(after.select(columns)))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Store the sums of one batch of signed changes; the same name replaces the batch."""
    tokens = F.col("sign") * F.coalesce("n_tokens", F.lit(0)).cast("long")
    sums = changes.groupBy(*KEY).agg(F.sum("sign").cast("long").alias("n_documents"), F.sum(tokens).alias("n_tokens"))
    # A row of zeros adds nothing, but makes a batch without changes replace what it held before.
    zeros = changes.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(k) for k in KEY], F.lit(0).cast("long"), F.lit(0).cast("long"))
    stored = sums.union(zeros).withColumn("batch", F.lit(batch))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer; groups without documents are left out."""
    stored = spark.read.schema(SCHEMA).parquet(folder)
    return stored.groupBy(*KEY).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where("n_documents != 0")
