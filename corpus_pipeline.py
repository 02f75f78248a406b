"""From raw documents to the token ids of a training corpus.

Toxic documents go, one of each group of near-duplicates stays, personal data are masked, sources are mixed to
their target weights, and the texts are encoded.  Each stage takes what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import mixture, personal_data, tokens, toxicity
from cadence.llm.common import read_table, small_batches
from cadence.llm.near_duplicates import without_near_duplicates
from cadence.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, does not take for toxic."""
    small_batches(spark)
    model = toxicity.fit(toxicity.training_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    small_batches(spark)
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with addresses, cards and phone numbers replaced by their kind."""
    return personal_data.redact(docs, personal_data.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixed corpus, and the text decoded from them."""
    small_batches(spark)
    vocabulary = os.environ["TOKENIZER_DIR"]
    ids = tokens.encode(F.col("text"), vocabulary)
    encoded = tokens.gather_similar(docs).select("doc_id", "lang", "source", ids.alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).withColumn("text", tokens.decode(F.col("ids"), vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each stage's rows are written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
