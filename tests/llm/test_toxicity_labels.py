"""The toxicity model learns from all labels."""

from pyspark.sql import functions as F

from cadence.llm import toxicity


def test_toxicity_learns_from_all_labels(spark):
    documents = spark.range(15_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = spark.range(13_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    assert toxicity.training_sample(documents, labels).count() == 13_000


def test_texts_without_a_label_are_left_out_before_the_join(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    marks = spark.range(0, 20_000, 10).select(F.col("id").cast("int").alias("doc_id"))
    found = {r[0] for r in toxicity.maybe_labelled(documents, marks).select("doc_id").collect()}
    assert found >= set(range(0, 20_000, 10))
    assert len(found) < 2_020
