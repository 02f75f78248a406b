"""The model of personal data learns from all documents."""

from pyspark.sql import functions as F

from cadence.llm import personal_data


def test_span_model_learns_from_all_documents(spark, monkeypatch):
    documents, seen = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("nothing here").alias("text")), []
    examples = personal_data._examples
    monkeypatch.setattr(personal_data, "_examples", lambda docs: seen.append(docs.count()) or examples(docs))
    personal_data.fit(documents)
    assert seen == [60_000]
