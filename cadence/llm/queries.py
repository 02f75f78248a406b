"""The text operators with their production settings, each over its whole table in `folder`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import merge_replay, mixture, pages, personal_data, quality, tokens, toxicity
from cadence.llm.common import read_table, remainder, saved, small_batches
from cadence.llm.near_duplicates import near_duplicates
from cadence.llm.neighbours import nearest_neighbours
from cadence.llm.text_model import text_scores


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the labels is held out to judge the scores."""
    small_batches(spark)
    documents = read_table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    sample = toxicity.training_sample(documents, read_table(spark, folder, "labels").where(~held_out))
    score = toxicity.toxicity_score(toxicity.fit(sample), F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    small_batches(spark)
    vocabulary = os.environ["TOKENIZER_DIR"]
    documents = tokens.gather_similar(read_table(spark, folder, "documents").select("doc_id", "text"))
    encoded = documents.select("doc_id", tokens.encode(F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("decoded", tokens.decode(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept for training."""
    small_batches(spark)
    documents = read_table(spark, folder, "documents")
    measured = documents.select("doc_id", "lang", "source", quality.statistics(F.col("text")).alias("s")).select("doc_id", "lang", "source", "s.*")
    return quality.with_verdict(measured).drop("lang", "source")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a corpus mixed to the target weights takes."""
    documents = read_table(spark, folder, "documents")
    sizes = saved(documents.select("doc_id", "source", mixture.words(F.col("text")).alias("size")))
    taken = F.col("mix.copies") * F.col("size")
    return mixture.with_copies(sizes).select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    small_batches(spark)
    texts = pages.with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which document of each is kept."""
    small_batches(spark)
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85).drop("text_hash")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of addresses, cards and phone numbers in every document, and where personal data stand."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit(documents))
    counts = [F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string"))), ",")

    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of the corpus.  A seventh of the documents is held out."""
    held_out = remainder("doc_id", 7) == 2
    scores = text_scores(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document with its source, language and tokenizer: what the token totals add up."""
    small_batches(spark)
    ids = tokens.encode(F.col("text"), os.environ["TOKENIZER_DIR"])
    documents = read_table(spark, folder, "documents")
    return saved(documents.select("doc_id", "source", "lang", F.lit("byte_bpe_50k").alias("tokenizer"), F.size(ids).alias("n_tokens")))


def replayed_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document in the vocabulary for many languages, and digests of its token ids and of
    the bytes decoded from them."""
    small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = read_table(spark, folder, "documents").select("doc_id", merge_replay.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", merge_replay.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
