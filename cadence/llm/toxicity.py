"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its lower-cased character n-grams.  On labelled texts each n-gram gets the
logarithm of how much likelier it is in a toxic text than in a clean one (from smoothed document
frequencies).  Logistic regression then learns a weight per n-gram on features scaled by these ratios,
so that an n-gram that is equally common in both classes can barely move a score.  Scoring needs only
the table of final weights, which has a fixed size however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import strings

SIZES = (3, 4, 5)
BITS = 22
THRESHOLD = 0.3
# Size of the bitmap of labelled ids, 8 MB.  Beyond some 50 million labels it lets more unlabelled documents through.
ID_BITS = 26


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the n-grams that take part, by their slot, and the intercept."""

    slots: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """For each n-gram length, the slot of the n-gram at every position of the lower-cased text."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    mixed = chars * np.uint32(0x9E3779B1)
    rolled = mixed
    for size in range(2, max(SIZES) + 1):
        if len(chars) < size:
            return
        rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + mixed[size - 1:]
        if size in SIZES:
            yield (rolled * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)


def _distinct(text: str, wanted: np.ndarray | None = None) -> np.ndarray:
    found = [slots if wanted is None else slots[wanted[slots]] for slots in ngram_slots(text)]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and clean texts each n-gram slot occurs."""
    counts = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for text, label in zip(strings(batch["text"]), batch["label"].to_pylist()):
            counts[label][_distinct(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pa.RecordBatch.from_pydict({"slot": part.astype(np.int32), "toxic": counts[1][part], "clean": counts[0][part]})


def fit(labelled: DataFrame, max_features: int = 10_000, regularisation: float = 0.001) -> ToxicityModel:
    """Learn from all rows of `labelled` (text, label 0 or 1).

    The `max_features` n-grams whose frequencies differ most between the classes take part.  A null text
    counts as empty.  With no row of one of the classes, every text gets the share of toxic rows as its
    score (0 without any row).
    """
    labelled = labelled.persist()
    # Each task of the first count holds a table of all n-grams, so there is one for each core.
    tasks = max(8, labelled.sparkSession.sparkContext.defaultParallelism)
    rows = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(rows) < 2:
        share = min(max(float(1 in rows), 1e-6), 1 - 1e-6)
        return ToxicityModel((), (), float(np.log(share / (1 - share))))
    toxic, clean = ((F.col(c) + 1) / (rows.get(k, 0) + 2) for c, k in (("toxic", 1), ("clean", 0)))
    chosen = (
        labelled.coalesce(tasks).mapInArrow(_document_frequencies, "slot int, toxic int, clean int")
        .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean >= 3")
        .select("slot", F.log(toxic / clean).alias("ratio"), (F.abs(toxic - clean) * F.abs(F.log(toxic / clean))).alias("gain"))
        .orderBy(F.desc("gain"), "slot").limit(max_features).collect()
    )
    ratios = {r["slot"]: r["ratio"] for r in sorted(chosen, key=lambda r: r["slot"])}
    slots = np.fromiter(ratios, np.int64, len(ratios))
    scale = np.fromiter(ratios.values(), float, len(ratios))
    taking_part = tuple(ratios)

    @F.udf(VectorUDT())
    def scaled(text: str | None):
        own = np.searchsorted(slots, _distinct(text or "", _members(taking_part)))
        return Vectors.sparse(len(slots), own, scale[own])

    points = labelled.select(scaled("text").alias("features"), F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=regularisation, standardization=False, maxIter=40, tol=1e-4).fit(points)
    labelled.unpersist()
    weights = fitted.coefficients.toArray() * scale
    return ToxicityModel(tuple(slots.tolist()), tuple(weights.tolist()), float(fitted.intercept))


@lru_cache(maxsize=2)
def _members(slots: tuple[int, ...]) -> np.ndarray:
    table = np.zeros(1 << BITS, bool)
    table[list(slots)] = True
    return table


@lru_cache(maxsize=2)
def _weights(model: ToxicityModel) -> np.ndarray:
    table = np.zeros(1 << BITS, np.float32)
    table[list(model.slots)] = model.weights
    return table


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic, from the whole text.  Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        members, weights = _members(model.slots), _weights(model)
        sums = np.array([weights[_distinct(text, members)].sum(dtype=float) for text in strings(texts)])
        return pa.array(1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500))), pa.float64())

    return score(text)


def maybe_labelled(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """The documents with a row in `marks`, and a few others: those whose hashed id falls on the bit of another one.

    Every task holds the bitmap of the ids, so no text is shuffled to find them.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << ID_BITS)) + 1
    bitmaps = marks.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(1) == 1
    return documents.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("bucket")) & is_set, "left_semi")


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled documents, as (doc_id, text, label).  Labels that are null are left out, and of repeated labels
    the highest counts."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return maybe_labelled(documents.select("doc_id", "text"), marks).join(marks, "doc_id")
