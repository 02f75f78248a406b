"""Quality rules: plain statistics of a text, and outliers among texts of the same language and source.

Per group of language and source, the minimum covariance determinant looks for the most compact three quarters
of the documents in a space of transformed statistics.  Their mean and covariance describe ordinary
documents and are not moved by the junk, and a document far away by Mahalanobis distance is rejected.

The search runs on all rows as Spark aggregations: concentration steps take, in every group at once, the rows
that lie nearest under the last estimate and estimate again.  A group of any size is only ever seen as sums.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import WHITE_SPACE, saved, strings

SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words which occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k: k + len(windows)]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    likely = np.flatnonzero(np.isin(windows, twice)).tolist()
    times = Counter(tuple(words[i: i + WINDOW]) for i in likely)
    covered = np.zeros(len(words), bool)
    for i in likely:
        if times[tuple(words[i: i + WINDOW])] > 1:
            covered[i: i + WINDOW] = True
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The `STATISTICS` of one text, in their order."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def statistics(text: Column) -> Column:
    """A struct of the `STATISTICS` of whole texts; null counts as empty."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        columns = np.array([text_statistics(t) for t in strings(texts)], np.int64).reshape(-1, len(STATISTICS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))

    return measure(text)


# Transformed statistics, each with the least spread that counts as ordinary: where most documents of a group
# have one same value, such as no repeated line, a small departure from it is not an outlier.
FEATURES = {
    "log_words": ("log1p(n_words)", 0.3),
    "word_length": ("log(greatest(word_chars, 1) / greatest(n_words, 1))", 0.1),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "dup_lines": ("log1p(n_dup_lines)", 0.5),
    "repeats": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.1),
}
NAMES = tuple(FEATURES)
PAIRS = tuple(combinations_with_replacement(range(len(NAMES)), 2))
# A group of fewer rows is described together with the other small ones of its language, and those of rare
# languages together with each other.
LEAST_ROWS = 200
# The share of a group that the estimate rests on, and what makes its covariance that of all ordinary rows when
# the five features are normally distributed.
CORE = 0.75
CONSISTENCY = 1.41
# Squared distance beyond which a document is rejected.
CUTOFF = 40.0


def _inverted(moments: pa.Array) -> pa.Array:
    """From count, sums and sums of products: means, inverse covariance (upper half) and log determinant."""
    size = len(NAMES)
    spread = np.diag([least**2 for _, least in FEATURES.values()])
    rows = []
    for count, *sums in moments.to_pylist():
        mean = np.array(sums[:size]) / count
        covariance = np.zeros((size, size))
        for (i, j), total in zip(PAIRS, sums[size:]):
            covariance[i, j] = covariance[j, i] = total / count - mean[i] * mean[j]
        covariance = CONSISTENCY * covariance + spread
        inverse = np.linalg.inv(covariance)
        rows.append([*mean, *(inverse[i, j] for i, j in PAIRS), np.linalg.slogdet(covariance)[1]])
    return pa.array(rows, pa.list_(pa.float64()))


def _distance(estimate: str = "estimate") -> Column:
    """Squared Mahalanobis distance of a row's features from its group's estimate."""
    off = [F.col(f"features.{name}") - F.col(estimate)[i] for i, name in enumerate(NAMES)]
    terms = (F.col(estimate)[len(NAMES) + k] * off[i] * off[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS))
    return F.greatest(sum(terms, F.lit(0.0)), F.lit(0.0))


def _groups(points: DataFrame) -> DataFrame:
    """(lang, source, group): which rows are described together."""
    sizes = points.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.when(F.col("n") < LEAST_ROWS, F.col("n"))
    languages = sizes.groupBy("lang").agg(F.sum(small).alias("small"))
    sizes = sizes.alias("s").join(languages.alias("l"), F.expr("s.lang <=> l.lang")).select("s.*", "small")
    own, shared = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang"))
    return sizes.select("lang", "source", F.when(F.col("n") >= LEAST_ROWS, own).when(F.col("small") >= LEAST_ROWS, shared).otherwise("all").alias("group"))


def estimates(points: DataFrame, steps: int = 12) -> DataFrame:
    """Minimum covariance determinant per group of `points` (group, features), as (group, estimate).

    It starts from the medians and quartiles of each feature.  Each step sums up every group by rings of equal
    distance, keeps the innermost rings that hold three quarters of its rows, and estimates from their sums.
    It ends when no determinant shrinks any more.
    """
    invert = F.arrow_udf(_inverted, "array<double>")
    quartiles = [F.percentile_approx(f"features.{name}", [0.25, 0.5, 0.75]).alias(name) for name in NAMES]
    scale = {name: (F.col(name)[2] - F.col(name)[0]) / 1.35 for name in NAMES}
    start = [F.col(name)[1].cast("double") for name in NAMES] + [
        1 / (scale[NAMES[i]] * scale[NAMES[i]] + F.lit(FEATURES[NAMES[i]][1] ** 2)) if i == j else F.lit(0.0) for i, j in PAIRS]
    found = saved(points.groupBy("group").agg(*quartiles).select("group", F.array(*start, F.lit(1e9)).alias("estimate")))
    sums = [F.sum(f"features.{name}") for name in NAMES]
    sums += [F.sum(F.col(f"features.{NAMES[i]}") * F.col(f"features.{NAMES[j]}")) for i, j in PAIRS]
    inner = Window.partitionBy("group").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(steps):
        ring = F.floor(F.log2(_distance() + 1e-3) * 8)
        rings = (
            points.join(found, "group").groupBy("group", ring.alias("ring"))
            .agg(F.count("*").alias("n"), F.array(F.count("*").cast("double"), *sums).alias("sums"))
            .withColumn("before", F.coalesce(F.sum("n").over(inner), F.lit(0)))
            .withColumn("total", F.sum("n").over(Window.partitionBy("group")))
            .where(F.col("before") < CORE * F.col("total"))
        )
        moments = F.array(*(F.sum(F.col("sums")[k]) for k in range(1 + len(sums))))
        last = found.select("group", F.element_at("estimate", -1).alias("last"))
        found = saved(rings.groupBy("group").agg(moments.alias("moments")).select("group", invert("moments").alias("estimate")).join(last, "group"))
        shrunk = found.agg(F.max(F.col("last") - F.element_at("estimate", -1))).first()[0]
        found = found.drop("last")
        if shrunk is None or shrunk < 0.01:
            break
    return found


def with_verdict(measured: DataFrame) -> DataFrame:
    """`measured` (lang, source, the `STATISTICS`, …) with base_failed, distance and kept.

    Too short or too repetitive texts fail at once and take no part in the estimates.  Others are kept unless
    their statistics lie far outside those of their group.  A null language or source is a group of its own.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    features = F.struct(*(F.expr(value).cast("double").alias(name) for name, (value, _) in FEATURES.items()))
    rows = measured.select(F.struct("*").alias("row"), "lang", "source", failed.alias("failed"), features.alias("features"))
    groups = _groups(rows.where("not failed"))
    rows = saved(rows.alias("r").join(groups.alias("g"), F.expr("r.lang <=> g.lang and r.source <=> g.source"), "left").select("r.row", "failed", "features", "group"))
    near = rows.join(estimates(rows.where("not failed")), "group", "left").withColumn("distance", F.when(~F.col("failed"), _distance()))
    return near.select("row.*", F.col("failed").alias("base_failed"), "distance", (~F.col("failed") & (F.col("distance") <= CUTOFF)).alias("kept"))
