"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents are all expected to appear target / size times.
Walking through the documents of a source, these expectations are summed up, a random offset is added once per
source, and a document is emitted once for each whole number that its step crosses.  The copies of a document
therefore differ from its expectation by less than one, and a source as a whole hits its target up to about one
document, because documents are walked in order of size.

A source may hold most of all rows.  Its walk is cut into blocks of similar size that are numbered in parallel;
only the counts of the blocks are summed up in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import WORD, saved

# A document is never expected more often than this.
MOST_COPIES = 3
# Blocks of one size class of one source.
BLOCKS = 64
SOURCE = ["name", "nameless"]
BLOCK = [*SOURCE, "class", "part"]
OFFSETS = 32
WEIGHTS = (1.0, 2.0, 3.0)


def words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Target words per source from (source, source_size): all words are shared out by weight.

    Sources in order of their names, null last, take `weights` in turn.  No target exceeds `MOST_COPIES` times the
    size of its source; what is cut off is shared among the others by weight until none is above its limit.
    """
    total = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = MOST_COPIES * F.col("source_size")
    # Sources reach their limits in the order of limit / weight, as the share per unit of weight rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = F.col("share") * F.col("weight") >= F.col("limit")
    rest = F.max(F.when(~full, F.col("share"))).over(total)
    return (
        sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("share", share)
        .withColumn("target", F.when(full, F.col("limit")).otherwise(rest * F.col("weight")).cast("double"))
        .select("source", "source_size", "target")
    )


def _steps(sizes: DataFrame, seed: int, weights: tuple[float, ...]) -> DataFrame:
    """Per block of numbered documents: its first place in its source, the source's figures and its offset."""
    blocks = sizes.groupBy(*BLOCK).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    walk = Window.partitionBy(*SOURCE).orderBy("class", "part")
    starts = blocks.withColumn("start", F.sum("n").over(walk) - F.col("n")).drop("n", "words")
    per_source = blocks.groupBy(*SOURCE).agg(F.sum("words").alias("source_size"))
    named = per_source.select(F.when(~F.col("nameless"), F.col("name")).alias("source"), "source_size")
    targets = source_targets(named, weights).select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("nameless"), "source_size", "target")
    steps = starts.join(targets, SOURCE)
    # Of a few offsets, evenly spaced from a random one, a source takes the one that brings it nearest to its target.
    first = F.pmod(F.xxhash64(F.lit(seed), "name", "nameless"), F.lit(1 << 20)) / (1 << 20)
    offsets = [(first + k / OFFSETS) % 1 for k in range(OFFSETS)]
    missed = F.array(*(F.struct(F.abs(F.sum(F.col("size") * _copies(o)) - F.first("target")).alias("by"), F.first(o).alias("offset")) for o in offsets))
    best = _numbered(sizes).join(steps, BLOCK).groupBy(*SOURCE).agg(F.array_min(missed)["offset"].alias("offset"))
    return steps.join(best, SOURCE)


def _numbered(rows: DataFrame) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(*BLOCK).orderBy("key", "size")))


def _copies(offset: Column) -> Column:
    """How many whole numbers lie in a document's step."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    at = F.col("start") + F.col("place")
    return F.least(F.floor(offset + at * expected) - F.floor(offset + (at - 1) * expected), F.lit(MOST_COPIES))


def with_copies(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """`documents` (doc_id, source, size, …) with a struct `mix` of source_size, target and copies.

    `size` is the number of words.  Rows without words take part like others but carry nothing; repeated rows
    count each.  The same rows and seed always give the same copies.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = documents.select(
        F.struct("*").alias("row"), "size", F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("nameless"), key.alias("key"),
        # Classes within which sizes differ by a factor of two at most, and equal parts of each.
        F.floor(F.log2(F.col("size") + 1)).cast("int").alias("class"), F.pmod(key, F.lit(BLOCKS)).cast("int").alias("part"),
    )
    steps = saved(_steps(saved(rows.drop("row")), seed, weights))
    figures = F.struct("source_size", "target", _copies(F.col("offset")).cast("int").alias("copies"))
    return _numbered(rows).join(steps, BLOCK).select("row.*", figures.alias("mix"))


def mix(documents: DataFrame, seed: int = 7, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document as often as it was drawn, with the columns of `documents`."""
    drawn = with_copies(documents.select(F.struct("*").alias("whole"), "doc_id", "source", words(F.col("text")).alias("size")), seed, weights)
    return drawn.where("mix.copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("whole.*")
