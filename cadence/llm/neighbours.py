"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a set of pivots, nearest first.  It is posted in the inverted
file of each of its nearest pivots.  A query reads the files of its own nearest pivots, ranks what it finds by the
footrule distance between the two orders, and compares the better half with itself exactly.

Copies of a vector are indexed and asked once, and put in after ranking.  They would otherwise take up the pivots and
the places of other neighbours.

The number of pivots follows the square root of the number of distinct vectors, so that files grow as slowly as that.
A file that many vectors share is split; every part answers for itself, and the best answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.common import saved

# Pivots per square root of the number of vectors, and at most so many, which bounds what each worker holds.
PIVOTS, MOST_PIVOTS = 1.5, 20_000
# Files that a vector is posted in, and that a query reads.
POSTED = 16
# Pivots whose order is compared.
PREFIX = 24
# Rows of one part of a file, and queries that are answered at once.
PART_ROWS, PART_QUERIES = 20_000, 2_000


def usable(vectors: DataFrame) -> DataFrame:
    """One row per id of (vec_id, embedding), without vectors that are null or zero, hold null or non-finite
    components, or have another length than most.  Of repeated ids the smallest vector counts."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _distinct(rows: DataFrame, queries: DataFrame, copies: int) -> DataFrame:
    """Each vector once: its least id, the `copies` least `ids` that have it, and whether a query `asked` for it."""
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = rows.withColumn("place", place).where(F.col("place") <= copies)
    once = first.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = queries.select("embedding").distinct().withColumn("asked", F.lit(True))
    return once.join(asked, "embedding", "left").select("vec_id", "embedding", "ids", F.coalesce("asked", F.lit(False)).alias("asked"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pivot_order(embedding: Column, pivots: np.ndarray) -> Column:
    """The nearest pivots of each vector, in order."""

    @F.arrow_udf("array<int>")
    def order(vectors: pa.Array) -> pa.Array:
        found = []
        for rows in np.array_split(_matrix(vectors).astype(float), len(vectors) // 500 + 1) if len(vectors) else ():
            squares = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
            found.append(np.argsort(squares, axis=1, kind="stable")[:, :PREFIX].astype(np.int32))
        return pa.array([row for part in found for row in part], pa.list_(pa.int32()))

    return order(embedding)


def _answers(k: int, n_pivots: int):
    def nearest(posted: pa.Table, queries: pa.Table) -> pa.Table:
        """The best `k` of one part of a file for each query."""
        found = []
        if len(posted) and len(queries):
            posted = posted.sort_by("vec_id")
            copies = posted["ids"].to_pylist()
            ids, vectors, orders = posted["vec_id"].to_numpy(), _matrix(posted["embedding"]).astype(float), _matrix(posted["order"])
            width = orders.shape[1]
            for query, vector, order in zip(queries["vec_id"].to_numpy(), _matrix(queries["embedding"]).astype(float), _matrix(queries["order"])):
                # Pivots outside a prefix count as if they came right after it.
                ranks = np.full(n_pivots, width)
                ranks[order] = np.arange(width)
                theirs = ranks[orders]
                missing = width * (width + 1) // 2 - np.where(theirs < width, width - theirs, 0).sum(axis=1)
                footrule = np.abs(theirs - np.arange(width)).sum(axis=1) + missing
                best = np.argsort(footrule, kind="stable")[: max(len(ids) // 2, 4 * k)]
                best = best[ids[best] != query]
                distances = np.sqrt(((vectors[best] - vector) ** 2).sum(axis=1))
                top = np.lexsort((ids[best], distances))[:k]
                found += zip([int(query)] * len(top), ids[best][top].tolist(), [copies[i] for i in best[top]], distances[top].tolist())
        columns = zip(*found) if found else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["asked_id", "vec_id", "ids", "score"])

    return nearest


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `k` nearest found for each row of `vectors` where `is_query` holds.

    `score` is the Euclidean distance; ties go to the smaller id.  With fewer other vectors all are returned.
    """
    rows = usable(vectors)
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
    # One more than asked for, as a query may be among them.
    distinct = saved(_distinct(rows, queries, k + 1))
    total = distinct.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    wanted = min(MOST_PIVOTS, math.ceil(PIVOTS * math.sqrt(total)))
    sampled = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    pivots = np.array([r["embedding"] for r in sampled], float).reshape(len(sampled), -1)
    files = distinct.withColumn("order", _pivot_order(F.col("embedding"), pivots)).withColumn("file", F.explode(F.slice("order", 1, POSTED)))
    # One row per pivot: how many parts its file and its queries need.
    counts = files.groupBy("file").agg(F.count("*").alias("n"), F.count_if("asked").alias("asked"))
    parts = counts.select("file", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"), F.ceil(F.col("asked") / PART_QUERIES).cast("int").alias("turns"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    parts = parts.where("turns > 0")
    posted = files.join(F.broadcast(parts), "file").withColumn("part", own("parts")).withColumn("turn", every("turns"))
    asked = files.where("asked").select(*(F.col(c).alias(c) for c in files.columns)).join(F.broadcast(parts), "file").withColumn("turn", own("turns")).withColumn("part", every("parts"))
    key, columns = ["file", "part", "turn"], ["vec_id", "embedding", "order", "ids"]
    answers = posted.select(*key, *columns).groupBy(*key).cogroup(asked.select(*key, *columns).groupBy(*key)).applyInArrow(
        _answers(k, len(pivots)), "asked_id long, vec_id long, ids array<long>, score double")
    # Nearest distinct vectors first, then the ids that have them; the copies of the query itself are at distance 0.
    near = answers.distinct().withColumn("place", F.row_number().over(Window.partitionBy("asked_id").orderBy("score", "vec_id"))).where(F.col("place") <= k + 1)
    own = distinct.where("asked").select(F.col("vec_id").alias("asked_id"), "ids", F.lit(0.0).alias("score"))
    found = F.struct("score", F.col("id").alias("vec_id"))
    lists = near.select("asked_id", "ids", "score").union(own).select("asked_id", "score", F.explode("ids").alias("id")).groupBy("asked_id").agg(
        F.slice(F.sort_array(F.collect_list(found)), 1, k + 1).alias("found"))
    known = distinct.where("asked").select(F.col("vec_id").alias("asked_id"), "embedding").join(lists, "asked_id")
    others = F.slice(F.filter("found", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    ranked = queries.join(known, "embedding").select("query_id", F.posexplode(others).alias("place", "m"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "m.vec_id", "m.score")
