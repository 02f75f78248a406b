"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

A document is the set of its word shingles.  Each permutation of shingle hashes gives two entries of its
signature, the smallest and the largest hash, so that half as many permutations are evaluated as with minima
alone, and both agree between two documents as often as their sets overlap.  Documents that agree on a whole band
of entries are candidates.

Texts with the same set are one class from the start, however many copies there are.  Within a band's bucket the
classes are compared with one of them at first, which links the bulk of a large group in as many comparisons as it
has members.  Where a bucket still holds several components, its classes are then compared with each other, all of them
and block by block, so that no link between two components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from cadence.llm.common import saved, strings

# A pair that is similar to 80 % misses all bands once in 70,000 times, one at 85 % once in 10 million.
BANDS, ROWS = 28, 5
PERMUTATIONS = BANDS * ROWS // 2
# Shingles hashed under all permutations at a time.
STEP = 20_000
# Texts of a block when components are compared, and shingles that are counted at a time.
BLOCK_ROWS, COLUMNS = 200, 4096
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.  A text of fewer words is one shingle, an empty one has none."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    rolled = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k: k + len(rolled)]
    return np.unique(rolled)


def band_keys(own: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a set."""
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (own >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), STEP):
        permuted = short[begin: begin + STEP] * FACTORS + SHIFTS
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    entries = np.stack([low, high], axis=1).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in entries.T:
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + row
    return keys.view(np.int64)


def _sketch(text: Column, words: int) -> Column:
    """Size and fingerprint of a text's shingle set, and its band keys."""

    @F.arrow_udf("struct<size: bigint, class: string, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingles(text, words) for text in strings(texts)]
        bands = [band_keys(own) if len(own) else np.zeros(0, np.int64) for own in sets]
        return pa.StructArray.from_arrays([
            pa.array([len(own) for own in sets], pa.int64()),
            pa.array([xxh3_128_hexdigest(own.tobytes()) if len(own) else None for own in sets], pa.string()),
            pa.array(bands, pa.list_(pa.int64())),
        ], ["size", "class", "bands"])

    return sketch(text)


def _similar(left: Column, right: Column, words: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts overlap enough."""

    @F.arrow_udf("boolean")
    def similar(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        found, last, own = [], None, None
        for a, b in zip(strings(lefts), strings(rights)):
            if a != last:
                last, own = a, shingles(a, words)
            other = shingles(b, words)
            shared = len(own) + len(other) - len(np.union1d(own, other))
            found.append(100 * shared >= percent * (len(own) + len(other) - shared))
        return pa.array(found, pa.bool_())

    return similar(left, right)


def _compare_blocks(words: int, percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        """One link for each two components that have any between the two blocks of a group."""
        ids, components, blocks = (rows[name].to_numpy() for name in ("id", "component", "block"))
        sets = [shingles(text or "", words) for text in rows["text"].to_pylist()]
        sizes = np.array([len(own) for own in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Only shingles of several texts can be shared.
        column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[place]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for begin in range(0, int(column.max()) + 1, COLUMNS):
            here = (column >= begin) & (column < begin + COLUMNS)
            contains = np.zeros((len(sets), COLUMNS), np.float32)
            contains[owner[here], column[here] - begin] = 1
            shared += contains @ contains.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        linked &= (components[:, None] < components) & ((blocks[:, None] != blocks) | (rows["low"][0] == rows["high"][0]))
        a, b = np.nonzero(linked)
        _, one = np.unique(np.stack([components[a], components[b]]), axis=1, return_index=True)
        return pa.table({"a": pa.array(ids[a[one]], pa.int64()), "b": pa.array(ids[b[one]], pa.int64())})

    return compare


def _text_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each of some ids, however many rows repeat the id."""
    return texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _links_between_components(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between different components of a cluster, from `members` (cluster, id, component).

    A cluster is cut into blocks, and each two blocks are compared in a task of their own, so that a cluster of any
    size is compared as a whole without holding it in one place or making a row for each pair.
    """
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.join(_text_of(texts, members.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id"), "id")
    key = ["cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    rows = dealt.select(*key, "id", "component", "block", "text")
    return saved(rows.groupBy("cluster", "low", "high").applyInArrow(_compare_blocks(words, percent), "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id that it is linked with, directly or not.

    Each round connects all neighbours of an id with the smallest of them, until only stars are left; the number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        for both in (True, False):
            # First an id's larger neighbours move to its smallest one, then the smaller ones do.
            seen = edges.union(edges.select("b", "a")) if both else edges
            least = seen.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).withColumn("least", F.least("id", "least"))
            moved = seen.join(least, seen["a"] == least["id"])
            if both:
                moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                moved = moved.select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e")).select(
                    F.col("e.b").alias("a"), F.col("e.least").alias("b"))
            edges = saved(moved.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) per row of `documents` (doc_id, text).

    Documents are linked if their sets of `words`-word shingles share `percent` of their union or more, and a
    component holds all that are linked directly or through others; the one with the smallest id is kept.
    Texts that are empty or null are linked with nothing.  Rows that repeat an id get the same result if their
    texts agree.  A null id is kept and represents nothing.
    """
    texts = documents.select("doc_id", "text")
    rows = saved(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketch(F.col("text"), words).alias("s")).select("doc_id", "text_hash", "s.*"))
    classes = saved(rows.where("class is not null and doc_id is not null").groupBy("class").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    buckets = classes.select("id", "size", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")

    def confirmed(pairs: DataFrame) -> DataFrame:
        sizes_fit = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
        pairs = saved(pairs.where(sizes_fit).select("a", "b").distinct())
        wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        own = _text_of(texts, wanted)
        return saved(
            pairs.join(own.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(own.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .where(_similar(F.col("text_a"), F.col("text_b"), words, percent)).select("a", "b"))

    together = buckets.join(shared, "band").where(F.col("id") != F.col("first.id"))
    links = confirmed(together.select(F.col("first.id").alias("a"), F.col("first.size").alias("size_a"), F.col("id").alias("b"), F.col("size").alias("size_b")))
    parts = saved(connected_components(links))
    found = buckets.join(shared, "band").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = found.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    # The buckets of one group of copies mostly start with the same document; together they are compared once.
    members = saved(found.join(apart, "band").select(F.col("first.id").alias("cluster"), "id", "component").distinct())
    parts = connected_components(links.union(_links_between_components(members, texts, words, percent)))

    ids = classes.select("class", "id").join(parts, "id", "left").select("class", F.coalesce("component", "id").alias("component_id"))
    return rows.join(ids, "class", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with one row of each group of near-duplicates and of each repeated row."""
    key = ["doc_id", "text_hash"]
    dropped = near_duplicates(documents, words, percent).where(~F.col("kept")).select(*key).distinct()
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(dropped, key, "left_anti").dropDuplicates(key).select("row.*")
