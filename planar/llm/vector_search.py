"""Nearest vectors by inner product, through several hash tables over parts of binary codes.

A learned rotation turns vectors into bits, so that near vectors differ in few.  Codes
are split into bytes, and each byte has its own table.  Two codes that differ in at most
r bits differ in few bits of some byte, so looking up all close bytes finds every code
within r.  Those are then ranked by the vectors themselves.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planar.session import ship_package

#: Bits of a code, all of whose bytes have a table.
BITS = 128

#: Vectors, and queries, that a task gets.
SHARD, BLOCK = 20_000, 20_000


def directions(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose angles to a query follow the inner products."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))])


def query_directions(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])


def learn_rotation(points: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Columns onto which points are projected, a bit each.

    Takes the main axes, as many as there are bits, and turns them until the projections
    are as close to plus or minus one as they can be.  With fewer axes than bits, several
    turns from different starts are set side by side.
    """
    rng, parts = np.random.default_rng(1), []
    _, _, axes = np.linalg.svd(points, full_matrices=False)
    axes = axes[:BITS].T
    while sum(p.shape[1] for p in parts) < BITS:
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd((points @ axes).T @ np.sign(points @ axes @ turn))
            turn = left @ right
        parts.append(axes @ turn)
    return np.column_stack(parts)[:, :BITS]


def encode(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(points @ rotation > 0, axis=1)


def differing(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Bits in which each code differs from one."""
    return np.bitwise_count(codes.view("u8") ^ code.view("u8")).sum(1, dtype="i4")


def learn_radius(sample: np.ndarray, longest: float, rotation: np.ndarray, share: float, found: float = 0.98) -> int:
    """Bits within which this part of true neighbours lies, by a comparison of all pairs of the sample.

    ``share`` is the part of all vectors that counts as near.
    """
    queries = sample[:500]
    codes, asked = encode(directions(sample, longest), rotation), encode(query_directions(queries), rotation)
    near = max(1, round(share * len(sample)))
    products = queries @ sample.T
    products[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    closest = np.argsort(-products, axis=1)[:, :near]
    return int(np.quantile([differing(codes[c], a) for c, a in zip(closest, asked)], found))


@lru_cache(maxsize=None)
def close_bytes(bits: int) -> np.ndarray:
    """All differences of a byte in at most so many bits."""
    every = np.arange(256)
    return every[np.bitwise_count(every) <= bits]


class CodeTables:
    """One table per byte of the codes, each with the codes' numbers sorted by that byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(c, minlength=256))]) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes that differ in at most ``radius`` bits."""
        bits, more = divmod(radius, len(code))
        seen = np.zeros(len(self.codes), bool)
        for table, (value, order, starts) in enumerate(zip(code, self.order, self.starts)):
            # A code further than this in every byte would be further than the radius in all.
            near = bits if table <= more else bits - 1
            if near >= 0:
                found = value ^ close_bytes(min(near, 8))
                at, sizes = starts[found], starts[found + 1] - starts[found]
                seen[order[np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
        numbers = np.flatnonzero(seen)
        return numbers[differing(self.codes[numbers], code) <= radius]

    def candidates(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """Codes within the radius, widened until there are ``least`` or no more."""
        while len(found := self.within(code, radius)) < min(least, len(self.codes)):
            radius += 8
        return found


def usable(table: DataFrame) -> DataFrame:
    """Rows of ``id, vector`` with an id and a vector of finite numbers, not all zero."""
    vector = F.col("vector")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return table.select("id", F.col("vector").cast("array<double>").alias("vector")).where("id IS NOT NULL").where(fine)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 4000) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors of largest inner product with each query, but itself.

    Both tables have ``id, vector``.  Ties go to the smaller id.  Vectors take no part if
    they are null, zero, of another length than most, or hold null or a non-finite number.
    The rotation and the radius are learned from about ``sample`` vectors; all are searched.

    Vectors are dealt into shards and queries into blocks, both of bounded size, and each
    shard meets each block.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = usable(vectors), usable(queries)
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    )
    most = lengths.orderBy(F.desc("n"), "width").first()
    width, n, square = most or (0, 0, 1.0)
    vectors, queries = (t.where(F.size("vector") == width) for t in (vectors, queries))
    longest = float(np.sqrt(square)) * (1 + 1e-12)
    drawn = vectors.sample(min(1.0, sample / max(1, n)), seed=1).limit(2 * sample).collect()
    points = np.array([row["vector"] for row in drawn] or np.ones((1, max(1, width))))
    rotation = learn_rotation(directions(points, longest))
    radius = learn_radius(points, longest, rotation, k / max(1, n))
    shared = spark.sparkContext.broadcast((longest, rotation, radius))

    def search(base: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        longest, rotation, radius = shared.value
        rows = []
        if len(base) and len(asked):
            ids, points = base["id"].to_numpy(), np.stack(base["vector"].to_list())
            tables = CodeTables(encode(directions(points, longest), rotation))
            wanted = np.stack(asked["vector"].to_list())
            for own, query, code in zip(asked["id"], wanted, encode(query_directions(wanted), rotation)):
                found = tables.candidates(code, radius, k + 1)
                found = found[ids[found] != own]
                scores = (points[found] * query).sum(1)  # equal rows give equal sums
                best = np.lexsort((ids[found], -scores))[:k]
                rows.append(pd.DataFrame({"query_id": own, "id": ids[found[best]], "score": scores[best]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "id": [], "score": []})

    shards, blocks = n // SHARD + 1, queries.count() // BLOCK + 1
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    base = vectors.select("id", "vector", deal(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("id", "vector", deal(blocks).alias("block"), each(shards).alias("shard"))
    found = base.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
