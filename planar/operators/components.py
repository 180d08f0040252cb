"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.session import cut_lineage, ship_package

#: Far above the rounds that any graph needs, which grow with the logarithm of its size.
ROUND_LIMIT = 200

#: Nodes whose numbers differ only in so many last bits are linked within one task.
NEAR_BITS = 16


def with_stars(links: DataFrame) -> DataFrame:
    """``a, b, done``: whether a link's whole component is a star around its least node."""
    both = links.select("a", "b").union(links.select("b", "a"))
    nodes = both.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("least"))
    leaves = nodes.where("n = 1 AND least < a").groupBy(F.col("least").alias("a")).agg(F.count("*").alias("leaves"))
    centres = nodes.where("least > a").join(leaves, "a").where("n = leaves").select(F.col("a").alias("b"), F.lit(True).alias("done"))
    return links.join(centres, "b", "left").select("a", "b", F.coalesce("done", F.lit(False)).alias("done"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node that an edge ``a, b`` links to another one.

    The label is the least node of the component.

    Alternates two steps that keep components whole and turn each into a star: every
    node hands its larger neighbours, and then its smaller ones, to the least node it
    knows.  Long chains shrink by a constant factor a round, and no step gathers a
    node's neighbours in one row.  Finished stars are set aside, so later rounds handle only
    the few large components; loops and repeated edges do no harm.
    """
    links = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
        "edges",
    )
    stars = links.limit(0)
    for done in range(ROUND_LIMIT):
        if done % 2 == 0:  # looking for stars costs half a round
            parted = cut_lineage(with_stars(links), "edges")
            stars, links = stars.union(parted.where("done").select("a", "b")), parted.where("NOT done").select("a", "b")
            if links.isEmpty():
                return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).union(stars.select("b", "b").distinct())
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = least.where("least < a").select("a", F.col("least").alias("b"))
        down = larger.union(smaller).where("a > b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        joined = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(joined.union(least.select("a", "least")).distinct(), "edges")
    raise RuntimeError(f"components are not settled after {ROUND_LIMIT} rounds")


def connected_neighbours(edges: DataFrame, near_bits: int = NEAR_BITS) -> DataFrame:
    """``connected_components`` for nodes that are mostly linked to nodes with numbers close to theirs.

    Nodes are linked within blocks of close numbers first.  Only the links between blocks,
    as links between what each block has joined, go through the rounds.
    """
    ship_package(edges.sparkSession)
    ends = edges.where("a != b").select(F.inline(F.array(*(
        F.struct(F.shiftright(a, near_bits).alias("block"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("a", "b"), ("b", "a"))
    )))).where(f"a > b OR block != shiftright(b, {near_bits})")
    placed = ends.repartition("block").sortWithinPartitions("block")
    found = cut_lineage(placed.mapInArrow(lambda batches: linked_in_blocks(batches, near_bits), "a long, b long, within boolean"), "blocks")
    joined = found.where("within").select(F.col("a").alias("node"), F.col("b").alias("least"))
    between = found.where("NOT within").select("a", "b")
    for end in ("a", "b"):
        between = between.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("least", end)
    labels = connected_components(between).withColumnRenamed("node", "least")
    return joined.join(labels, "least", "left").select("node", F.coalesce("label", "least").alias("label"))


def linked_in_blocks(batches: Iterator[pa.RecordBatch], near_bits: int) -> Iterator[pa.RecordBatch]:
    """Each node ``a`` with the least node that links within its block lead to; links to lower blocks as they are.

    Rows ``block, a, b`` come block by block, so only one block's nodes are held.
    """
    least: dict[int, int] = {}
    now = None

    def find(node: int) -> int:
        while (above := least.setdefault(node, node)) != node:
            least[node] = node = least[above]
        return node

    def rows(a: list, b: list, within: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([within] * len(a), pa.bool_())], ["a", "b", "within"])

    for batch in batches:
        lower = []
        for block, a, b in zip(*(column.to_pylist() for column in batch.columns)):
            if block != now:
                yield rows(list(least), [find(node) for node in list(least)], True)
                least.clear()
                now = block
            root = find(a)
            if b >> near_bits == block:
                other = find(b)
                least[max(root, other)] = min(root, other)
            elif b < a:
                lower.append((a, b))
        yield rows([a for a, _ in lower], [b for _, b in lower], False)
    yield rows(list(least), [find(node) for node in list(least)], True)
