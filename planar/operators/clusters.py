"""Dense clusters of points (DBSCAN, Ester et al., 1996) through cells narrower than the reach.

All points of a cell are neighbours.  So a cell with enough points has core points only, and
nobody counts their neighbours; a cell's core points are one node when clusters are linked.
Only the few points of other cells are compared with those around them, which they meet in
blocks of cells: a point is copied to the few blocks within reach, not to every cell there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planar.functions.geometry import normalize_zero
from planar.operators.components import connected_components
from planar.session import cut_lineage

CELL = ["cx", "cy"]
BLOCK = ["bx", "by"]


def square(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)


def block(cell: Column, reach: int) -> Column:
    """The block, about ``2 * reach`` cells wide, that holds a cell, on one axis."""
    return normalize_zero(F.rint(cell / (2.0 * reach)))


def in_blocks(rows: DataFrame, reach: int) -> DataFrame:
    """Each row with its own block of cells."""
    return rows.withColumns({b: block(F.col(c), reach) for b, c in zip(BLOCK, CELL)})


def around(rows: DataFrame, reach: int) -> DataFrame:
    """Each row once for every block with cells up to ``reach`` steps away on either axis.

    These are four blocks at most places, where there would be 25 cells for a reach of two.
    """
    for b, c in zip(BLOCK, CELL):
        near = F.array_distinct(F.array(*(block(F.col(c) + i, reach) for i in (-reach, 0, reach))))  # far out, steps round off
        rows = rows.withColumn(b, F.explode(near))
    return rows


def point_clusters(points: DataFrame, eps: float, min_points: int, key: str = "point_id") -> DataFrame:
    """``key, x, y, is_core, cluster_x, cluster_y`` for every distinct ``key, x, y``.

    A core point has ``min_points`` neighbours up to ``eps`` away, itself included.  Chains of
    neighbouring core points are a cluster, named by its lowest, then leftmost core point.
    Other points join the least-named cluster of their core neighbours, if any.  ``x`` and
    ``y`` are finite; null keys are keys of their own.
    """
    width = 2.0 ** math.floor(math.log2(eps / math.sqrt(2)))
    reach, limit = math.ceil(eps / width), eps * eps
    own = points.select(F.col(key).alias("key"), normalize_zero("x").alias("x"), normalize_zero("y").alias("y")).distinct()
    own = own.withColumns({c: F.rint(F.col(a) / width) for c, a in zip(CELL, "xy")})
    full = own.groupBy(*CELL).agg((F.count("*") >= min_points).alias("full"))
    own = cut_lineage(own.join(full, CELL).withColumn("row", F.monotonically_increasing_id()), "points")

    def met(rows: DataFrame, others: DataFrame) -> DataFrame:
        """``rows`` with each of ``others``, as ``near``, that is a neighbour."""
        others = in_blocks(others, reach).select(*BLOCK, F.struct("x", "y").alias("near"))
        close = square(F.col("x"), F.col("y"), F.col("near.x"), F.col("near.y")) <= limit
        return around(rows, reach).drop(*CELL).join(others, BLOCK).where(close)

    few = own.where("NOT full").select("row", "x", "y", *CELL)
    # Most scattered points have no neighbour but themselves, so they need no second search.
    counts = met(few, own).groupBy("row").agg(F.count("*").alias("n")).where("n > 1")
    own = own.join(counts, "row", "left").withColumn("is_core", F.col("full") | F.coalesce(F.col("n") >= min_points, F.lit(False)))
    own = cut_lineage(own.select("row", "key", "x", "y", *CELL, "is_core", F.col("n").isNull().alias("alone")), "core-points")

    clusters = linked_cells(own.where("is_core"), reach, limit)
    cores = own.where("is_core").join(clusters, CELL)
    # One task need not see all neighbours of a point: the least name is kept on the way.
    border = met(own.where("NOT is_core AND NOT alone").select("row", "x", "y", *CELL), own.where("is_core"))
    border = border.select("row", *(F.rint(F.col(f"near.{a}") / width).alias(c) for c, a in zip(CELL, "xy"))).distinct()
    border = border.join(clusters, CELL).groupBy("row").agg(F.min("name").alias("name"))
    others = own.where("NOT is_core").join(border, "row", "left")
    columns = [F.col("key").alias(key), "x", "y", "is_core", F.col("name.x").alias("cluster_x"), F.col("name.y").alias("cluster_y")]
    return cores.select(*columns).unionByName(others.select(*columns))


def linked_cells(cores: DataFrame, reach: int, limit: float) -> DataFrame:
    """``cx, cy, name``: the cells with core points and the least ``y, x`` of their cluster.

    Most cells that are linked show it by their outermost points.  Only where these leave it
    open, and no other way links the two, are the cells' points compared.
    """
    place = F.struct("x", "y")
    ways = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    box = [f(c).alias(n) for f, c, n in ((F.min, "x", "x1"), (F.min, "y", "y1"), (F.max, "x", "x2"), (F.max, "y", "y2"))]
    cells = cores.groupBy(*CELL).agg(
        F.min(F.struct("y", "x")).alias("least"), F.array(*(f(place, way) for way in ways for f in (F.min_by, F.max_by))).alias("outer"), *box
    )
    cells = cut_lineage(cells.withColumn("node", F.monotonically_increasing_id()), "core-cells")
    there = in_blocks(cells, reach).select(*BLOCK, *(F.col(c).alias(f"{c}_") for c in ("node", "outer", "x1", "y1", "x2", "y2")))
    pairs = around(cells.drop("least"), reach).join(there, BLOCK).where("node < node_")
    gaps = [F.greatest(F.col(f"{c}1_") - F.col(f"{c}2"), F.col(f"{c}1") - F.col(f"{c}2_"), F.lit(0.0)) for c in "xy"]
    near = gaps[0] * gaps[0] + gaps[1] * gaps[1] <= limit
    touch = F.exists("outer", lambda p: F.exists("outer_", lambda q: square(p["x"], p["y"], q["x"], q["y"]) <= limit))
    pairs = cut_lineage(pairs.where(near).select(F.col("node").alias("a"), F.col("node_").alias("b"), touch.alias("touch")), "cell-pairs")

    label = cells.select("node").join(connected_components(pairs.where("touch").select("a", "b")), "node", "left")
    label = cut_lineage(label.select("node", F.coalesce("label", "node").alias("label")), "labels")
    sides = [label.select(F.col("node").alias(n), F.col("label").alias(f"label_{n}")) for n in "ab"]
    unclear = pairs.where("NOT touch").join(sides[0], "a").join(sides[1], "b").where("label_a != label_b")
    members = cores.join(cells.select(*CELL, "node"), CELL)
    for side in "ab":
        unclear = unclear.join(members.select(F.col("node").alias(side), F.col("x").alias(f"x_{side}"), F.col("y").alias(f"y_{side}")), side)
    close = square(*(F.col(c) for c in ("x_a", "y_a", "x_b", "y_b"))) <= limit
    joined = connected_components(unclear.where(close).select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    label = label.join(joined.select(F.col("node").alias("label"), F.col("label").alias("whole")), "label", "left")
    named = cells.join(label.select("node", F.coalesce("whole", "label").alias("label")), "node")
    names = named.groupBy("label").agg(F.min("least").alias("name"))
    return cut_lineage(named.join(names, "label").select(*CELL, "name"), "clusters")
