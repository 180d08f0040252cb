"""Geometric union of axis-aligned rectangles, per table or per group.

The union is described exactly, without polygon clipping:

1. **Disjoint boxes.**  Boxes are clipped to square tiles; in each tile the
   distinct x values cut slabs, every piece is spread over the slabs it spans
   (by rank joins, never by comparing all pairs), and the y intervals of each
   slab are merged with a running maximum.  The result is a set of
   interior-disjoint boxes covering the union.
2. **Corner weights.**  A box contributes +1 at its lower-left and upper-right
   corners and -1 at the other two.  Summed per point this is
   ``f(NE) - f(NW) - f(SE) + f(SW)`` of the union's indicator ``f``: zero
   where the boundary runs straight or is absent, +-1 where one or three of
   the four quadrants are covered, +-2 at a pinch (two diagonal quadrants).
   Seams between slabs and tiles cancel.
3. **Line sums.**  Along a horizontal line the running sum of weights is
   ``f(above) - f(below)``, non-zero exactly on boundary segments; along a
   vertical line it is ``f(right) - f(left)``.  This gives the perimeter, the
   direction of every boundary edge (covered side on the right) and whether a
   corner is convex or reflex.
4. **Polygons** are connected components of the disjoint boxes, linked where
   they share an edge of positive length.
5. **Rings** link boundary edges head to tail; at a pinch the ring turns
   around the covered quadrant when the two covered quadrants belong to
   different polygons, otherwise around the empty one.  Rings are numbered
   by pointer doubling.

Every step is a Spark join, aggregation or window on bounded partitions
(tile, slab, line, cell); nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planar.functions.geometry import normalize_zero
from planar.operators.components import connected_neighbours
from planar.session import cut_lineage

DEFAULT_TILE = 256.0

#: Tiles that follow the boxes: their least width, and how many box centres make one split.
SMALLEST_TILE, CROWDED = 1.0, 100

MAX_ROUNDS = 64


def _keys(group_cols):
    return list(group_cols or [])


# ------------------------------------------------------------ disjoint boxes


def tile_pieces(boxes: DataFrame, group_cols: list[str] | None = None, tile: float = DEFAULT_TILE) -> DataFrame:
    """Positive-area boxes clipped to tiles: ``group..., tx, ty, px0, py0, px1, py1``."""
    g = _keys(group_cols)
    T = F.lit(float(tile))
    pos = boxes.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    tiled = pos.select(
        *g, "xmin", "ymin", "xmax", "ymax",
        F.explode(F.sequence(F.floor(F.col("xmin") / T), F.floor(F.col("xmax") / T))).alias("tx"),
    ).withColumn("ty", F.explode(F.sequence(F.floor(F.col("ymin") / T), F.floor(F.col("ymax") / T))))
    return tiled.select(
        *g, "tx", "ty",
        F.greatest(F.col("xmin"), F.col("tx") * T).alias("px0"),
        F.greatest(F.col("ymin"), F.col("ty") * T).alias("py0"),
        F.least(F.col("xmax"), (F.col("tx") + 1) * T).alias("px1"),
        F.least(F.col("ymax"), (F.col("ty") + 1) * T).alias("py1"),
    ).where((F.col("px1") > F.col("px0")) & (F.col("py1") > F.col("py0")))


def tile_slabs(pieces: DataFrame, tk: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cut each tile at its pieces' x values.

    Returns the pieces' y ranges in every slab they span, ``tile..., r, py0, py1``, and
    the slabs, ``tile..., r, x, xn``.
    """
    # Everything up to the slabs happens where a tile's pieces are: they are shuffled once.
    sides = F.explode(F.array("px0", "px1")).alias("x")
    by_x = Window.partitionBy(*tk).orderBy("x")
    ends = pieces.withColumn("piece", F.monotonically_increasing_id()).select(*tk, "piece", "py0", "py1", sides)
    spread = (
        ends.withColumn("r", F.dense_rank().over(by_x))
        .groupBy(*tk, "piece", "py0", "py1").agg(F.min("r").alias("r0"), F.max("r").alias("r1"))
        .select(*tk, "py0", "py1", F.explode(F.sequence(F.col("r0"), F.col("r1") - 1)).alias("r"))
    )
    xs = pieces.select(*tk, sides).distinct()
    slabs = xs.select(*tk, "x", F.row_number().over(by_x).alias("r"), F.lead("x").over(by_x).alias("xn"))
    return spread, slabs


def tile_disjoint(pieces: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per tile, interior-disjoint boxes ``group..., tx, ty, x0, y0, x1, y1`` covering its pieces."""
    g = _keys(group_cols)
    tk = [*g, "tx", "ty"]
    # A tile's pieces stay together from here on: they are shuffled once.
    pieces = pieces.repartition(*tk)
    sides = F.array_union(*(F.collect_set(normalize_zero(c)) for c in ("px0", "px1")))
    slabs = F.transform("xs", lambda x, i: F.struct(x.alias("x0"), F.get("xs", i + 1).alias("x1")))
    slabs = pieces.groupBy(*tk).agg(F.array_sort(sides).alias("xs")).select(*tk, "xs", slabs.alias("slabs"))
    # Both sides of a piece are among its tile's x values, so their places there bound its slabs.
    first, end = (F.array_position("xs", normalize_zero(c)).cast("int") for c in ("px0", "px1"))
    spread = pieces.join(slabs, tk).select(*tk, "py0", "py1", F.inline(F.slice("slabs", first, F.greatest(end - first, F.lit(0)))))
    up = Window.partitionBy(*tk, "x0", "x1").orderBy("py0", "py1")
    prev = F.max("py1").over(up.rowsBetween(Window.unboundedPreceding, -1))
    runs = spread.withColumn("start", F.when(prev.isNull() | (F.col("py0") > prev), 1).otherwise(0)).withColumn(
        "run", F.sum("start").over(up.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = runs.groupBy(*tk, "x0", "x1", "run").agg(F.min("py0").alias("y0"), F.max("py1").alias("y1"))
    return merged.select(*tk, "x0", "y0", "x1", "y1")


def adaptive_pieces(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``tile_pieces`` with tiles that follow the boxes: large where they are few, small where they crowd.

    Starts from tiles wider than any box's place and splits those with more than
    ``CROWDED`` box centres into 16, level by level.  So a wide box makes no more pieces
    than there are crowded places under it.  ``tx`` and ``ty`` name the tile and its level.
    """
    g = _keys(group_cols)
    pos = boxes.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    reach = pos.agg(F.max(F.greatest(*(F.abs(c) for c in ("xmin", "ymin", "xmax", "ymax"))))).first()[0] or 1.0
    top = max(1, math.ceil(math.log(reach / SMALLEST_TILE, 4)) + 1)
    sizes = [SMALLEST_TILE * 4.0**level for level in range(top, -1, -1)]
    centre = lambda a, b, size: F.floor((F.col(a) / 2 + F.col(b) / 2) / size)
    crowded = cut_lineage(
        pos.select(*g, F.inline(F.array(*(
            F.struct(F.lit(size).alias("size"), centre("xmin", "xmax", size).alias("tx"), centre("ymin", "ymax", size).alias("ty"))
            for size in sizes[:-1]
        )))).groupBy(*g, "size", "tx", "ty").count().where(F.col("count") > CROWDED).drop("count"),
        "crowded",
    )
    over = lambda low, high, size: F.explode(F.sequence(F.floor(F.col(low) / size), F.ceil(F.col(high) / size) - 1))
    pieces = pos.select(*g, F.col("xmin").alias("px0"), F.col("ymin").alias("py0"), F.col("xmax").alias("px1"), F.col("ymax").alias("py1"))
    pieces = pieces.withColumn("tx", over("px0", "px1", sizes[0])).withColumn("ty", over("py0", "py1", sizes[0])).withColumn("size", F.lit(sizes[0]))
    present = {row["size"] for row in crowded.select("size").distinct().collect()}
    for size, smaller in zip(sizes, sizes[1:]):
        if size not in present:
            break  # nothing below is crowded either
        full = crowded.where(F.col("size") == size).withColumn("full", F.lit(True))
        pieces = _clipped(pieces).join(full, [*g, "size", "tx", "ty"], "left")
        split = lambda axis: F.explode(F.when(
            F.col("full"), F.sequence(F.floor(F.col(f"p{axis}0") / smaller), F.ceil(F.col(f"p{axis}1") / smaller) - 1)
        ).otherwise(F.array(f"t{axis}")))
        pieces = pieces.withColumn("tx", split("x")).withColumn("ty", split("y")).withColumn(
            "size", F.when(F.col("full"), smaller).otherwise(F.col("size"))
        ).drop("full")
    level = F.round(F.log(4.0, F.col("size") / SMALLEST_TILE)).cast("long")
    return _clipped(pieces).select(*g, (F.col("tx") * 64 + level).alias("tx"), (F.col("ty") * 64 + level).alias("ty"), "px0", "py0", "px1", "py1")


def _clipped(pieces: DataFrame) -> DataFrame:
    """The parts of ``px0, py0, px1, py1`` within their tiles ``tx, ty`` of ``size``."""
    for axis in "xy":
        tile, size = F.col(f"t{axis}"), F.col("size")
        pieces = pieces.withColumns({
            f"p{axis}0": F.greatest(F.col(f"p{axis}0"), tile * size), f"p{axis}1": F.least(F.col(f"p{axis}1"), (tile + 1) * size)
        })
    return pieces


def disjoint_boxes(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Interior-disjoint boxes ``group..., x0, y0, x1, y1`` covering the union of positive-area boxes.

    Tiles bound the work: a box is spread only over the slabs of the tiles
    it touches, and every window partition (tile, slab) stays small.
    """
    pieces = cut_lineage(adaptive_pieces(boxes, group_cols), "pieces")
    return tile_disjoint(pieces, group_cols).drop("tx", "ty")


def tile_weights(pieces: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Corner weights of each tile's covered region: ``group..., tx, ty, x, y, c``.

    Summing them over tiles gives the union's corner weights (seams cancel),
    so tiles can be recomputed independently when new rectangles arrive.
    """
    g = _keys(group_cols)
    return corner_weights(tile_disjoint(pieces, g), [*g, "tx", "ty"])


# ------------------------------------------------------------- corner sums


def corner_weights(disjoint: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Non-zero corner weights ``group..., x, y, c`` of the union (``|c| = 2`` at pinches)."""
    g = _keys(group_cols)
    pts = F.array(
        F.struct(F.col("x0").alias("x"), F.col("y0").alias("y"), F.lit(1).alias("w")),
        F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"), F.lit(1).alias("w")),
        F.struct(F.col("x1").alias("x"), F.col("y0").alias("y"), F.lit(-1).alias("w")),
        F.struct(F.col("x0").alias("x"), F.col("y1").alias("y"), F.lit(-1).alias("w")),
    )
    return (
        disjoint.select(*g, F.inline(pts))
        .groupBy(*g, "x", "y")
        .agg(F.sum("w").cast("int").alias("c"))
        .where(F.col("c") != 0)
    )


def corners_with_boxes(nodes: DataFrame, group_cols: list[str]) -> DataFrame:
    """``corner_weights`` with a box that has the corner at its lower side, ``above``, and one at its upper side, ``below``.

    One of them may be null.  At a pinch they are the two boxes that meet there, as each has
    empty places beside it.  At any other corner all boxes belong to one polygon.
    """
    c = F.col
    ends = [
        F.struct(c(x).alias("x"), c(y).alias("y"), F.lit(w).alias("w"), *(F.when(F.lit(y == side), c("node")).alias(n) for n, side in (("above", "ymin"), ("below", "ymax"))))
        for x, y, w in (("xmin", "ymin", 1), ("xmax", "ymax", 1), ("xmax", "ymin", -1), ("xmin", "ymax", -1))
    ]
    sums = nodes.select(*group_cols, "node", F.inline(F.array(*ends))).groupBy(*group_cols, "x", "y")
    return sums.agg(F.sum("w").cast("int").alias("c"), F.max("above").alias("above"), F.max("below").alias("below")).where("c != 0")


def line_sums(corners: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per corner: running sums along its lines and the distance to the next corner.

    ``g_right`` = f(NE) - f(SE), ``g_left`` = f(NW) - f(SW),
    ``h_above`` = f(NE) - f(NW), ``h_below`` = f(SE) - f(SW);
    ``next_x`` / ``next_y``: the next corner along the horizontal / vertical line.
    """
    g = _keys(group_cols)
    wy = Window.partitionBy(*g, "y").orderBy("x")
    wx = Window.partitionBy(*g, "x").orderBy("y")
    run = Window.unboundedPreceding
    return corners.select(
        *g, "x", "y", "c",
        F.sum("c").over(wy.rowsBetween(run, 0)).cast("int").alias("g_right"),
        F.lead("x").over(wy).alias("next_x"),
        F.sum("c").over(wx.rowsBetween(run, 0)).cast("int").alias("h_above"),
        F.lead("y").over(wx).alias("next_y"),
    ).select(
        "*",
        (F.col("g_right") - F.col("c")).alias("g_left"),
        (F.col("h_above") - F.col("c")).alias("h_below"),
    )


def _convex():
    """Whether a single-quadrant-change corner is convex (one covered quadrant) rather than reflex."""
    gnz = F.when(F.col("g_right") != 0, F.col("g_right")).otherwise(F.col("g_left"))
    return (gnz > 0) == (F.col("h_above") != 0)


# -------------------------------------------------------------- components


def region_labels(disjoint: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Disjoint boxes as ``group..., xmin, ymin, xmax, ymax`` with the least corner of their polygon, ``shell_x, shell_y``.

    Only neighbours are linked, so boxes piled on one another cost no more than what they cover.
    """
    g = _keys(group_cols)
    nodes = numbered_boxes(disjoint, g)
    labels = connected_neighbours(shared_sides(nodes, g))
    named = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    shells = named.groupBy("label").agg(F.min(F.struct("ymin", "xmin")).alias("shell"))
    return named.join(shells, "label").select(
        *g, "xmin", "ymin", "xmax", "ymax", F.col("shell.xmin").alias("shell_x"), F.col("shell.ymin").alias("shell_y")
    )


def numbered_boxes(disjoint: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group..., xmin, ymin, xmax, ymax, node``, written with their numbers, which would change if computed again."""
    names = {"x0": "xmin", "y0": "ymin", "x1": "xmax", "y1": "ymax"}
    boxes = disjoint.select(*group_cols, *(F.col(c).alias(name) for c, name in names.items()))
    return cut_lineage(boxes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def shared_sides(nodes: DataFrame, group_cols: list[str]) -> DataFrame:
    """``a, b``: pairs of disjoint boxes that share a piece of a side.

    Boxes on one side of a line do not overlap along it.  So with both sides' boxes in order
    along the line, each touches the last one of the other side, if that has not ended, and
    there are fewer pairs than boxes on the line.
    """
    c = F.col
    sides = [
        F.struct(F.lit(axis).alias("axis"), c(line).alias("line"), F.lit(above).alias("above"), c(start).alias("start"), c(end).alias("end"))
        for axis, start, end, lines in (("x", "ymin", "ymax", ("xmax", "xmin")), ("y", "xmin", "xmax", ("ymax", "ymin")))
        for above, line in enumerate(lines)
    ]
    sides = nodes.select(*group_cols, "node", F.inline(F.array(*sides)))
    along = Window.partitionBy(*group_cols, "axis", "line").orderBy("start", "above").rowsBetween(Window.unboundedPreceding, -1)
    below, above = (F.last(F.when(c("above") == side, F.struct("node", "end")), ignorenulls=True).over(along) for side in (0, 1))
    met = sides.withColumn("other", F.when(c("above") == 1, below).otherwise(above))
    return met.where(c("other.end") > c("start")).select(c("node").alias("a"), c("other.node").alias("b"))


def component_labels(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct positive-area boxes with ``shell_x, shell_y``: the least corner of their polygon."""
    g = _keys(group_cols)
    labelled = cut_lineage(region_labels(disjoint_boxes(boxes, g), g), "polygons")
    own = boxes.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin"))).select(*g, "xmin", "ymin", "xmax", "ymax").distinct()
    # A box belongs to the polygon that holds what lies above and right of its lower left corner.
    # Slabs begin at every box's left side, and those that begin on one line do not overlap.
    shell = F.struct("ymax", "shell_x", "shell_y")
    starts = labelled.select(*g, "xmin", "ymin", F.lit(0).alias("own"), shell.alias("part"))
    corners = own.select(*g, "xmin", "ymin").distinct().withColumns({"own": F.lit(1), "part": F.lit(None).cast(starts.schema["part"].dataType)})
    up = Window.partitionBy(*g, "xmin").orderBy("ymin", "own").rowsBetween(Window.unboundedPreceding, 0)
    held = starts.union(corners).withColumn("part", F.last("part", ignorenulls=True).over(up)).where("own = 1")
    return own.join(held.select(*g, "xmin", "ymin", "part.shell_x", "part.shell_y"), [*g, "xmin", "ymin"])


def classified_pinches(corners: DataFrame, labels: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pinch corners with ``same``: whether both covered quadrants belong to one polygon."""
    pinches = corners.where(F.abs("c") == 2)
    for side in ("above", "below"):
        pinches = with_label(pinches, side, labels)
    return pinches.select(*group_cols, "x", "y", "c", (F.col("above") == F.col("below")).alias("same"))


def with_label(rows: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """``rows`` with the label of their ``node`` in its place; nodes without links are their own label."""
    found = rows.join(labels.select(F.col("node").alias(node), "label"), node, "left")
    return found.withColumn(node, F.coalesce("label", node)).drop("label")


# ------------------------------------------------------------------ results


def union_vertices(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Corners of the union: points where 1 or 3 quadrants, or 2 diagonal ones, are covered."""
    g = _keys(group_cols)
    return corner_weights(disjoint_boxes(boxes, g), g).select(*g, "x", "y")


def union_measures(
    boxes: DataFrame, group_cols: list[str] | None = None, all_groups: DataFrame | None = None
) -> DataFrame:
    """Polygons, holes, corners, area and perimeter of the union (per group).

    Holes follow from the turning of the rings: each polygon's rings turn
    ``4 * (1 - holes)`` quarter turns, where a convex corner counts +1, a
    reflex corner -1, a pinch between two polygons +1 for each and a pinch
    inside one polygon -2.
    """
    g = _keys(group_cols)
    nodes = numbered_boxes(disjoint_boxes(boxes, g), g)
    area = F.sum((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("area")
    area = nodes.groupBy(*g).agg(area) if g else nodes.agg(area)
    corners = cut_lineage(corners_with_boxes(nodes, g), "corners")
    sums = line_sums(corners, g)
    seg_h = F.when(F.col("g_right") != 0, F.col("next_x") - F.col("x")).otherwise(F.lit(0.0))
    seg_v = F.when(F.col("h_above") != 0, F.col("next_y") - F.col("y")).otherwise(F.lit(0.0))
    single = F.abs(F.col("c")) == 1
    per_corner = sums.select(
        *g,
        (seg_h + seg_v).alias("len"),
        F.when(single & _convex(), 1).otherwise(0).alias("convex"),
        F.when(single & ~_convex(), 1).otherwise(0).alias("reflex"),
        F.when(~single, 1).otherwise(0).alias("pinch"),
    )
    stats_aggs = [
        F.sum("len").alias("perimeter"),
        F.sum("convex").alias("convex"),
        F.sum("reflex").alias("reflex"),
        F.count(F.lit(1)).alias("corners"),
    ]
    stats = per_corner.groupBy(*g).agg(*stats_aggs) if g else per_corner.agg(*stats_aggs)

    labels = cut_lineage(connected_neighbours(shared_sides(nodes, g)), "polygons")
    # Each polygon has one box that gives it its label.
    firsts = nodes.select(*g, "node").join(labels.where("node != label"), "node", "left_anti")
    polys_aggs = [F.count("*").alias("polygons")]
    polys = firsts.groupBy(*g).agg(*polys_aggs) if g else firsts.agg(*polys_aggs)
    pinch = classified_pinches(corners, labels, g)
    pinch_aggs = [
        F.sum(F.when(F.col("same"), 1).otherwise(0)).alias("same"),
        F.sum(F.when(F.col("same"), 0).otherwise(1)).alias("diff"),
    ]
    pinches = pinch.groupBy(*g).agg(*pinch_aggs) if g else pinch.agg(*pinch_aggs)

    if g:
        base = all_groups.select(*g).distinct() if all_groups is not None else nodes.select(*g).distinct()
        joined = (
            base.join(area, g, "left").join(stats, g, "left").join(polys, g, "left").join(pinches, g, "left")
        )
    else:
        joined = area.crossJoin(stats).crossJoin(polys).crossJoin(pinches)
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    turning = z("convex") - z("reflex") + 2 * z("diff") - 2 * z("same")
    return joined.select(
        *g,
        z("polygons").cast("bigint").alias("polygons"),
        (z("polygons") - turning / 4).cast("bigint").alias("holes"),
        z("corners").cast("bigint").alias("corners"),
        F.coalesce(F.col("area"), F.lit(0.0)).cast("double").alias("area"),
        F.coalesce(F.col("perimeter"), F.lit(0.0)).cast("double").alias("perimeter"),
    )


def union_area(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Area of the union per group (overlaps counted once)."""
    g = _keys(group_cols)
    dis = disjoint_boxes(boxes, g)
    a = F.sum((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))).alias("area")
    return dis.groupBy(*g).agg(a) if g else dis.agg(a)


# ------------------------------------------------------------------- rings

# At a pinch the ring turns around the covered quadrant between two polygons
# and around the empty quadrant inside one polygon: allowed (in, out) edge
# directions per pinch sign and case.
_PINCH_TURNS = {
    (2, False): [("W", "N"), ("E", "S")],
    (2, True): [("W", "S"), ("E", "N")],
    (-2, False): [("S", "W"), ("N", "E")],
    (-2, True): [("S", "E"), ("N", "W")],
}


def boundary_edges(sums: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Directed boundary edges ``group..., sx, sy, ex, ey, dir`` with the covered side on the right."""
    g = _keys(group_cols)
    horiz = sums.where(F.col("g_right") != 0).select(
        *g,
        F.when(F.col("g_right") > 0, F.col("next_x")).otherwise(F.col("x")).alias("sx"),
        F.col("y").alias("sy"),
        F.when(F.col("g_right") > 0, F.col("x")).otherwise(F.col("next_x")).alias("ex"),
        F.col("y").alias("ey"),
        F.when(F.col("g_right") > 0, F.lit("W")).otherwise(F.lit("E")).alias("dir"),
    )
    vert = sums.where(F.col("h_above") != 0).select(
        *g,
        F.col("x").alias("sx"),
        F.when(F.col("h_above") > 0, F.col("y")).otherwise(F.col("next_y")).alias("sy"),
        F.col("x").alias("ex"),
        F.when(F.col("h_above") > 0, F.col("next_y")).otherwise(F.col("y")).alias("ey"),
        F.when(F.col("h_above") > 0, F.lit("N")).otherwise(F.lit("S")).alias("dir"),
    )
    return horiz.unionByName(vert)


def _successors(edges: DataFrame, pinches: DataFrame, g: list[str]) -> DataFrame:
    """Each edge with the id of the edge that follows it on its ring."""
    rule = None
    for (c, same), turns in _PINCH_TURNS.items():
        for din, dout in turns:
            term = (F.col("pc") == c) & (F.col("same") == same) & (F.col("a_dir") == din) & (F.col("b_dir") == dout)
            rule = term if rule is None else rule | term
    a = edges.select(*g, *[F.col(c).alias("a_" + c) for c in ("sx", "sy", "ex", "ey", "dir")])
    b = edges.select(*g, F.col("sx").alias("a_ex"), F.col("sy").alias("a_ey"), F.col("dir").alias("b_dir"))
    p = pinches.select(*g, F.col("x").alias("a_ex"), F.col("y").alias("a_ey"), F.col("c").alias("pc"), "same")
    joined = a.join(b, [*g, "a_ex", "a_ey"]).join(p, [*g, "a_ex", "a_ey"], "left")
    chosen = joined.where(F.col("pc").isNull() | rule)
    return chosen.select(
        *g,
        F.col("a_sx").alias("sx"), F.col("a_sy").alias("sy"), F.col("a_ex").alias("ex"), F.col("a_ey").alias("ey"),
        F.col("a_dir").alias("dir"),
        F.struct(*[F.col(c) for c in g], F.col("a_sx").alias("x"), F.col("a_sy").alias("y"), F.col("a_dir").alias("d")).alias("id"),
        F.struct(*[F.col(c) for c in g], F.col("a_ex").alias("x"), F.col("a_ey").alias("y"), F.col("b_dir").alias("d")).alias("nxt"),
    )


def _level_edges(nodes: DataFrame, group_cols: list[str]) -> DataFrame:
    """Horizontal edges ``sx, sy, ex, sy``, each with the end ``tx, ty`` of the vertical edge after it.

    Rings take both in turn, so only these are numbered: ``id``, odd where the edge runs
    east, and ``nxt``, the next horizontal edge; ``kx, ky`` is the edge's left end.  The ids are
    assigned on a written table, so they are stable under recomputation.
    """
    number = F.monotonically_increasing_id() * 2 + (F.col("dir") == "E").cast("long")
    edges = cut_lineage(nodes.withColumn("number", number), "edges")
    level = edges.where("dir IN ('E', 'W')")
    upright = edges.where("dir IN ('N', 'S')").select(F.col("id").alias("nxt"), F.col("nxt").alias("after"), F.col("ex").alias("tx"), F.col("ey").alias("ty"))
    following = level.select(F.col("id").alias("after"), F.col("number").alias("next_number"))
    return cut_lineage(level.join(upright, "nxt").join(following, "after").select(
        *group_cols, F.col("number").alias("id"), F.col("next_number").alias("nxt"),
        F.least("sx", "ex").alias("kx"), F.col("sy").alias("ky"), "sx", "sy", "ex", "tx", "ty",
    ), "edges")


def _ring_places(nodes: DataFrame) -> DataFrame:
    """``id, key, seq, n``: each edge's ring, its position from the ring's start, and the ring's length.

    The key is the edge with the least (y, x) start point on the ring; its id keeps apart the
    rings of different groups that start at the same point.

    Pointer doubling: an edge knows the least one among the next 1, 2, 4... edges, and how
    many steps away it is.  Once the following stretch has the same least edge, both have
    gone all around the ring.  Such edges are set aside, so only long rings take many rounds.
    """
    key = F.struct(F.col("ky").alias("y"), F.col("kx").alias("x"), "id").alias("key")
    state = cut_lineage(nodes.select("id", "nxt", key, F.lit(0).cast("long").alias("ahead"), F.lit(False).alias("settled")))
    places = state.limit(0).select("id", "key", "ahead")
    for done in range(MAX_ROUNDS):
        # Edges that settled in the last round still serve the others of their ring.
        others = state.select(F.col("id").alias("nxt"), *(F.col(c).alias(f"{c}2") for c in ("nxt", "key", "ahead")))
        state = cut_lineage(
            state.where("NOT settled").join(others, "nxt").select(
                "id", F.col("nxt2").alias("nxt"), F.least("key", "key2").alias("key"),
                F.when(F.col("key2") < F.col("key"), F.col("ahead2") + 2**done).otherwise(F.col("ahead")).alias("ahead"),
                (F.col("key") == F.col("key2")).alias("settled"),
            )
        )
        places = places.union(state.where("settled").select("id", "key", "ahead"))
        if state.where("NOT settled").isEmpty():
            break
    else:
        raise RuntimeError(f"rings are not settled after {MAX_ROUNDS} rounds")
    n = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return places.select("id", "key", ((n - F.col("ahead")) % n).cast("int").alias("seq"), n.cast("int").alias("n"))


def union_rings(boxes: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Ring corners of the union's polygons.

    One row per corner: ``group..., shell_x, shell_y, ring_x, ring_y, is_hole,
    seq, x, y, ex, ey``; shells run clockwise and holes counter-clockwise,
    each from its lowest, then leftmost corner; ``(ex, ey)`` is the next corner.
    """
    g = _keys(group_cols)
    nodes = numbered_boxes(disjoint_boxes(boxes, g), g)
    corners = cut_lineage(corners_with_boxes(nodes, g), "corners")
    labels = cut_lineage(connected_neighbours(shared_sides(nodes, g)), "polygons")
    pinches = classified_pinches(corners, labels, g)
    level = _level_edges(_successors(boundary_edges(line_sums(corners, g), g), pinches, g), g)
    # The lowest edge runs east, away from the ring's start, on holes, and west, to the start, on shells.
    c, n = F.col, F.col("n") * 2
    is_hole = c("key.id") % 2 == 1
    turns = F.array(*(
        F.struct(((c("seq") * 2 + step + F.when(is_hole, 0).otherwise(n - 1)) % n).cast("int").alias("seq"), *(c(a).alias(b) for a, b in zip(ends, ("x", "y", "ex", "ey"))))
        for step, ends in enumerate((("sx", "sy", "ex", "sy"), ("ex", "sy", "tx", "ty")))
    ))
    rings = cut_lineage(level.join(_ring_places(level), "id").select(
        *g, c("key.x").alias("ring_x"), c("key.y").alias("ring_y"), is_hole.alias("is_hole"), n.cast("int").alias("n"), F.inline(turns),
    ), "rings")
    starts = rings.where("seq = 0").select(*g, "ring_x", "ring_y", "is_hole")
    # What lies above and right of a shell's start is its polygon; all around a hole is one polygon.
    at_start = corners.select(*g, F.col("x").alias("ring_x"), F.col("y").alias("ring_y"), F.coalesce("above", "below").alias("polygon"))
    starts = with_label(starts.join(at_start, [*g, "ring_x", "ring_y"]), "polygon", labels)
    shells = starts.where("NOT is_hole").select("polygon", F.col("ring_x").alias("shell_x"), F.col("ring_y").alias("shell_y"))
    owner = starts.join(shells, "polygon").drop("polygon", "is_hole")
    return rings.join(owner, [*g, "ring_x", "ring_y"]).select(
        *g, "shell_x", "shell_y", "ring_x", "ring_y", "is_hole", "seq", "x", "y", "ex", "ey", "n",
    )


def ring_summary(rings: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per ring: ``corners`` and enclosed ``area`` (shoelace relative to the ring start)."""
    g = _keys(group_cols)
    rx, ry = F.col("ring_x"), F.col("ring_y")
    cross = (F.col("x") - rx) * (F.col("ey") - ry) - (F.col("ex") - rx) * (F.col("y") - ry)
    return rings.groupBy(*g, "shell_x", "shell_y", "ring_x", "ring_y", "is_hole").agg(
        F.count(F.lit(1)).cast("int").alias("corners"), (F.abs(F.sum(cross)) / 2).alias("area")
    )
