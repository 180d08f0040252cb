"""Distributed convex hulls, per table or per group.

1. **Prefilter in the JVM** (Akl-Toussaint): one aggregation finds, per group,
   the extreme points in eight directions.  A point strictly inside the
   polygon they span cannot be a hull corner and is dropped by a built-in
   filter; the test keeps a safety margin, so rounding can only keep extra
   points, never drop a corner.  On ordinary data this removes nearly all rows
   before any Python runs.
2. **Partial hulls per partition** (``mapInPandas``): the exact monotone chain
   over each Arrow batch, carrying only the running hull.
3. **Final hull per group** (``groupBy().applyInPandas``) over the partial
   hulls, numbered clockwise from the lowest corner.

Only hull-sized data is ever grouped; the full point set is never collected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from planar.functions.geometry import all_finite, normalize_zero
from planar.operators import grid, hull_kernel, joins
from planar.session import cut_lineage, ship_package

# Directions of the eight extremes, counter-clockwise from "lowest": (a, b) means maximise a*x + b*y.
_DIRECTIONS = [(0, -1), (1, -1), (1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1)]
_MARGIN = 1e-9


def usable_locations(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Finite points as ``group..., x, y`` with -0.0 folded into 0.0."""
    return points.where(all_finite("x", "y")).select(
        *group_cols, normalize_zero("x").alias("x"), normalize_zero("y").alias("y")
    )


def _extremes(points: DataFrame, group_cols: list[str]) -> DataFrame:
    aggs = []
    for i, (a, b) in enumerate(_DIRECTIONS):
        score = F.lit(float(a)) * F.col("x") + F.lit(float(b)) * F.col("y")
        aggs.append(F.max(F.struct(score.alias("s"), F.col("x"), F.col("y"))).alias(f"e{i}"))
    if group_cols:
        return points.groupBy(*group_cols).agg(*aggs)
    return points.agg(*aggs)


def _strictly_inside(extremes: list[tuple]) -> "F.Column":
    """Built-in predicate: strictly inside every edge of the extreme polygon, with margin."""
    cond = None
    for i in range(len(extremes)):
        ax, ay = extremes[i]
        bx, by = extremes[(i + 1) % len(extremes)]
        dx, dy = bx - ax, by - ay
        px, py = F.col("x") - ax, F.col("y") - ay
        if dx == 0 and dy == 0:
            continue
        cross = dx * py - dy * px
        scale = F.abs(dx * py) + F.abs(dy * px)
        edge = cross > scale * _MARGIN
        cond = edge if cond is None else cond & edge
    return cond if cond is not None else F.lit(False)


def hull_candidates(points: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Locations that may be hull corners (a superset), as ``group..., x, y``."""
    group_cols = group_cols or []
    locs = usable_locations(points, group_cols)
    ext = _extremes(locs, group_cols)
    if not group_cols:
        row = ext.first()
        if row is None or row["e0"] is None:
            return locs.limit(0)
        corners = [(row[f"e{i}"]["x"], row[f"e{i}"]["y"]) for i in range(8)]
        dedup = [c for i, c in enumerate(corners) if c != corners[i - 1]] or corners[:1]
        return locs.where(~_strictly_inside(dedup))
    cols = []
    for i in range(8):
        cols += [F.col(f"e{i}.x").alias(f"ex{i}"), F.col(f"e{i}.y").alias(f"ey{i}")]
    ext = ext.select(*group_cols, *cols)
    joined = locs.join(ext, group_cols)
    cond = None
    for i in range(8):
        j = (i + 1) % 8
        ax, ay, bx, by = (F.col(f"ex{i}"), F.col(f"ey{i}"), F.col(f"ex{j}"), F.col(f"ey{j}"))
        dx, dy = bx - ax, by - ay
        px, py = F.col("x") - ax, F.col("y") - ay
        cross = dx * py - dy * px
        scale = F.abs(dx * py) + F.abs(dy * px)
        degenerate = (dx == 0) & (dy == 0)
        edge = degenerate | (cross > scale * _MARGIN)
        cond = edge if cond is None else cond & edge
    # A polygon whose edges are all degenerate (one location) encloses nothing.
    nondegenerate = None
    for i in range(8):
        j = (i + 1) % 8
        moved = (F.col(f"ex{i}") != F.col(f"ex{j}")) | (F.col(f"ey{i}") != F.col(f"ey{j}"))
        nondegenerate = moved if nondegenerate is None else nondegenerate | moved
    return joined.where(~(cond & nondegenerate)).select(*group_cols, "x", "y")


def _partial_hulls(candidates: DataFrame, group_cols: list[str]) -> DataFrame:
    schema = candidates.schema
    ship_package(candidates.sparkSession)

    def run(batches):
        running: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in (pdf.groupby(group_cols, dropna=False, sort=False) if group_cols else [((), pdf)]):
                key = key if isinstance(key, tuple) else (key,)
                prev = running.get(key)
                xs, ys = part["x"].to_numpy(), part["y"].to_numpy()
                if prev is not None:
                    xs = list(xs) + [p[0] for p in prev]
                    ys = list(ys) + [p[1] for p in prev]
                running[key] = hull_kernel.hull_ccw(hull_kernel.unique_points(xs, ys))
        for key, ring in running.items():
            if not ring:
                continue
            out = {c: [key[i]] * len(ring) for i, c in enumerate(group_cols)}
            out["x"] = [p[0] for p in ring]
            out["y"] = [p[1] for p in ring]
            yield pd.DataFrame(out)[[*group_cols, "x", "y"]]

    return candidates.mapInPandas(run, schema=schema)


def _final_schema(group_cols, schema, with_seq=True):
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name in group_cols]
    return ", ".join(fields + (["seq int"] if with_seq else []) + ["x double", "y double"])


def convex_hull(points: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Hull corners ``group..., seq, x, y`` clockwise from the lowest corner, seq from 0."""
    group_cols = group_cols or []
    cands = hull_candidates(points, group_cols)
    partial = _partial_hulls(cands, group_cols)

    def finish(key, pdf: pd.DataFrame) -> pd.DataFrame:
        ring = hull_kernel.hull_clockwise(pdf["x"].to_numpy(), pdf["y"].to_numpy())
        out = {c: [key[i]] * len(ring) for i, c in enumerate(group_cols)}
        out["seq"] = list(range(len(ring)))
        out["x"] = [p[0] for p in ring]
        out["y"] = [p[1] for p in ring]
        return pd.DataFrame(out)

    schema = _final_schema(group_cols, cands.schema)
    if group_cols:
        return partial.groupBy(*group_cols).applyInPandas(finish, schema)
    return partial.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
        lambda key, pdf: finish((), pdf), schema
    )


def closed_ring(hull: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """The hull with its first corner repeated at the end (``seq`` continues)."""
    group_cols = group_cols or []
    first = hull.where(F.col("seq") == 0)
    if group_cols:
        n = hull.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        closing = first.join(n, group_cols).where(F.col("_n") > 1).select(
            *group_cols, F.col("_n").cast("int").alias("seq"), "x", "y"
        )
    else:
        n = hull.agg(F.count(F.lit(1)).alias("_n"))
        closing = first.join(n.where(F.col("_n") > 1), how="inner").select(
            F.col("_n").cast("int").alias("seq"), "x", "y"
        )
    return hull.unionByName(closing)


def hull_edges(hull: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Edges ``group..., seq, ax, ay, bx, by`` of the closed hull ring (one for two corners)."""
    group_cols = group_cols or []
    from pyspark.sql import Window

    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    n = F.count(F.lit(1)).over(w)
    nxt = F.lead("x").over(w.orderBy("seq"))
    nyt = F.lead("y").over(w.orderBy("seq"))
    fx = F.first("x").over(w.orderBy("seq"))
    fy = F.first("y").over(w.orderBy("seq"))
    edges = hull.select(
        *group_cols, "seq", F.col("x").alias("ax"), F.col("y").alias("ay"),
        F.coalesce(nxt, fx).alias("bx"), F.coalesce(nyt, fy).alias("by"), n.alias("_n"),
    )
    # A two-corner hull is one segment; one corner is a point (zero-length edge).
    return edges.where(~((F.col("_n") == 2) & (F.col("seq") == 1))).drop("_n")


def hull_measures(hull: DataFrame) -> DataFrame:
    """``corners, area, perimeter`` of a table-wide hull (zeros when empty)."""
    edges = hull_edges(hull)
    seg = F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
    n = hull.agg(F.count(F.lit(1)).cast("int").alias("corners"))
    m = edges.agg(
        F.sum(F.col("ax") * F.col("by") - F.col("bx") * F.col("ay")).alias("twice"),
        F.sum(seg).alias("len"),
    )
    return n.crossJoin(m).select(
        "corners",
        F.when(F.col("corners") >= 3, F.abs(F.col("twice")) / 2).otherwise(F.lit(0.0)).alias("area"),
        F.when(F.col("corners") == 2, F.col("len") * 2)
        .when(F.col("corners") >= 3, F.col("len"))
        .otherwise(F.lit(0.0))
        .alias("perimeter"),
    )


def corner_points(points: DataFrame, hull: DataFrame, cols: list[str]) -> DataFrame:
    """Input rows located exactly on a hull corner, with the corner's ``seq``."""
    pts = points.where(all_finite("x", "y")).select(
        *cols, normalize_zero("x").alias("_x"), normalize_zero("y").alias("_y")
    )
    corners = hull.select(F.col("x").alias("_x"), F.col("y").alias("_y"), "seq")
    return pts.join(corners, ["_x", "_y"]).select(*cols, "seq")


def _deep_inside(points: DataFrame, delta: float):
    """Predicate: deeper than ``delta`` inside the polygon of the eight extreme points.

    That polygon lies inside the hull, so such points are farther than
    ``delta`` from the hull's boundary.  The test keeps a relative margin, so
    rounding can only keep extra points.
    """
    row = _extremes(usable_locations(points, []), []).first()
    if row is None or row["e0"] is None:
        return F.lit(False)
    corners = [(row[f"e{i}"]["x"], row[f"e{i}"]["y"]) for i in range(8)]
    ring = [c for i, c in enumerate(corners) if c != corners[i - 1]]
    if len(ring) < 3:
        return F.lit(False)
    cond = None
    for i in range(len(ring)):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % len(ring)]
        dx, dy = bx - ax, by - ay
        length = (dx * dx + dy * dy) ** 0.5
        px, py = F.col("x") - ax, F.col("y") - ay
        cross = F.lit(dx) * py - F.lit(dy) * px
        scale = F.abs(F.lit(dx) * py) + F.abs(F.lit(dy) * px)
        edge = cross > F.lit(float(delta) * length) + scale * _MARGIN
        cond = edge if cond is None else cond & edge
    return cond


def hull_band(points: DataFrame, hull: DataFrame, delta: float, cols: list[str]) -> DataFrame:
    """Rows within ``delta`` of the hull boundary (every usable point is inside the hull).

    Points deep inside the extreme-point polygon are dropped by a built-in filter first.
    Each other location meets only the edges whose box, wider by ``delta``, holds it: the
    boxes of a convex ring hardly overlap, so these are few however many edges there are.
    From inside, the nearest of the edges' lines is as far as the boundary.  Distances
    compare exactly: rounded squares decide where they clearly differ, and fractions
    where they nearly tie.
    """
    ship_package(points.sparkSession)
    delta = float(delta)
    reach = lambda c: F.lit(delta) + F.abs(c) * _MARGIN  # rounding can only widen a box
    sides = {"x": ("ax", "bx"), "y": ("ay", "by")}
    edges = hull_edges(hull).select(
        F.struct("ax", "ay", "bx", "by").alias("edge"),
        *((F.least(*ends) - reach(F.least(*ends))).alias(f"{c}min") for c, ends in sides.items()),
        *((F.greatest(*ends) + reach(F.greatest(*ends))).alias(f"{c}max") for c, ends in sides.items()),
    )
    edges = cut_lineage(edges, "hull-edges")
    usable = points.where(all_finite("x", "y"))
    pts = usable.where(~_deep_inside(usable, delta))
    places = grid.point_boxes(pts.select("x", "y").distinct())
    met = joins.box_join(edges, places, "edge", "x", ["y"], target_levels=[0])
    near = met.where(_within(*(F.col(f"query_id.{c}") for c in ("ax", "ay", "bx", "by")), "target_id", "y", F.lit(delta)))
    near = near.select(F.col("target_id").alias("x"), "y").distinct()
    return pts.select(*cols, F.struct("x", "y").alias("_place")).join(
        near.select(F.struct("x", "y").alias("_place")), "_place", "left_semi"
    ).select(*cols)


@F.pandas_udf(BooleanType())
def _within(
    ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series, x: pd.Series, y: pd.Series, delta: pd.Series
) -> pd.Series:
    return pd.Series(hull_kernel.within_of_line(*(c.to_numpy() for c in (ax, ay, bx, by, x, y, delta))))
