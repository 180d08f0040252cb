"""Multi-level grid for spatial joins as equi-joins.

Catalyst has no spatial index and plans a theta join as a nested loop.  We
turn "boxes meet" into an equi-join on grid cells that Spark can hash- or
sort-merge-partition across the cluster:

* The least cell follows the data: it is fitted to the smaller boxes, in whatever unit
  they come, and both sides share it (``fitted_cell``).
* Each box gets a level: the smallest ``L`` with ``extent <= fanout * cell_L``,
  where ``cell_L = cell * fanout ** L``.  At its own level a box touches at
  most ``(fanout + 1)**2`` cells, so no box explodes into an unbounded number
  of rows however large it is (even coordinates in the wrong unit).
* A pair ``(a, b)`` is compared at level ``max(level_a, level_b)``.  Each side
  is exploded into its cells at its own level and at the other side's larger
  levels (at most 2 x 2 cells there).  Points have level 0.
* Pairs are kept only in the cell that holds the lower-left corner of the two
  boxes' intersection (the reference-point method), so each pair is produced
  exactly once and real duplicates are never removed.

The set of levels in use is a tiny aggregate (at most a few hundred distinct
values for any finite doubles) and is the only thing that reaches the driver.
Hot cells are handled by adaptive execution's skew-join splitting; the
equi-join keys spread a dense area over many cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planar.functions.geometry import boxes_meet

DEFAULT_FANOUT = 16
BOX = ("xmin", "ymin", "xmax", "ymax")

#: Up to so many cells of boxes are sent to the points they are compared with.
BROADCAST_CELLS = 1_000_000


def fitted_cell(*sides: DataFrame) -> float:
    """A least cell for joins of these boxes, a power of two.

    A quarter of the side that all but a hundredth of the extended boxes exceed, in the
    first table that has any; larger boxes use coarser levels.  Where all are points, it
    holds about one of them.
    """
    side, cell = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), None
    for boxes in sides:
        spread = [F.percentile_approx(c, [0.25, 0.75]) for c in ("xmin", "ymin")]
        small, x, y, n = boxes.agg(F.percentile_approx(F.when(side > 0, side), 0.01), *spread, F.count("*")).first()
        if small:
            cell = small / 4
            break
        if n:
            cell = cell or max(x[1] - x[0], y[1] - y[0]) / n**0.5
    # Far below any double's last digit near the origin of a map, and far above what overflows.
    return 2.0 ** math.floor(math.log2(min(max(cell, 1e-9), 1e300))) if cell else 1.0


def box_level(cell: float, fanout: int = DEFAULT_FANOUT) -> Column:
    """Grid level of a box from its largest side."""
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    span = F.lit(float(cell) * fanout)
    guess = F.greatest(F.lit(0), F.ceil(F.log(float(fanout), extent / span)).cast("int"))
    guess = F.when(extent <= span, F.lit(0)).otherwise(guess)
    # Correct a logarithm that rounded one level too low.
    too_small = extent > span * F.pow(F.lit(float(fanout)), guess)
    return (guess + F.when(too_small, 1).otherwise(0)).cast("int")


def levels_in_use(df: DataFrame, level_col: str = "lvl") -> list[int]:
    """Distinct levels present; a bounded aggregate collected to the driver."""
    row = df.agg(F.array_sort(F.collect_set(level_col)).alias("levels")).first()
    return list(row["levels"] or [])


def cell_size(level: Column, cell: float, fanout: int) -> Column:
    return F.lit(float(cell)) * F.pow(F.lit(float(fanout)), level)


def explode_cells(
    df: DataFrame, other_levels: list[int], cell: float, fanout: int, level_col: str = "lvl"
) -> DataFrame:
    """One row per (level, cell) the box must appear in to meet the other side.

    Levels: every level of the other side above the box's own, plus its own
    level when the other side has boxes at or below it.
    """
    own = F.col(level_col)
    if not other_levels:
        return df.limit(0).withColumn("L", own).withColumn("cx", F.lit(0).cast("long")).withColumn(
            "cy", F.lit(0).cast("long")
        )
    others = F.array(*[F.lit(int(v)) for v in other_levels])
    higher = F.filter(others, lambda lv: lv > own)
    mine = F.when(F.lit(min(other_levels)) <= own, F.array(own)).otherwise(F.array().cast("array<int>"))
    with_level = df.withColumn("L", F.explode(F.concat(mine, higher)))
    size = cell_size(F.col("L"), cell, fanout)
    return with_level.withColumn(
        "cx", F.explode(F.sequence(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size)))
    ).withColumn(
        "cy", F.explode(F.sequence(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size)))
    )


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def meeting_pairs(
    left: DataFrame,
    right: DataFrame,
    condition: Callable[[tuple, tuple], Column] | None = None,
    keys: list[str] | None = None,
    cell: float | None = None,
    fanout: int = DEFAULT_FANOUT,
    left_prefix: str = "l_",
    right_prefix: str = "r_",
) -> DataFrame:
    """All pairs of rows whose closed boxes meet (and satisfy ``condition``).

    Both inputs carry ``xmin, ymin, xmax, ymax`` and any payload columns.
    Output columns are every input column with ``left_prefix`` or
    ``right_prefix``.  ``keys`` are columns that must also be equal (e.g. a
    sheet name); they become part of the equi-join key.  Duplicated input rows
    give duplicated pairs.
    """
    keys = keys or []
    cell = cell or fitted_cell(left, right)
    lv = box_level(cell, fanout)
    left = left.withColumn("lvl", lv)
    right = right.withColumn("lvl", lv)
    left_levels = levels_in_use(left)
    right_levels = levels_in_use(right)

    lc = _prefixed(explode_cells(left, right_levels, cell, fanout), left_prefix)
    rc = _prefixed(explode_cells(right, left_levels, cell, fanout), right_prefix)

    def lcol(c):
        return F.col(left_prefix + c)

    def rcol(c):
        return F.col(right_prefix + c)

    lbox = tuple(lcol(c) for c in BOX)
    rbox = tuple(rcol(c) for c in BOX)
    level = lcol("L")
    size = cell_size(level, cell, fanout)
    on = [lcol("L") == rcol("L"), lcol("cx") == rcol("cx"), lcol("cy") == rcol("cy")]
    on += [lcol(k) == rcol(k) for k in keys]
    cond = (
        (level == F.greatest(lcol("lvl"), rcol("lvl")))
        & boxes_meet(lbox, rbox)
        & (F.floor(F.greatest(lcol("xmin"), rcol("xmin")) / size) == lcol("cx"))
        & (F.floor(F.greatest(lcol("ymin"), rcol("ymin")) / size) == lcol("cy"))
    )
    if condition is not None:
        cond = cond & condition(lbox, rbox)
    joined = lc.join(rc, on=on, how="inner").where(cond)
    drop = [p + c for p in (left_prefix, right_prefix) for c in ("L", "cx", "cy", "lvl")]
    return joined.drop(*drop)


def point_boxes(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """A point as a zero-extent box."""
    return points.withColumn("xmin", F.col(x)).withColumn("ymin", F.col(y)).withColumn(
        "xmax", F.col(x)
    ).withColumn("ymax", F.col(y))


def points_meeting_boxes(
    points: DataFrame,
    boxes: DataFrame,
    how: str,
    cell: float | None = None,
    fanout: int = DEFAULT_FANOUT,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Point rows held (``how="left_semi"``) or not held (``"left_anti"``) by any box.

    Repeated point rows stay repeated.  A point lies in one cell of each grid level, so a
    row is tested once for each level that boxes use, as it is.  Levels with few cells are
    sent to the points; only for the others are the points shuffled.
    """
    cell = cell or fitted_cell(boxes)
    boxes = boxes.select(*BOX).withColumn("lvl", box_level(cell, fanout))
    cells = explode_cells(boxes, [0], cell, fanout)
    cells = cells.select(*[F.col(c).alias("b_" + c) for c in ("L", "cx", "cy", *BOX)])
    held, px, py = F.lit(False), F.col(x).outer(), F.col(y).outer()
    for level, n in sorted(map(tuple, cells.groupBy("b_L").count().collect())):
        size = cell_size(F.lit(level), cell, fanout)
        near = cells.where(F.col("b_L") == level).drop("b_L")
        near = F.broadcast(near) if n <= BROADCAST_CELLS else near
        held |= near.where(
            (F.col("b_cx") == F.floor(px / size)) & (F.col("b_cy") == F.floor(py / size))
            & (px >= F.col("b_xmin")) & (px <= F.col("b_xmax")) & (py >= F.col("b_ymin")) & (py <= F.col("b_ymax"))
        ).exists()
    return points.where(held if how == "left_semi" else ~held)
