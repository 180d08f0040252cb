"""Spatial joins between query boxes and target points or boxes.

Every join is one closed box-overlap test (touching counts), evaluated as an
equi-join on grid cells (see :mod:`planar.operators.grid`).  When the query
side's cells are few (counted, not guessed), they are broadcast and the large
target side is never shuffled; beyond that limit both sides are shuffled on
the cell key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planar.operators import grid
from planar.session import cut_lineage

BROADCAST_CELL_ROWS = 2_000_000


def _as_boxes(df: DataFrame, id_col: str, extra: list[str]) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), *extra, *grid.BOX)


def box_join(
    queries: DataFrame,
    targets: DataFrame,
    query_id: str = "window_id",
    target_id: str = "shape_id",
    target_extra: list[str] | None = None,
    cell: float | None = None,
    fanout: int = grid.DEFAULT_FANOUT,
    broadcast_rows: int = BROADCAST_CELL_ROWS,
    target_levels: list[int] | None = None,
) -> DataFrame:
    """``query_id, target_id`` (plus ``target_extra``) for every meeting pair.

    Both inputs carry a min/max box.  One row per matching (query row,
    target row); repeated rows give repeated pairs.  ``cell`` is fitted to the boxes if not given.  ``target_levels`` may
    give the targets' grid levels when known (points are all at level 0),
    which saves a pass over the target table.
    """
    target_extra = target_extra or []
    cell = cell or grid.fitted_cell(queries, targets)
    q = _as_boxes(queries, query_id, []).withColumn("lvl", grid.box_level(cell, fanout))
    t = _as_boxes(targets, target_id, target_extra).withColumn("lvl", grid.box_level(cell, fanout))
    q_levels = grid.levels_in_use(q)
    t_levels = target_levels if target_levels is not None else grid.levels_in_use(t)
    qc = grid.explode_cells(q, t_levels, cell, fanout)
    tc = grid.explode_cells(t, q_levels, cell, fanout)
    qc = qc.select(*[F.col(c).alias("q_" + c) for c in qc.columns])
    tc = tc.select(*[F.col(c).alias("t_" + c) for c in tc.columns])
    if broadcast_rows and qc.count() <= broadcast_rows:
        qc = F.broadcast(qc)
    size = grid.cell_size(F.col("q_L"), cell, fanout)
    on = [F.col("q_L") == F.col("t_L"), F.col("q_cx") == F.col("t_cx"), F.col("q_cy") == F.col("t_cy")]
    cond = (
        (F.col("q_L") == F.greatest(F.col("q_lvl"), F.col("t_lvl")))
        & (F.col("q_xmin") <= F.col("t_xmax"))
        & (F.col("t_xmin") <= F.col("q_xmax"))
        & (F.col("q_ymin") <= F.col("t_ymax"))
        & (F.col("t_ymin") <= F.col("q_ymax"))
        & (F.floor(F.greatest(F.col("q_xmin"), F.col("t_xmin")) / size) == F.col("q_cx"))
        & (F.floor(F.greatest(F.col("q_ymin"), F.col("t_ymin")) / size) == F.col("q_cy"))
    )
    return tc.join(qc, on=on, how="inner").where(cond).select(
        F.col("q_id").alias("query_id"),
        F.col("t_id").alias("target_id"),
        *[F.col("t_" + c).alias(c) for c in target_extra],
    )


def join_points(windows: DataFrame, points: DataFrame, **kw) -> DataFrame:
    """Windows (``window_id`` + box) to the point rows (``point_id, x, y``) in or on them."""
    pts = grid.point_boxes(points.select("point_id", "x", "y"))
    return box_join(windows, pts, "window_id", "point_id", target_levels=[0], **kw)


def keep_unmatched(matches: DataFrame, windows: DataFrame, query_id: str = "window_id") -> DataFrame:
    """Matches plus one ``(query_id, NULL)`` row per window id that matched nothing."""
    ids = windows.select(F.col(query_id).alias("query_id")).distinct()
    unmatched = ids.join(matches.select("query_id").distinct(), "query_id", "left_anti")
    return matches.select("query_id", "target_id").unionByName(
        unmatched.select("query_id", F.lit(None).cast("bigint").alias("target_id"))
    )


def match_lists(matches: DataFrame) -> DataFrame:
    """``query_id, target_ids`` with all matching target ids in ascending order, repeats kept."""
    return matches.groupBy("query_id").agg(F.sort_array(F.collect_list("target_id")).alias("target_ids"))


def match_lists_with_unmatched(matches: DataFrame, windows: DataFrame, query_id: str = "window_id") -> DataFrame:
    """Match lists for every window id; ``target_ids`` is null when nothing matched."""
    ids = windows.select(F.col(query_id).alias("query_id")).distinct()
    return ids.join(match_lists(matches), "query_id", "left")


def sorted_match_lists(lists: DataFrame) -> DataFrame:
    """Match lists in ascending numeric query id order, with their 0-based position.

    The position comes from a distributed range sort followed by
    ``zipWithIndex``-style numbering: per-partition counts (one number per
    partition) give each partition its offset, so no single task sees all rows.
    """
    ordered = lists.orderBy("query_id")
    return with_position(ordered, "query_id")


def with_position(ordered: DataFrame, order_col: str) -> DataFrame:
    """Add a 0-based ``position`` to a globally sorted DataFrame without a single-partition window."""
    # Written once: planned twice, a sort can deal its rows into other partitions each time.
    tagged = cut_lineage(ordered.withColumn("_part", F.spark_partition_id()), "sorted")
    local = Window.partitionBy("_part").orderBy(order_col)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select(
            (F.col("_off") + F.col("_local")).cast("bigint").alias("position"),
            *[c for c in ordered.columns],
        )
        .orderBy("position")
    )


def counts_per_window(matches: DataFrame, windows: DataFrame, query_id: str = "window_id") -> DataFrame:
    """``query_id, points``: matches per window id, zero included."""
    ids = windows.select(F.col(query_id).alias("query_id")).distinct()
    counts = matches.groupBy("query_id").agg(F.count(F.lit(1)).alias("points"))
    return ids.join(counts, "query_id", "left").select(
        "query_id", F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points")
    )


def kind_counts_per_window(matches: DataFrame, windows: DataFrame, query_id: str = "window_id") -> DataFrame:
    """``query_id, point_targets, rect_targets``, zero included."""
    ids = windows.select(F.col(query_id).alias("query_id")).distinct()
    counts = matches.groupBy("query_id").agg(
        F.sum(F.when(F.col("kind") == "point", 1).otherwise(0)).alias("point_targets"),
        F.sum(F.when(F.col("kind") == "rect", 1).otherwise(0)).alias("rect_targets"),
    )
    return ids.join(counts, "query_id", "left").select(
        "query_id",
        F.coalesce(F.col("point_targets"), F.lit(0)).cast("bigint").alias("point_targets"),
        F.coalesce(F.col("rect_targets"), F.lit(0)).cast("bigint").alias("rect_targets"),
    )
