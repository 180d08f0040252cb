"""How much of an area rectangles cover, and where they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planar.operators import grid, union
from planar.session import cut_lineage


def overlap_area(boxes: DataFrame, group_cols: list[str], id_col: str) -> DataFrame:
    """``group..., overlap_area``: the area that boxes of at least two different ids hold.

    Boxes with one id count as one shape.  In each slab of a tile, the number of shapes
    is a running sum over where they begin and end, so no pairs of boxes are formed.
    """
    tile = [*group_cols, "tx", "ty"]
    by_id = [*group_cols, id_col]
    own = union.tile_disjoint(cut_lineage(union.tile_pieces(boxes, by_id), "pieces"), by_id)
    own = own.select(*tile, *(F.col(a).alias(b) for a, b in (("x0", "px0"), ("y0", "py0"), ("x1", "px1"), ("y1", "py1"))))
    spread, slabs = union.tile_slabs(cut_lineage(own, "shapes"), tile)
    ends = F.array(F.struct(F.col("py0").alias("y"), F.lit(1).alias("d")), F.struct(F.col("py1").alias("y"), F.lit(-1).alias("d")))
    steps = spread.select(*tile, "r", F.inline(ends)).groupBy(*tile, "r", "y").agg(F.sum("d").alias("d"))
    up = Window.partitionBy(*tile, "r").orderBy("y")
    depths = steps.select(*tile, "r", (F.lead("y").over(up) - F.col("y")).alias("height"), F.sum("d").over(up).alias("depth"))
    area = F.sum(F.col("height") * (F.col("xn") - F.col("x"))).alias("overlap_area")
    return depths.where("depth >= 2").join(slabs, [*tile, "r"]).groupBy(*group_cols).agg(area)


def cover_fraction(windows: DataFrame, boxes: DataFrame, id_col: str) -> DataFrame:
    """``id, cover_fraction``: the part of each id's region that boxes cover.

    A region is what all windows with the id hold together.  The fraction is 0 where no
    box shares area with it, and null for a region without area.
    """
    def as_boxes(parts: DataFrame) -> DataFrame:
        return parts.withColumnsRenamed({"x0": "xmin", "y0": "ymin", "x1": "xmax", "y1": "ymax"})

    regions = cut_lineage(as_boxes(union.disjoint_boxes(windows, [id_col])), "regions")
    cover = cut_lineage(as_boxes(union.disjoint_boxes(boxes)), "cover")
    size = lambda low, high: F.least(f"l_{high}", f"r_{high}") - F.greatest(f"l_{low}", f"r_{low}")
    shared = grid.meeting_pairs(regions, cover).groupBy(F.col(f"l_{id_col}").alias(id_col)).agg(
        F.sum(size("xmin", "xmax") * size("ymin", "ymax")).alias("covered")
    )
    areas = regions.groupBy(id_col).agg(F.sum((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))).alias("area"))
    known = areas.join(shared, id_col, "left").select(id_col, (F.coalesce("covered", F.lit(0.0)) / F.col("area")).alias("cover_fraction"))
    return windows.select(id_col).distinct().join(known, id_col, "left")


def points_per_polygon(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """``shell_x, shell_y, points``: rows of ``x, y`` in or on each polygon of the boxes' union.

    A row counts once for a polygon, whichever of its boxes hold it, and for every
    polygon that it touches.
    """
    labelled = cut_lineage(union.region_labels(union.disjoint_boxes(boxes)), "polygons")
    places = cut_lineage(points.groupBy("x", "y").agg(F.count("*").alias("n")), "places")
    held = grid.meeting_pairs(grid.point_boxes(places), labelled)
    held = held.select("l_x", "l_y", "l_n", F.col("r_shell_x").alias("shell_x"), F.col("r_shell_y").alias("shell_y")).distinct()
    counts = held.groupBy("shell_x", "shell_y").agg(F.sum("l_n").alias("points"))
    shells = labelled.select("shell_x", "shell_y").distinct()
    return shells.join(counts, ["shell_x", "shell_y"], "left").fillna(0, ["points"])
