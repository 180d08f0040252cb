"""Loaders for the Parquet tables and the usable-row views over them.

Each view selects only the columns its operators need, so Parquet reads
only those columns, and puts the validity test first, so it is pushed to the
scan where Parquet can evaluate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import all_finite, box_from_corners, is_finite

POINTS = "geo_points"
TARGETS = "target_shapes"
WINDOWS = "query_windows"
COVERS = "cover_rects"
LINES = "shape_lines"
SHEET_POINTS = "sheet_points"
SHEET_WINDOWS = "sheet_windows"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def usable_points(points: DataFrame, *columns: str) -> DataFrame:
    """Point rows whose x and y are non-null and finite."""
    cols = list(columns) or ["point_id", "dataset", "x", "y"]
    return points.where(all_finite("x", "y")).select(*cols)


def window_boxes(windows: DataFrame) -> DataFrame:
    """Usable query windows as ``window_id`` plus a min/max box."""
    return windows.where(all_finite("x1", "y1", "x2", "y2")).select(
        "window_id", *box_from_corners()
    )


def target_kind():
    """'point', 'rect' or null (unusable) for a target_shapes row."""
    point = F.col("x2").isNull() & F.col("y2").isNull()
    return (
        F.when(~all_finite("x1", "y1"), F.lit(None))
        .when(point, F.lit("point"))
        .when(all_finite("x2", "y2"), F.lit("rect"))
    )


def target_boxes(targets: DataFrame, kinds: tuple = ("point", "rect")) -> DataFrame:
    """Usable target shapes as ``shape_id, kind`` and a box; a point is a zero box."""
    kinded = targets.select(
        "shape_id", target_kind().alias("kind"), "x1", "y1", "x2", "y2"
    ).where(F.col("kind").isin(*kinds))
    x2 = F.coalesce(F.col("x2"), F.col("x1"))
    y2 = F.coalesce(F.col("y2"), F.col("y1"))
    return kinded.select("shape_id", "kind", *box_from_corners("x1", "y1", x2, y2))


def cover_boxes(covers: DataFrame, *extra: str) -> DataFrame:
    """Usable cover rectangles as ``rect_id, sheet`` and a box."""
    return covers.where(all_finite("x1", "y1", "x2", "y2")).select(
        "rect_id", "sheet", *extra, *box_from_corners()
    )


def positive_area(boxes: DataFrame) -> DataFrame:
    return boxes.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))


__all__ = [
    "load",
    "usable_points",
    "window_boxes",
    "target_boxes",
    "target_kind",
    "cover_boxes",
    "positive_area",
    "is_finite",
]
