"""The cells of spatial joins follow the data."""

import os

from pyspark.sql import functions as F

from planar.operators import grid, joins
from planar.sources import tables


def test_join_cells_follow_the_unit_of_the_coordinates(spark, data_root):
    """The same pairs in degrees-like numbers, with no cell that holds most of the points."""
    folder = os.path.join(data_root, "sf0.01")
    windows = tables.window_boxes(tables.load(spark, folder, tables.WINDOWS))
    points = tables.usable_points(tables.load(spark, folder, tables.POINTS), "point_id", "x", "y")
    scale = 2.0**-13
    small_windows = windows.select("window_id", *((F.col(c) * scale).alias(c) for c in grid.BOX))
    small_points = points.select("point_id", *((F.col(c) * scale).alias(c) for c in "xy"))
    found = joins.join_points(small_windows, small_points)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, joins.join_points(windows, points).collect()))
    cell = grid.fitted_cell(small_windows)
    fullest = small_points.groupBy(F.floor(F.col("x") / cell), F.floor(F.col("y") / cell)).count().agg(F.max("count")).first()[0]
    assert fullest < 0.05 * points.count()


def test_points_stay_where_they_are_for_few_boxes(spark):
    points = [(i % 40, float(i % 40), 0.5) for i in range(80)]
    boxes = [(3.0, 0.0, 4.0, 1.0), (3.5, 0.0, 4.0, 1.0), (10.0, -5000.0, 20.0, 5000.0), (30.0, 0.5, 30.0, 0.5)]
    table = spark.createDataFrame(points, "id int, x double, y double")
    covers = spark.createDataFrame(boxes, "xmin double, ymin double, xmax double, ymax double")
    inside = lambda p: any(a <= p[1] <= c and b <= p[2] <= d for a, b, c, d in boxes)
    for how, wanted in (("left_semi", True), ("left_anti", False)):
        found = grid.points_meeting_boxes(table, covers, how)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == sorted(p for p in points if inside(p) == wanted)
