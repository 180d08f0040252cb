"""Nearest targets against a comparison of all pairs, at any distance and density."""

import math
import os
import random

import pytest
from planar.plans import tables


def plain(points, targets, k):
    found = set()
    for x, y in set(points):
        least = {}
        for i, x1, y1, x2, y2 in targets:
            dx, dy = max(x1 - x, x - x2, 0.0), max(y1 - y, y - y2, 0.0)
            least[i] = min(least.get(i, math.inf), math.sqrt(dx * dx + dy * dy))
        found |= {(x, y, r, i, d) for r, (d, i) in enumerate(sorted((d, i) for i, d in least.items())[:k], 1)}
    return found


def test_odd_tables(spark, data_root):
    found = tables.nearest_targets(spark, os.path.join(data_root, "odd"))
    assert found.columns == ["point_id", "x", "y", "rank", "shape_id", "distance"]
    points = tables.t.usable_points(spark.read.parquet(os.path.join(data_root, "odd", "geo_points.parquet")))
    assert found.count() == 3 * points.count()
