"""Properties on small integer grids: every distributed operator equals brute force."""

from __future__ import annotations

import itertools
import math
from unittest.mock import patch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from planar.operators import hull, joins, union

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
coord = st.integers(min_value=-6, max_value=6)
point = st.tuples(coord, coord)
rect = st.tuples(coord, coord, st.integers(0, 4), st.integers(0, 4)).map(lambda r: (r[0], r[1], r[0] + r[2], r[1] + r[3]))


@SETTINGS
@given(st.lists(rect, min_size=1, max_size=8), st.lists(rect, min_size=1, max_size=12), st.sampled_from([1.0, 2.0, 64.0]))
def test_grid_join_equals_nested_loop(spark, queries, targets, cell):
    schema = "id long, xmin double, ymin double, xmax double, ymax double"
    q = spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(queries)], schema).withColumnRenamed("id", "window_id")
    t = spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(targets)], schema).withColumnRenamed("id", "shape_id")
    got = sorted((r.query_id, r.target_id) for r in joins.box_join(q, t, cell=cell, fanout=2).collect())
    want = sorted(
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(targets)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    )
    assert got == want


@SETTINGS
@given(st.lists(point, min_size=1, max_size=30))
def test_hull_contains_all_points_and_is_strictly_convex(spark, pts):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double").repartition(4)
    ring = [(r.x, r.y) for r in hull.convex_hull(df).orderBy("seq").collect()]
    n = len(ring)
    assert set(ring) <= set(map(lambda p: (float(p[0]), float(p[1])), pts))
    if n >= 3:
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            for px, py in pts:
                # Clockwise ring: every point is on or right of each edge.
                assert (bx - ax) * (py - ay) - (by - ay) * (px - ax) <= 0
            cx, cy = ring[(i + 2) % n]
            assert (bx - ax) * (cy - ay) - (by - ay) * (cx - ax) < 0
        assert min(ring, key=lambda p: (p[1], p[0])) == ring[0]


def raster(rects):
    cells = set()
    for x0, y0, x1, y1 in rects:
        for i in range(x0, x1):
            for j in range(y0, y1):
                cells.add((i, j))
    return cells


def components(cells):
    seen, count = set(), 0
    for c in cells:
        if c in seen:
            continue
        count += 1
        stack = [c]
        seen.add(c)
        while stack:
            i, j = stack.pop()
            for n in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)):
                if n in cells and n not in seen:
                    seen.add(n)
                    stack.append(n)
    return count


@SETTINGS
@given(st.lists(rect, min_size=1, max_size=10), st.sampled_from([0, 2, 100]))
def test_union_matches_raster(spark, rects, crowded):
    cells = raster(rects)
    schema = "xmin double, ymin double, xmax double, ymax double"
    df = spark.createDataFrame([tuple(map(float, r)) for r in rects], schema)
    with patch.object(union, "CROWDED", crowded):  # 0: tiles split wherever there is a box
        m = union.union_measures(df).collect()[0]
        got = {(r.x, r.y) for r in union.union_vertices(df).collect()}
    assert m.area == len(cells)
    perimeter = sum(
        1 for (i, j) in cells for n in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)) if n not in cells
    )
    assert m.perimeter == perimeter
    assert m.polygons == components(cells)
    corners = set()
    for i, j in {(a + da, b + db) for a, b in cells for da in (0, 1) for db in (0, 1)}:
        q = [(i, j) in cells, (i - 1, j) in cells, (i, j - 1) in cells, (i - 1, j - 1) in cells]
        k = sum(q)
        if k in (1, 3) or (k == 2 and q[0] == q[3]):
            corners.add((float(i), float(j)))
    assert got == corners and m.corners == len(corners)
