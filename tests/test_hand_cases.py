"""Small hand-built inputs with known answers, including the awkward ones."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from planar.functions.formatting import format_plain, plain_decimal
from planar.operators import hull, joins, union

BOX = "xmin double, ymin double, xmax double, ymax double"


def boxes_df(spark, rects, with_id=False):
    rows = [(float(min(a, c)), float(min(b, d)), float(max(a, c)), float(max(b, d))) for a, b, c, d in rects]
    if with_id:
        return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], f"id long, {BOX}")
    return spark.createDataFrame(rows, BOX)


def points_df(spark, pts, parts=1):
    df = spark.createDataFrame([(i + 1, float(x), float(y)) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")
    return df.repartition(parts) if parts > 1 else df


def _join(spark, queries, targets, **kw):
    q = spark.createDataFrame(
        [(i, *[float(v) for v in b]) for i, b in queries], f"window_id long, {BOX}"
    )
    t = spark.createDataFrame(
        [(i, *[float(v) for v in b]) for i, b in targets], f"shape_id long, {BOX}"
    )
    return joins.box_join(q, t, **kw)


def _box(a, b, c, d):
    return (min(a, c), min(b, d), max(a, c), max(b, d))


def test_join_every_kind_of_contact(spark):
    targets = [(1, _box(2, 2, 3, 3)), (2, _box(-1, -1, 5, 5)), (3, _box(0, 0, 2, 2)), (4, _box(-1, 0.5, 3, 1)),
               (5, _box(3, 0, 4, 1)), (6, (2, 0, 2, 0))]
    for cell in (64.0, 0.5, 1.0):
        m = _join(spark, [(1, _box(0, 0, 2, 2))], targets, cell=cell)
        assert sorted(r.target_id for r in m.collect()) == [1, 2, 3, 4, 6]


def test_join_order_and_unmatched(spark):
    queries = [(10, _box(0, 0, 1, 1)), (2, (1, 1, 1, 1)), (3, _box(5, 5, 6, 6))]
    m = _join(spark, queries, [(7, (1, 1, 1, 1))])
    q = spark.createDataFrame([(i, *[float(v) for v in b]) for i, b in queries], f"window_id long, {BOX}")
    lists = joins.sorted_match_lists(joins.match_lists(m)).collect()
    assert [(r.query_id, r.target_ids) for r in lists] == [(2, [7]), (10, [7])]
    every = joins.match_lists_with_unmatched(m, q).orderBy("query_id").collect()
    assert [(r.query_id, r.target_ids) for r in every] == [(2, [7]), (3, None), (10, [7])]


def test_join_keeps_duplicates_with_small_cells(spark):
    m = _join(spark, [(1, _box(0, 0, 9, 9))], [(7, _box(1, 1, 8, 8)), (7, _box(1, 1, 8, 8))], cell=2.0, fanout=2)
    assert joins.match_lists(m).collect()[0].target_ids == [7, 7]


def test_join_huge_boxes_use_coarse_levels(spark):
    # A box in the wrong unit (about 1e9 wide) must not explode into fine cells.
    m = _join(spark, [(1, _box(0, 0, 1e9, 1e9)), (2, _box(5, 5, 6, 6))], [(7, (5.5, 5.5, 5.5, 5.5)), (8, (2e8, 3e8, 2e8, 3e8))])
    assert sorted((r.query_id, r.target_id) for r in m.collect()) == [(1, 7), (1, 8), (2, 7)]


def hull_rows(df):
    return [(r.x, r.y) for r in df.orderBy("seq").collect()]


def test_hull_inner_edge_and_repeated_points(spark):
    pts = points_df(spark, [(0, 0), (0, 0), (2, 0), (4, 0), (4, 4), (0, 4), (2, 2)], parts=3)
    assert hull_rows(hull.convex_hull(pts)) == [(0, 0), (0, 4), (4, 4), (4, 0)]


def test_hull_collinear_single_and_empty(spark):
    assert hull_rows(hull.convex_hull(points_df(spark, [(0, 0), (1, 1), (2, 2)]))) == [(0, 0), (2, 2)]
    assert hull_rows(hull.convex_hull(points_df(spark, [(3, 3), (3, 3)]))) == [(3, 3)]
    empty = spark.createDataFrame([], "point_id long, x double, y double")
    assert hull.convex_hull(empty).count() == 0


def test_hull_band(spark):
    pts = points_df(spark, [(0, 0), (0, 0), (2, 0), (4, 0), (4, 4), (0, 4), (2, 2)])
    band = hull.hull_band(pts, hull.convex_hull(pts), 1.0, ["point_id", "x", "y"])
    assert sorted(r.point_id for r in band.collect()) == [1, 2, 3, 4, 5, 6]


def test_hull_band_settles_near_ties(spark):
    # A ring of many corners, and points that are within reach of an edge by less than rounding shows.
    rng = random.Random(8)
    ring = [(round(1e4 * math.cos(i / 50), 1), round(1e4 * math.sin(i / 50), 1)) for i in range(314)]
    inner = [(rng.uniform(-7e3, 7e3), rng.uniform(-7e3, 7e3)) for _ in range(200)]
    inner += [(x * (1 - r), y * (1 - r)) for x, y in ring for r in (5e-4, 1e-3, 2e-3)]
    inner += [(x, y) for x, y in inner[-40:]]
    pts = points_df(spark, ring + inner)
    corners = [(Fraction(r.x), Fraction(r.y)) for r in hull.convex_hull(pts).orderBy("seq").collect()]

    def least_square(x, y):
        return min(
            ((bx - ax) * (y - ay) - (by - ay) * (x - ax)) ** 2 / ((bx - ax) ** 2 + (by - ay) ** 2)
            for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1])
        )

    squares = {r.point_id: least_square(Fraction(r.x), Fraction(r.y)) for r in pts.collect()}
    tie = math.sqrt(sorted(squares.values())[len(squares) // 2])
    for delta in (tie, math.nextafter(tie, 0), math.nextafter(tie, 1e9), 0.0):
        band = hull.hull_band(pts, hull.convex_hull(pts), delta, ["point_id"])
        expected = sorted(i for i, square in squares.items() if square <= Fraction(delta) ** 2)
        assert sorted(r.point_id for r in band.collect()) == expected
    assert "NestedLoop" not in band._jdf.queryExecution().toString()


def test_plain_decimals(spark):
    rng = random.Random(9)
    values = [0.0, -0.0, 0.1, 1e-6, 1.5e-7, 1e-300, 2e23, 1e15, 123456789012345680.0, 2.0**53, -0.25, 0.1 + 0.2, 999999999.999999, 1e308, None]
    values += [round(rng.uniform(-1e6, 1e6), rng.randrange(9)) for _ in range(2000)] + [rng.uniform(-1, 1) for _ in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("text")).collect()
    assert [r.text for r in rows] == [format_plain(r.v) for r in rows]


def test_hull_measures(spark):
    h = hull.convex_hull(points_df(spark, [(0, 0), (4, 0), (4, 3), (0, 3), (1, 1)]))
    r = hull.hull_measures(h).collect()[0]
    assert (r.corners, r.area, r.perimeter) == (4, 12.0, 14.0)


def pair_tuple(df):
    rows = df.collect()
    assert len(rows) <= 1
    return tuple(rows[0]) if rows else None


UNION_CASES = {
    "overlap": ([(0, 0, 2, 2), (1, 1, 3, 3)], (1, 0, 8, 7)),
    "shared edge": ([(0, 0, 1, 1), (1, 0, 2, 1)], (1, 0, 4, 2)),
    "shared corner": ([(0, 0, 1, 1), (1, 1, 2, 2)], (2, 0, 7, 2)),
    "nested, repeated, flat": ([(0, 0, 4, 4), (2, 2, 1, 1), (0, 0, 4, 4), (5, 0, 5, 3)], (1, 0, 4, 16)),
    "frame": ([(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3)], (1, 1, 8, 8)),
    "hole touching its shell": ([(0, 0, 3, 1), (0, 0, 1, 3), (2, 0, 3, 2), (0, 2, 2, 3)], (1, 1, 9, 7)),
    "island in a hole": ([(0, 0, 5, 1), (0, 4, 5, 5), (0, 0, 1, 5), (4, 0, 5, 5), (2, 2, 3, 3)], (2, 1, 12, 17)),
}


@pytest.mark.parametrize("name", sorted(UNION_CASES))
@pytest.mark.parametrize("crowded", [0, 100])
def test_union_measures_hand_cases(spark, monkeypatch, name, crowded):
    monkeypatch.setattr(union, "CROWDED", crowded)  # 0: tiles split wherever there is a box
    rects, (polys, holes, corners, area) = UNION_CASES[name]
    r = union.union_measures(boxes_df(spark, rects)).collect()[0]
    assert (r.polygons, r.holes, r.corners, r.area) == (polys, holes, corners, area)
    assert union.union_vertices(boxes_df(spark, rects)).count() == corners


def test_union_rings_frame(spark, monkeypatch):
    monkeypatch.setattr(union, "CROWDED", 0)
    rings = union.union_rings(boxes_df(spark, UNION_CASES["frame"][0]))
    got = {}
    for r in rings.orderBy("seq").collect():
        got.setdefault((r.ring_x, r.ring_y, r.is_hole, r.shell_x, r.shell_y), []).append((r.x, r.y))
    assert got == {
        (0.0, 0.0, False, 0.0, 0.0): [(0.0, 0.0), (0.0, 3.0), (3.0, 3.0), (3.0, 0.0)],
        (1.0, 1.0, True, 0.0, 0.0): [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0)],
    }


def test_union_rings_split_at_pinch(spark, monkeypatch):
    monkeypatch.setattr(union, "CROWDED", 0)
    rings = union.union_rings(boxes_df(spark, UNION_CASES["hole touching its shell"][0]))
    shells = rings.where(~F.col("is_hole")).select("ring_x", "ring_y").distinct().count()
    holes = rings.where("is_hole").orderBy("seq").collect()
    assert shells == 1
    assert [(r.x, r.y) for r in holes] == [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0)]
