"""Cases that rounding, hot places or the size of the input once decided wrongly."""

import itertools
import random
from fractions import Fraction

import pytest

from planar.operators import joins, union
from planar.operators.hull_kernel import hull_ccw, opposite_pairs, unique_points

BOXES = "xmin double, ymin double, xmax double, ymax double"


def points(spark, rows):
    return spark.createDataFrame([(float(x), float(y)) for x, y in rows], "x double, y double")


def ends(frame):
    return [tuple(r)[:4] for r in frame.select("x1", "y1", "x2", "y2").collect()]


def test_opposite_pairs_hold_the_farthest():
    rng = random.Random(4)
    for size, width in itertools.product((2, 3, 4, 9, 40), (3, 8, 1000)):
        for _ in range(20):
            spots = [(float(rng.randrange(width)), float(rng.randrange(width))) for _ in range(size)]
            ring = hull_ccw(unique_points(*zip(*spots)))
            far = lambda p: sum((Fraction(a) - Fraction(b)) ** 2 for a, b in zip(*p))
            every = {frozenset(p) for p in itertools.combinations(ring, 2)}
            found = {frozenset(p) for p in opposite_pairs(ring)}
            best = max(map(far, map(tuple, every)), default=0)
            assert {p for p in every if far(tuple(p)) == best} <= found


def test_long_lists_keep_their_places(spark):
    lists = spark.range(6000).selectExpr("(id * 7919) % 6000 AS query_id", "sequence(id * 1000, id * 1000 + 399) AS target_ids")
    rows = joins.sorted_match_lists(lists.repartition(8)).collect()
    assert [(r["position"], r["query_id"]) for r in rows] == [(i, i) for i in range(6000)]
    assert all(len(r["target_ids"]) == 400 for r in rows)


@pytest.mark.parametrize("arm", [100])
def test_long_chain_is_one_polygon(spark, arm):
    boxes = [(0, i, 1, i + 1) for i in range(arm)] + [(2, i, 3, i + 1) for i in range(arm)] + [(1, 0, 2, 1)]
    table = spark.createDataFrame([tuple(map(float, b)) for b in boxes], BOXES)
    labels = union.component_labels(table).select("shell_x", "shell_y").distinct().collect()
    assert [tuple(r) for r in labels] == [(0.0, 0.0)]


def test_groups_with_equal_places_keep_their_rings(spark):
    frame = [(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3)]  # around a hole
    rows = [(f"s{i}", *map(float, b)) for i in range(12) for b in frame]
    rings = union.union_rings(spark.createDataFrame(rows, f"sheet string, {BOXES}"), ["sheet"]).collect()
    for i in range(12):
        own = [r for r in rings if r["sheet"] == f"s{i}"]
        assert sorted((r["x"], r["y"]) for r in own if r["is_hole"]) == [(1, 1), (1, 2), (2, 1), (2, 2)]
        assert [(r["seq"], r["x"], r["y"]) for r in sorted(own, key=lambda r: r["seq"]) if not r["is_hole"]] == [(0, 0, 0), (1, 0, 3), (2, 3, 3), (3, 3, 0)]
