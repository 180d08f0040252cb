"""Covered areas and points in polygons, against a count of unit squares."""

import random
from collections import defaultdict

import pytest

from planar.operators import coverage, union

BOXES = "id long, xmin double, ymin double, xmax double, ymax double"


def squares(box):
    _, x0, y0, x1, y1 = map(int, box)
    return {(x, y) for x in range(x0, x1) for y in range(y0, y1)}


def some_boxes(rng, n, ids):
    rows = []
    for _ in range(n):
        x, y = 250 + rng.randrange(14), 250 + rng.randrange(14)  # around the corner of four tiles
        rows.append((rng.randrange(ids), *map(float, (x, y, x + rng.randrange(5), y + rng.randrange(5)))))
    return rows


def test_areas(spark):
    rng = random.Random(5)
    boxes, windows = some_boxes(rng, 40, 25), some_boxes(rng, 12, 9)
    table = spark.createDataFrame(boxes + boxes[:5], BOXES)
    holders = defaultdict(set)
    for box in boxes:
        for square in squares(box):
            holders[square].add(box[0])
    overlap = coverage.overlap_area(table.selectExpr("*", "'s' AS sheet"), ["sheet"], "id").collect()
    assert [tuple(r) for r in overlap] == [("s", sum(len(h) > 1 for h in holders.values()))]

    regions = defaultdict(set)
    for window in windows:
        regions[window[0]] |= squares(window)
    found = coverage.cover_fraction(spark.createDataFrame(windows, BOXES), table, "id").collect()
    expected = {i: len(r & holders.keys()) / len(r) if r else None for i, r in regions.items()}
    assert {r["id"]: r["cover_fraction"] for r in found} == pytest.approx(expected)


def test_points_in_polygons(spark):
    rng = random.Random(6)
    table = spark.createDataFrame(some_boxes(rng, 14, 99), BOXES)
    points = [(250 + rng.randrange(40) / 2, 250 + rng.randrange(40) / 2) for _ in range(150)]
    points += points[:10]
    polygons = defaultdict(list)
    for box in union.component_labels(table).collect():
        polygons[box["shell_x"], box["shell_y"]].append(box)
    expected = {
        shell: sum(any(b["xmin"] <= x <= b["xmax"] and b["ymin"] <= y <= b["ymax"] for b in boxes) for x, y in points)
        for shell, boxes in polygons.items()
    }
    found = coverage.points_per_polygon(spark.createDataFrame(points, "x double, y double"), table).collect()
    assert {(r["shell_x"], r["shell_y"]): r["points"] for r in found} == expected


def test_tiles_follow_the_boxes(spark):
    wide = [(0, 0.0, 0.0, 1e6, 10.0)]
    crowd = [(i, x, y, x + 0.5, y + 0.5) for i, (x, y) in enumerate((500_000 + a / 2, 300 + b / 2) for a in range(60) for b in range(60))]
    pieces = union.adaptive_pieces(spark.createDataFrame(wide + crowd, BOXES))
    per_tile = pieces.groupBy("tx", "ty").count().agg({"count": "max"}).first()[0]
    assert pieces.count() < 2 * len(crowd) and per_tile <= 4 * union.CROWDED
    area = union.union_area(spark.createDataFrame(wide + crowd, BOXES)).first()["area"]
    assert area == pytest.approx(1e7 + 900)
