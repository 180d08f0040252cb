"""Polygons within holes and at corners of others: each ring and box finds its own polygon."""

from planar.operators import union


def frame(low, high, width):
    inner, top = low + width, high - width
    return [(low, low, high, inner), (low, top, high, high), (low, low, inner, high), (top, low, high, high)]


#: A frame within a frame, and a square that only touches the outer one's corner.
PARTS = {(0.0, 0.0): frame(0.0, 10.0, 2.0), (3.0, 3.0): frame(3.0, 7.0, 1.0), (10.0, 10.0): [(10.0, 10.0, 12.0, 12.0)]}


def table(spark):
    rows = [box for part in PARTS.values() for box in part]
    return spark.createDataFrame(rows + rows[:3], "xmin double, ymin double, xmax double, ymax double").repartition(3)


def test_holes_belong_to_the_polygon_around_them(spark):
    found = union.ring_summary(union.union_rings(table(spark))).collect()
    rings = {(r["ring_x"], r["ring_y"], r["is_hole"]): (r["shell_x"], r["shell_y"], r["corners"], r["area"]) for r in found}
    assert rings == {
        (0.0, 0.0, False): (0.0, 0.0, 4, 100.0), (2.0, 2.0, True): (0.0, 0.0, 4, 36.0),
        (3.0, 3.0, False): (3.0, 3.0, 4, 16.0), (4.0, 4.0, True): (3.0, 3.0, 4, 4.0), (10.0, 10.0, False): (10.0, 10.0, 4, 4.0),
    }


def test_boxes_belong_to_the_polygon_they_cover(spark):
    found = {tuple(r) for r in union.component_labels(table(spark)).select("xmin", "ymin", "xmax", "ymax", "shell_x", "shell_y").collect()}
    assert found == {(*box, *shell) for shell, boxes in PARTS.items() for box in boxes}


def test_boxes_of_a_tile_are_cut_at_every_side_within_them(spark):
    pieces = [(0, 0, -0.0, 0.0, 3.0, 2.0), (0, 0, 0.0, 1.0, 1.0, 3.0), (0, 0, 1.0, 5.0, 3.0, 6.0), (1, 0, 3.0, 0.0, 4.0, 1.0)]
    rows = spark.createDataFrame(pieces, "tx long, ty long, px0 double, py0 double, px1 double, py1 double")
    found = union.tile_disjoint(rows)
    assert sorted(map(tuple, found.collect())) == [
        (0, 0, 0.0, 0.0, 1.0, 3.0), (0, 0, 1.0, 0.0, 3.0, 2.0), (0, 0, 1.0, 5.0, 3.0, 6.0), (1, 0, 3.0, 0.0, 4.0, 1.0)
    ]
    # Each piece finds its slabs by place, not by a test of every slab of its tile.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(slabs" not in plan
