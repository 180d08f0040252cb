"""Cells that split by density, and the point index built on them."""

import random

from planar.plans import jobs


def quarters(points, most):
    """Final cells by plain recursion: level, corner, points."""
    found = []

    def split(level, x, y, held):
        side = 2.0 ** (32 - level)
        if len(held) <= most or level == 32:
            found.append((level, x, y, len(held)))
            return
        half = side / 2
        for i in (0, 1):
            for j in (0, 1):
                part = [p for p in held if (p[0] >= x + half) == i and (p[1] >= y + half) == j]
                if part:
                    split(level + 1, x + i * half, y + j * half, part)

    if points:
        split(0, -(2.0**31), -(2.0**31), points)
    return sorted(found)


def made_up_points():
    rng = random.Random(4)
    points = [(rng.uniform(-500, 500), rng.uniform(-500, 500)) for _ in range(400)]
    points += [(rng.gauss(100, 2), rng.gauss(-40, 2)) for _ in range(400)]
    points += [(7.25, 7.75)] * 60 + [(-1e-20, 0.0), (0.0, -0.0), (1e300, -1e300), (2.0**31, 5.0), (-(2.0**31), 5.0)]
    return points


def test_cells_equal_plain_recursion(spark, tmp_path):
    points = made_up_points()
    rows = [(i, x, y, "clash") for i, (x, y) in enumerate(points)] + [(0, None, 1.0, ""), (1, float("nan"), 1.0, "")]
    folder = str(tmp_path)
    jobs.index_points(spark.createDataFrame(rows, "point_id long, x double, y double, level string"), folder, 20, 100)
    cells = spark.read.parquet(f"{folder}/cells")
    table = cells.select("cell.level", jobs.density.corner("cx"), jobs.density.corner("cy"), "point_rows").collect()
    assert sorted(map(tuple, table)) == quarters(points, 20)
    stored = spark.read.parquet(f"{folder}/points")
    assert stored.count() == len(points) and {"point_id", "x", "y", "level"} < set(stored.columns)


def scanned_rows(df):
    """Rows that a query's scan of the points read from files."""
    df.collect()
    leaves, found = df._jdf.queryExecution().executedPlan().finalPhysicalPlan().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") and "point_id" in leaf.toString():
            found.append(leaf.metrics().get("numOutputRows").get().value())
    return sum(found)


def test_range_query_reads_only_areas_it_meets(spark, tmp_path):
    points, folder = made_up_points(), str(tmp_path)
    jobs.index_points(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "point_id long, x double, y double"), folder, 20, 50)
    for window in ((-300.0, 310.0, -220.0, 240.0), (99.0, -41.0, 101.0, -39.0), (-1e301, -1e301, 1e301, 1e301), (600.0, 600.0, 700.0, 700.0)):
        x1, x2, y1, y2 = *sorted(window[::2]), *sorted(window[1::2])
        hits = jobs.indexed_range_query(spark, folder, window)
        expected = [i for i, (x, y) in enumerate(points) if x1 <= x <= x2 and y1 <= y <= y2]
        assert sorted(r["point_id"] for r in hits.collect()) == expected
        if x2 - x1 < 1000:
            assert scanned_rows(hits) <= len(expected) + 4 * 50 < len(points)


def test_an_empty_table_has_no_cells(spark, tmp_path):
    jobs.index_points(spark.createDataFrame([], "point_id long, x double, y double"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/cells").count() == 0
    assert jobs.indexed_range_query(spark, str(tmp_path), (0.0, 0.0, 1.0, 1.0)).columns == ["point_id", "x", "y"]


def test_only_crowded_cells_are_counted_further(spark):
    rng = random.Random(5)
    points = spark.createDataFrame([(rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(2000)], "x double, y double")
    counts = jobs.density.cell_counts(points.select(jobs.density.deepest_cell("x", "y").alias("cell")), 100)
    assert counts.count() < 2000
    assert {r["total"] for r in counts.where("cell.level <= 12").groupBy("cell.level").agg({"n": "sum"}).toDF("level", "total").collect()} == {2000}
