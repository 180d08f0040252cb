"""Jobs launched on real text files, and table queries checked against each other."""

import os

import pytest

from planar.plans import jobs, tables


def files(root, **texts):
    for path, text in texts.items():
        folder, _, name = path.partition("__")
        os.makedirs(root / folder, exist_ok=True)
        (root / folder / f"{name}.csv").write_bytes(text.encode())


def output(root, job):
    return [line for name in sorted(os.listdir(root / job)) if name.startswith("part-") for line in (root / job / name).read_text().splitlines()]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_union_queries_agree(spark, folder):
    """Rings, holes, text, areas and counts describe one region, together and per sheet."""
    rings = tables.union_polygons(spark, folder).collect()
    holes = tables.union_holes(spark, folder).collect()
    whole = tables.union_measures(spark, folder).first()
    wkt = tables.union_wkt(spark, folder).collect()
    shells = {(r["shell_x"], r["shell_y"]) for r in rings}
    assert len(shells) == len(wkt) == whole["polygons"]
    assert len(holes) == whole["holes"] == sum(r["wkt"].count("(") - 2 for r in wkt)
    assert {(r["shell_x"], r["shell_y"]) for r in tables.union_components(spark, folder).collect()} == shells
    sheets = tables.union_measures_per_sheet(spark, folder).collect()
    areas = tables.approx_union_area(spark, folder).collect()
    assert rounded((r["sheet"], r["area"]) for r in sheets) == rounded((r["sheet"], r["area_est"]) for r in areas)
    corners = {}
    for row in tables.union_per_sheet(spark, folder).collect():
        corners.setdefault(row["sheet"], []).append((row["is_hole"], row["ring_x"], row["ring_y"], row["seq"], row["x"], row["y"]))
    for sheet in sheets:
        own = sorted(corners.get(sheet["sheet"], []))
        by_ring = {}
        for hole, *ring, _, x, y in own:
            by_ring.setdefault((hole, *ring), []).append((x, y))
        twice = sum((x1 * y0 - x0 * y1) for r in by_ring.values() for (x0, y0), (x1, y1) in zip(r, r[1:] + r[:1]))
        assert twice / 2 == pytest.approx(sheet["area"], rel=1e-6, abs=1e-3)
        assert sum(hole for hole, *_ in by_ring) == sheet["holes"]


def test_points_written_and_counted(spark, folder):
    ring = [(r["x"], r["y"]) for r in sorted(tables.convex_hull(spark, folder).collect(), key=lambda r: r["seq"])]
    written = sorted(jobs.write_points(spark, folder).collect(), key=lambda r: r["line_no"])
    assert [(r["x"], r["y"]) for r in written] == ring + ring[:1]
    first = [(r["x"], r["y"]) for r in sorted(tables.hull_layers(spark, folder).where("layer = 1").collect(), key=lambda r: r["seq"])]
    assert first == ring
    exact = {r["query_id"]: r["points"] for r in tables.window_point_counts(spark, folder).collect()}
    for row in tables.approx_window_counts(spark, folder).collect():
        assert row[1] <= exact[row[0]] * 1.05 + 1
