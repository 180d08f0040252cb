"""Dense clusters against a comparison of all pairs."""

import random

import pytest

from planar.operators import clusters
from planar.operators.clusters import point_clusters


def plain(points, eps, least):
    points = sorted(set(points), key=str)
    near = [[j for j, q in enumerate(points) if (q[1] - p[1]) * (q[1] - p[1]) + (q[2] - p[2]) * (q[2] - p[2]) <= eps * eps] for p in points]
    core = [len(n) >= least for n in near]
    name = {}
    for i in sorted((i for i, c in enumerate(core) if c), key=lambda i: points[i][:0:-1]):
        todo = [] if i in name else [i]
        while todo:
            if (j := todo.pop()) not in name:
                name[j] = points[i][1:]
                todo += [k for k in near[j] if core[k]]
    found = set()
    for i, p in enumerate(points):
        names = [name[i]] if core[i] else [name[j] for j in near[i] if core[j]]
        found.add((*p, core[i], *(min(names, key=lambda n: n[::-1]) if names else (None, None))))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    points = [(i, float(rng.randrange(0, 1200, 5)), float(rng.randrange(0, 1200, 5))) for i in range(500)]
    points += [(i, rng.gauss(600, 15), rng.gauss(300, 40)) for i in range(150)]  # a crowded place
    # Two crowded corners of neighbouring cells that only two points, or none, bring within reach.
    points += [(i, 3000 + rng.random(), 3000.0 + i % 7) for i in range(20)] + [(i, 3050.0 + rng.random() * seed, 3000.0 + i % 7) for i in range(20)]
    points += [(None, 0.0, 0.0), (None, -0.0, 0.0), (1, 1e300, 5.0), (2, 1e300, 5.0), (3, 1.1e300, 5.0), points[0], points[-1]]
    found = point_clusters(spark.createDataFrame(points, "point_id long, x double, y double").repartition(4), 50.0, 5).collect()
    assert len(found) == len(set(points)) and set(map(tuple, found)) == plain(points, 50.0, 5)


def test_no_points(spark):
    assert point_clusters(spark.createDataFrame([], "point_id long, x double, y double"), 50.0, 5).count() == 0


@pytest.mark.parametrize("reach", [2, 3])
def test_cells_within_reach_meet_once_from_few_copies(spark, reach):
    cells = spark.createDataFrame([(float(x), float(y)) for x in range(-12, 12) for y in range(-12, 12)], "cx double, cy double")
    copies = clusters.around(cells, reach)
    assert copies.count() < 5 * cells.count()
    others = clusters.in_blocks(cells, reach).withColumnsRenamed({"cx": "ox", "cy": "oy"})
    met = [tuple(r) for r in copies.join(others, clusters.BLOCK).select("cx", "cy", "ox", "oy").collect()]
    places = range(-12, 12)
    near = sum(abs(a - b) <= reach for a in places for b in places) ** 2
    assert len(met) == len(set(met)) and sum(abs(a - c) <= reach and abs(b - d) <= reach for a, b, c, d in met) == near
