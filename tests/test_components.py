"""Connected components against a union of sets, with long chains."""

import random

from planar.operators import components, union
from planar.operators.components import connected_components


def labels(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in list(root)}


def test_components(spark):
    rng = random.Random(1)
    names = list(range(6000))
    rng.shuffle(names)
    chain = list(zip(names[:2000], names[1:2000]))
    star = [(names[2500], n) for n in names[2500:3500]]
    loose = [(rng.choice(names[4000:]), rng.choice(names[4000:])) for _ in range(1200)]
    edges = chain + star + loose + star[:5] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {tuple(r) for r in found} == labels(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_boxes_in_a_dense_place_have_few_shared_sides(spark):
    """A wall of bricks: fewer links than sides, and the same polygons as from all pairs."""
    bricks = [(float(4 * i + 2 * (j % 2)), float(j), float(4 * i + 2 * (j % 2) + 4), float(j + 1)) for i in range(30) for j in range(30)]
    bricks += [(200.0, 0.0, 201.0, 1.0), (201.0, 1.0, 202.0, 2.0)]  # these two meet at a corner only
    boxes = spark.createDataFrame([(i, *b) for i, b in enumerate(bricks)], "node long, xmin double, ymin double, xmax double, ymax double")
    found = union.shared_sides(boxes, []).collect()
    expected = set()
    for i, a in enumerate(bricks):
        for j, b in enumerate(bricks[:i]):
            width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
            if min(width, height) == 0 < max(width, height):
                expected.add((i, j))
    assert len(found) == len(expected) < 4 * len(bricks) and {(max(r), min(r)) for r in map(tuple, found)} == expected


def test_stars_are_told_from_other_components(spark):
    links = [(2, 1), (3, 1), (12, 11), (13, 12), (22, 21), (23, 21), (23, 22), (31, 30)]
    table = components.with_stars(spark.createDataFrame(links, "a long, b long"))
    assert sorted((r["a"], r["b"]) for r in table.where("done").collect()) == [(2, 1), (3, 1), (31, 30)]
    assert table.count() == len(links)


def test_places_on_rings_of_all_lengths(spark):
    rings, edges = {}, []
    for n in (1, 2, 3, 4, 7, 16, 33):
        first = len(edges)
        for i in range(n):
            at = (i + 2) % n  # the ring starts at its lowest point
            edges.append((first + i, first + (i + 1) % n, float(n), float(at)))
            rings[first + i] = (at, n)
    table = spark.createDataFrame(edges, "id long, nxt long, kx double, ky double")
    assert {r["id"]: (r["seq"], r["n"]) for r in union._ring_places(table).collect()} == rings


def test_neighbours_across_and_within_blocks(spark):
    """Blocks of 16 numbers, with chains through many of them and links that stay in one."""
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(0, 700) if n % 97] + [(rng.randrange(1000, 3000), rng.randrange(1000, 3000)) for _ in range(900)]
    edges += [(n + rng.randrange(16), n + rng.randrange(16)) for n in range(4000, 6000, 16) for _ in range(9)] + [(7, 7), (None, 3), (9000, 8000)]
    found = components.connected_neighbours(spark.createDataFrame(edges, "a long, b long").repartition(5), 4).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {tuple(r) for r in found} == labels(edges)
