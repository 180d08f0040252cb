"""Nearest vectors: recall against all inner products, exact scores, odd vectors."""

import math

import numpy as np

from planar.llm.vector_search import CodeTables, differing, nearest

SCHEMA = "id long, vector array<float>"


def test_tables_find_every_code_within_a_radius():
    codes = np.random.default_rng(0).integers(0, 256, (3000, 16), "u1")
    codes[:50] = codes[0] ^ np.random.default_rng(1).choice([0, 1, 4], (50, 16), p=[0.6, 0.2, 0.2]).astype("u1")
    tables = CodeTables(codes)
    for radius in (0, 5, 17, 40, 55):
        expected = np.flatnonzero(differing(codes, codes[3]) <= radius)
        assert np.array_equal(tables.within(codes[3], radius), expected)


def test_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2500, 32)).astype("f4") * rng.uniform(0.5, 2, (2500, 1)).astype("f4")
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [math.nan] * 32), (9003, [1.0] * 31 + [None]), (9004, [1.0]), (9005, []), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest(table, table.where("id % 50 = 0")).collect()
    exact = vectors.astype("f8")
    hits = 0
    for query in range(0, 2500, 50):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(2500), -scores.round(9)))[:20].tolist())
        hits += len(best & {r["id"] for r in own})
        assert np.allclose([r["score"] for r in own], scores[[r["id"] for r in own]])
        assert own == sorted(own, key=lambda r: (-r["score"], r["id"]))
    assert hits >= 0.9 * 20 * 50
    assert {r["query_id"] for r in found} == set(range(0, 2500, 50))


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 2.0])], SCHEMA)
    found = nearest(table, table.where("id = 1")).collect()
    assert [(r["rank"], r["id"], r["score"]) for r in found] == [(1, 3, 2.0), (2, 2, 0.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
