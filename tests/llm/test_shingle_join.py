"""Near-equal documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from planar.llm import shingle_join
from planar.llm.shingle_join import similar_documents


def plain(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    return {(d, len(s), label[d]) for d, s in sets.items()}


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.choice([0, 1])] = [str(rng.random())] * rng.choice([0, 1])
    return words


@pytest.mark.parametrize(("width", "percent", "points"), [(4, 85, 12_000), (5, 80, 20)])
def test_matches_all_pairs(spark, monkeypatch, width, percent, points):
    monkeypatch.setattr(shingle_join, "MOST_POINTS", points)  # few, to deal large components into parts
    rng = random.Random(width)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "a b c d e"]
    for size in (3, 8, 15, 40, 90, 300, 900):
        for _ in range(4):
            base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(50)) for _ in range(size)]
            texts += [" ".join(varied(rng, base, rng.randrange(1 + size // 40))) for _ in range(rng.choice([1, 3, 12]))]
    shared = "a passage that many documents share but that does not make them copies of one another".split()
    texts += [" ".join([str(rng.random()) for _ in range(12)] + shared) for _ in range(30)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == plain(rows, width, percent)


def test_odd_rows(spark):
    rows = [(5, "x y z"), (5, "x y z"), (None, "x y z"), (7, "x y z"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in similar_documents(documents).collect()))) == sorted(
        map(str, [(5, 1, 5), (5, 1, 5), (None, 1, 5), (7, 1, 5), (None, 0, None)])
    )
    assert similar_documents(documents.limit(0)).count() == 0


def test_linked_sets_meet_wherever_they_differ():
    whole = np.unique(np.random.default_rng(1).integers(0, 2**64, 600, "u8"))
    keys = set(shingle_join.block_keys(whole, 80).tolist())
    for blocks in range(100, 300):
        # One shingle less in each of the first hundred blocks, for any number of blocks.
        _, first = np.unique(whole % np.uint64(blocks), return_index=True)
        part = np.delete(whole, first[:100])
        assert keys & set(shingle_join.block_keys(part, 80).tolist())
