"""Language model scores against plain sums, and against all state paths."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from planar.llm.language_model import MarkovModel, Vocabulary, learn, score_texts


def test_forward_sums_all_paths():
    rng = np.random.default_rng(0)
    model = MarkovModel(*(x / x.sum(-1, keepdims=True) for x in (rng.random(3), rng.random((3, 3)))), rng.random((5, 3)))
    texts = [[0, 1, 2, 4], [3], [2, 2]]
    lengths = np.array([len(t) for t in texts])
    logs = np.log(model.forward(np.concatenate(texts), lengths))
    first, moves, symbols = model.expected(np.concatenate(texts), lengths)
    uses = Counter()
    for text, found in zip(texts, np.split(logs, np.cumsum(lengths)[:-1])):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.first[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
            paths[path] = p * math.prod(model.symbols[s, z] for s, z in zip(text, path))
        total = sum(paths.values())
        assert found.sum() == pytest.approx(math.log(total))
        for path, p in paths.items():
            uses.update({("first", path[0]): p / total})
            for s, z in zip(text, path):
                uses[s, z] += p / total
            for a, b in zip(path, path[1:]):
                uses["move", a, b] += p / total
    assert all(symbols[s, z] == pytest.approx(uses[s, z]) for s in range(5) for z in range(3))
    assert all(moves[a, b] == pytest.approx(uses["move", a, b]) for a in range(3) for b in range(3))
    assert all(first[z] == pytest.approx(uses["first", z]) for z in range(3))


def test_scores(spark):
    rng = random.Random(2)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "xyz"]
    texts = [" ".join(rng.choice(rng.choice([t, t[:5]])) for _ in range(rng.randrange(5, 80))) for t in tongues * 60]
    texts += [None, "", "Unseen X1\tx1", texts[0]]
    rows = [(i, i % 7 == 2, t, "n") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string, n_tokens_of string")
    found = score_texts(documents, documents.where("NOT held_out"), states=3, rounds=8, symbols=30, sent=60).collect()
    assert len(found) == len(rows)
    split = lambda t: [*(t or "").lower().split(), "\n"]
    counts = Counter(w for _, held, t, _ in rows if not held for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    better = 0
    for row in found:
        words = split(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        better += row["held_out"] and row["score"] > row["base_score"]
    assert better > 0.9 * sum(r["held_out"] for r in found)


def test_a_long_text_is_one_sequence(spark):
    """Only its first word starts it, however long it is."""
    texts = spark.createDataFrame([(bytearray(b"a " * 50_000 + b"b " * 10_000),)], "text binary")
    vocabulary = Vocabulary({b"a": 0, b"b": 1, b"\n": 2}, np.array([50_000, 10_000, 1]), 3, 60_001, 3)
    model = learn(texts, vocabulary, states=2, rounds=12)
    assert (model.symbols @ model.first)[0] > 0.9


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(none, none).count() == 0
