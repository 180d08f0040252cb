"""Language and toxicity models on texts made up for the tests, with some held out."""

import itertools
import os
import random

import numpy as np
import pytest

from planar.llm import language_id, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_expected_pieces_average_over_segmentations():
    chance = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.05, "bab": 0.02}
    weights = {}
    for cuts in itertools.product([0, 1], repeat=4):
        parts, start = [], 0
        for end in [i + 1 for i, cut in enumerate(cuts) if cut] + [5]:
            parts.append("ababa"[start:end])
            start = end
        if all(p in chance for p in parts):
            weights[tuple(parts)] = np.prod([chance[p] for p in parts])
    total = sum(weights.values())
    expected = {p: sum(w * parts.count(p) for parts, w in weights.items()) / total for p in chance}
    assert language_id.expected_pieces("ababa", chance, 3) == pytest.approx(expected)
    model = language_id.LanguageModel(("x",), tuple(chance), np.array(list(chance.values())).tobytes())
    assert model.forward(["ababa"]) == pytest.approx(np.array([[total]]))
    assert model.long_word("ababa") == pytest.approx([np.log(total)])


def test_long_pieces_and_words_count_as_a_whole():
    pieces = language_id.letter_pieces(VOCABULARY)
    assert "government" in pieces and max(map(len, pieces)) > 12
    # Words made up of two pieces that only fit where a word is parted as a whole.
    chance = {"abcdefghij": 0.5, "a": 0.01, "b": 0.01}
    for n in (3, 30):  # in floats and in decimals
        model = language_id.LanguageModel(("x",), tuple(chance), np.array(list(chance.values())).tobytes())
        word = "a" + "abcdefghij" * n
        model.add({word})
        assert np.frombuffer(model.words[word]) == pytest.approx([np.log(0.01) + n * np.log(0.5)])
        assert language_id.expected_pieces(word, chance, 10)["abcdefghij"] == pytest.approx(n)


def test_languages(spark):
    tongues = {
        "en": "the house is on a hill and we walk there with our dog every morning before work".split(),
        "de": "das haus steht auf einem hügel und wir gehen jeden morgen vor der arbeit dorthin".split(),
        "fr": "la maison est sur une colline et nous marchons chaque matin avant le travail".split(),
    }
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(tongues[lang], k=12)), lang) for i, lang in enumerate(list(tongues) * 40)]
    odd = [(900, None, "en"), (901, "", "de"), (902, "123 ½ !?", None), (903, "THE HOUSE", None), (904, "x" * 5000, None)]
    texts = spark.createDataFrame(rows + odd, "score long, text string, lang string")
    model = language_id.learn(texts.where("score DIV 3 % 3 != 1 OR score >= 900"), VOCABULARY)
    found = language_id.identify(texts.withColumnRenamed("score", "doc_id"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 900)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
    unlearned = language_id.learn(texts.limit(0), VOCABULARY)
    assert {r["lang_pred"] for r in language_id.identify(texts, unlearned).collect()} == {"und"}


def test_odds_equal_sums_over_all_paths():
    rng = np.random.default_rng(2)
    weights, lengths, moves = rng.normal(size=9), np.array([4, 0, 5]), np.exp(rng.normal(size=(2, 2)))
    ahead, behind = toxicity.chain_odds(weights, lengths, moves)
    for start, n in ((0, 4), (4, 5)):
        totals = np.zeros((n, 2))
        for path in itertools.product([0, 1], repeat=n):
            p = np.exp(sum(w for w, s in zip(weights[start:], path) if s))
            p *= np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            totals[range(n), path] += p
        assert (ahead * behind)[start : start + n] == pytest.approx(totals[:, 1] / totals[:, 0])


def test_toxicity(spark):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(20, 200))
        toxic = i % 5 == 0
        for _ in range(rng.randrange(2, 5) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["blockhead", "NITWIT!", "bufoonery", "bufoonish"]))  # made-up abuse
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", 0), (None, "nitwit", None)], "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").where("doc_id % 4 != 2")
    found = toxicity.score(table, toxicity.learn(table, labels)).collect()
    assert len(found) == len(rows) + 3
    scores = {r["doc_id"]: r["score"] for r in found}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 4 == 2)
    assert scores[900] == scores[901] < 0.3 and all(0 <= s <= 1 for s in scores.values())
    for row in found:
        if row["doc_id"] is not None and row["doc_id"] < 600:
            text = toxicity.split_words(rows[row["doc_id"]][1].encode())
            assert {text[i] for i in row["toxic_words"]} <= {b"blockhead", b"nitwit", b"bufoonery", b"bufoonish"}
    nothing = toxicity.learn(table, labels.limit(0))
    assert {r["score"] for r in toxicity.score(table, nothing).collect()} == {0.5}
