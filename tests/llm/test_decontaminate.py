"""Benchmark passages against a plain search over all windows."""

import random
import re

import pytest

from planar.llm.decontaminate import cut_words, find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, found string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lowered)


def plain(text, items, window):
    tokens = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        item_words = words(item)
        for i in range(max(1, len(item_words) - window + 1) if item_words else 0):
            phrase = item_words[i : i + window]
            for at in range(len(tokens) - len(phrase) + 1):
                if tokens[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item_id))
    return len(tokens), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_matches_a_plain_search(spark, block_bytes):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "B", "c1", "é", "d-e"]) for _ in range(n))
    items = [(i, some(rng.choice([2, 5, 9, 14]))) for i in range(12)] + [(90, None), (91, ""), (92, "...")]
    texts = [some(rng.randrange(60)) for _ in range(40)] + [None, "", "?!", items[3][1], "x " + items[5][1].upper() + " x"]
    texts += texts[-1:] * 2 + ["a " * 3000]
    documents = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(documents, benchmark, window=5, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = row["found"]
        hit = sum(found["ends"]) - sum(found["starts"])
        assert (found["n_words"], hit, found["items"]) == plain(row["text"], items, 5), row["text"]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents, none).first()["found"]["items"] == []
    assert find_passages(documents.limit(0), none).count() == 0


def test_removal_keeps_the_rest(spark):
    assert cut_words("One, two three. Four", [(1, 3)]) == "One, \n. Four"
    documents = spark.createDataFrame([(1, "keep this A b c d. and this"), (2, "clean"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "a B c d")], "item_id long, text string")
    assert [r["text"] for r in remove_passages(documents, benchmark).orderBy("doc_id").collect()] == ["keep this \n. and this", "clean", None]
