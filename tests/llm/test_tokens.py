"""Token counts and packing against the tokenizer library on whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from planar.llm.packing import fullest, pack, plan_sequences
from planar.llm.token_counts import count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n\t", "Hello, World! it's I'LL they're 12 3½", "Σίσυφος ΟΔΥΣΣΕΥΣ", "a\x1cb \x1d x",
    "<|endoftext|> hi<|startoftext|>x", "é é ́ İstanbul", "日本語 テキスト", "x y​z w",
    "a" * 3000, "👩‍👩‍👧 ok\u0085z", "low lower lowest " * 900, "low",
]


def documents(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None), (None, "low", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, n_tokens int")


def identifiers(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_counts(spark):
    rows = count_tokens(documents(spark), VOCABULARY).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "low" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"]) == (len((text or "").encode()), len(identifiers(text))), text
    assert count_tokens(documents(spark).limit(0), VOCABULARY).count() == 0


def test_packing_holds_every_token_once(spark):
    capacity = 64
    rows = pack(documents(spark), VOCABULARY, capacity).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    for doc_id, text in [*enumerate(TEXTS), (None, "low")]:
        ids = np.array([*identifiers(text), 1], "<u4")
        copies = 2 if doc_id == 3 else 1
        pieces = sorted(by_document[doc_id], key=lambda r: r["piece"])[::copies]
        assert [r["start"] for r in pieces] == list(range(0, len(ids), capacity))
        for row in pieces:
            part = ids[row["start"] : row["start"] + capacity]
            assert (row["length"], row["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for row in by_sequence.values():
        row.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in row] == np.cumsum([0, *(r["length"] for r in row)])[:-1].tolist()
        assert sum(r["length"] for r in row) <= capacity
    assert len(by_sequence) == -(-sum(r["length"] for r in rows) // capacity)
    assert pack(documents(spark).limit(0), VOCABULARY).count() == 0


def test_fullest_finds_the_best_sum():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}
        longest = max(sizes)
        sums = {longest}
        for size, copies in sizes.items():
            for _ in range(copies - (size == longest)):
                sums |= {s + size for s in sums if s + size <= 40}
        chosen = fullest(dict(sizes), 40)
        assert sum(k * v for k, v in chosen.items()) == max(sums)
        assert all(v <= sizes[k] for k, v in chosen.items()) and longest in chosen


def test_plan_uses_every_piece():
    counts = {5: 1000, 7: 33, 64: 4, 1: 90}
    used = defaultdict(int)
    for times, chosen in plan_sequences(counts, 64):
        for length, copies in chosen.items():
            used[length] += times * copies
    assert used == counts
