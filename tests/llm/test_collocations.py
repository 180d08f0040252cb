"""Phrases against a plain count in memory, on small texts made up for the test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from planar.llm import collocations as c
from planar.llm import queries


def plain(rows, least, most=2000, longest=4):
    """The contract of ``collocations``, worked out with dictionaries."""
    counts, words = defaultdict(Counter), Counter()
    for section, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            parts = re.findall("[^ \t]+", piece)
            words[section or "und"] += len(parts)
            for size in range(1, longest + 1):
                counts[section or "und"].update(tuple(parts[i : i + size]) for i in range(len(parts) - size + 1))
    found = []
    for section, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        covered = set()
        for p in candidates:
            for size in range(2, len(p)):
                covered |= {q for i in range(len(p) - size + 1) if 100 * f[p] >= 80 * f[q := p[i : i + size]]}
        best = []
        for p in candidates - covered:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), l, r))
        best = sorted(best)[:most]
        found += [(section, i, p.decode(), -a, l, r, words[section], -score) for i, (score, a, p, l, r) in enumerate(best, 1)]
    return sorted(found)


def made_up_rows(n, seed=1):
    rng = random.Random(seed)
    vocabulary = ["of", "the", "Of", "a\x00", "a", "é", "日本", "x" * 300, "new", "york", "\xa0", "b"]
    return [
        (rng.choice(["en", "en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\r\n", " , "]) for _ in range(rng.randrange(60))))
        for _ in range(n)
    ]


ODD = [("en", None), ("en", ""), ("fr", " .\n"), (None, "new york " * 3000), ("en", "of the " * 200), ("en", "of the " * 200)]


def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", i) for i, row in enumerate(rows)], "lang string, text string, phrase string, doc_id long")


def test_equals_a_plain_count(spark):
    rows = made_up_rows(300) + ODD
    assert sorted(map(tuple, c.collocations(documents(spark, rows).repartition(3), least=5).collect())) == plain(rows, 5)


def test_colliding_fingerprints_are_told_apart_by_text():
    text = c.plain_text([text.encode() for _, text in made_up_rows(200)])
    marks, starts, ends = c.fingerprints("en", text, 0, 4)
    expected = Counter(text[a:b] for a, b in zip(starts, ends))
    for shift in (0, 58):  # at last 64 fingerprints for all phrases
        found = Counter()
        for _, phrase, count in zip(*c.phrase_counts(text, marks >> shift, starts, ends)):
            found[phrase] += int(count)
        assert found == expected


def test_query_and_empty_tables(spark, tmp_path):
    rows = made_up_rows(400, seed=2)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_collocations(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 30)
    assert c.collocations(documents(spark, rows).limit(0)).count() == 0


def test_long_pieces_are_cut_without_loss():
    text = b"\n".join(b" ".join(b"%d" % i for i in range(n)) for n in (1, 500, 2, 3, 40)) + b"\n" + b"y" * 500 + b" z z"
    runs = Counter(tuple(p.split()[i : i + n]) for p in text.split(b"\n") for n in (1, 2, 3, 4) for i in range(len(p.split()) - n + 1))
    for size in (10, 60, 10_000):
        found = Counter()
        for again, row in c.rows_of(text, 4, size):
            _, starts, ends = c.fingerprints("en", row, again, 4)
            found.update(tuple(row[a:b].split()) for a, b in zip(starts, ends))
        assert found == runs


def test_a_block_takes_little_memory():
    rng = random.Random(5)
    text = " ".join(f"w{rng.randrange(40_000)}" for _ in range(250_000)).encode()
    block = [pa.RecordBatch.from_pylist([{"section": "en", "block": 1, "again": again, "text": row} for again, row in c.rows_of(text, 4)])]
    tracemalloc.start()
    try:
        for _ in c.entries(block, 4, 30, 4):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    runs = 4 * 250_000
    assert peak < 30 * runs  # the fingerprints themselves take eight bytes a run, and sorting them all at once another forty
