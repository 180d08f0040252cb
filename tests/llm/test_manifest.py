"""The manifest against a plain tree in memory, with rows and texts made up for the test."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from planar.llm import queries
from planar.llm.manifest import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of nodes, and each one's siblings as ``(before, after)`` by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i in range(len(run)):
                for leaf in owners[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append((h(*run), sum(owners[start : start + 8], [])))
        nodes, owners = [a[0] for a in above], [a[1] for a in above]
    return nodes[0], paths


def plain_manifest(leaves):
    """Leaf, section root, root and path by key, from ``(key, section, leaf)`` rows."""
    sections = defaultdict(list)
    for key, section, leaf in leaves:
        sections[section].append((key is not None, key or 0, leaf))
    order = sorted(sections, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(sections[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    return sorted(
        (leaf, trees[s][0], root, path + top)
        for s, top in zip(order, tops)
        for (*_, leaf), path in zip(sorted(sections[s]), trees[s][1])
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 2, "é": 9, "z": 3}, {"en": 700, None: 8, "de": 65}, {str(i): 1 for i in range(70)}])
def test_equals_a_plain_tree(spark, sizes):
    rng = random.Random(5)
    rows = [(rng.randrange(10**6), section, h(str(rng.random()))) for section, n in sizes.items() for _ in range(n)]
    rows += [rows[0], (None, rows[0][1], "0" * 64)]  # a repeated row and one without a key
    df = spark.createDataFrame([(*row, row[2] if row[0] else "no leaf", "clash") for row in rows], "doc_id long, lang string, leaf string, claim string, root string")
    found = manifest(df).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in found) == plain_manifest(rows)
    for r in found:
        assert (r["folded_root"] == r["root"]) == (r["doc_id"] is not None and r["doc_id"] != 0)


def test_no_rows_give_no_rows(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string, claim string")).count() == 0


def test_query_refuses_altered_texts(spark, tmp_path):
    texts = [None, "", "Upper and lower", "only lower", "Ärger", "x" * 100_000, "Upper and lower"]
    rows = [(i, text, [None, "en", "de"][i % 3], None if i % 4 else "web", i) for i, text in enumerate(texts * 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = [(i, lang, h(*map(value, (i, source, lang, n, text)))) for i, text, lang, source, n in rows]
    plain = {leaf: rest for leaf, *rest in plain_manifest(leaves)}
    found = {r["doc_id"]: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for (i, _, leaf), text in zip(leaves, texts * 3):
        subroot, root, path = plain[leaf]
        altered = zlib.crc32(str(i).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text or "")
        r = found[i]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, subroot, root)
        assert r["proof_sha256"] == h(*(before + after for before, after in path))
        assert r["verified"] == (r["folded_root"] == root) == (not altered)
