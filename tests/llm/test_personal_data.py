"""Spans of personal data against plain regular expressions; all data here is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from planar.llm import personal_data
from planar.llm.personal_data import Detector, find, learn, redact

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    spans = []
    for kind, rule in RULES.items():
        for match in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            fine = {
                "email": True, "ip": kind == "ip" and max(map(int, match[0].split("."))) < 256,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }
            if fine[kind]:
                spans.append((kind, *match.span()))
    return spans


def test_certain_spans(spark):
    rng = random.Random(3)
    parts = [
        "a@b.co", "x.y@z", "@", ".", "-", " ", "é", "1.2.3.4", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+1 (234) 555-0100", "+", "12", "(", ")", "\n", "😀", "_", "b.c", "4111111111111111", "+44 20 7946 0000 ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "9" * 40_000, "1 " * 20_000, "a" * 60_000, "a@b.c" * 300, "+1" + " " * 30_000]
    texts += ["12,345;" * 100_000, "é 1.2.3.4 a@b.co," * 5_000]  # many matches in one text
    rows = spark.createDataFrame([(t, 7) for t in texts], "text string, spans int")
    for row in find(rows, Detector()).collect():
        assert [tuple(s) for s in row["certain"]] == plain(row["text"]), (row["text"] or "")[:200]
        assert row["spans"] == row["certain"]


def test_trees_add_what_looks_alike(spark):
    rng = random.Random(4)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call +1 {number()} now" for _ in range(400)] + [f"build 10.20.{rng.randrange(300, 999)}.4 is out" for _ in range(200)]
    detector = learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert detector.threshold is not None
    new = spark.createDataFrame([("call (234) 555-0100 now",), ("a plain text of 12 words",), ("see a@b.co",)], "text string")
    found = {r["text"]: r for r in find(new, detector).collect()}
    assert all(set(r["certain"]) <= set(r["spans"]) for r in found.values())
    assert found["a plain text of 12 words"]["spans"] == []


def test_trees_learn_from_every_proposal(spark):
    text = "build 10.20.999.4 is out, " * 150 + "call +1 (234) 555-0100 now, " * 150
    rows = spark.createDataFrame([(text,), (None,)], "text string")
    counts = personal_data.judged(rows.where("text IS NOT NULL")).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in counts} == {0.0: 150, 1.0: 150}
    assert learn(rows).trees


def test_fitting_spans(spark):
    spans = [(0, True, "ip", 5), (3, False, "card", 8), (8, False, "card", 12), (10, False, "phone", 15), (15, False, "phone", 21), (20, True, "email", 30)]
    kind = "array<struct<start:int,certain:boolean,kind:string,end:int>>"
    row = spark.createDataFrame([(spans,)], f"spans {kind}").select(personal_data.fitting(F.col("spans")).alias("s")).first()
    assert [s["start"] for s in row["s"]] == [0, 8, 20]


def test_redaction(spark):
    rows = [(1, "write to a@b.co, or +1 (234) 555-0100."), (2, "clean é"), (3, None), (4, "")]
    texts = redact(spark.createDataFrame(rows, "doc_id long, text string"), Detector()).orderBy("doc_id").collect()
    assert [r["text"] for r in texts] == ["write to <email>, or <phone>.", "clean é", None, ""]


def test_redaction_of_many_spans_keeps_other_columns(spark):
    text = "é 1.2.3.4 or a@b.co," * 20_000 + "x" * 3_000 + "1.2.3.4" + "y" * 2_500
    rows = spark.createDataFrame([(1, text, "s", "c", "a")], "doc_id int, text string, spans string, certain string, accepted string")
    for detector in (Detector(), Detector((), 1.0)):
        row = redact(rows, detector).first()
        assert row.asDict() == {
            "doc_id": 1, "spans": "s", "certain": "c", "accepted": "a",
            "text": "é <ip> or <email>," * 20_000 + "x" * 3_000 + "<ip>" + "y" * 2_500,
        }


def test_no_texts(spark):
    none = spark.createDataFrame([], "text string")
    assert learn(none) == Detector() and find(none, Detector()).count() == 0
