"""Personal data in texts: e-mail and network addresses, payment cards and telephone numbers.

Strict rules find spans that are certain.  Looser generators propose more, which may
overlap, and boosted trees judge each proposal by its format and the text around it.
The trees learn from the proposals that the strict rules settle; a threshold is then
set on proposals kept back from learning.  All of it is column expressions: the trees,
once grown, are expressions too.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planar.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# Possessive repetition (++) keeps long runs from being tried again at each of their letters.
# A match starts where its run of letters does, or where the last match ended (\G).
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Proposals: anything around an at sign, and digits with whatever may part them.
LOOSE = {
    "email": r"(?:(?<![^\s<>()\[\],;:\"])|\G)[^\s<>()\[\],;:\"@]++@[^\s<>()\[\],;:\"@]++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[.:][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{3,7}){2,4}(?![0-9])",
    "phone": r"(?<![0-9])[(]?[0-9]{2,4}[)]?(?:[ ./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])",
}

#: Characters in each part of a text that is looked into at many places.
PART = 1000


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, first: int, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each item, as an array: ``first``, and then what ``step(state, item)`` gives.

    Adding to an array copies it, so the states are gathered in rows as long as there are
    rows; a million items then cost no more than a thousand copies each.
    """
    none = F.array().cast("array<int>")

    def add(done: Column, item: Column) -> Column:
        return F.struct(step(done["at"], item).alias("at"), F.concat(done["seen"], F.array(done["at"])).alias("seen"))

    def all_rows(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")

        def add_row(done: Column, start: Column) -> Column:
            row = F.aggregate(F.slice(items, start, width), F.struct(done["at"].alias("at"), none.alias("seen")), add)
            return given(row, lambda r: F.struct(r["at"].alias("at"), F.concat(done["rows"], F.array(r["seen"])).alias("rows")))

        start = F.struct(F.lit(first).alias("at"), F.array().cast("array<array<int>>").alias("rows"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(items), width), start, add_row)["rows"])

    return given(items, lambda i: F.when(F.size(i) > 0, all_rows(i)).otherwise(none))


def parts_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text in parts, without a walk from the text's start."""
    first = F.floor(start / PART).cast("int")
    near = F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * PART + 1, end - start)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as an array of ``start``, ``end`` (exclusive) and ``value``.

    The parts between matches give the places, in characters, from 0.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.split(text, pattern, -1), found, lambda b, v: F.struct(F.length(b).alias("gap"), F.length(v).alias("length"), v.alias("value"))
    )
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())  # what follows the last match has none

    def placed(pairs: Column) -> Column:
        return F.zip_with(pairs, running(pairs, 0, lambda at, p: at + p["gap"] + p["length"]), lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"), p["value"].alias("value")
        ))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), given(pairs, placed)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits pass the check that payment cards do: from the right, every other one doubled."""
    places = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_certain(kind: str, value: Column) -> Column:
    """Whether a strict match is valid: parts up to 255, numbers of digits, the cards' check."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        number = digits(value)
        return F.when(F.length(number).between(13, 19), passes_luhn(number)).otherwise(False)
    return F.length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def certain_spans(text: Column) -> Column:
    """Spans that the strict rules find, by kind and then place."""
    found = [
        F.transform(
            F.filter(matches(text, STRICT[kind]), lambda m: is_certain(kind, m["value"])),
            lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")),
        )
        for kind in KINDS
    ]
    return F.concat(*found)


#: What the trees see of a proposal: its kind, its format, and the characters around it.
FEATURES = {
    "is_email": lambda p: p["kind"] == "email",
    "is_ip": lambda p: p["kind"] == "ip",
    "is_card": lambda p: p["kind"] == "card",
    "length": lambda p: F.length(p["value"]),
    "digits": lambda p: F.length(digits(p["value"])),
    "separators": lambda p: F.length(F.regexp_replace(p["value"], r"[^ ()./:-]", "")),
    "groups": lambda p: F.size(F.split(p["value"], "[^0-9]+")),
    "dots": lambda p: F.length(F.regexp_replace(p["value"], "[^.]", "")),
    "after_space": lambda p: p["before"].rlike(r"(^|\s)$"),
    "after_word": lambda p: p["before"].rlike(r"\pL$"),
    "after_label": lambda p: p["before"].rlike(r"(?i)(mail|ip|card|tel|phone|fax|call|contact|host|from|to)\W*$"),
    "after_number": lambda p: p["before"].rlike(r"[0-9]\W*$"),
    "before_word": lambda p: p["after"].rlike(r"^\pL"),
    "before_number": lambda p: p["after"].rlike(r"^\W*[0-9]"),
}


def proposals(text: Column) -> Column:
    """Loose matches of every kind with the ten characters on either side; they may overlap."""

    def seen(kind: str, parts: Column) -> Column:
        return F.transform(
            matches(text, LOOSE[kind]),
            lambda m: F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
                cut(parts, F.greatest(m["start"] - 10, F.lit(0)), m["start"]).alias("before"),
                cut(parts, m["end"], m["end"] + 10).alias("after"),
            ),
        )

    return given(parts_of(text), lambda parts: F.concat(*(seen(kind, parts) for kind in KINDS)))


def features(proposal: Column) -> Column:
    return F.struct(*(f(proposal).cast("double").alias(name) for name, f in FEATURES.items()))


@dataclass(frozen=True)
class Detector:
    """Boosted trees with their weights, and the score from which a proposal is accepted.

    A tree is a number, or a feature's name, a threshold and the trees below and above it.
    """

    trees: tuple[tuple[float, float | tuple], ...] = ()
    threshold: float | None = None

    def score(self, seen: Column) -> Column:
        """The trees' weighted sum for a struct of features: higher, if likelier personal data."""

        def walk(tree: float | tuple) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            name, threshold, low, high = tree
            return F.when(seen[name] <= threshold, walk(low)).otherwise(walk(high))

        return sum((walk(tree) * weight for weight, tree in self.trees), F.lit(0.0))


def grown(node: JavaObject) -> float | tuple:
    """A fitted tree's node, and all below it, as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return list(FEATURES)[split.featureIndex()], float(split.threshold()), grown(node.leftChild()), grown(node.rightChild())


def judged(texts: DataFrame) -> DataFrame:
    """Every proposal in ``texts`` that the strict rules settle: its ``label``, 1 if right and 0 if wrong, and its features.

    A proposal is right if it overlaps a certain span of its kind, and wrong if it overlaps
    one of another kind, or has all of its kind's format and fails the kind's check.
    """
    text, none = F.col("text"), f"struct<{','.join(f'{name}:double' for name in FEATURES)}>"

    def rows(spans: Column, at: str, failed: Callable[[Column], Column], seen: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s[at].alias("at"), s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            failed(s).alias("failed"), seen(s).alias("seen"),
        ))

    certain = rows(certain_spans(text), "start", lambda s: F.lit(False), lambda s: F.lit(None).cast(none))
    proposed = rows(proposals(text), "end", lambda p: p["kind"].isin("ip", "card") & p["value"].rlike("^[0-9][0-9. -]*$"), features)
    spans = texts.withColumn("row", F.monotonically_increasing_id()).select("row", F.inline(F.concat(certain, proposed)))
    # Certain spans of one kind don't overlap: the last one that starts before a proposal's end reaches farthest.
    before = Window.partitionBy("row").orderBy("at", F.col("seen").isNull())
    reach = {kind: F.max(F.when(F.col("seen").isNull() & (F.col("kind") == kind), F.col("end"))).over(before) for kind in KINDS}
    met = F.array(*(F.when(end > F.col("start"), kind) for kind, end in reach.items()))
    found = spans.withColumn("met", F.array_compact(met)).where("seen IS NOT NULL")
    label = F.when(F.array_contains("met", F.col("kind")), 1.0).when((F.size("met") > 0) | F.col("failed"), 0.0)
    return found.select(label.alias("label"), "seen.*").where("label IS NOT NULL")


def learn(texts: DataFrame, precision: float = 0.995) -> Detector:
    """Grow trees on all proposals in ``texts`` that the strict rules settle; the others teach nothing.

    The threshold is the lowest at which ``precision`` of the proposals above it are right,
    among a third kept back from learning.  Without such a threshold, or examples of both
    sorts, the certain spans stay alone.
    """
    examples = judged(texts.select("text").where("text IS NOT NULL")).withColumn("kept_back", F.rand(2) < 1 / 3)
    # Proposals that look the same are one example with their number as its weight.
    examples = examples.groupBy("label", "kept_back", *FEATURES).agg(F.count("*").cast("double").alias("n"))
    examples = cut_lineage(examples, "proposals")
    learning = examples.where("NOT kept_back")
    if learning.select("label").distinct().count() < 2:
        return Detector()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learning)
    model = GBTClassifier(labelCol="label", weightCol="n", maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(vectors)
    trees = tuple((float(w), grown(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees))
    # Small trees give few different scores.
    score = F.round(Detector(trees).score(F.struct(*FEATURES)), 6)
    right = F.sum(F.col("label") * F.col("n"))
    steps = examples.where("kept_back").groupBy(score.alias("score")).agg(right, F.sum("n")).orderBy(F.desc("score"))
    threshold, right, total = None, 0, 0
    for score, more_right, more in steps.collect():
        right, total = right + more_right, total + more
        if right >= precision * total:
            threshold = score
    return Detector(trees, threshold)


def fitting(spans: Column) -> Column:
    """``spans`` without those not ``certain`` that overlap a certain one or an earlier one that stays.

    Two walks over the sorted spans: from the end, to see where the next certain one
    starts, and then from the start.
    """

    def kept(spans: Column, states: Column, free: Callable[[Column, Column], Column]) -> Column:
        tried = F.zip_with(spans, states, lambda s, at: F.struct(s.alias("span"), (s["certain"] | free(at, s)).alias("stays")))
        return F.filter(tried, lambda t: t["stays"])["span"]

    def clear_behind(spans: Column) -> Column:
        states = running(spans, (1 << 31) - 1, lambda at, s: F.when(s["certain"], F.least(at, s["start"])).otherwise(at))
        return kept(spans, states, lambda at, s: s["end"] <= at)

    def clear_ahead(spans: Column) -> Column:
        ends = lambda at, s: F.when(s["certain"] | (s["start"] >= at), F.greatest(at, s["end"])).otherwise(at)
        return kept(spans, running(spans, 0, ends), lambda at, s: s["start"] >= at)

    return given(F.reverse(given(F.reverse(F.array_sort(spans)), clear_behind)), clear_ahead)


def find(texts: DataFrame, detector: Detector) -> DataFrame:
    """``texts`` with ``certain`` and ``spans``: arrays of ``kind, start, end`` over whole texts.

    Places are in characters from 0, the end exclusive; both are sorted by kind, as in
    ``KINDS``, then start.  ``spans`` holds the certain spans and the accepted proposals
    that overlap none of them.  A null or empty text has none.  Other columns stay as they
    are, save any with these two names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def accepted() -> Column:
        seen = F.transform(proposals(text), lambda p: F.struct(p.alias("p"), features(p).alias("seen")))
        fine = F.filter(seen, lambda s: F.round(detector.score(s["seen"]), 6) >= detector.threshold)["p"]
        return F.transform(fine, lambda p: sortable(p, False))

    def sortable(span: Column, certain: bool) -> Column:
        return F.struct(span["start"].alias("start"), F.lit(certain).alias("certain"), span["kind"].alias("kind"), span["end"].alias("end"))

    def by_kind(spans: Column) -> Column:
        return F.concat(*(
            F.transform(
                F.filter(spans, lambda s: s["kind"] == kind),
                lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
            )
            for kind in KINDS
        ))

    def all_spans(certain: Column) -> Column:
        if detector.threshold is None:
            return certain
        joined = lambda more: given(fitting(F.concat(F.transform(certain, lambda c: sortable(c, True)), more)), by_kind)
        return given(accepted(), lambda more: F.when(F.size(more) == 0, certain).otherwise(joined(more)))

    found = given(certain_spans(text), lambda c: F.struct(c.alias("certain"), all_spans(c).alias("spans")))
    others = [F.col("row")[c].alias(c) for c in texts.columns if c.lower() not in ("certain", "spans")]
    return texts.select(F.struct("*").alias("row"), found.alias("found")).select(*others, "found.certain", "found.spans")


def redact(texts: DataFrame, detector: Detector) -> DataFrame:
    """``texts`` with each span of personal data replaced by its kind in angle brackets, as ``<email>``.

    All other columns stay as they are, whatever their names.
    """
    text = F.col("text")

    def replaced(spans: Column, parts: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            new = F.concat(cut(parts, at, span["start"]), F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= at, new).otherwise("")  # else inside one that is replaced already

        pieces = F.zip_with(spans, running(spans, 0, lambda at, s: F.greatest(at, s["end"])), piece)
        return F.concat(F.array_join(pieces, ""), cut(parts, F.array_max(spans["end"]), F.length(text)))

    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    new = given(by_place, lambda spans: given(parts_of(text), lambda parts: replaced(spans, parts)))
    new = F.when(F.size("spans") > 0, new).otherwise(text)
    found = find(texts.select(F.struct("*").alias("row"), "text"), detector)
    return found.select(*(new.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in texts.columns))
