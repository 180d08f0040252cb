"""Phrases whose words keep each other's company, found by rolling fingerprints.

1. Texts are gathered into blocks of one section each: words parted by one space, pieces
   that no phrase crosses by a line end.
2. Prefix polynomials (Rabin and Karp, 1987) over a block's bytes give the fingerprint of
   every run of words.  A block reports each distinct fingerprint once, as an entry that
   points back to the block.  Entries are dealt by their leading bits and added up.
3. Only blocks that hold a frequent fingerprint are told of it.  They compare all its
   places letter by letter, so that fingerprints that collide do no harm, and give the
   phrase's text.  Exact counts are added up by text.

What travels is about five bytes for every distinct run of words in a block, and text
only for phrases that are frequent.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planar.session import cut_lineage, ship_package

#: Bytes of text in a block, and in one row of it.
BLOCK_BYTES, ROW_BYTES = 8_000_000, 250_000
#: Words for each group of fingerprints that is added up together.
GROUP_WORDS = 150_000
#: A block's fingerprints are sorted and counted in so many parts, one after the other, to hold less at once.
SORTED_PARTS = 8
#: An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: What a phrase's shares come to at least, summed over all blocks, if it is frequent.
WHOLE = 255

LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def plain_text(texts: list[bytes]) -> bytes:
    """Lower-case words, parted by one space, in pieces parted by one line end."""
    text = re.sub(b"  +", b" ", b"\n".join(texts).translate(LETTERS))
    return re.sub(b" ?\n[ \n]*", b"\n", text).strip(b" \n")


def rows_of(text: bytes, longest: int, size: int = ROW_BYTES) -> Iterator[tuple[int, bytes]]:
    """Cuts plain text in rows, each with the number of leading words that the row before it has too.

    Cuts are made between pieces.  A piece without end is cut between words, and its last
    words are repeated, for the sake of phrases across the cut.
    """
    start = again = fresh = 0
    while len(text) - start > size:
        at = max(start + size, fresh + 1)
        end = text.find(b"\n", at, at + size)
        if end < 0:
            end = text.find(b" ", at)
            line = text.find(b"\n", at, end if end >= 0 else len(text))
            end = line if line >= 0 else end
        if end < 0:
            break
        yield again, text[start:end]
        if text[end] == 10:
            start, again = end + 1, 0
        else:
            piece = text[max(start, text.rfind(b"\n", start, end) + 1) : end]
            last = piece.rsplit(b" ", longest - 1)[-(longest - 1) :]
            start, again = end - len(b" ".join(last)), len(last)
        fresh = end + 1
    yield again, text[start:]


def text_blocks(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Rows ``section, block, again, words, text`` from rows ``section, text``."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    number = TaskContext.get().partitionId() << 32

    def block(section: str) -> Iterator[pa.RecordBatch]:
        nonlocal number
        number += 1
        sizes.pop(section)
        for again, text in rows_of(plain_text(waiting.pop(section)), longest):
            if text:
                words = text.count(b" ") + text.count(b"\n") + 1 - again
                yield pa.RecordBatch.from_pylist([{"section": section, "block": number, "again": again, "words": words, "text": text}])

    for batch in batches:
        for section, text in zip(batch.column("section").to_pylist(), batch.column("text").to_pylist()):
            waiting[section].append(text)
            sizes[section] += len(text)
            if sizes[section] >= BLOCK_BYTES:
                yield from block(section)
        if sizes.total() > 2 * BLOCK_BYTES:  # many sections
            for section in [*sizes]:
                yield from block(section)
    for section in [*sizes]:
        yield from block(section)


class Powers:
    """Powers of the base and of its inverse, modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))
                for base in (BASE, pow(BASE, -1, 2**64))
            )
        return self.up[:n], self.down[:n]


POWERS = Powers()


def fingerprints(section: str, text: bytes, again: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, start and end of every run of up to ``longest`` words of a row that is not in the row before."""
    letters = np.frombuffer(text, np.uint8)
    up, down = POWERS.to(len(letters) + 1)
    prefix = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[:-1], out=prefix[1:])
    gaps = np.flatnonzero((letters == 32) | (letters == 10))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(letters))
    piece = np.append(0, np.cumsum(letters[gaps] == 10))
    found = []
    for size in range(1, min(longest, len(starts)) + 1):
        inside = np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :])
        inside = inside[inside + size > again]
        found.append((starts[inside], ends[inside + size - 1]))
    starts, ends = (np.concatenate(side) for side in zip(*found))
    marks = (prefix[ends] - prefix[starts]) * down[starts] + np.uint64(crc32(section.encode()))
    for shift in (32, 29):  # bring all bits into the leading ones
        marks = (marks ^ (marks >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return marks ^ (marks >> np.uint64(32)), starts, ends


def entries(batches: Iterable[pa.RecordBatch], longest: int, least: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows ``dealt, block, marks, shares``: a block's distinct fingerprints by their leading bits.

    A share is the part of ``least`` that the block's count reaches, in 255ths, rounded up.
    """
    rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
    for block, group in groupby(rows, key=lambda row: row["block"]):
        found = [fingerprints(r["section"], r["text"], r["again"], longest)[0] >> np.uint64(32 - bits) for r in group]
        for dealt in np.array_split(np.arange(1 << bits), min(SORTED_PARTS, 1 << bits)):
            low, high = (np.uint64(int(end) << 32) for end in (dealt[0], dealt[-1] + 1))
            marks = np.concatenate([part[(part >= low) & (part < high)] for part in found])
            marks, counts = np.unique(marks, return_counts=True)
            shares = (-(-np.minimum(counts, least) * WHOLE // least)).astype(np.uint8)
            ends = np.searchsorted(marks, dealt.astype(np.uint64) << np.uint64(32), "left").tolist() + [len(marks)]
            marks = marks.astype(np.uint32)
            spans = [(d, a, b) for d, a, b in zip(dealt.tolist(), ends, ends[1:]) if a < b]
            yield pa.RecordBatch.from_pydict({
                "dealt": pa.array([d for d, *_ in spans], pa.int64()),
                "block": pa.array([block] * len(spans), pa.int64()),
                "marks": pa.array([marks[a:b].tobytes() for _, a, b in spans], pa.binary()),
                "shares": pa.array([shares[a:b].tobytes() for _, a, b in spans], pa.binary()),
            })


def frequent(group: pd.DataFrame) -> pd.DataFrame:
    """For each block, which of its fingerprints may belong to frequent phrases."""
    owner = np.repeat(np.arange(len(group), dtype=np.uint64), group["shares"].str.len())
    marks = np.frombuffer(b"".join(group["marks"]), np.uint32).astype(np.uint64)
    shares = np.frombuffer(b"".join(group["shares"]), np.uint8)
    # Mark, block and share in one number each, as numbers sort much faster than their order is found.
    packed = np.sort(marks << np.uint64(32) | owner << np.uint64(8) | shares)
    marks = packed >> np.uint64(32)
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    total = np.add.reduceat(packed & np.uint64(255), first)
    chosen = packed[np.repeat(total >= WHOLE, np.diff(np.append(first, len(packed))))]
    chosen = np.sort((chosen >> np.uint64(8) & np.uint64(0xFFFFFF)) << np.uint64(32) | chosen >> np.uint64(32))
    owner, marks = chosen >> np.uint64(32), chosen.astype(np.uint32)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
    return pd.DataFrame({
        "dealt": np.full(len(first), group["dealt"].iloc[0]),
        "block": group["block"].to_numpy()[owner[first].astype(int)],
        "marks": [part.tobytes() for part in np.split(marks, first[1:])][: len(first)],
    })


def equal_texts(text: bytes, starts: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches of text from ``starts`` and from ``others`` are equal, compared eight bytes at a time."""
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    equal, left = np.ones(len(starts), bool), np.arange(len(starts))
    for at in range(0, int(lengths.max(initial=0)), 8):
        left = left[lengths[left] > at]
        beyond = np.maximum(8 - (lengths[left] - at), 0).astype(np.uint64) * np.uint64(8)
        equal[left] &= (eights[starts[left] + at] ^ eights[others[left] + at]) << beyond == 0
    return equal


def phrase_counts(text: bytes, marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Fingerprint, text and count of the phrases at the given places.

    Each fingerprint's places are compared with its first one; those with another text are
    listed one by one, whatever phrases they hold.
    """
    order = np.argsort(marks)
    marks, starts, lengths = marks[order], starts[order], (ends - starts)[order]
    first = np.flatnonzero(np.append(True, marks[1:] != marks[:-1]))
    model = np.repeat(first, np.diff(np.append(first, len(marks))))
    equal = (lengths == lengths[model]) & equal_texts(text, starts, starts[model], np.minimum(lengths, lengths[model]))
    others = np.flatnonzero(~equal)
    counts = np.append(np.add.reduceat(equal, first, dtype=np.int64), np.ones(len(others), np.int64))
    chosen = np.append(first, others)
    phrases = [text[start : start + length] for start, length in zip(starts[chosen].tolist(), lengths[chosen].tolist())]
    return marks[chosen], phrases, counts


PHRASES = "section string, dealt long, phrases array<string>, counts array<long>"


def phrases_of_block(rows: pa.Table, asked: pa.Table, longest: int, bits: int) -> pa.Table:
    """A block's phrases whose fingerprints it is asked for, with their counts, dealt by the leading bits."""
    columns = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
    names = ["section", "dealt", "phrases", "counts"]
    if not (rows.num_rows and asked.num_rows):
        return pa.schema(zip(names, columns)).empty_table()
    wanted = np.sort(np.concatenate([
        np.frombuffer(marks, np.uint32) + (np.uint64(dealt) << np.uint64(32))
        for dealt, marks in zip(asked["dealt"].to_pylist(), asked["marks"].to_pylist())
    ]))
    seen = np.zeros(1 << 22, bool)  # passes over most other fingerprints at little cost
    seen[wanted & np.uint64(len(seen) - 1)] = True
    texts, places, offset = [], [[] for _ in range(SORTED_PARTS)], 0
    for batch in rows.to_batches(max_chunksize=1):
        row = batch.to_pylist()[0]
        marks, starts, ends = fingerprints(row["section"], row["text"], row["again"], longest)
        short = marks >> np.uint64(32 - bits)
        near = np.flatnonzero(seen[short & np.uint64(len(seen) - 1)])
        place = np.searchsorted(wanted, short[near])
        near = near[wanted[np.minimum(place, len(wanted) - 1)] == short[near]]
        near_part = marks[near] % np.uint64(SORTED_PARTS)
        for part, found in enumerate(places):
            if len(at := near[near_part == part]):
                found.append((marks[at], starts[at] + offset, ends[at] + offset))
        texts.append(row["text"])
        offset += len(row["text"])
    text = b"".join(texts)
    parts = [phrase_counts(text, *map(np.concatenate, zip(*found))) for found in places if found]
    marks, phrases, counts = (np.concatenate([part[0] for part in parts]), [p for part in parts for p in part[1]], np.concatenate([part[2] for part in parts]))
    dealt = (marks >> np.uint64(32 - bits) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(dealt, kind="stable")
    dealt = dealt[order]
    first = np.flatnonzero(np.append(True, dealt[1:] != dealt[:-1]))
    spans = pa.array(np.append(first, len(dealt)), pa.int32())
    phrases = pa.array(phrases, pa.binary()).cast(pa.string()).take(pa.array(order))
    return pa.Table.from_arrays([
        pa.array([row["section"]] * len(first), pa.string()),
        pa.array(dealt[first]),
        pa.ListArray.from_arrays(spans, phrases),
        pa.ListArray.from_arrays(spans, pa.array(counts[order])),
    ], names)


def add_up(key: tuple, rows: pa.Table, least: int) -> pa.Table:
    """``section, phrase, count`` of the phrases that occur often enough in all blocks together."""
    flat = pa.table({"phrase": pc.list_flatten(rows["phrases"]), "count": pc.list_flatten(rows["counts"])})
    total = flat.group_by("phrase").aggregate([("count", "sum")])
    total = total.filter(pc.greater_equal(total["count_sum"], least))
    return pa.table({"section": pa.array([key[0].as_py()] * len(total), pa.string()), "phrase": total["phrase"], "count": total["count_sum"]})


def frequent_phrases(texts: DataFrame, section: str = "lang", text: str = "text", least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """``section, phrase, count`` of all phrases that occur ``least`` times, and ``section, words``.

    Null and empty texts have no phrases; texts without a section count as those of ``und``.
    Every row counts, repeated ones too.  Other columns are not read.
    """
    ship_package(texts.sparkSession)
    rows = texts.where(F.octet_length(text) > 0).select(F.coalesce(F.col(section), F.lit("und")).alias("section"), F.encode(text, "UTF-8").alias("text"))
    blocks = rows.mapInArrow(lambda batches: text_blocks(batches, longest), "section string, block long, again long, words long, text binary")
    blocks = cut_lineage(blocks, "text-blocks")
    words = blocks.groupBy("section").agg(F.sum("words").alias("words"))
    total = blocks.agg(F.sum("words")).first()[0] or 1
    bits = min(32, (total // GROUP_WORDS).bit_length())

    dealt = blocks.select("section", "block", "again", "text").mapInArrow(
        lambda batches: entries(batches, longest, least, bits), "dealt long, block long, marks binary, shares binary"
    )
    asked = dealt.groupBy("dealt").applyInPandas(frequent, "dealt long, block long, marks binary")

    def exact(rows: pa.Table, asked: pa.Table) -> pa.Table:
        return phrases_of_block(rows, asked, longest, bits)

    def summed(key: tuple, rows: pa.Table) -> pa.Table:
        return add_up(key, rows, least)

    exactly = blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(exact, PHRASES)
    return exactly.groupBy("section", "dealt").applyInArrow(summed, "section string, phrase string, count long"), words


def collocations(
    texts: DataFrame, section: str = "lang", text: str = "text", least: int = 30, longest: int = 4, most: int = 2000, covered: int = 80
) -> DataFrame:
    """Each section's ``most`` best phrases of two words or more: ``section, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where that makes its score least, the
    first such place if several do: ``l`` and ``r`` are the parts' counts, and the score is
    2,000,000 a / (l + r), rounded down.  Phrases go that lie within a longer one with at
    least ``covered`` percent of their count.  ``n`` counts the section's words.  Equal scores
    rank by count, then by the phrase's bytes.  See ``frequent_phrases`` for odd rows.
    """
    found, words = frequent_phrases(texts, section, text, least, longest)
    found = cut_lineage(found, "phrases")
    parts = found.withColumn("parts", F.split("phrase", " ")).withColumn("size", F.size("parts")).where("size > 1")

    def joined(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    cuts = parts.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": joined(F.lit(1), F.col("k")), "rest": joined(F.col("k") + 1, F.col("size") - F.col("k"))})
    left = found.select("section", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = found.select("section", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    score = F.expr("(CAST(2000000 AS DECIMAL(18, 0)) * CAST(count AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.join(left, ["section", "first"]).join(right, ["section", "rest"]).withColumn("score", score)
    scored = scored.groupBy("section", "phrase", F.col("count").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every shorter phrase within a longer one, by its length and its place.
    inner = parts.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("section", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    kept = scored.join(inner, ["section", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First within parts of each section, so that no task ranks all of a large one.
    part = Window.partitionBy("section", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("section").orderBy(*order))).where(F.col("rank") <= most)
    return best.join(words, "section").select(
        "section", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )
