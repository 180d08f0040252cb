"""Benchmark passages in training texts, found through a full-text index of each shard.

A shard is one batch of texts.  Its words become symbols (zero for words that no
passage has), its suffixes are sorted, and the symbols before them are kept in a
wavelet matrix that counts any symbol up to any row.  Every phrase is then searched
backwards, all phrases at once, and the rows found lead to text positions by walking
to the nearest sampled one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planar.session import ship_package

#: Keeps digits, a-z and bytes beyond ASCII, lowers A-Z, and makes white space of all else.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: The same words in a text as it stands.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

#: Every text position that this number divides is sampled, and every start of a stretch.
SAMPLED = 8


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order; zeros end a comparison, the earlier one first.

    Ranks by one symbol double to ranks by two, four and so on, until all differ.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    rank = text.astype("i8") + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        key = rank * (n + len(ends) + int(text.max()) + 2)
        key[: n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(n, "i8")
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if new[order[-1]] == n - 1:
            return order
        rank, width = new, 2 * width


class WaveletMatrix:
    """Counts of a symbol among the first rows, by one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = symbols >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype="i4")]).astype("i4"))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many of the first ``rows`` symbols equal ``symbol``, for arrays of both."""
        start, end = np.zeros_like(rows), rows
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            one = symbol >> level & 1 == 1
            start, end = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start


class ShardIndex:
    """A searchable index of a shard's symbols.

    ``text`` starts and ends with zero, which parts its stretches.
    """

    def __init__(self, text: np.ndarray):
        order = sorted_suffixes(text)
        self.before = text[order - 1]
        self.counts = WaveletMatrix(self.before)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Walks stop at the start of a stretch at the latest, so they never cross a zero.
        self.sampled = (order % SAMPLED == 0) | (self.before == 0)
        self.place = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that start with each phrase.

        ``phrases`` has a phrase a row, filled with -1 at the end of short ones.
        """
        first = np.zeros(len(phrases), "i8")
        last = np.full(len(phrases), len(self.before), "i8")
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((phrases[:, column] >= 0) & (first < last))
            symbol = phrases[at, column]
            absent = symbol >= len(self.smaller) - 1
            symbol = np.where(absent, 0, symbol)
            low = self.smaller[symbol] + self.counts.rank(symbol, first[at])
            high = self.smaller[symbol] + self.counts.rank(symbol, last[at])
            first[at], last[at] = low, np.where(absent, low, high)
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        positions, steps, left = np.zeros(len(rows), "i8"), 0, np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            positions[left[done]] = self.positions[self.place[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbol = self.before[rows]
            rows = self.smaller[symbol] + self.counts.rank(symbol, rows)
            steps += 1
        return positions


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Passages:
    """The windows of a block of benchmark items, as phrases of symbols."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.ids: dict[bytes, int] = {}
        phrases: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            symbols = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text)]
            for at in range(max(1, len(symbols) - window + 1) if symbols else 0):
                phrases.setdefault(tuple(symbols[at : at + window]), set()).add(item)
        self.items = list(phrases.values())
        self.sizes = np.array([len(p) for p in phrases], "i8")
        self.phrases = np.full((len(phrases), window), -1, "i8")
        for row, phrase in zip(self.phrases, phrases):
            row[: len(phrase)] = phrase

    def encode(self, text: bytes | None) -> np.ndarray:
        """Symbols of the text's words; zero for those that no passage has."""
        words = split_words(text)
        return np.fromiter(map(self.ids.get, words, repeat(0)), "i4", len(words))

    def find(self, texts: list[np.ndarray]) -> Iterator[tuple[list[tuple[int, int]], set[str]]]:
        """For each text, as symbols, its hit word ranges, merged, and the items that have a window in it."""
        lengths = np.fromiter(map(len, texts), "i8", len(texts))
        ends = np.cumsum(lengths + 1)
        words = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, "i8")
        for end, text in zip(ends.tolist(), texts):
            words[end - len(text) : end] = text
        # A phrase lies within a stretch of known words, so shorter stretches can go.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= (self.sizes.min() if len(self.sizes) else np.inf)
        starts, sizes = starts[long], (stops - starts)[long]
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        if len(starts):
            source = ranges(starts - 1, sizes + 1)  # each stretch and the zero before it
            index = ShardIndex(np.append(words[source], 0))
            first, last = index.search(self.phrases)
            found = np.repeat(np.arange(len(first)), last - first)
            at = source[index.locate(ranges(first, last - first))]
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
            document = np.searchsorted(ends, at, "right")
            for d, phrase, start in zip(document.tolist(), found.tolist(), (at - (ends - lengths)[document]).tolist()):
                items[d] |= self.items[phrase]
                end, merged = start + int(self.sizes[phrase]), spans[d]
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
                else:
                    merged.append((start, end))
        return zip(spans, items)


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges, sorted and with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


FOUND = "struct<n_words:bigint, starts:array<bigint>, ends:array<bigint>, items:array<string>, rest:string>"


def search(passages: Broadcast, cut: bool) -> Callable[..., Column]:
    """A function of texts and what earlier blocks found in them, which adds this block's finds.

    With ``cut``, it also gives the rest of each text that has any.
    """

    @F.pandas_udf(FOUND)
    def searched(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        encoded, rows = [passages.value.encode(t) for t in texts], []
        finds = zip(texts, encoded, passages.value.find(encoded), found.itertuples(index=False))
        for text, words, (spans, items), before in finds:
            if before.items is not None and len(before.items):
                spans = union([*spans, *zip(before.starts, before.ends)])
                items = items.union(before.items)
            rest = cut_words(text.decode(), spans) if cut and spans else None
            rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(items), rest))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items", "rest"])

    return searched


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20, cut: bool = False
) -> DataFrame:
    """``documents`` with a column ``found``: ``n_words``, ``starts`` and ``ends``, ``items`` and ``rest``.

    Texts are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.
    An item's windows are its runs of ``window`` words, or all its words if it has
    fewer.  ``starts`` and ``ends`` (exclusive) are the word ranges that windows cover,
    merged; ``items`` are the ids, as strings, of items with a window in the text.  With
    ``cut``, ``rest`` is the text without those ranges if it has any, else null.  A null or
    empty text has no words; items without words or id match nothing.  Columns stay as
    they are, save one named ``found``.

    The benchmark reaches the executors in blocks of about ``block_bytes``, each of which
    is searched in all texts in turn, so neither side has to be small.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("text")
    ).where("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    documents = documents.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Passages([tuple(row) for row in part], window))
        find = search(shared, cut and block == blocks - 1)
        documents = documents.withColumn("found", find(F.encode("text", "UTF-8"), F.col("found")))
    return documents


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` with the benchmark's passages cut out of ``text``; a line break marks each cut.

    Texts without a passage stay as they are, null and empty ones too, and so do all other
    columns, whatever their names.
    """
    others = F.struct(*(c for c in documents.columns if c != "text")) if len(documents.columns) > 1 else F.lit(None)
    found = find_passages(documents.select(others.alias("others"), "text"), benchmark, window, cut=True)
    text = F.coalesce("found.rest", "text").alias("text")
    return found.select(*(text if c == "text" else F.col("others")[c].alias(c) for c in documents.columns))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without these ranges of words; a line break marks each cut."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "\n".join([*kept, text[at:]])
