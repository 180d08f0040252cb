"""Packing of tokenised documents into sequences of fixed length, with least slack per sequence.

Sequences are planned over the number of pieces of each length, which has no
more entries than a sequence has tokens, however many documents there are.
One plan entry is a combination of lengths and how often it is used, so the
plan stays small too; the pieces then find their places on the executors.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from planar.llm.memo import keep
from planar.llm.vocabulary import WordVocabulary
from planar.session import cut_lineage, ship_package

#: Pieces of one length are numbered in this many parts, so that a frequent length is no bottleneck.
PARTS = 64

PIECES = pa.schema(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
)


class TextEncoder(WordVocabulary):
    """Whole texts to identifiers (little-endian, 32 bits), encoding each distinct word once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def encode(self, text: str | None) -> bytes:
        return self.join(self.values(text))

    def word_value(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def special_value(self, token: str) -> bytes:
        return np.array([self.tokenizer.token_to_id(token)], "<u4").tobytes()

    def join(self, values: Iterable[bytes]) -> bytes:
        return b"".join(values)


def fullest(available: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies by length that fill ``capacity`` as far as any choice with the longest piece can.

    Bit ``s`` of ``reach`` says that some choice of the lengths seen so far sums to ``s``.
    """
    longest = max(available)
    room = capacity - longest
    within, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        for _ in range(min(available[length] - (length == longest), room // length)):
            more = reach | (reach << length & within)
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
            if reach >> room:
                break
        if reach >> room:
            break
    chosen, left = {longest: 1}, reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths with the number of sequences that use each, until no piece is left."""
    available, plan = {k: v for k, v in counts.items() if v}, []
    while available:
        chosen = fullest(available, capacity)
        times = min(available[length] // copies for length, copies in chosen.items())
        plan.append((times, chosen))
        for length, copies in chosen.items():
            available[length] -= times * copies
            if not available[length]:
                del available[length]
    return plan


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's identifiers and a closing ``end_id``."""
    spark = documents.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep(TextEncoder, definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES.names, row)) for row in rows], PIECES)

    return documents.select("doc_id", "text").mapInArrow(cut, from_arrow_schema(PIECES))


def pack(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as it can.

    Reads ``doc_id`` and ``text``; returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``.  Only documents longer than a sequence
    are cut.  A null or empty text is a document of the closing token alone; repeated
    rows and null ids are packed like any other; an empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = cut_lineage(token_pieces(documents, vocabulary, capacity, end_id), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")
    )
    # At most one row for each length and part, whatever the number of documents.
    sizes = np.zeros((capacity + 1, PARTS), "i8")
    for length, part, n in pieces.groupBy("length", "part").count().toPandas().itertuples(index=False):
        sizes[length, part] = n
    totals = sizes.sum(1)
    before = np.cumsum(sizes, 1) - sizes

    places, sequence = [], 0
    placed = np.zeros(capacity + 1, "i8")
    for times, chosen in plan_sequences({int(k): int(totals[k]) for k in np.flatnonzero(totals)}, capacity):
        offset = 0
        for length, copies in chosen.items():
            places.append((length, placed[length], sequence, copies, offset))
            placed[length] += times * copies
            offset += length * copies
        sequence += times
    places = np.array(sorted(places), "i8").reshape(-1, 5)
    shared = spark.sparkContext.broadcast((before, places))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, places = shared.value
        starts = places[:, 0] << 48 | places[:, 1]
        for rows in batches:
            length = rows["length"].to_numpy()
            number = before[length, rows["part"].to_numpy()] + rows["number"].to_numpy() - 1
            at = places[np.searchsorted(starts, length << 48 | number, "right") - 1]
            nth = number - at[:, 1]
            rows["sequence_id"] = at[:, 2] + nth // at[:, 3]
            rows["offset"] = at[:, 4] + nth % at[:, 3] * length
            yield rows.drop(columns=["part", "number"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return pieces.withColumn("number", F.row_number().over(order)).mapInPandas(
        place, from_arrow_schema(PIECES).add("sequence_id", "long").add("offset", "long")
    )
