"""Token counts by byte-pair merging, without building the tokens' identifiers.

A word's tokens are its first symbols less the merges made: the lowest-ranked
pair of neighbours is taken from a heap, merged in a linked list of symbols,
and its new neighbours join the heap, until no pair has a rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.llm.memo import keep
from planar.llm.vocabulary import WordVocabulary
from planar.session import ship_package


class TokenCounter(WordVocabulary):
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, definition: str):
        super().__init__(definition)
        model = self.spec["model"]
        self.ranks = {
            tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])
        }
        self.known = set(model["vocab"])
        self.word_end = model["end_of_word_suffix"] or ""

    def count(self, text: str | None) -> int:
        """The number of tokens of a whole text; none for null."""
        return sum(self.values(text))

    def join(self, values: Iterable[int]) -> int:
        return sum(values)

    def special_value(self, token: str) -> int:
        return 1

    def word_value(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.word_end
        symbols = [s for s in symbols if s in self.known]
        return len(symbols) - self.merges(symbols)

    def merges(self, symbols: list[str]) -> int:
        """How many merges the symbols allow, the lowest rank first, ties from the left."""
        ranks, end = self.ranks, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [
            (rank, i, pair)
            for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := ranks.get(pair)) is not None
        ]
        heapq.heapify(heap)
        made = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= end or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair[0] + pair[1], ""
            made += 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get(new := (symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, new))
            if (h := before[i]) >= 0 and (rank := ranks.get(new := (symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h, new))
        return made


def count_tokens(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``vocabulary`` is the JSON file's path on the machine that plans the query; its
    contents travel with the tasks.  A null or empty text has no bytes and no tokens.
    Rows stay as they are, repeated or null keys included; other columns are not read.
    """
    spark = texts.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep(TokenCounter, definition.value)
        for batch in batches:
            counts = pa.array([counter.count(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_bytes"), counts], ["key", "n_bytes", "n_tokens"])

    rows = texts.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(counted, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
