"""Likelihood of texts under a hidden Markov model of their words.

Frequent words have their own chance in each hidden state.  All others are one symbol
there, and within it a word's chance follows from its count.  So the likelihood of a text
is that of its symbols, by a scaled forward recursion, times the rare words' chances.

Word counts are gathered over all training texts, and so are the expected counts of
every round of learning.  Words that are too rare to be sent to each task get their
counts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.session import cut_lineage, ship_package

#: Ends every text; no word can be a line break.
END = b"\n"

#: Tokens that a recursion runs over at once; a longer text is taken alone, as a whole.
TOKENS = 200_000


def tokens(text: bytes | None) -> list[bytes]:
    """The text's words, which white space parts, with A-Z lowered; then the end."""
    return [*(text or b"").lower().split(), END]


@dataclass(frozen=True)
class MarkovModel:
    """Chances of first states, of moves between states, and of symbols (rows) in each state."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray

    def forward(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance of every symbol after those before it, for sequences in a row."""
        places, counts = by_step(lengths)
        chances = np.empty(len(symbols))
        chances[places] = self.recursion(symbols[places], counts)[2]
        return chances

    def recursion(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For symbols by step: their chance in each state, the states' chances there, and the symbols' own."""
        emitted = np.ascontiguousarray(self.symbols[symbols].T)  # a row per state
        states, chances, end = np.empty_like(emitted), np.empty(len(symbols)), 0
        for n in counts.tolist():
            start, end = end, end + n
            now = (self.moves.T @ now[:, :n] if start else self.first[:, None]) * emitted[:, start:end]
            chances[start:end] = total = now.sum(0)
            now /= total
            states[:, start:end] = now
        return emitted, states, chances

    def expected(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves, and symbols by state, over sequences in a row."""
        places, counts = by_step(lengths)
        symbols = symbols[places]
        into, ahead, chances = self.recursion(symbols, counts)
        into /= chances
        behind, end = np.ones_like(ahead), len(symbols)
        for earlier, n in zip(counts[-2::-1].tolist(), counts[:0:-1].tolist()):
            start = end - n
            into[:, start:end] *= behind[:, start:end]
            behind[:, start - earlier : end - earlier] = self.moves @ into[:, start:end]
            end = start
        later = np.arange(end, len(symbols))
        before = ahead[:, later - np.repeat(counts[:-1], counts[1:])]
        ahead *= behind
        by_symbol = np.column_stack([np.bincount(symbols, s, len(self.symbols)) for s in ahead])
        return ahead[:, :end].sum(1), before @ into[:, end:].T * self.moves, by_symbol


def by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all first symbols, then all second ones and so on, and how many each step has.

    Longer sequences come first, so those that go on are always the first of a step.
    """
    counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    return np.concatenate([starts[:n] + step for step, n in enumerate(counts.tolist())]), counts


def portions(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the sequences, those of like length together, for about ``TOKENS`` tokens at a time."""
    order = np.argsort(lengths, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // TOKENS)) + 1)) if len(order) else iter(())


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts, the first of which are symbols of the model."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    symbols: int
    tokens: int
    distinct: int

    @property
    def others(self) -> int:
        """Training tokens and distinct words that are no symbols, and one for all unseen words."""
        known = self.counts[: self.symbols]
        return self.tokens - int(known.sum()) + self.distinct - len(known) + 1

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words; -1 for those that are not here."""
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), "i4", len(words))

    def symbols_of(self, numbers: np.ndarray) -> np.ndarray:
        """Symbols of the model, of which the last stands for all other words."""
        return np.where((numbers < 0) | (numbers >= self.symbols), self.symbols, numbers)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` of all tokens of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    return texts.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def learn(texts: DataFrame, vocabulary: Vocabulary, states: int, rounds: int) -> MarkovModel:
    """Baum-Welch rounds over all texts; every task adds up its own before they are summed."""
    size = vocabulary.symbols + 1
    rng = np.random.default_rng(1)
    counts = np.append(vocabulary.counts[: vocabulary.symbols], vocabulary.others).astype(float)
    start = counts[:, None] * rng.uniform(0.5, 1.5, (size, states))
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = MarkovModel(np.full(states, 1 / states), stay, start / start.sum(0))
    names = [f"s{i}" for i in range(states)]
    spark = texts.sparkSession
    words = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = words.value
        for batch in batches:
            numbers = [vocabulary.encode(tokens(text.as_py())) for text in batch.column("text")]
            ends = np.concatenate([[0], np.cumsum([len(n) for n in numbers])]).astype("i4")
            flat = vocabulary.symbols_of(np.concatenate(numbers)) if numbers else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype("i4")))], ["symbols"])

    # Each round reads symbols, not texts.
    encoded = cut_lineage(texts.select("text").mapInArrow(encode, "symbols array<int>"), "symbols")
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            totals = np.zeros((size + states + 1, states))  # symbols, then moves, then first states
            for batch in batches:
                column = batch.column("symbols")
                flat, ends = column.flatten().to_numpy(), np.cumsum(pc.list_value_length(column).to_numpy())
                parts = np.split(flat, ends[:-1])
                lengths = np.fromiter(map(len, parts), "i8", len(parts))
                for chosen in portions(lengths):
                    first, moves, symbols = model.expected(np.concatenate([parts[i] for i in chosen]), lengths[chosen])
                    totals += np.concatenate([symbols, moves, first[None]])
            row = np.flatnonzero(totals.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, totals[row].T.copy())], ["row", *names])

        sums = encoded.mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names))
        totals = np.full((size + states + 1, states), 0.01)
        for row, *values in sums.groupBy("row").agg(*(F.sum(n) for n in names)).collect():  # a row per symbol
            totals[row] += values
        symbols, moves, first = totals[:size], totals[size:-1], totals[-1]
        model = MarkovModel(first / first.sum(), moves / moves.sum(1, keepdims=True), symbols / symbols.sum(0))
    return model


def score_texts(
    texts: DataFrame, training: DataFrame, states: int = 6, rounds: int = 3, symbols: int = 20_000, sent: int = 200_000
) -> DataFrame:
    """Scores of every row of ``texts``, learned from the column ``text`` of ``training``.

    Adds to the columns of ``texts``, without ``text``: ``n_tokens`` and ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (each token on its own, by its count plus
    one) and ``score`` (the model's), both as decimal logarithms.  A null text is an empty
    one: its end alone.  ``symbols`` words have chances of their own in each state, and the
    counts of at most ``sent`` words are sent to all tasks.
    """
    spark = texts.sparkSession
    ship_package(spark)
    training = training.select(F.encode("text", "UTF-8").alias("text"))
    counts = cut_lineage(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # As many of the most frequent words as ``sent`` allows, by tenths of the counts' logarithms.
    step = F.floor(F.log("count") * 10)
    least, room = 0, sent
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        least, room = row["step"], room - row["n"]
        if room < 0:
            least += 1
            break
    top = counts.where(step >= least).collect()
    top.sort(key=lambda row: (-row["count"], bytes(row["word"])))
    vocabulary = Vocabulary(
        {bytes(row["word"]): i for i, row in enumerate(top)},
        np.array([row["count"] for row in top], "i8"), min(symbols, len(top)), total, distinct,
    )
    model = learn(training, vocabulary, states, rounds)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    @F.pandas_udf("n_tokens long, n_known long, log_counts double, log_symbols double, n_others long, rare array<binary>")
    def score(column: pd.Series) -> pd.DataFrame:
        vocabulary, model = shared.value
        encoded, rare = [], []
        for text in column:
            words = tokens(text)
            encoded.append(vocabulary.encode(words))
            rare.append([words[i] for i in np.flatnonzero(encoded[-1] < 0)])
        lengths = np.fromiter(map(len, encoded), "i8", len(encoded))
        chances = np.zeros(len(encoded))
        for chosen in portions(lengths):
            each = vocabulary.symbols_of(np.concatenate([encoded[i] for i in chosen]))
            logs = np.log10(model.forward(each, lengths[chosen]))
            chances[chosen] = np.add.reduceat(logs, np.cumsum(lengths[chosen]) - lengths[chosen])
        logs = np.log10(vocabulary.counts + 1.0)
        rows = []
        for numbers, unsent, chance in zip(encoded, rare, chances):
            sent = numbers[numbers >= 0]
            others = sent[sent >= vocabulary.symbols]
            rows.append(
                (len(numbers), len(sent), logs[sent].sum(), chance + logs[others].sum(), len(others) + len(unsent), unsent)
            )
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "log_counts", "log_symbols", "n_others", "rare"])

    scored = texts.withColumn("text", score(F.encode("text", "UTF-8"))).withColumn("_row", F.monotonically_increasing_id())
    scored = cut_lineage(scored, "scored-texts")
    rare = scored.select("_row", F.explode("text.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("n"))
    looked_up = rare.join(counts, "word").groupBy("_row").agg(
        F.sum("n").alias("_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("_logs")
    )
    known, logs = F.coalesce("_known", F.lit(0)), F.coalesce("_logs", F.lit(0.0))
    each = float(np.log10(total + distinct + 1))
    return scored.join(looked_up, "_row", "left").select(
        *(scored[f"`{c}`"] for c in texts.columns if c != "text"),
        F.col("text.n_tokens").alias("n_tokens"),
        (F.col("text.n_known") + known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("text.log_counts") + logs - F.col("text.n_tokens") * each).alias("base_score"),
        (F.col("text.log_symbols") + logs - F.col("text.n_others") * float(np.log10(vocabulary.others))).alias("score"),
    )
