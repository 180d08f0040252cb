"""Language of texts, by unigram models of word pieces over all ways to part each word.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over all its segmentations into
pieces, found by a forward recursion; the same recursion run both ways gives
the expected piece counts that the probabilities are learned from.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from planar.llm.memo import keep
from planar.session import cut_lineage, ship_package

WORD = re.compile(r"[^\W\d_]+")

#: Letters of a word up to which its probability is in the range of floats; longer ones take decimals.
FLOATS = 40

#: Probability of a letter that the vocabulary lacks, the same in every language.
STRAY = 1e-7

UNDETERMINED = "und"


def letter_pieces(vocabulary: str) -> list[str]:
    """The pieces of letters alone in a sentencepiece model file, in lower case."""
    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(filter(WORD.fullmatch, pieces))


def number_type(word: str) -> type:
    return float if len(word) <= FLOATS else Decimal


def expected_pieces(word: str, probability: dict[str, float], longest: int) -> dict[str, float]:
    """How often each piece occurs in ``word``, averaged over its segmentations by their weight."""
    n, number = len(word), number_type(word)
    found = [
        (i, j, word[i:j], number(p))
        for i in range(n)
        for j in range(i + 1, min(n, i + longest) + 1)
        if (p := probability.get(word[i:j], STRAY if j == i + 1 else 0.0))
    ]
    ahead, behind = [number(1)] + [number(0)] * n, [number(0)] * n + [number(1)]
    for i, j, _, p in found:
        ahead[j] += ahead[i] * p
    for i, j, _, p in reversed(found):
        behind[i] += p * behind[j]
    counts: dict[str, float] = {}
    for i, j, piece, p in found:
        counts[piece] = counts.get(piece, 0.0) + float(ahead[i] * p * behind[j] / ahead[n])
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row per piece, one column per language."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probabilities: bytes

    @cached_property
    def rows(self) -> np.ndarray:
        """The pieces' probabilities, then those of a letter that is no piece."""
        known = np.frombuffer(self.probabilities).reshape(len(self.pieces), -1)
        return np.vstack([known, np.full(len(self.languages), STRAY)])

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {piece: i for i, piece in enumerate(self.pieces)}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    @cached_property
    def words(self) -> dict[str, bytes]:
        """Scores of the words met so far, as doubles."""
        return {}

    def found(self, word: str) -> Iterator[tuple[int, int, int]]:
        """End, start and number of every piece in the word, by end; any letter counts as one."""
        get, stray, longest = self.numbers.get, len(self.pieces), self.longest
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end - 1):
                if (piece := get(word[start:end])) is not None:
                    yield end, start, piece
            yield end, end - 1, get(word[end - 1], stray)

    def forward(self, words: list[str]) -> np.ndarray:
        """Probability of each word (rows) in each language, over all its segmentations; words of up to ``FLOATS`` letters."""
        size = FLOATS + 1
        found = np.fromiter(
            ((end * size + start) << 44 | i << 20 | piece for i, word in enumerate(words) for end, start, piece in self.found(word)), "i8"
        )
        found.sort()  # by end, then by start
        ahead = np.zeros((size, len(words), len(self.languages)))
        ahead[0] = 1
        for part in np.split(found, np.flatnonzero(np.diff(found >> 44)) + 1):
            end, start = divmod(int(part[0] >> 44), size)
            word = part >> 20 & 0xFFFFFF
            ahead[end, word] += ahead[start, word] * self.rows[part & 0xFFFFF]
        return ahead[list(map(len, words)), np.arange(len(words))]

    def long_word(self, word: str) -> list[float]:
        """Log-probabilities of a word of any length."""
        logs = []
        for column in self.rows.T.tolist():
            ahead = [Decimal(1)] + [Decimal(0)] * len(word)
            for end, start, piece in self.found(word):
                ahead[end] += ahead[start] * Decimal(column[piece])
            logs.append(float(ahead[-1].ln()))
        return logs

    def add(self, words: set[str]) -> None:
        """Work out the scores of the words that are not known yet."""
        if len(self.words) > 250_000:
            self.words.clear()
        new = sorted(words - self.words.keys(), key=len)
        short = bisect.bisect_right(new, FLOATS, key=len)
        for start in range(0, short, 20_000):
            part = new[start : min(short, start + 20_000)]
            self.words.update(zip(part, map(bytes, np.log(self.forward(part)))))
        self.words.update((word, np.array(self.long_word(word)).tobytes()) for word in new[short:])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its share among all, each equally likely beforehand."""
        words = [WORD.findall((text or "").lower()) for text in texts]
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        self.add(set().union(*words))
        found = []
        for text in words:
            if not any(any(map(str.isalpha, word)) for word in text):
                found.append((UNDETERMINED, 0.0))
                continue
            total = np.frombuffer(b"".join(map(self.words.__getitem__, text))).reshape(len(text), -1).sum(0)
            best = int(total.argmax())
            found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def learn(labelled: DataFrame, vocabulary: str, texts_per_language: int = 200, rounds: int = 3) -> LanguageModel:
    """Piece probabilities from ``text`` and ``lang``, by expectation-maximisation.

    Learns from a random sample of about ``texts_per_language`` texts of each language.
    Rows without a text or language teach nothing; without any, no language is known.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages, pieces = tuple(sorted(sizes)), letter_pieces(vocabulary)
    if not languages:
        return LanguageModel((), (), b"")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                (lang, word)
                for lang, text in zip(*(column.to_pylist() for column in batch.columns))
                for word in WORD.findall(text.lower())
            )
            yield pa.RecordBatch.from_pylist(
                [{"lang": lang, "word": word, "n": n} for (lang, word), n in counts.items()],
                pa.schema({"lang": pa.string(), "word": pa.string(), "n": pa.int64()}),
            )

    sample = labelled.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in sizes.items()}, seed=1)
    counts = cut_lineage(
        sample.mapInArrow(words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    even, longest = 1 / len(pieces), max(map(len, pieces))
    table = {lang: dict.fromkeys(pieces, even) for lang in languages}
    for _ in range(rounds):
        shared = labelled.sparkSession.sparkContext.broadcast(table)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[tuple[str, str], float] = {}
            for batch in batches:
                for lang, word, n in batch.itertuples(index=False):
                    for piece, share in expected_pieces(word, shared.value[lang], longest).items():
                        totals[lang, piece] = totals.get((lang, piece), 0.0) + n * share
            yield pd.DataFrame([(*k, v) for k, v in totals.items()], columns=["lang", "piece", "n"])

        # No more rows than pieces times languages.
        found = counts.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").sum("n").collect()
        sums = dict.fromkeys(languages, 0.0)
        learnt = {lang: dict.fromkeys(pieces, 0.0) for lang in languages}
        for lang, piece, n in found:
            if piece in learnt[lang]:
                learnt[lang][piece] = n
                sums[lang] += n
        # A twentieth of an occurrence each keeps unseen pieces possible.
        table = {
            lang: {p: (n + 0.05) / (sums[lang] + 0.05 * len(pieces)) for p, n in learnt[lang].items()}
            for lang in languages
        }
    rows = np.array([[table[lang][p] for lang in languages] for p in pieces])
    return LanguageModel(languages, tuple(pieces), rows.tobytes())


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score`` (0 to 1) from each row's whole text.

    A text that is null or has no letters gets ``und`` and 0.  Other columns stay as
    they are, save any that have these two names.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        sent = shared.value
        model = keep(LanguageModel, sent.languages, sent.pieces, sent.probabilities)
        parts = (column.iloc[i : i + 500].tolist() for i in range(0, len(column), 500))
        return pd.DataFrame([found for part in parts for found in model.predict(part)], columns=["lang_pred", "score"])

    # Otherwise a filter on the result would be moved ahead of it, and every text be read twice.
    predict = predict.asNondeterministic()
    found = texts.drop("lang_pred").withColumn("score", predict("text"))
    return found.withColumns({"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")})
