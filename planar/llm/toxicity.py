"""Toxic passages and document scores from a linear-chain conditional random field.

Each word is in a toxic stretch or not.  A word's weight and the weights of moving
between the two states give every word a marginal probability, by one pass forward
and one backward.  With two states both passes need a single number per word: the
odds of the toxic state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.llm.memo import Memo
from planar.session import ship_package

#: Keeps a-z and bytes beyond ASCII, lowers A-Z, and makes white space of all else.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def chain_odds(weights: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state at each word, from the words up to it and from those after it.

    ``weights`` holds the words' weights of all texts, one text after the other;
    ``moves[a, b]`` is the factor for going from state a to b.
    """
    boost = np.exp(weights)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    ends = starts + sizes - 1
    ahead, behind = np.empty_like(boost), np.empty_like(boost)
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts longer than each step
    (m00, m01), (m10, m11) = moves
    odds = back = None
    for step in range(longest):
        n = running[step]
        at, end = starts[:n] + step, ends[:n] - step
        if step:
            odds = (m01 + m11 * odds[:n]) / (m00 + m10 * odds[:n]) * boost[at]
            later = boost[end + 1] * back[:n]
            back = (m10 + m11 * later) / (m00 + m01 * later)
        else:
            odds, back = boost[at], np.ones(n)
        ahead[at], behind[end] = odds, back
    return ahead, behind


def beginning(word: bytes) -> bytes:
    """The first six bytes of a longer word; shorter ones have none of their own."""
    return word[:6] if len(word) > 6 else b""


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and beginnings, of all others, of moves between states, and of the document score."""

    words: dict[bytes, float]
    beginnings: dict[bytes, float]
    others: tuple[float, float]
    moves: np.ndarray
    score: np.ndarray

    @cached_property
    def weights(self) -> Memo:
        word, start = self.others
        return Memo(lambda w: self.words.get(w, word) + self.beginnings.get(beginning(w), start))

    def marginals(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, all texts in a row, and the texts' lengths."""
        lengths = np.fromiter(map(len, texts), "i8", len(texts))
        weight = self.weights.__getitem__
        weights = np.fromiter((x for t in texts for x in map(weight, t)), float, int(lengths.sum()))
        self.weights.trim()
        ahead, behind = chain_odds(weights, lengths, self.moves)
        odds = ahead * behind
        return odds / (1 + odds), lengths

    def evaluate(self, texts: list[list[bytes]]) -> tuple[np.ndarray, list[list[int]]]:
        """Each text's score, and the positions of its words that are likelier toxic than not."""
        marginal, lengths = self.marginals(texts)
        scores = 1 / (1 + np.exp(-(document_features(marginal, lengths) @ self.score)))
        parts = np.split(np.flatnonzero(marginal > 0.5), np.searchsorted(np.flatnonzero(marginal > 0.5), np.cumsum(lengths)[:-1])) if len(texts) else []
        return scores, [(p - s).tolist() for p, s in zip(parts, np.cumsum(lengths) - lengths)]


def document_features(marginal: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A constant, the number of words that are likelier toxic than not (its logarithm), and the likeliest one.

    What lies below a half is left out of the number: over a long clean text it would add up.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    toxic = np.bincount(text, np.where(marginal > 0.5, marginal, 0.0), len(lengths))
    likeliest = np.zeros(len(lengths))
    np.maximum.at(likeliest, text, marginal)
    return np.column_stack([np.ones(len(lengths)), np.log1p(toxic), likeliest])


def marks_toxic(value: np.ndarray, context: np.ndarray, toxic: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """Which values mark toxic texts.

    ``value``, ``context`` and ``toxic`` have each occurrence, what it stands with and its
    text's label; ``texts`` the numbers of other and of toxic texts.  Counts the different
    contexts of a value, not its occurrences, so that a text with many copies lends no
    weight to what is rare in it.  A value that marks has at least four in toxic texts, and
    one for every fifty of these texts; and ten times as many as in as many other texts.
    """
    least = max(4, texts[1] / 50)
    share = max(1, texts[0]) / max(1, texts[1])
    size, width = int(value.max(initial=-1)) + 1, int(context.max(initial=-1)) + 2
    pairs = value * width + context + 1
    inside, outside = (np.bincount(np.unique(pairs[x]) // width, minlength=size) for x in (toxic, ~toxic))
    return (inside >= least) & (inside * share >= 10 * (outside + 0.1 * share))


def fit(texts: list[list[bytes]], toxic: np.ndarray, importance: np.ndarray, rounds: int = 60) -> ToxicityModel:
    """Weights that make the texts' word labels likely, then those of the document score.

    A word of a toxic text is labelled toxic if it marks such texts, by the words it
    follows, or if its beginning does, by the words that begin so.  ``importance`` says
    how many labelled texts each one stands for.
    """
    lengths = np.fromiter(map(len, texts), "i8", len(texts))
    follows = np.ones(int(lengths.sum()), bool)
    follows[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    later = np.flatnonzero(follows)
    words: dict[bytes, int] = {}
    word = np.fromiter((words.setdefault(w, len(words)) for t in texts for w in t), "i8", len(follows))
    starts: dict[bytes, int] = {}
    start_of = np.fromiter((starts.setdefault(beginning(w), len(starts)) for w in words), "i8", len(words))
    before = np.full(len(word), -1)
    before[later] = word[later - 1]
    label, sizes = np.repeat(toxic, lengths), ((~toxic).sum(), toxic.sum())
    outside = np.bincount(word[~label], minlength=len(words))
    label &= (
        marks_toxic(word, before, label, sizes)[word]
        | (marks_toxic(start_of[word], word, label, sizes)[start_of[word]] & (outside[word] < 3))
    )

    # Words and beginnings seen once or twice share a weight with those not seen at all.
    def numbered(names: dict[bytes, int], value: np.ndarray) -> tuple[dict[bytes, int], np.ndarray]:
        common = np.bincount(value, minlength=len(names)) > 2
        number = np.where(common, np.cumsum(common), 0)
        return {name: int(number[i]) for name, i in names.items() if common[i]}, number[value]

    start_ids, start = numbered(starts, start_of[word])
    ids, word = numbered(words, word)
    start += len(ids) + 1

    size = len(ids) + len(start_ids) + 2
    weights, moves = np.zeros(size), np.zeros((2, 2))
    weights[: len(ids) + 1] = np.where(np.bincount(word, label, len(ids) + 1) > 0, 3.0, -3.0)
    steps = np.zeros(size + 4)
    for _ in range(rounds):
        ahead, behind = chain_odds(weights[word] + weights[start], lengths, np.exp(moves))
        odds = ahead * behind
        miss = label - odds / (1 + odds)
        slope = np.bincount(word, miss, size) + np.bincount(start, miss, size) - 0.01 * weights
        # Probability of each move: what leads up to it, the move, and what comes after.
        into = np.exp(weights[word[later]] + weights[start[later]]) * behind[later]
        joint = np.exp(moves)[:, :, None] * np.stack([np.ones(len(later)), ahead[later - 1]])[:, None] * np.stack([np.ones(len(later)), into])[None]
        joint /= joint.sum((0, 1))
        made = np.bincount(2 * label[later - 1] + label[later], minlength=4).reshape(2, 2)
        slope = np.concatenate([slope, (made - joint.sum(2) - 0.01 * moves).ravel()])
        steps += slope**2
        change = 0.5 * slope / np.sqrt(steps + 1e-9)
        weights, moves = weights + change[:size], moves + change[size:].reshape(2, 2)

    others = float(weights[0]), float(weights[len(ids) + 1])
    known = {w: float(weights[i]) for w, i in ids.items()}
    begun = {w: float(weights[i + len(ids) + 1]) for w, i in start_ids.items()}
    model = ToxicityModel(known, begun, others, np.exp(moves), np.zeros(3))
    features = document_features(*model.marginals(texts))
    score = np.zeros(3)
    for _ in range(25):  # Newton's method for a logistic regression
        p = 1 / (1 + np.exp(-features @ score))
        curve = (features * (importance * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        score = score + np.linalg.solve(curve, features.T @ (importance * (toxic - p)) - 0.1 * score)
    return replace(model, score=score)


def learn(documents: DataFrame, labels: DataFrame, texts_per_label: int = 1500) -> ToxicityModel:
    """A model from the ``text`` of documents and the ``toxic`` (0 or 1) of labels with the same ``doc_id``.

    Learns from a random sample of about ``texts_per_label`` labels of each value, small
    enough to be sent to all executors.  Rows without a label teach nothing; a null text
    is an empty one.  Without any labelled text, every text scores a half.
    """
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    shares = {k: min(1.0, texts_per_label / n) for k, n in sizes.items()}
    texts = documents.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    rows = texts.join(F.broadcast(labels.sampleBy("toxic", shares, seed=1)), "doc_id").select("toxic", "text").collect()
    toxic = np.array([row["toxic"] == 1 for row in rows], bool)
    return fit([split_words(row["text"]) for row in rows], toxic, np.array([1 / shares[row["toxic"]] for row in rows]))


def score(texts: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``toxic_words`` (positions of toxic words, from 0) of every whole text.

    A null or empty text gets the score of a text without toxic words.  Rows stay as
    they are, repeated or null keys included; other columns are not read.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, positions = shared.value.evaluate([split_words(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores, pa.float64()), pa.array(positions, pa.list_(pa.int32()))],
                ["key", "score", "toxic_words"],
            )

    rows = texts.select(F.col(key).alias("key"), F.encode("text", "UTF-8").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(evaluate, f"key {kind}, score double, toxic_words array<int>").withColumnRenamed("key", key)
