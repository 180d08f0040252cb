"""Joins documents whose sets of word shingles are nearly equal, through trees over group counts.

Each set becomes a point: its shingles are hashed into groups, and the point has the
number in each group.  The counts of two sets bound how much they can share, by the sum
of the smaller count in every group, and so do the counts of a set and of a box of points.

A tree over all points is spread over the cluster by its first levels.  Linked sets
differ in few shingles; with their groups dealt into more blocks than that, the counts
agree in some block.  So points that meet in a block are brought together, and every
task builds the lower levels for the points it gets, searches them, and verifies what
the bounds leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planar.llm.memo import Memo, keep
from planar.operators.components import connected_components
from planar.session import cut_lineage, ship_package

#: Sizes are dealt into classes that grow by this factor.
CLASS_GROWTH = 1.5

#: Sets that may differ in fewer shingles than this from others get more blocks than they
#: need, as many of theirs may be empty.
FEW_DIFFER = 24

#: Points that small components fill a task with, and the most that a task gets.
POINTS, MOST_POINTS = 2000, 12_000

#: Points or boxes in a box, and counts in a point.
FANOUT, GROUPS = 24, 64

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``width`` words; of all its words, if it has fewer.

    Words stand between white space, with A-Z lowered.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, "u8")
    hashes = keep(Memo, xxhash.xxh3_64_intdigest, 500_000)
    ids = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    hashes.trim()
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, "u8")
    for i in range(width):
        runs = mixed(runs) + ids[i : len(words) - width + 1 + i]
    return np.unique(mixed(runs))


def least_shared(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles two sets of ``total`` in sum share at least, to be linked."""
    return -(-percent * total // (100 + percent))


def size_class(size: int) -> int:
    return int(np.log(size) / np.log(CLASS_GROWTH) + 1e-9)


@lru_cache(maxsize=None)
def class_end(number: int) -> int:
    """The least size beyond the class."""
    size = int(CLASS_GROWTH ** (number + 1)) - 1
    while size_class(max(1, size)) <= number:
        size += 1
    return size


def most_different(total: int, percent: int) -> int:
    """How many shingles are at most in only one of two linked sets of ``total`` or fewer in sum."""
    return (100 - percent) * total // (100 + percent)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the counts in the set's fullest blocks, for every size class that it can have links in.

    A linked pair meets in the class of its larger set.  If it may differ in ``n`` shingles, no
    more than ``n`` blocks differ.  Both sets order their blocks alike, by content and the fullest
    first, so among the first ``n + 1`` of each that hold a shingle is one that both have.  Sets
    that fill no more than ``n`` blocks also share a key of their class.
    """
    keys = []
    own = size_class(len(shingles))
    for number in (own, own + 1):
        if number > own and 100 * len(shingles) < percent * class_end(own):
            break  # too small for any set of the next class
        largest = class_end(number) - 1
        most = most_different(2 * largest, percent)
        blocks = np.uint64(2 * most + 2 if most < FEW_DIFFER else 6 * (most + 1) // 5)
        block = shingles % blocks
        order = np.argsort(block, kind="stable")
        firsts = np.flatnonzero(np.diff(block[order], prepend=blocks))
        counts = np.add.reduceat(mixed(shingles[order] >> np.uint64(16)), firsts)  # the same for equal counts only
        filled = np.diff(firsts, append=len(shingles))
        full = mixed(counts + block[order][firsts] * MIX + np.uint64(number))
        differ = most_different(len(shingles) + min(largest, 100 * len(shingles) // percent), percent)
        keys.append(full[np.lexsort((full, -filled))[: differ + 1]])
        if len(full) <= differ:
            keys.append(mixed(np.array([number], "u8")))
    return np.unique(np.concatenate(keys))


class CountTree:
    """Boxes of points over boxes of points; searched for all that may share enough with one of them."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            high, least = self.levels[-1]
            starts = np.arange(0, len(high), FANOUT)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(least, starts)))

    def search(self, number: int, percent: int) -> np.ndarray:
        """Points whose summed smaller counts with this one reach what a link needs."""
        point, size = self.levels[0][0][number], self.levels[0][1][number]
        inside = np.arange(len(self.levels[-1][0]))
        for level in reversed(range(len(self.levels))):
            high, least = self.levels[level]
            bound = np.minimum(high[inside], point).sum(1, dtype="i8")
            inside = inside[bound >= least_shared(size + least[inside], percent)]
            if level:
                below = (inside[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = below[below < len(self.levels[level - 1][0])]
        return inside


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which any links join: at most one less than there are sets."""
    sizes = np.fromiter(map(len, sets), "i8", len(sets))
    points = np.stack([np.bincount((s >> np.uint64(40)).astype("i8") % GROUPS, minlength=GROUPS) for s in sets])
    tree, label, links = CountTree(points, sizes), np.arange(len(sets)), []
    for i, own in enumerate(sets):
        near = tree.search(i, percent)
        near = near[near < i]
        while len(near := near[label[near] != label[i]]):
            j, near = int(near[0]), near[1:]
            shared = int(np.isin(own, sets[j], assume_unique=True).sum())
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``doc_id, text``.

    Two documents are linked if their sets share at least ``percent`` hundredths of their
    union; the component is the smallest ``doc_id`` that links lead to.  A null text or one
    without words has no shingles and no links.  Repeated rows are linked copies; a row
    without an id is only named by others' ids.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", F.encode("text", "UTF-8").alias("text"))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = set()  # a set's keys are given once in a task, however many copies it has
        # In small parts, as the sets take several times the memory of the texts.
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, whole.num_rows, 1000)):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) else None for s in sets]
            keys = []
            for node, shingles in zip(nodes, sets):
                keys.append(None if node is None or node in told else block_keys(shingles, percent).view("i8"))
                told.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "keys"],
            )

    # Equal sets are one node from here on, however many documents have them.
    table = cut_lineage(texts.mapInArrow(keys_of, "doc_id long, n_shingles long, node long, keys array<long>"), "shingle-keys")
    # Dealt by key once, for finding the shared ones and for linking their nodes.
    met = table.where("node IS NOT NULL").select("node", F.explode("keys").alias("key")).where("key IS NOT NULL").repartition("key")
    shared = met.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    rough = connected_components(met.join(shared.select("key", "least"), "key").where("node > least").select(F.col("node").alias("a"), F.col("least").alias("b")))

    links = verified_links(texts, table, rough, width, percent)
    labels = connected_components(links)
    # The smallest id of each set, then of each component.
    nodes = table.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = nodes.join(labels, "node", "left").select("node", "least", F.coalesce("label", "node").alias("label"))
    components = nodes.groupBy("label").agg(F.min("least").alias("component_id"))
    named = nodes.join(components, "label").select("node", "component_id")
    found = table.drop("keys").join(named, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def verified_links(texts: DataFrame, table: DataFrame, rough: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between nodes that ``rough`` puts in one component.

    Small components share tasks.  One of more than ``MOST_POINTS`` nodes is dealt into parts,
    and each pair of its parts gets a task, so that every two of its nodes still meet.
    """
    rough = cut_lineage(rough, "rough")
    sizes = rough.groupBy("label").agg(F.count("*").alias("size"))
    tasks = rough.count() // POINTS + 1
    one_each = table.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    members = one_each.join(rough, "node").join(sizes, "label")
    parts = F.when(F.col("size") <= MOST_POINTS, 1).otherwise(F.ceil(F.col("size") / (MOST_POINTS // 2))).cast("int")
    part = F.pmod(F.hash("node"), parts)
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    alone = F.struct(F.pmod(F.hash("label"), F.lit(tasks)).alias("i"), F.lit(-1).alias("j"))
    dealt = members.select(
        "doc_id", "node", "label",
        F.explode(F.when(parts > 1, pairs).otherwise(F.array(alone))).alias("pair"),
        F.when(parts > 1, F.col("label")).alias("large"),
    )

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        # Sets of one component and like size lie together, which keeps the boxes tight.
        sets = [shingle_set(text, width) for text in rows["text"]]
        order = np.lexsort((list(map(len, sets)), rows["label"]))
        nodes = rows["node"].to_numpy()[order]
        links = linked_pairs([sets[i] for i in order], percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="i8")

    return texts.join(dealt, "doc_id").groupBy("large", "pair").applyInPandas(verify, "a long, b long")
