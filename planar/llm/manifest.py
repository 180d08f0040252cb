"""A Merkle manifest: one digest for a whole dataset, and for every row a proof that it belongs.

Each section's rows are leaves in order of their keys.  Every eight consecutive nodes
become the digest of their digests, level by level, until one node is left, the section's
own root; the sections' roots make the dataset's root in the same way.

The tree is worked out in blocks of 512 neighbouring nodes.  A first pass only takes each
block's top, whose table is a 512th as long, and so on to the root.  On the way back, each
table is cogrouped, block by block, with what the tables above know of the block's top:
one task has a block's nodes and all outer digests that their proofs need.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planar.session import cut_lineage, ship_package

#: Nodes that share a parent, and levels that one task works out at a time.
WIDTH, LEVELS = 8, 3
BLOCK = WIDTH**LEVELS


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's values, each with its length in bytes, so that no two rows look alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(nodes: list[str], total: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """A block's top, and for each level what stands before and after each node among those that share its parent.

    ``total`` counts the nodes of the whole tree at the block's level; a tree ends once it has one node.
    """
    sides = []
    while total > 1 and len(sides) < LEVELS:
        runs = [nodes[i : i + WIDTH] for i in range(0, len(nodes), WIDTH)]
        before = ["".join(run[:i]) for run in runs for i in range(len(run))]
        after = ["".join(run[i + 1 :]) for run in runs for i in range(len(run))]
        sides.append((before, after))
        nodes, total = [digest("".join(run)) for run in runs], -(-total // WIDTH)
    return nodes[0], sides


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    total = int(block["total"].iloc[0])
    top, _ = reduce_block(block["node"].tolist(), total)
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // BLOCK, "node": top, "total": -(-total // BLOCK)})


def _finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a block's nodes: those within the block, and on from its top; and where the claims lead."""
    block, top = block.sort_values("place", ignore_index=True), outer.iloc[0]
    _, sides = reduce_block(block["node"].tolist(), int(block["total"].iloc[0]))
    rows = []
    for i, claim in enumerate(block["claim"]):
        before = [side[i // WIDTH**level] for level, (side, _) in enumerate(sides)] + list(top["before"])
        after = [side[i // WIDTH**level] for level, (_, side) in enumerate(sides)] + list(top["after"])
        for left, right in zip(before, after):
            claim = digest(left + claim + right)
        rows.append((before, after, claim))
    proofs = pd.DataFrame(rows, columns=["before", "after", "folded_root"])
    return block[["key", "tree", "place", "node"]].join(proofs).assign(subroot=top["subroot"], root=top["root"])


def placed(rows: DataFrame, section: str, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their section, the section's ``total``, and a number, ``tree``, by which sections ascend.

    A distributed sort, written once, and the counts of its partitions: no section is gathered in one task.
    """
    ordered = rows.orderBy(section, *order).withColumn("_serial", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered, "ordered").withColumn("_part", F.shiftright("_serial", 33))
    every, so_far = Window.partitionBy(section), Window.partitionBy(section).orderBy("_part")
    parts = ordered.groupBy(section, "_part").agg(F.min("_serial").alias("_first"), F.count("*").alias("_n")).select(
        section,
        "_part",
        (F.col("_first") - F.sum("_n").over(so_far) + F.col("_n")).alias("_shift"),
        F.min("_first").over(every).alias("tree"),
        F.sum("_n").over(every).alias("total"),
    )
    return ordered.join(parts, [section, "_part"]).withColumn("place", F.col("_serial") - F.col("_shift")).drop("_serial", "_part", "_shift")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and what is above: each table has the tops of the blocks of the one before, the last one node a tree."""
    tables, most = [nodes], BLOCK + 1
    while most > BLOCK:
        most = tables[-1].agg(F.max("total")).first()[0] or 0
        below = tables[-1].select("tree", "place", "node", "total", F.expr(f"place div {BLOCK}").alias("block"))
        tops = below.groupBy("tree", "block").applyInPandas(_top, "tree long, place long, node string, total long")
        tables.append(cut_lineage(tops, "tops"))
    return tables


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the first table's nodes; ``above`` has those of the trees' roots: ``tree, before, after, subroot, root``."""
    known = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        if "claim" not in nodes.columns:
            nodes = nodes.withColumns({"key": F.col("place"), "claim": F.col("node")})
        kind = nodes.schema["key"].dataType.simpleString()
        outer = known.select("tree", F.col("place").alias("block"), "before", "after", "subroot", "root")
        nodes = nodes.select("key", "tree", "place", "node", "total", "claim", F.expr(f"place div {BLOCK}").alias("block"))
        known = nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
            _finish,
            f"key {kind}, tree long, place long, node string, before array<string>, after array<string>, folded_root string, subroot string, root string",
        )
    return known


def manifest(rows: DataFrame, key: str = "doc_id", section: str = "lang", leaf: str = "leaf", claim: str = "claim") -> DataFrame:
    """``key, leaf, subroot, root, proof, folded_root`` for every row.

    ``leaf`` is the row's digest as recorded, ``claim`` the one to be tested.  ``proof`` has,
    for each level, the joined digests ``before`` and ``after`` the row's node among those
    that share its parent; ``folded_root`` is where the claim leads by that proof, and equals
    ``root`` just when the claim is the leaf.

    Sections are strings and ascend by their bytes, null first; within one, rows ascend by
    key, null first, and rows that share a key by leaf.  Repeated rows are leaves of their
    own.  A table without rows has no root and gives no rows; other columns are not read.
    """
    ship_package(rows.sparkSession)
    sections = F.coalesce(F.concat(F.lit("="), section), F.lit(""))  # null first, and equal to itself
    leaves = rows.select(F.col(key).alias("key"), sections.alias("section"), F.col(leaf).alias("node"), F.col(claim).alias("claim"))
    # Written before the sort, which reads its input twice.
    leaves = placed(cut_lineage(leaves, "leaves"), "section", "key", "node", "claim")
    levels = _levels(cut_lineage(leaves, "placed"))

    ends = levels[-1].select(F.lit(0).alias("all"), F.col("tree").alias("key"), "node", F.col("node").alias("claim"))
    tops = _levels(cut_lineage(placed(ends, "all", "key"), "sections"))
    nothing = F.array().cast("array<string>")
    root = tops[-1].select("tree", nothing.alias("before"), nothing.alias("after"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    known = _proofs(tops, root).select(F.col("key").alias("tree"), "before", "after", F.col("node").alias("subroot"), "root")
    return _proofs(levels, known).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", F.arrays_zip("before", "after").alias("proof"), "folded_root"
    )
