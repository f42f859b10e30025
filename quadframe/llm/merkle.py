"""A Merkle tree over a table of documents, with a proof for each document.

Each source's documents form a tree, and the sources' roots form the tree above
them. Whoever holds the root can check one document with the few digests of its
proof, without the other documents.

A tree is built in blocks of consecutive nodes. Going up, each block becomes one
node of the next round, until one node is left. Going down, each block meets the
proof of its own node, so that every node in it gets a proof up to the root. A
block is a task's unit of work however large a source is, and what a block needs
from outside is a few digests per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import placed, stored

#: Nodes that one digest covers.
RUN = 3
#: Levels of a block, which then has up to 2187 nodes.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A proof, level by level: the digests before and after the node in its run.
PROOF = "before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def block_levels(block: pd.DataFrame) -> list[list[str]]:
    """The nodes of a block level by level, the given ones first. A block that is
    a whole tree ends with its root, another one after as many levels as all have."""
    levels, height = [list(block["digest"])], block["height"].iloc[0]
    while len(levels[-1]) > 1 if height == 0 else len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def proof_within(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """The digests beside a node of the block on its way to the block's top."""
    before, after = [], []
    for nodes in levels[:-1]:
        start = place - place % RUN
        before.append("".join(nodes[start:place]))
        after.append("".join(nodes[place + 1:start + RUN]))
        place //= RUN
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a node leads to by a proof."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` with their block, and its ``height`` or 0 if it is the whole tree."""
    most = RUN**height
    return nodes.withColumns({"block": F.floor(F.col("place") / most), "height": F.when(F.col("size") > most, height).otherwise(0)})


def _rounds(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes (``tree``, ``place``, ``size`` of the tree, ``digest``), then
    the tops of their blocks as the next nodes, and so on up to one node a tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        node = block.iloc[:1]
        return pd.DataFrame({"tree": node["tree"], "place": node["block"], "size": node["size"],
                             "digest": block_levels(block)[-1]})

    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(rounds) == 1:
        blocks = _blocks(rounds[-1].select("tree", "place", "size", "digest"), height)
        tops = blocks.groupBy("tree", "block").applyInPandas(top, "tree string, place long, size long, digest string")
        tops = stored(tops.withColumn("size", F.ceil(F.col("size") / RUN**height)), "tree-nodes")
        rounds.append(tops.withColumns({"lower_tree": F.col("tree"), "lower_block": F.col("place")}))
        largest = -(-largest // RUN**height)
    return rounds


def _beside(nodes: pd.DataFrame, outer: pd.DataFrame) -> tuple[list[list[str]], list[list[str]]]:
    """The whole proofs of a block's nodes, given the proof of the block's top."""
    levels = block_levels(nodes)
    inner = [proof_within(levels, place) for place in range(len(nodes))]
    return [b + list(outer["before"].iloc[0]) for b, _ in inner], [a + list(outer["after"].iloc[0]) for _, a in inner]


def _lower_proofs(rounds: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """Proofs of the blocks below the given rounds, from those of the blocks in the
    last one: ``tree``, ``block``, ``before``, ``after``."""

    def extend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        before, after = _beside(nodes, outer)
        return pd.DataFrame({"tree": nodes["lower_tree"], "block": nodes["lower_block"], "before": before, "after": after})

    for nodes in reversed(rounds):
        proofs = _blocks(nodes, height).groupBy("tree", "block").cogroup(proofs.groupBy("tree", "block")).applyInPandas(
            extend, f"tree string, block long, {PROOF}")
    return proofs


def prove_documents(docs: DataFrame, received: str = "text", block_height: int = LEVELS) -> DataFrame:
    """The place of each row of ``docs`` (``doc_id``, ``source``, ``lang``,
    ``n_chars``, ``text``) in a tree over all rows, and whether a copy of the row
    still leads to the root. ``received`` names the column with the copy's text, and
    blocks have ``block_height`` levels.

    Returns ``doc_id``; ``leaf``; ``subroot`` of its source; ``root``; the proof as
    ``before`` and ``after``, the digests on each side level by level;
    ``folded_root``, where the copy leads; and ``verified``.

    Rows are ordered by source and id, NULL first, then by their digests, so
    repeated ids and rows have places of their own. A NULL source is a source.
    An empty table gives an empty result; other columns are ignored.
    """
    columns = [F.col(c) for c in FIELDS]
    leaves = placed(docs.select(
        # A prefix keeps a NULL source apart from an empty one, and before it.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id", leaf(*columns).alias("digest"), leaf(*columns[:-1], F.col(received)).alias("copy"),
    ), "tree", ["doc_id", "digest", "copy"])
    rounds = _rounds(leaves, block_height)

    sources = placed(rounds[-1].select(F.lit("sources").alias("tree"), "lower_tree", "lower_block", "digest"), "tree", ["lower_tree", "digest"])
    source_rounds = _rounds(sources, block_height)
    nothing = F.array().cast("array<string>")
    of_root = source_rounds[-1].select("tree", F.lit(0).cast("long").alias("block"), nothing.alias("before"), nothing.alias("after"))
    of_blocks = _lower_proofs(rounds[1:-1], _lower_proofs(source_rounds[:-1], of_root, block_height), block_height)

    def prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        before, after = _beside(nodes, outer)
        levels, width = 0, int(nodes["size"].iloc[0])
        while width > 1:
            levels, width = levels + 1, -(-width // RUN)
        subroot = fold(nodes["digest"].iloc[0], before[0][:levels], after[0][:levels])
        root = fold(subroot, before[0][levels:], after[0][levels:])
        folded = [fold(*x) for x in zip(nodes["copy"], before, after)]
        return pd.DataFrame({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": subroot, "root": root, "before": before,
                             "after": after, "folded_root": folded, "verified": [f == root for f in folded]})

    # Ids travel as text, since pandas turns a column of numbers with a NULL into floats.
    proven = _blocks(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), block_height).groupBy("tree", "block").cogroup(
        of_blocks.groupBy("tree", "block")).applyInPandas(
        prove, f"doc_id string, leaf string, subroot string, root string, {PROOF}, folded_root string, verified boolean")
    return proven.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
