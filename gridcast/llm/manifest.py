"""A Merkle manifest of a data set: one digest for all rows, and for each row the proof that it belongs.

Each group of rows has a tree of its own, whose roots are the leaves of the
tree above them.  A node is the SHA-256 of up to ``FANOUT`` consecutive nodes
below it, the last one of a level of what is left.

Rows are appended in order, in aligned blocks that tasks handle side by side.
A row's witness begins when its first siblings are complete and grows by one
entry with every subtree that closes around it.  The roots of the blocks are
appended in the same way, tier by tier, until every group has one root.

Null values have a leaf text of their own, null keys sort first, and equal
keys follow the order of their leaves.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.tables import running_sums, written

FANOUT = 8
# levels that one task builds: blocks of 4,096 nodes
LEVELS = 4
BLOCK = FANOUT ** LEVELS
DIGEST = 64

_WITNESS = "root string, proof array<string>, places array<int>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: ``-`` for a null, else the value's byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def append_all(leaves: Sequence[str], levels: int | None) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's witness: its siblings' digests, joined, level by level.

    A block has ``levels`` levels; without them the tree ends where one node is left.
    """
    witnesses: list[list[str]] = [[] for _ in leaves]
    # per level, the nodes that still wait for siblings: digest, first leaf, end of its leaves
    waiting: list[list[tuple[str, int, int]]] = [[]]

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        digests = [node[0] for node in run]
        for i, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:i] + digests[i + 1:])
            for witness in witnesses[first:end]:
                witness.append(siblings)
        append(level + 1, (hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def append(level: int, node: tuple[str, int, int]) -> None:
        if level == len(waiting):
            waiting.append([])
        waiting[level].append(node)
        if len(waiting[level]) == FANOUT:
            close(level)

    for i, leaf in enumerate(leaves):
        append(0, (leaf, i, i + 1))
    level = 0
    while True:
        left = waiting[level]
        top = level == levels if levels else len(left) == 1 and level == len(waiting) - 1
        if top:
            return left[0][0], witnesses
        if left:
            close(level)
        level += 1


def _block_roots(key: tuple, nodes: pa.Table, levels: int) -> pa.Table:
    leaves = nodes.sort_by("at").column("digest").to_pylist()
    tree, block = (k.as_py() for k in key)
    alone = append_all(leaves, None)[0] if block == 0 else None
    return pa.table({"tree": pa.array([tree]), "at": pa.array([block], pa.int64()),
                     "digest": pa.array([append_all(leaves, levels)[0]]), "alone": pa.array([alone], pa.string())})


def _witness_block(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """``nodes`` with root, proof and places, from those of the block's own root in ``above``."""
    nodes = nodes.sort_by("at")
    top = above.to_pylist()[0]
    _, witnesses = append_all(nodes.column("digest").to_pylist(), levels if top["is_block"] else None)
    places = [[at // FANOUT ** level % FANOUT for level in range(len(w))] + top["places"]
              for at, w in zip(nodes.column("at").to_pylist(), witnesses)]
    return (nodes.append_column("root", pa.array([top["root"]] * len(nodes), pa.string()))
            .append_column("proof", pa.array([w + top["proof"] for w in witnesses], pa.list_(pa.string())))
            .append_column("places", pa.array(places, pa.list_(pa.int32()))))


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of nodes, and the root of every tree with the tier whose only block it is."""
    tiers, roots, levels = [nodes], None, LEVELS
    while True:
        blocks = written(tiers[-1].groupBy("tree", _block()).applyInArrow(
            lambda key, rows: _block_roots(key, rows, levels), "tree string, at bigint, digest string, alone string"), "blocks")
        several = blocks.where("at > 0").select("tree").distinct()
        ended = blocks.join(several, "tree", "left_anti").select(
            "tree", F.col("alone").alias("digest"), F.lit(len(tiers) - 1).alias("tier"))
        roots = ended if roots is None else roots.union(ended)
        if several.isEmpty():
            return tiers, roots
        tiers.append(written(blocks.join(several, "tree", "left_semi").select("tree", "at", "digest"), "tier"))


def _descend(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The first tier with the witnesses of its nodes; ``roots`` has those of the tree roots."""
    above, levels = None, LEVELS
    for tier in range(len(tiers) - 1, -1, -1):
        ends = roots.where(F.col("tier") == tier).select(
            "tree", F.lit(0).cast("bigint").alias("block"), "root", "proof", "places", F.lit(False).alias("is_block"))
        if above is not None:
            ends = ends.union(above.select("tree", "at", "root", "proof", "places", F.lit(True)))
        schema = T.StructType([*tiers[tier].schema, *T._parse_datatype_string(_WITNESS)])
        above = tiers[tier].groupBy("tree", _block()).cogroup(ends.groupBy("tree", "block")).applyInArrow(
            lambda rows, ends: _witness_block(rows, ends, levels), schema)
    return above


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with subroot, root, proof and places.

    ``leaf`` names the column of leaf digests and ``order`` the key that orders
    a group's rows.  ``proof`` lists the siblings' digests of every level from
    the leaf to the root, and ``places`` the row's own place among them.  Wide
    columns should stay behind, as the rows are shuffled.
    """
    # a null group sorts before all others, also before an empty name
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = written(running_sums(
        rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("key"),
                    F.col(leaf).alias("digest"), F.lit(1).cast("bigint").alias("at")),
        ["tree"], ["key", "digest"], ["at"]).withColumn("at", F.col("at") - 1).drop("key"), "leaves")
    tiers, ends = _climb(leaves)
    ends = written(ends, "subroots")
    # one row per group
    tops = running_sums(ends.select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest", "tier",
                                    F.lit(1).cast("bigint").alias("at")), ["all"], ["name"], ["at"])
    top_tiers, top_root = _climb(written(tops.select(F.col("all").alias("tree"), F.col("at") - 1, "digest", "name",
                                                     "tier").toDF("tree", "at", "digest", "name", "tier"), "tops"))
    whole = top_root.select("tree", "tier", F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"),
                            F.array().cast("array<int>").alias("places"))
    joined = written(_descend(top_tiers, whole).select(
        F.col("name").alias("tree"), "tier", F.struct(F.col("digest").alias("subroot"), "root"), "proof", "places")
        .toDF("tree", "tier", "roots", "proof", "places"), "tops")
    packed = joined.select("tree", "tier", F.concat("roots.subroot", "roots.root").alias("root"), "proof", "places")
    return _descend(tiers, packed).select(
        "row.*", F.substring("root", 1, DIGEST).alias("subroot"), F.substring("root", DIGEST + 1, DIGEST).alias("root"),
        "proof", "places")


def folded_root(leaf: Column, proof: Column, places: Column) -> Column:
    """The root that follows from a leaf digest and a proof; it is the manifest's root for an unchanged row."""
    def up(digest: Column, step: Column) -> Column:
        before = step["places"] * DIGEST
        return F.sha2(F.concat(F.substr(step["proof"], F.lit(1), before), digest,
                               F.substr(step["proof"], before + 1)).cast("binary"), 256)
    return F.aggregate(F.arrays_zip(proof.alias("proof"), places.alias("places")), leaf, up)
