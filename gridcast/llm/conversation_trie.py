"""The trie of conversation beginnings, with what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns.
A node's totals over its subtree come from centroid decomposition: a component
of the forest is split at its centroid, whose own total is added to every node
on the path from there to the component's top, and the parts are split in turn.
So a component of n nodes takes about log n rounds, however deep it is.

Tasks hold bounded pieces of the forest.  Every node belongs to the smallest
conversation that passes through it; a piece has the paths of some
conversations over ``SEGMENT`` turns, and what lies below a path's end in a
later piece is added to that end.  The totals of a node in all pieces are then
summed.

A null role or text counts as empty.  Null turn numbers come first, and turns
with equal numbers follow the hash of their contents.  Turns without a
conv_id are left out.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import written

SEGMENT = 4_096
# about as many path rows go into one piece
PIECE = 1 << 15
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["a", "b"]


def subtree_sums(parent: list[int], weights: list[list[int]]) -> list[list[int]]:
    """For each list of ``weights``, every node's sum over its subtree.

    ``parent`` holds the index of each node's parent, which comes before the
    node, or -1 for a top.
    """
    up, alive = list(parent), range(len(parent))
    sums = [[0] * len(parent) for _ in weights]
    while alive:
        size = dict.fromkeys(alive, 1)
        below = [{i: w[i] for i in alive} for w in weights]
        for i in reversed(alive):
            if up[i] >= 0:
                size[up[i]] += size[i]
                for total in below:
                    total[up[i]] += total[i]
        top, centroid = {}, {}
        for i in alive:
            top[i] = i if up[i] < 0 else top[up[i]]
            # the nodes with more than half of a component form a path; its last one is the centroid
            if 2 * size[i] > size[top[i]]:
                centroid[top[i]] = i
        split = set(centroid.values())
        for c in split:
            node = c
            while node >= 0:
                for total, out in zip(below, sums):
                    out[node] += total[c]
                node = up[node]
        alive = [i for i in alive if i not in split]
        for i in alive:
            if up[i] in split:
                up[i] = -1
    return sums


def _piece_sums(paths: pa.Table) -> pa.Table:
    """a, b, n_leaves and saved of the nodes of one piece."""
    paths = paths.sort_by("depth")
    own = np.stack([paths.column(c).to_numpy() for c in NODE], axis=1)
    above = np.stack([paths.column(c).to_numpy() for c in ("above_a", "above_b")], axis=1)
    ids = np.unique(np.concatenate([own, above]), axis=0, return_inverse=True)[1].reshape(-1)
    own_ids, above_ids = ids[:len(own)], ids[len(own):]
    # nodes in order of depth, parents first
    _, first = np.unique(own_ids, return_index=True)
    first.sort()
    place = np.full(ids.max() + 1, -1)
    place[own_ids[first]] = np.arange(len(first))
    weights = []
    for name in ("leaf", "saved"):
        total = np.zeros(len(first), np.int64)
        np.add.at(total, place[own_ids], paths.column(name).to_numpy())
        weights.append(total.tolist())
    # the root is written as its own parent
    parent = np.where(paths.column("depth").to_numpy()[first] == 0, -1, place[above_ids[first]])
    leaves, saved = subtree_sums(parent.tolist(), weights)
    return pa.table({"a": own[first, 0], "b": own[first, 1], "n_leaves": pa.array(leaves, pa.int64()),
                     "saved_tokens": pa.array(saved, pa.int64())})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b and the digest of the joined conv_ids, from rows sorted by node and conv_id."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
            if (a, b) == node:
                digest.update(f",{conv}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(str(conv).encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], [*NODE, "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node, the node above and the words of its last text, for all beginnings.

    A node is named by two 64-bit hashes of its turns and their places.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def above(c: str) -> Column:
        return F.coalesce(F.lag(c).over(Window.partitionBy("conv_id").orderBy("depth")), F.lit(0)).alias(f"above_{c}")

    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    placed = hashed.withColumn("depth", F.row_number().over(in_order).cast("bigint")).select(
        "conv_id", "depth", "words", F.bit_xor(F.xxhash64("depth", "x", "y")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("y", "x", "depth")).over(so_far).alias("b"))
    nothing = F.lit(0).cast("bigint")
    roots = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL") \
        .union(hashed.select("conv_id")).distinct() \
        .select("conv_id", *[nothing.alias(c) for c in ("depth", "words", "a", "b", "above_a", "above_b")])
    return placed.select("conv_id", "depth", "words", "a", "b", above("a"), above("b")).union(roots)


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the
    conv_ids, also those without turns.  A node has the smallest conv_id of the
    conversations that begin with it, its depth, its parent's conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that need not be processed again
    when the beginnings in its subtree are shared) and the digest of the
    conv_ids that end there, ascending and joined by commas.
    """
    paths = written(_paths(turns, conversations), "paths")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "words", "above_a", "above_b")])
    nodes = written(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")) \
                    .agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")

    # a conversation has one node per depth, so conv_id and depth name the nodes that belong to it
    owned = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    segment = F.floor(F.col("depth") / SEGMENT)
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, 0)
    # a path also crosses segments in which it owns nothing
    crossed = paths.where((F.col("depth") > 0) & (F.col("depth") % SEGMENT == 0)).select(
        "conv_id", "depth", *[F.lit(0).cast("bigint").alias(c) for c in ("leaf", "saved")])
    carried = (owned.where(segment > 0).union(crossed).groupBy("conv_id", segment.alias("segment"))
               .agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
               .select("conv_id", (F.col("segment") * SEGMENT - 1).alias("depth"),
                       F.sum("leaf").over(later).alias("leaf"), F.sum("saved").over(later).alias("saved")))
    weights = owned.union(carried).groupBy("conv_id", "depth").agg(F.sum("leaf").alias("leaf"),
                                                                   F.sum("saved").alias("saved"))
    pieces = paths.count() // PIECE + 1
    sums = (paths.drop("words").join(weights, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
            .groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(pieces)).alias("piece"), segment.alias("segment"))
            .applyInArrow(_piece_sums, "a bigint, b bigint, n_leaves bigint, saved_tokens bigint")
            .groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    # one conversation ends once, so these rows are few and narrow also where many end at one node
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    ends = (last.select("last.a", "last.b", "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_hash_ends, "a bigint, b bigint, ends_sha256 string"))
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, NODE).join(ends, NODE, "left").join(parents, ["above_a", "above_b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
