"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Every signature coordinate comes from two permutations of the 32-bit numbers:
one scrambles the shingle hashes once, the other is applied after a circular
shift by the coordinate's number.  No table of hash functions is needed, and a
coordinate of two sets agrees with probability equal to their Jaccard
similarity.

Documents with equal shingle sets form one class, linked by definition.
Classes that share a band of coordinates are candidates: first each class is
held against one leader of its buckets, which joins large groups of copies
with one comparison per class.  Then every bucket that still holds several
groups is dealt into blocks of bounded size.  A task compares the whole shingle
sets of two blocks by one matrix product and returns which groups belong
together, so no pair of documents is ever a row.  With 40 bands of 6 coordinates
a pair at the threshold of 0.8 shares no band with probability 5e-6.

Results for odd rows: a null or blank text has no shingles, links with
nothing and is kept; a null doc_id has no component and is kept; rows with
the same doc_id count as one document for linking.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import connected, with_ids, written
from gridcast.llm.texts import column_shingles, mix64

ROWS = 6
BANDS = 40
# size of a block: each class counts its shingles plus CLASS_WEIGHT, which bounds its rows too
BLOCK = 1 << 18
CLASS_WEIGHT = 256

_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"


@dataclass(frozen=True)
class Likeness:
    """Word count of a shingle and the least similarity, in percent, of linked documents."""

    words: int = 5
    percent: int = 80


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of 64-bit shingle hashes."""
    scrambled = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    lowest = None
    for at in range(0, len(scrambled), 512):
        x = scrambled[None, at:at + 512] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        part = x.min(axis=1)
        lowest = part if lowest is None else np.minimum(lowest, part)
    return lowest


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix64(np.arange(1, ROWS + 1, dtype=np.uint64))
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in column_shingles(batch.column("text"), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(np.array([shingles.sum(), mix64(shingles).sum()]).tobytes())
                rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                bands.append(_signed(mix64((rows * weights).sum(axis=1)
                                           + np.arange(BANDS, dtype=np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _similar(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            pairs = zip(column_shingles(batch.column("text_a"), words),
                        column_shingles(batch.column("text_b"), words), strict=True)
            for a, b in pairs:
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two of the sets."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = holders > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(common.sum()), 2048):
        lo, hi = np.searchsorted(column, [first, first + 2048])
        holds = np.zeros((len(sets), 2048), dtype=np.float32)
        holds[row[lo:hi], column[lo:hi] - first] = 1
        out += holds @ holds.T
    np.fill_diagonal(out, [len(x) for x in sets])
    return out


def _joined_groups(words: int, percent: int):
    """For a table of component and text: each component that similar texts join to a smaller one."""
    def run(members: pa.Table) -> pa.Table:
        shared = shared_counts(list(column_shingles(members["text"], words)))
        size = np.diagonal(shared)
        alike = (shared > 0) & (100 * shared >= percent * (size[:, None] + size - shared))
        np.fill_diagonal(alike, True)
        names, own = np.unique(members["component"].to_numpy(), return_inverse=True)
        lowest = np.arange(len(names))
        while True:
            near = np.where(alike, lowest[own], len(names)).min(axis=1)
            lower = lowest.copy()
            np.minimum.at(lower, own, near)
            if (lower == lowest).all():
                break
            lowest = lower
        moved = lowest < np.arange(len(names))
        return pa.table({"a": names[moved], "b": names[lowest[moved]]})
    return run


def _texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each of the distinct doc_id values in ``ids``."""
    return written(with_ids(documents, ids, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")),
                   "texts")


def confirmed(pairs: DataFrame, documents: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs (a, b) of document ids whose whole shingle sets are similar enough."""
    pairs = written(pairs, "pairs")
    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _similar(likeness.words, likeness.percent), "a bigint, b bigint")


def bucket_blocks(placed: DataFrame) -> DataFrame:
    """band, i, j, node, component: the pairs of blocks to compare in buckets of several components.

    ``placed`` has band, node, component and n.  The largest component of a
    bucket needs no comparison within itself: its blocks only meet those of the
    others.  Buckets with the same members are compared once.
    """
    parts = placed.groupBy("band", "component").agg(
        F.sum(F.col("n") + CLASS_WEIGHT).alias("w"), F.count("*").alias("m"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    largest = F.max(F.struct("w", "component"))
    mixed = parts.groupBy("band").agg(
        F.count("*").alias("components"), F.sum("m").alias("m"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"),
        largest["component"].alias("main"), F.ceil(largest["w"] / BLOCK).alias("main_blocks"),
        F.ceil((F.sum("w") - largest["w"]) / BLOCK).alias("blocks")).where("components > 1")
    once = mixed.groupBy("m", "x", "y").agg(
        F.min(F.struct("band", "main", "main_blocks", "blocks")).alias("b")).select("b.*")
    other = F.col("component") != F.col("main")
    code = F.xxhash64("node", F.lit(2))
    return (placed.join(once, "band")
            .withColumn("own", F.when(other, F.pmod(code, "blocks"))
                        .otherwise(F.col("blocks") + F.pmod(code, "main_blocks")))
            .withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1 + F.when(
                other, F.col("main_blocks")).otherwise(0))))
            .where("own <> met")
            .select("band", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"),
                    "node", "component"))


def near_duplicates(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links, the document
    itself included; kept marks that document.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = written(documents.mapInArrow(_signatures(likeness.words), _SCHEMA), "signatures")
    classes = written(
        signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
             F.first("bands").alias("bands")), "classes")
    banded = classes.select("node", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("m"))
    buckets = written(banded.join(shared.where("m > 1"), "band").select("band", "node", "n", "leader"),
                      "buckets")
    first = (buckets.where("node <> leader").groupBy("node", "leader").count()
             .groupBy("node").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b"))
             .select(F.col("node").alias("a"), "b"))
    links = confirmed(first, documents, likeness)
    found = connected(links)

    placed = buckets.join(found, "node", "left").select(
        "band", "node", "n", F.coalesce("component", "node").alias("component"))
    blocks = written(bucket_blocks(placed), "bucket-blocks")
    texts = _texts(documents, blocks.select(F.col("node").alias("doc_id")).distinct())
    rest = (blocks.join(texts.toDF("node", "text"), "node").groupBy("band", "i", "j")
            .applyInArrow(_joined_groups(likeness.words, likeness.percent), "a bigint, b bigint"))
    groups = connected(rest.union(found.where("node <> component").toDF("a", "b")))

    named = classes.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    ids = signed.select("doc_id", "n_shingles", "set_key")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return ids.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_per_group(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The documents without near copies: the one with the smallest doc_id of each group stays.

    Rows are told apart by a key of their own, so a doc_id may be null or occur
    more than once.  Of equal rows one stays, also when they have no words.
    """
    rows = written(documents.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), likeness)
    found = written(found.select(F.col("doc_id").alias("key"), "n_shingles", "component_id"), "row-groups")
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    first = (rows.select("key", place.alias("place")).join(found.where("n_shingles > 0"), "key")
             .groupBy("component_id").agg(F.min("place")["key"].alias("key")).select("key"))
    blank = (rows.join(found.where("n_shingles = 0").select("key"), "key")
             .groupBy("row").agg(F.min("key").alias("key")).select("key"))
    return rows.join(first.union(blank), "key", "left_semi").select("row.*")
