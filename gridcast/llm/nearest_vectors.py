"""Nearest vectors by cosine with multi-index hashing over learned binary codes.

A rotation learned from a bounded sample (principal axes, then alternating
between signs and the rotation that fits them best) turns each vector into a
code of one bit per axis.  A code is split into 8-bit substrings, each with
its own index: for every substring value, the bit set of the vectors whose
substring lies within that substring's radius.  By the pigeonhole principle a
code within the whole radius of a query lies within at least one substring's
radius, so the union of the probed sets misses none.  What remains within the
whole radius is ranked by the exact cosine of the original vectors.

Queries and vectors are dealt into blocks by hash, and every block of queries
meets every block of vectors, so a task holds two bounded blocks and returns a
few rows per query.  A query with fewer than the wanted neighbours in a block's
radius ranks the whole block, so none comes back short.

Null vectors, zero vectors, vectors with a null or non-finite component and
vectors of another than the most common length take no part.  Equal scores
rank by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# learning sample, and rows of a block of vectors and of a block of queries
SAMPLE = 10_000
BLOCK = 16_384
QUERY_BLOCK = 2_048
# share of the code's bits that may differ: neighbours at a cosine of 0.45 differ in 35 % on average
RADIUS = 0.46
ROUNDS = 30

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


def learned_rotation(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the rotation whose signs give the codes."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    bits = axes.shape[1] // 8 * 8 or axes.shape[1]
    axes = axes[:, ::-1][:, :bits]
    reduced = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(bits, bits)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (left @ right).T
    return mean, axes @ turn


def codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Each vector's code as a row of 8-bit substrings."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


def substring_radii(substrings: int, radius: int) -> list[int]:
    """The smallest radii that cover the whole radius: their sum plus one each exceeds it."""
    least, more = divmod(radius + 1 - substrings, substrings)
    return [least + (i < more) for i in range(substrings)]


class SubstringIndex:
    """For each substring and value, the vectors within the substring's radius as a bit set."""

    def __init__(self, table: np.ndarray, radius: int):
        self.table, self.radius = table, radius
        values = np.arange(256, dtype=np.uint8)
        apart = np.bitwise_count(values[:, None] ^ values[None, :])
        self.near = []
        for i, own in enumerate(substring_radii(table.shape[1], radius)):
            holds = np.packbits(table[:, i][None, :] == values[:, None], axis=1)
            within = apart <= own
            self.near.append(np.stack([np.bitwise_or.reduce(holds[w], axis=0) if w.any()
                                       else np.zeros(holds.shape[1], np.uint8) for w in within]))

    def probe(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code lies within the radius of ``code``."""
        union = np.bitwise_or.reduce([near[v] for near, v in zip(self.near, code, strict=True)])
        rows = np.flatnonzero(np.unpackbits(union, count=len(self.table)))
        apart = np.bitwise_count(self.table[rows] ^ code).sum(axis=1)
        return rows[apart <= self.radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _search(mean: np.ndarray, rotation: np.ndarray, neighbours: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            order = np.argsort(vectors["vec_id"].to_numpy())
            ids = vectors["vec_id"].to_numpy()[order]
            rows = _matrix(vectors["embedding"])[order]
            index = SubstringIndex(codes(rows, mean, rotation), int(rotation.shape[1] * RADIUS))
            lengths = np.sqrt((rows * rows).sum(axis=1))
            asked = _matrix(queries["query"])
            for q, own, code in zip(queries["query_id"].to_numpy(), asked, codes(asked, mean, rotation),
                                    strict=True):
                some = index.probe(code)
                some = some[ids[some] != q]
                if len(some) < neighbours:
                    some = np.flatnonzero(ids != q)
                score = (rows[some] * own).sum(axis=1) / (lengths[some] * np.sqrt((own * own).sum()))
                best = np.lexsort((ids[some], -score))[:neighbours]
                out[0].append(np.full(len(best), q))
                out[1].append(ids[some][best])
                out[2].append(score[best])
        empty = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([np.concatenate([e, *o]) for e, o in zip(empty, out, strict=True)],
                        names=["query_id", "vec_id", "score"])
    return run


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that have a direction and the common length."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & whole
                            & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's nearest other vectors.

    ``queries`` holds the vec_id of the query rows.
    """
    rows = usable(embeddings)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    mean, rotation = learned_rotation(np.array([r["embedding"] for r in sample], dtype=np.float64))
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    blocks = max(-(-rows.count() // BLOCK), 1)
    query_blocks = max(-(-asked.count() // QUERY_BLOCK), 1)

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return side.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))})

    left = dealt(asked, "qb", query_blocks, "vb", blocks).select(
        "qb", "vb", F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).groupBy("qb", "vb")
    right = dealt(rows, "vb", blocks, "qb", query_blocks).groupBy("qb", "vb")
    found = left.cogroup(right).applyInArrow(_search(mean, rotation, neighbours), _PAIR_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
