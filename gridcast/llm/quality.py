"""Text quality by voting among the nearest labelled documents in a latent-semantic space.

A text's features are its byte trigrams, hashed to a fixed number of buckets
and weighted by TF-IDF with document frequencies of the whole corpus.  A
singular value decomposition of a bounded labelled sample gives the latent
axes.  The labelled vectors go to every task, and each block of documents is
compared with all of them in one matrix product; the nearest vote with their
similarity as weight.

A null or text of fewer than three bytes has no trigrams and gets the mean
label; so does every text when no labels are given (then 0).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.labelled import held_out, learning_sample
from gridcast.llm.tables import written
from gridcast.llm.texts import byte_column, chunks

# bounds of what the driver and every task hold
EXAMPLES = 4_000
BUCKETS = 4_096
AXES = 64
NEIGHBOURS = 25


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of trigram bucket counts, in the order of the texts."""
    data, offsets = byte_column(column)
    for first, last in chunks(offsets, 1 << 19):
        part = offsets[first:last + 1] - offsets[first]
        text = data[offsets[first]:offsets[last]].astype(np.uint32)
        n = last - first
        if len(text) < 3:
            yield np.zeros((n, BUCKETS), dtype=np.float32)
            continue
        gram = text[:-2] << np.uint32(16) | text[1:-1] << np.uint32(8) | text[2:]
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
        row = np.repeat(np.arange(n), np.diff(part))[:len(gram)]
        inside = np.ones(len(gram), dtype=bool)
        for back in (1, 2):
            ends = part[1:] - back
            inside[ends[(ends >= 0) & (ends < len(gram))]] = False
        # rows are taken in groups so that the count table stays small
        for at in range(0, n, 256):
            lo, hi = part[at], min(part[min(at + 256, n)], len(gram))
            keep = inside[lo:hi]
            place = (row[lo:hi][keep] - at) * BUCKETS + bucket[lo:hi][keep]
            rows = min(256, n - at)
            yield np.bincount(place, minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float32)


def bucket_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many documents each bucket occurs; the last entry counts the documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for counts in trigram_counts(batch.column("text")):
                seen[:-1] += np.count_nonzero(counts, axis=0)
                seen[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["b", "n"])

    out = np.zeros(BUCKETS + 1)
    for r in documents.select("text").mapInArrow(count, "b bigint, n bigint").groupBy("b").agg(
            F.sum("n").alias("n")).collect():
        out[r["b"]] = r["n"]
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_axes(rows: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration.

    Only tall matrices of AXES + 32 columns are held beside the rows, never a
    square one of all buckets.
    """
    turn = np.random.default_rng(7).normal(size=(BUCKETS, AXES + 32)).astype(np.float32)
    for _ in range(12):
        turn, _ = np.linalg.qr(rows.T @ (rows @ turn))
    seen = rows @ turn
    _, mix = np.linalg.eigh(seen.T @ seen)
    return np.ascontiguousarray(turn @ mix[:, ::-1][:, :AXES])


def quality_scores(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.3 or more) of every document."""
    seen = bucket_frequencies(documents)
    idf = np.log((seen[-1] + 1) / (seen[:-1] + 0.5)).clip(0).astype(np.float32)

    def weighted(counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * idf)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in trigram_counts(batch.column("text")):
                rows = weighted(counts).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality").slice(at, len(rows)),
                     pa.array([r.tobytes() for r in rows], pa.binary())], ["quality", "vector"])
                at += len(rows)

    sample = learning_sample(documents, labels, "quality", examples)
    rows = written(sample.mapInArrow(vectors, "quality double, vector binary"),
                   "quality-sample").collect()
    marks = np.array([r["quality"] for r in rows], dtype=np.float32)
    mean = float(marks.mean()) if len(marks) else 0.0
    known = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for i, r in enumerate(rows):
        known[i] = np.frombuffer(r["vector"], dtype=np.float16)
    del rows
    axes = latent_axes(known)
    latent = _unit(known @ axes).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for counts in trigram_counts(batch.column("text")):
                near = _unit(weighted(counts) @ axes) @ latent.T
                k = min(NEIGHBOURS, near.shape[1])
                if not k:
                    scores.append(np.full(len(counts), mean))
                    continue
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                vote = np.take_along_axis(near, best, axis=1).clip(0).astype(np.float64) ** 4
                score = (vote * marks[best]).sum(axis=1) / np.maximum(vote.sum(axis=1), 1e-12)
                scores.append(np.where(counts.any(axis=1), score, mean).clip(0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
