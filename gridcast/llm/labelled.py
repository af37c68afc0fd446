"""Labelled documents for learning, and the share of them that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out() -> Column:
    """True for the fifth of the documents that no classifier may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_OF)) == 0,
                      F.lit(False))


def learning_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """doc_id, text and ``label`` of at most ``limit`` labelled documents, held-out ones excluded.

    The choice follows a hash of the doc_id, so it is the same in every run.
    At most ``limit`` ids are broadcast; the texts stay where they are.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
