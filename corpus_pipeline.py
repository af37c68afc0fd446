"""Prepares a text corpus for training in five stages, each written before the next one reads it.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, scarce languages are repeated until all have equal
token counts, and the result is placed in shards of near-equal bytes.  The
last stage adds the columns size, shard and slot; the others keep those of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.llm.decontamination import without_leaks
from gridcast.llm.mixing import language_examples, mixed_rates, repeated
from gridcast.llm.near_duplicates import one_per_group
from gridcast.llm.sharding import shard_by_bytes
from gridcast.llm.tables import written
from gridcast.llm.toxicity import without_toxic
from gridcast.sources.tables import read_table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    examples = language_examples(docs, read_table(spark, sf_dir, "labels"))
    return repeated(mixed_rates(docs, examples), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_by_bytes(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("language_mix", mix_languages),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
