"""Named jobs of (spark, data_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import near_duplicates as near
from gridcast.llm.decontamination import benchmark_leaks
from gridcast.llm.language_id import predict_language
from gridcast.llm.mixing import language_examples, mixed_rates
from gridcast.llm.nearest_vectors import nearest_vectors
from gridcast.llm.private_data import KINDS, private_spans
from gridcast.llm.quality import quality_scores
from gridcast.llm.repeated_passages import without_repeated_passages
from gridcast.llm.sharding import shard_by_bytes
from gridcast.llm.token_store import read_tokens, write_tokens
from gridcast.llm.toxicity import toxicity_scores
from gridcast.session import scratch_path
from gridcast.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group over 4-word shingles at a similarity of 0.8."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), near.Likeness(words=4))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and prediction."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and prediction."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    placed = shard_by_bytes(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that give every language an equal share of tokens, by predicted language."""
    documents = read_table(spark, data_dir, "documents")
    rated = mixed_rates(documents, language_examples(documents, read_table(spark, data_dir, "labels")))
    return rated.select("doc_id", "tokens", "domain_share", "rate")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its place."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files, as read back from them.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    folder = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), definition, 2, folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens",
                                             F.crc32("ids").alias("ids_crc32"))


def _places(column: str, kind: str | None = None) -> Column:
    """kind, start and end of the spans in a column; the kind is theirs unless given."""
    return F.transform(column, lambda s: F.struct(
        (F.lit(kind) if kind else s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, by kind and start, joined by commas."""
    order = F.array(*[F.lit(k) for k in KINDS])
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"))))
    return F.array_join(F.transform(placed, lambda s: F.concat_ws(
        ":", F.get(order, s["k"].cast("int") - 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: base spans counted by kind and hashed, and all spans."""
    found = private_spans(read_table(spark, data_dir, "documents"))
    base = F.concat(*[_places(k, k) for k in KINDS])
    return found.select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat(base, _places("added"))).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur elsewhere too."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as its text tells it, learned from two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    return predict_language(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
