"""Token ids of documents in compressed files with short-document access.

Documents are tokenized in ascending doc_id order and written as Parquet rows
called packs.  A pack holds up to ``PACK`` documents: their ids, token counts,
one zstandard frame per document over its little-endian 32-bit ids, the
frames' offsets, and the hash of the dictionary that all frames share.  The
dictionary, trained on a bounded sample of id arrays, lies beside the packs.
A single document is read by decompressing its own frame only.

Texts are encoded word by word from a bounded cache, which gives the same ids
as encoding them whole: the tokenizer never joins text across a space that
begins a word.  Texts where white space stands on both sides of a space, where
that does not hold, are encoded whole.

A null text is empty; each document ends with the end id, so none is without
ids.  A null doc_id sorts first; rows with the same doc_id follow each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PACK = 256
# bounds of the dictionary and of the documents it is trained on
DICTIONARY_BYTES = 65_536
SAMPLE = 1_000
# words a task's process remembers
CACHE_WORDS = 400_000

_UNEVEN_SPACE = re.compile(r"\s \s|\s $")
_PACK_SCHEMA = ("part int, pack int, doc_ids array<bigint>, counts array<bigint>, "
                "offsets array<bigint>, dictionary string, frames binary")
_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts to bytes of 32-bit ids, remembering frequent words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """This process's encoder for a tokenizer definition."""
        if definition not in _ENCODERS:
            _ENCODERS[definition] = cls(definition)
        return _ENCODERS[definition]

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if "\0" in t or _UNEVEN_SPACE.search(t) else t.replace(" ", "\0 ").split("\0")
                 for t in texts]
        known = self.known
        new = list({w for words in split if words for w in words if w not in known})
        fresh = dict(zip(new, self._plain(new), strict=True))
        if len(known) + len(fresh) <= CACHE_WORDS:
            known.update(fresh)
            fresh = {}
        lookup = {**known, **fresh}.__getitem__ if fresh else known.__getitem__
        whole = iter(self._plain([t for t, words in zip(texts, split, strict=True) if words is None]))
        return [next(whole) if words is None else b"".join(map(lookup, words)) for words in split]


def _texts(column: pa.Array) -> Iterator[list[str]]:
    """The column's texts in lists of a few megabytes."""
    part, size = [], 0
    for value in column:
        text = value.as_py() or ""
        part.append(text)
        size += len(text)
        if size > 1 << 21 or len(part) == PACK:
            yield part
            part, size = [], 0
    if part:
        yield part


def trained_dictionary(documents: DataFrame, definition: str) -> bytes:
    """A compression dictionary for serialized id arrays; empty where the sample is too small."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _texts(batch.column("text")):
                # zstandard learns from the beginnings of long samples as well as from all of them
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b[:16_384] for b in Encoder.of(definition).encode(texts)])], ["ids"])

    sample = documents.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(SAMPLE)
    texts = documents.join(F.broadcast(sample.distinct()), "doc_id").select("text").limit(SAMPLE)
    rows = [bytes(r["ids"]) for r in texts.mapInArrow(encode, "ids binary").collect() if r["ids"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, rows).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_tokens(documents: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Encode ``documents`` with the tokenizer definition (its JSON text) into a new ``folder``."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    content = trained_dictionary(documents, definition)
    name = hashlib.sha256(content).hexdigest()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = Encoder.of(definition), 0
        press = zstandard.ZstdCompressor(level=3, dict_data=_zstd_dictionary(content))
        for batch in batches:
            at = 0
            for texts in _texts(batch.column("text")):
                ids = [b + end for b in encoder.encode(texts)]
                frames = [press.compress(b) for b in ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
                    pa.array([batch.column("doc_id").slice(at, len(ids)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([[len(b) // 4 for b in ids]], pa.list_(pa.int64())),
                    pa.array([np.cumsum([0, *map(len, frames)]).tolist()], pa.list_(pa.int64())),
                    pa.array([name]), pa.array([b"".join(frames)])],
                    ["part", "pack", "doc_ids", "counts", "offsets", "dictionary", "frames"])
                at += len(ids)
                number += 1

    spark = documents.sparkSession
    spark.createDataFrame([(name, bytearray(content))], "dictionary string, content binary").coalesce(
        1).write.parquet(f"{folder}/dictionary")
    ordered = documents.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, _PACK_SCHEMA).write.parquet(f"{folder}/packs")


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids (bytes of little-endian 32-bit ids) of stored documents.

    start is the number of ids of all documents before it.  With ``doc_ids``
    only the frames of those documents are decompressed.
    """
    packs = spark.read.schema(_PACK_SCHEMA).parquet(f"{folder}/packs")
    content = {r["dictionary"]: bytes(r["content"])
               for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    wanted = None if doc_ids is None else set(doc_ids)
    chosen = packs if wanted is None else packs.where(
        F.arrays_overlap("doc_ids", F.array(*[F.lit(int(i)) for i in wanted]).cast("array<bigint>")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = {k: zstandard.ZstdDecompressor(dict_data=_zstd_dictionary(v)) for k, v in content.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                part, pack, ids, counts, offsets, name, frames = (c[row].as_py() for c in batch.columns)
                keep = [i for i, d in enumerate(ids) if wanted is None or d in wanted]
                before = np.cumsum([0, *counts])
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(keep), pa.int32()), pa.array([pack] * len(keep), pa.int32()),
                    pa.array([ids[i] for i in keep], pa.int64()), pa.array(before[keep], pa.int64()),
                    pa.array([counts[i] for i in keep], pa.int64()),
                    pa.array([press[name].decompress(frames[offsets[i]:offsets[i + 1]]) for i in keep],
                             pa.binary())],
                    ["part", "pack", "doc_id", "inner", "n_tokens", "ids"])

    # the offset index: ids before each part (one row per written part), then before each pack
    sizes = packs.select("part", "pack", F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    index = sizes.join(parts, "part").select("part", "pack", (F.col("part_start") + F.coalesce(F.sum(
        "n").over(Window.partitionBy("part").orderBy("pack").rowsBetween(*earlier)), F.lit(0))).alias("first"))
    rows = chosen.mapInArrow(unpack, "part int, pack int, doc_id bigint, inner bigint, "
                                     "n_tokens bigint, ids binary")
    return rows.join(index, ["part", "pack"]).select(
        "doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids")


def ids_of(stored: bytes) -> np.ndarray:
    """The token ids of one stored document."""
    return np.frombuffer(stored, dtype="<u4")


