"""Exact removal of byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same document or another; strings never cross documents.

No order of all suffixes is built.  Every string of that length is known by its
anchor, the substring of ``ANCHOR`` bytes in it with the smallest hash, so equal
strings have equal anchors, and most neighbouring strings share one.  Anchors,
about one in seventy bytes, are counted first:

* an anchor that occurs once rules out all its strings;
* an anchor that stands in the same surroundings again repeats all its strings;
* only where the surroundings of a repeated anchor are unique, its strings are
  hashed and compared one by one, with one example of each other surroundings.

Strings are compared by 64-bit hashes.  Null, empty and shorter texts lose
nothing; rows that are equal in doc_id and text are occurrences of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import BROADCAST_IDS, written
from gridcast.llm.texts import byte_codes, byte_column, chunks, running_hash, span_hash

LENGTH = 200
ANCHOR = 64


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, anchor hash, hash of the surroundings, first and last string start of every anchor.

    The surroundings of an anchor are the bytes of all strings that it stands for.
    """
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64),
            np.zeros(0, np.int64), np.zeros(0, np.int64))
    if len(data) < LENGTH:
        return none
    total = running_hash(byte_codes(data))
    grams = span_hash(total, np.arange(len(data) - ANCHOR + 1), np.arange(ANCHOR, len(data) + 1))
    # the position in the low bits makes the leftmost of equal anchors the smallest
    bits = np.uint64(max(24, len(data).bit_length()))
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width = LENGTH - ANCHOR + 1
    strings = len(grams) - width + 1
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:strings], ahead[width - 1:width - 1 + strings])
    at = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(bounds) >= LENGTH
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - LENGTH + 1, -1)
    valid = np.cumsum(inside)[:strings] > 0
    begins = valid.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    ends = valid.copy()
    ends[:-1] &= (at[1:] != at[:-1]) | ~valid[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    doc = np.searchsorted(bounds, first, "right") - 1
    return (doc, grams[at[first]], span_hash(total, first, last + LENGTH),
            first - bounds[doc], last - bounds[doc])


def _each_chunk(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = byte_column(batch.column("text"))
    for first, last in chunks(offsets):
        part = offsets[first:last + 1]
        yield first, data[part[0]:part[-1]], part - part[0]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in _each_chunk(batch):
            _, key, around, _, _ = anchors(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(_signed(key)), pa.array(_signed(around))],
                                             ["anchor", "around"])


def _placed_anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for at, data, bounds in _each_chunk(batch):
            doc, key, around, first, last = anchors(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(key)), pa.array(_signed(around)), pa.array(rows[at + doc]), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32))], ["anchor", "around", "row", "first", "last"])


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and start of every string that has to be compared on its own."""
    for batch in batches:
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            mixed = [np.arange(r["first"], r["last"] + 1) for r in runs if r["open"]]
            if mixed:
                data, offsets = byte_column(batch.column("text").slice(i, 1))
                total = running_hash(byte_codes(data[offsets[0]:offsets[1]]))
                start = np.concatenate(mixed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(span_hash(total, start, start + LENGTH))),
                     pa.array(np.full(len(start), batch.column("row")[i].as_py())),
                     pa.array(start.astype(np.int32))], ["string", "row", "start"])


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, text, runs, starts, copies in zip(*(batch.column(c).to_pylist()
                                             for c in ("row", "text", "runs", "starts", "copies")), strict=True):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for r in runs:
                if copies > 1 or r["whole"]:
                    change[r["first"]] += 1
                    change[r["last"] + LENGTH] -= 1
            start = np.array(starts or [], dtype=np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + LENGTH, -1)
            gone = np.cumsum(change)[:-1] > 0
            out.append((row, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                        data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
             pa.array([o[2] for o in out], pa.int64()), pa.array([o[3] for o in out], pa.binary()),
             pa.array([hashlib.sha256(o[3]).hexdigest() for o in out], pa.string())],
            ["row", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, for changed documents, the kept bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"),
                            F.xxhash64("doc_id", text).alias("row"))
    counted = rows.select("text").mapInArrow(_anchor_rows, "anchor bigint, around bigint").groupBy(
        "anchor").agg(F.count("*").alias("n"), F.min("around").alias("lo"), F.max("around").alias("hi"))
    repeated = written(counted.where("n > 1").select("anchor", (F.col("lo") != F.col("hi")).alias("mixed")),
                       "anchors")
    few = repeated.count() <= BROADCAST_IDS
    places = written(rows.select("row", "text").mapInArrow(
        _placed_anchor_rows, "anchor bigint, around bigint, row bigint, first int, last int").join(
        F.broadcast(repeated) if few else repeated.hint("merge"), "anchor"), "anchor-places")
    seen = places.where("mixed").groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("example"))
    unique = F.coalesce(F.col("n") == 1, F.lit(False))
    runs = places.join(seen, ["anchor", "around"], "left").groupBy("row").agg(F.collect_set(F.struct(
        "first", "last", (~unique).alias("whole"),
        F.coalesce(F.struct("row", "first") == F.col("example"), F.lit(False)).alias("open"))).alias("runs"))
    # equal rows share one entry, which is repeated as a whole
    found = written(rows.select("row", "text").join(runs, "row").groupBy("row").agg(
        F.first("text").alias("text"), F.first("runs").alias("runs"), F.count("*").alias("copies")),
        "repeats")
    strings = found.select("row", "text", "runs").mapInArrow(_string_rows, "string bigint, row bigint, start int")
    # neighbours in the order of strings are equal where a string is repeated
    beside = Window.partitionBy("string").orderBy("row", "start")
    again = strings.select("row", "start", F.lag("row").over(beside).isNotNull().alias("one_before"),
                           F.lead("row").over(beside).isNotNull().alias("one_after"))
    starts = again.where("one_before OR one_after").groupBy("row").agg(F.collect_list("start").alias("starts"))
    cut = found.join(starts, "row", "left").mapInArrow(
        _cut_rows, "row bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
    whole = rows.select("doc_id", "row", F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), "kept")
