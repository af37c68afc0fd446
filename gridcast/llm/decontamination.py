"""Benchmark passages inside documents, found with the q-gram lemma and verified by alignment.

Texts are compared with A-Z lower-cased and every run of white space as one
space.  A passage of L bytes may differ by e edits, a tenth of its length at
most.  By the q-gram lemma a document region that is within e edits shares at
least L + 1 - q - q * e of the passage's q-grams, and these lie on diagonals
(document position minus passage position) at most e apart.  So:

1. document positions whose q-gram occurs in any passage are marked, and kept
   where they are dense enough for some stretch of a matching region;
2. kept positions are counted per passage and overlapping diagonal band, and
   bands with enough shared q-grams are retained;
3. a banded alignment of the passage against the retained region gives the
   exact number of edits and the matching span.

The passages' q-gram index goes to every task.  Benchmarks of more than
``INDEX_BYTES`` are searched for in several passes, each with a part of them.

Null and empty documents hold no passage.  Null passages and passages of fewer
than ``Q`` bytes are never found; very short ones must match exactly.  Repeated
passages are reported under each of their item ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import written
from gridcast.llm.texts import LOWER, SPACE, byte_column, chunks

Q = 7
EDIT_SHARE = 0.1
# q-grams that must be shared at least; passages too short for it have a smaller edit budget
LEAST_SHARED = 8
INDEX_BYTES = 16 << 20
# stretch of a passage that must be densely marked, and the bits of the table of marks
STRETCH = 64
TABLE_BITS = 22

_SCHEMA = "doc_id bigint, item_id bigint, edits int, start_byte bigint, end_byte bigint"


def squeezed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with single spaces, their bounds, and where each byte came from."""
    space = SPACE[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    heads = bounds[:-1][bounds[:-1] < len(data)]
    keep[heads] = True
    at = np.flatnonzero(keep)
    out = np.where(space[at], np.uint8(32), LOWER[data[at]])
    return out, np.searchsorted(at, bounds), at


def qgrams(data: np.ndarray) -> np.ndarray:
    """Every Q consecutive bytes as one number."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    wide = data.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:n] | two[4:4 + n] << np.uint64(32) | wide[6:6 + n] << np.uint64(48)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class PassageIndex:
    """The passages' q-grams, sorted, with the passage and position of each."""

    items: list[tuple[int, bytes]]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    marks: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    dense: int

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> PassageIndex | None:
        items, grams = [], []
        for item_id, text in rows:
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            data = squeezed(raw, np.array([0, len(raw)]))[0].tobytes().strip()
            if len(data) >= Q:
                items.append((item_id, data))
                grams.append(qgrams(np.frombuffer(data, dtype=np.uint8)))
        if not items:
            return None
        length = np.array([len(t) for _, t in items])
        edits = np.minimum(length * EDIT_SHARE, (length + 1 - Q - LEAST_SHARED) / Q).clip(0).astype(int)
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        marks = np.zeros(1 << TABLE_BITS, dtype=bool)
        marks[_slot(every)] = True
        # the stretch of a passage with the fewest edits has at most its average number
        stretch = np.minimum(length, STRETCH)
        dense = stretch + 1 - Q - Q * (edits * stretch // length)
        return cls(items, every[order],
                   np.repeat(np.arange(len(items)), [len(g) for g in grams])[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order],
                   marks, edits, length + 1 - Q - Q * edits, int(max(dense.min(), 1)))

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, passage, first diagonal, last diagonal) of every retained band."""
        grams = qgrams(data)
        if not len(grams):
            return
        marked = self.marks[_slot(grams)]
        ends = bounds[1:, None] - np.arange(1, Q)[None, :]
        ends = ends[(ends >= 0) & (ends < len(grams))]
        marked[ends] = False
        count = np.concatenate([[0], np.cumsum(marked, dtype=np.int32)])
        span = STRETCH + STRETCH // 5
        # a position is kept if a stretch that starts at a marked position and holds it is dense
        at = np.flatnonzero(marked)
        full = count[np.minimum(at + span, len(grams))] - count[at] >= self.dense
        opened = np.bincount(at[full], minlength=len(grams) + 1)
        opened -= np.bincount(np.minimum(at[full] + span, len(grams)), minlength=len(grams) + 1)
        at = at[np.cumsum(opened)[at] > 0]
        if not len(at):
            return
        lo = np.searchsorted(self.grams, grams[at], "left")
        size = np.searchsorted(self.grams, grams[at], "right") - lo
        hit = np.repeat(lo, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        doc = np.searchsorted(bounds, at, "right") - 1
        item = self.item[hit]
        # diagonals from the document's start, moved to be never negative
        longest = max(len(t) for _, t in self.items)
        band = (np.repeat(at - bounds[doc] + longest, size) - self.place[hit]) // (self.edits[item] + 1)
        # document, passage and band as one number; the free last band keeps passages apart
        bands = int(np.diff(bounds).max()) + longest + 2
        key, shared = np.unique((np.repeat(doc, size) * len(self.items) + item) * bands + band,
                                return_counts=True)
        # a region's q-grams lie in one band or in it and the next
        upper = np.append(np.where(np.diff(key) == 1, shared[1:], 0), 0)
        pair = key // bands
        for i in np.flatnonzero(shared + upper >= self.needed[pair % len(self.items)]):
            d, t = divmod(int(pair[i]), len(self.items))
            b, step = int(key[i]) % bands, int(self.edits[t]) + 1
            yield d, t, b * step - longest, (b + 2) * step - 1 - longest

    def find(self, text: np.ndarray, item: int, low: int, high: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the passage in ``text`` on the given diagonals, or None."""
        passage = self.items[item][1]
        budget = int(self.edits[item])
        begin = max(low - budget, 0)
        region = text[begin:max(high + len(passage) + budget, 0)]
        exact = region.tobytes().find(passage)
        if exact >= 0:
            return 0, begin + exact, begin + exact + len(passage)
        if not budget or not within(passage, region.tobytes(), budget):
            return None
        return align(np.frombuffer(passage, np.uint8), region, budget, begin)


def within(passage: bytes, region: bytes, budget: int) -> bool:
    """Whether some part of the region is within the budget of edits of the whole passage.

    One column of the alignment is held as two bit sets, of the places where the
    number of edits grows and falls by one (Myers 1999), so a letter takes a few operations.
    """
    places: dict[int, int] = {}
    for i, letter in enumerate(passage):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(passage)) - 1, 1 << len(passage) - 1
    grows, falls, edits = every, 0, len(passage)
    for letter in region:
        same = places.get(letter, 0)
        down = same | falls
        level = ((same & grows) + grows ^ grows) | same
        more = falls | every & ~(level | grows)
        less = grows & level
        if more & last:
            edits += 1
        elif less & last:
            edits -= 1
            if edits <= budget:
                return True
        more <<= 1
        grows = every & (less << 1 | ~(down | more))
        falls = every & more & down
    return False


def align(passage: np.ndarray, region: np.ndarray, budget: int, begin: int) -> tuple[int, int, int] | None:
    """The best match of the whole passage with any part of the region, within the budget of edits."""
    # one number holds the edits and, below them, the negated start, so the nearest start wins ties
    unit = 1 << 32
    steps = np.arange(len(region) + 1, dtype=np.int64) * unit
    row = -np.arange(len(region) + 1, dtype=np.int64)
    for letter in passage:
        change = row[:-1] + np.where(region == letter, 0, unit)
        down = row + unit
        down[1:] = np.minimum(down[1:], change)
        row = np.minimum.accumulate(down - steps) + steps
    end = int(row.argmin())
    edits = -(-int(row[end]) // unit)
    if edits > budget:
        return None
    return edits, begin + edits * unit - int(row[end]), begin + end


def _search(index: PassageIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            data, offsets = byte_column(batch.column("text"))
            rows: dict[tuple[int, int, int], tuple[int, int, int]] = {}
            for first, last in chunks(offsets):
                part = offsets[first:last + 1] - offsets[first]
                text, bounds, origin = squeezed(data[offsets[first]:offsets[last]], part)
                for d, item, low, high in index.regions(text, bounds):
                    own = text[bounds[d]:bounds[d + 1]]
                    if match := index.find(own, item, low, high):
                        edits, start, end = match
                        back = origin[bounds[d]:bounds[d + 1]] - part[d]
                        key = (first + d, item)
                        found = (edits, int(back[start]), int(back[end - 1]) + 1)
                        rows[key] = min(rows.get(key, found), found)
            keys = list(rows)
            spans = [rows[k] for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d, _ in keys], pa.int64()),
                 pa.array([index.items[t][0] for _, t in keys], pa.int64()),
                 pa.array([s[0] for s in spans], pa.int32()),
                 pa.array([s[1] for s in spans], pa.int64()),
                 pa.array([s[2] for s in spans], pa.int64())],
                ["doc_id", "item_id", "edits", "start_byte", "end_byte"])
    return run


def _clean(index: PassageIndex):
    """Keeps the rows whose text holds no passage of the index."""
    search = _search(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.RecordBatch.from_arrays([pa.array(range(batch.num_rows), pa.int64()), batch.column("text")],
                                                ["doc_id", "text"])
            clean = np.ones(batch.num_rows, dtype=bool)
            for found in search(iter([places])):
                clean[found.column("doc_id").to_numpy()] = False
            yield batch.filter(pa.array(clean))
    return run


def _indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The passages in indexes of bounded size."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        if index := PassageIndex.build([tuple(r) for r in rows]):
            yield index


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage in it: doc_id, item_id, edits and the byte span."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found: list[DataFrame] = []
    for index in _indexes(benchmark):
        # each result is written before the next index is built, so the driver holds one at a time
        if found:
            found[-1] = written(found[-1], "leaks")
        found.append(documents.mapInArrow(_search(index), _SCHEMA))
    if not found:
        return documents.sparkSession.createDataFrame([], _SCHEMA)
    return reduce(DataFrame.union, found)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; every row is judged by itself, whatever its doc_id."""
    for index in _indexes(benchmark):
        documents = documents.mapInArrow(_clean(index), documents.schema)
    return documents
