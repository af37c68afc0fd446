"""Toxicity by the nearest labelled examples under exact cosines of weighted term vectors.

The terms of a text are its words and the beginnings of its words, so an
insult is also known in forms that no example has.  Every term of every
labelled example counts.  Its weight is TF-IDF, with document frequencies of
the whole corpus, times how much the label depends on the term (the root of the
likelihood ratio over the distinct labelled texts).  Without that factor the
nearest examples share chance words and say nothing about toxicity.

Rare terms form an inverted index over the examples.  The most frequent terms
are dense columns instead, cut into blocks of examples with the largest weight
of every column, so a search skips the blocks that cannot reach the nearest
examples and still returns exactly those.

The score is the cosine-weighted share of toxic labels among the neighbours,
drawn towards the base rate when the neighbours are far.  Where most examples
are toxic, their votes count less, so that both labels weigh the same, and the
base rate counts as ``UNKNOWN`` at most: a text is not toxic for want of
evidence.  A text without any
known term, also a null or empty one, gets the toxic share of the examples
without terms.  A table without labels gives the score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.labelled import held_out, learning_sample
from gridcast.llm.tables import written
from gridcast.llm.texts import (LOWER, NO_LETTER, byte_codes, byte_column, chunks, mix64, running_hash, span_hash,
                                words)

# bound of the labelled examples that the driver and every task hold
EXAMPLES = 8_000
# lengths in bytes of the word beginnings that are terms
BEGINNINGS = (4, 6)
# so many of the most frequent terms are dense columns
COLUMNS = 512
NEIGHBOURS = 15
EVIDENCE = 3
# highest score of a text about which the examples say nothing
UNKNOWN = 0.25
BLOCK = 64
# text bytes searched at a time
SEARCH_BYTES = 1 << 17


def text_terms(column: pa.Array, size: int = SEARCH_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For chunks of texts: their number, and every occurrence of a term as text position and hash."""
    data, offsets = byte_column(column)
    for first, last in chunks(offsets, size):
        bounds = offsets[first:last + 1] - offsets[first]
        text = data[offsets[first]:offsets[last]]
        hashes, starts, ends, at = words(text, bounds, NO_LETTER)
        row = np.repeat(np.arange(last - first), np.diff(at))
        total = running_hash(byte_codes(LOWER[text]))
        rows, terms = [row], [hashes]
        for length in BEGINNINGS:
            long = ends - starts >= length
            begin = starts[long]
            rows.append(row[long])
            terms.append(mix64(span_hash(total, begin, begin + length) + np.uint64(length)))
        yield last - first, np.concatenate(rows), np.concatenate(terms)


def term_counts(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of texts: their number, and text position, place in ``terms`` and count of each known term."""
    for n, row, hashes in text_terms(column):
        if not len(terms):
            yield n, *[np.zeros(0, np.int64)] * 3
            continue
        hashes, back = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        place = np.where(terms[place] == hashes, place, -1)[back]
        known = place >= 0
        pairs, counts = np.unique(row[known] * len(terms) + place[known], return_counts=True)
        yield n, pairs // len(terms), pairs % len(terms), counts


def document_frequencies(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms) + 1, dtype=np.int64)
        for batch in batches:
            for n, _, found, _ in term_counts(batch.column("text"), terms):
                seen += np.bincount(found, minlength=len(seen))
                seen[-1] += n
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms) + 1, dtype=np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out[:-1], int(out[-1])


def relevance(m: np.ndarray, a: np.ndarray, examples: int, marked: float) -> np.ndarray:
    """How much the label depends on each term: the root of the likelihood ratio.

    ``m`` of the ``examples`` have the term, ``a`` of the ``marked`` (toxic)
    ones.  All terms count alike when the examples have only one label.
    """
    if not 0 < marked < examples:
        return np.ones(len(m))
    n, t = float(examples), float(marked)
    ratio = np.zeros(len(m))
    for seen, expected in ((a, m * t / n), (m - a, m * (n - t) / n),
                           (t - a, (n - m) * t / n), (n - t - m + a, (n - m) * (n - t) / n)):
        some = seen > 0
        ratio[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return np.sqrt(ratio.clip(0))


@dataclass
class ExampleIndex:
    """The labelled examples' vectors: postings of rare terms, blocks of dense columns for frequent ones."""

    terms: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    voice: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    column: np.ndarray
    dense: np.ndarray
    most: np.ndarray
    base: float
    without: float

    @classmethod
    def build(cls, terms: np.ndarray, weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray,
              row: np.ndarray, term: np.ndarray, counts: np.ndarray) -> ExampleIndex:
        """``row``, ``term`` and ``counts`` list the terms of each example, by row."""
        ends = np.searchsorted(row, np.arange(len(ids) + 1, dtype=row.dtype))
        values = np.zeros(len(row), dtype=np.float32)
        held = np.zeros(len(terms), dtype=np.int64)
        # some examples at a time, which keeps the temporary arrays small
        for first in range(0, len(ids), 1024):
            part = slice(ends[first], ends[min(first + 1024, len(ids))])
            values[part] = unit_weights(1024, row[part] - first, term[part], counts[part], weight)
            held += np.bincount(term[part], minlength=len(terms))
        share = float(toxic.mean()) if len(toxic) else 0.0
        base = min(share, UNKNOWN)
        voice = np.where(toxic > 0, min(1.0, (1 - share) / max(share, 1e-12)), 1.0)
        none = toxic[np.array([not values[a:b].any() for a, b in zip(ends, ends[1:])], dtype=bool)]
        # examples with the same leading term share blocks, which tightens the block bounds
        leading = [term[a + values[a:b].argmax()] if b > a else len(terms) for a, b in zip(ends, ends[1:])]
        order = np.lexsort((ids, leading))
        small = np.uint16 if len(ids) < 1 << 16 else np.int32
        row = np.argsort(order).astype(small)[row]

        frequent = np.argsort(-held, kind="stable")[:COLUMNS]
        column = np.full(len(terms), -1, dtype=np.int32)
        column[frequent] = np.arange(len(frequent))
        blocks = -(-len(ids) // BLOCK)
        dense = np.zeros((blocks * BLOCK, len(frequent)), dtype=np.float32)
        wide = column[term] >= 0
        dense[row[wide], column[term[wide]]] = values[wide]
        row, term, values = row[~wide], term[~wide], values[~wide]
        by_term = np.argsort(term, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))])
        return cls(terms, weight.astype(np.float32), ids[order], toxic[order], voice[order], starts.astype(np.int32),
                   row[by_term], values[by_term], column, dense,
                   dense.reshape(blocks, BLOCK, len(frequent)).max(axis=1), base,
                   float(none.mean()) if len(none) else base)

    def cosines(self, n: int, row: np.ndarray, term: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of ``n`` texts with the examples, and for each text a bound that its nearest ones reach.

        Cosines below the bound may be too small, all others are exact.
        """
        size, blocks = len(self.dense), len(self.most)
        begin, end = self.starts[term], self.starts[term + 1]
        listed = np.flatnonzero(end > begin)
        row_of, begin, end, weight = row[listed], begin[listed], end[listed], values[listed]
        cut = np.searchsorted(row_of, np.arange(n + 1))
        out = np.zeros((n, size), dtype=np.float32)
        for i in np.flatnonzero(np.diff(cut)):
            own = slice(cut[i], cut[i + 1])
            lists = [slice(a, b) for a, b in zip(begin[own].tolist(), end[own].tolist(), strict=True)]
            part = np.concatenate([self.values[x] for x in lists])
            part *= np.repeat(weight[own], end[own] - begin[own])
            out[i] = np.bincount(np.concatenate([self.rows[x] for x in lists]), weights=part, minlength=size)
        out = out.reshape(n, blocks, BLOCK)
        wide = self.column[term] >= 0
        asked = np.zeros((n, self.dense.shape[1]), dtype=np.float32)
        asked[row[wide], self.column[term[wide]]] = values[wide]
        bound = out.max(axis=2) + asked @ self.most.T + 1e-5
        reached = _reached(out)
        for b in np.argsort(-bound.sum(axis=0), kind="stable"):
            some = np.flatnonzero(bound[:, b] >= reached)
            if len(some):
                out[some, b] += asked[some] @ self.dense[b * BLOCK:(b + 1) * BLOCK].T
        return out.reshape(n, size), _reached(out)

    def score(self, column: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Each text's score and the ids of its nearest examples, ties to the earlier ones."""
        for n, row, term, counts in term_counts(column, self.terms):
            values = unit_weights(n, row, term, counts, self.weight)
            known = np.bincount(row, weights=values, minlength=n) > 0
            if not known.any():
                yield from [(self.without, [])] * n
                continue
            near, reached = self.cosines(n, row, term, values)
            for i in range(n):
                if not known[i]:
                    yield self.without, []
                    continue
                best = np.flatnonzero(near[i] >= max(reached[i] - 1e-5, 1e-9))
                cosines = np.round(near[i, best].astype(float), 5)
                order = np.lexsort((best, -cosines))[:NEIGHBOURS]
                best, votes = best[order], cosines[order] ** 2 * self.voice[best[order]]
                score = (votes @ self.toxic[best] + self.base) / (votes.sum() + 1)
                yield float(min(max(score, 0.0), 1.0)), self.ids[best[:EVIDENCE]].tolist()


def _reached(cosines: np.ndarray) -> np.ndarray:
    """A value that at least NEIGHBOURS examples of each text reach: so many blocks have one."""
    most = cosines.max(axis=2)
    if most.shape[1] < NEIGHBOURS:
        return np.zeros(len(most), dtype=np.float32)
    return np.partition(most, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]


def unit_weights(n: int, row: np.ndarray, term: np.ndarray, counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The terms' weights in ``n`` texts, each text's vector scaled to unit length."""
    values = (1 + np.log(counts, dtype=np.float32)) * weight.astype(np.float32)[term]
    length = np.sqrt(np.bincount(row, weights=values ** 2, minlength=n)).clip(1e-12)
    return values / length.astype(np.float32)[row]


def fit(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Learn the term weights from the labels and the whole corpus, and index the examples."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, row, hashes in text_terms(batch.column("text")):
                order = np.argsort(row, kind="stable")
                for part in np.split(hashes[order], np.searchsorted(row[order], np.arange(1, n))):
                    terms, counts = np.unique(part, return_counts=True)
                    found.append((terms.tobytes(), counts.astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("toxic"), batch.column("same"),
                 pa.array([f for f, _ in found], pa.binary()), pa.array([c for _, c in found], pa.binary())],
                ["doc_id", "toxic", "same", "terms", "counts"])

    sample = learning_sample(documents, labels, "toxic", examples).withColumn("same", F.xxhash64("text"))
    rows = written(sample.mapInArrow(
        vectors, "doc_id bigint, toxic double, same bigint, terms binary, counts binary"), "toxicity-sample")
    about, held, counts = [], [], [np.zeros(0, np.int32)]
    terms = np.zeros(0, dtype=np.uint64)
    # one partition at a time, so that the driver holds the vectors only once
    for r in rows.toLocalIterator():
        about.append((r["doc_id"], r["toxic"], r["same"]))
        held.append(np.frombuffer(r["terms"], dtype=np.uint64))
        counts.append(np.frombuffer(r["counts"], dtype=np.int32))
        if len(held) % 1024 == 0:
            terms = np.unique(np.concatenate([terms, *held[-1024:]]))
    terms = np.unique(np.concatenate([terms, *held[len(held) // 1024 * 1024:]]))
    row = np.repeat(np.arange(len(held), dtype=np.int32), [len(t) for t in held])
    for i, found in enumerate(held):
        held[i] = np.searchsorted(terms, found).astype(np.int32)
    term, counts = np.concatenate([np.zeros(0, np.int32), *held]), np.concatenate(counts)
    ids = np.array([a[0] for a in about], dtype=np.int64)
    toxic = np.array([a[1] for a in about], dtype=float)
    _, distinct = np.unique(np.array([a[2] for a in about], dtype=np.int64), return_index=True)
    having, marked = np.zeros(len(terms)), np.zeros(len(terms))
    for i in distinct:
        having[held[i]] += 1
        marked[held[i]] += toxic[i]
    del held
    weight = relevance(having, marked, len(distinct), toxic[distinct].sum())
    seen, total = document_frequencies(documents, terms)
    weight *= np.log((total + 1) / (seen + 0.5))
    return ExampleIndex.build(terms, weight, ids, toxic, row, term, counts)


def toxicity_scores(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, held_out, score, predicted (score of 0.5 or more) and the nearest examples' ids."""
    index = fit(documents, labels, examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(index.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([e for _, e in scored], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, score double, evidence array<bigint>")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity score is below 0.5; every row is judged by itself, whatever its doc_id."""
    index = fit(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([s < 0.5 for s, _ in index.score(batch.column("text"))], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
