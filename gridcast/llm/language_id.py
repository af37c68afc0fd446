"""Language of a text by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram binds
the vectors of its letters, each rotated by its place, into one vector by
multiplication; word ends count as a letter.  A text is the bundle (the sum)
of its trigrams, a language the bundle of its example texts scaled to one
length, and a text gets the language with the largest cosine.

Letters are those of any alphabet, lower-cased.  A null text and one without
letters are ``und`` with score 0, as is every text when nothing was learned.
Equal cosines go to the language whose name sorts first.  Repeated rows and
rows with a null doc_id are judged like all others, and other columns of the
documents are not read.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import with_ids

DIMENSIONS = 1_024
# texts learned from per language; profiles hardly change beyond a few hundred
EXAMPLES = 400
UNKNOWN = "und"
# bounds of the arrays that a task holds at a time
TEXTS, LETTERS, GRAMS = 256, 1 << 18, 1 << 14


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


@lru_cache(maxsize=50_000)
def letter_vector(code: int) -> np.ndarray:
    """The random +1 and -1 of a code point, the same in every process; 0 is the word end."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _bundle(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its trigram vectors, all zeros without letters."""
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lower) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lower])
    codes = np.where(_is_letter()[codes], codes, 0)
    # one word end stays of each run of other characters
    stays = codes != 0
    stays[1:] |= codes[:-1] != 0
    stays[0] = True
    # owner[i] is the text of the character at i + 1, the middle of the trigram that begins at i
    owner = np.append(owner, 0)[np.flatnonzero(stays)[1:] - 1]
    codes = codes[stays]
    used = np.flatnonzero(np.bincount(codes))
    place = np.zeros(int(used[-1]) + 1, np.int64)
    place[used] = np.arange(len(used))
    codes, n = place[codes], len(used)
    third = np.stack([letter_vector(int(c)) for c in used])
    first, second = np.roll(third, 2, axis=1), np.roll(third, 1, axis=1)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(codes) - 2, LETTERS):
        part = codes[at:at + LETTERS + 2]
        inside = part[1:-1] != 0        # a trigram around a word end would join two words
        grams, gram = np.unique(((part[:-2] * n + part[1:-1]) * n + part[2:])[inside], return_inverse=True)
        row = owner[at:at + len(inside)][inside]
        for low in range(0, len(grams), GRAMS):
            some, own = grams[low:low + GRAMS], (gram >= low) & (gram < low + GRAMS)
            base, rows = row[0], row[-1] - row[0] + 1
            counts = np.bincount((row[own] - base) * len(some) + gram[own] - low, minlength=rows * len(some))
            vectors = first[some // (n * n)] * second[some // n % n] * third[some % n]
            out[base:base + rows] += counts.reshape(rows, -1).astype(np.float32) @ vectors.astype(np.float32)
    return out


def text_vectors(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of unit length, in the order of the texts; without letters a row is zero."""
    texts: list[str] = []
    size = 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if len(texts) == TEXTS or size >= LETTERS:
            yield _unit(_bundle(texts))
            texts, size = [], 0
    if texts:
        yield _unit(_bundle(texts))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def language_profiles(documents: DataFrame, examples: int = EXAMPLES) -> dict[str, np.ndarray]:
    """The unit vector of every language in ``lang``, from at most ``examples`` texts of each.

    The choice follows a hash of the doc_id.  The result has one vector per
    distinct language.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
              .select("lang", "doc_id").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= examples).select("doc_id").distinct())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for rows in text_vectors(batch.column("text")):
                for lang, row in zip(langs[at:], rows):
                    total[lang] += row
                at += len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()),
             pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "v"])

    known = documents.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sums = (with_ids(known, chosen, "doc_id").select("lang", "text")
            .mapInArrow(add, "lang string, v array<double>")
            .select("lang", F.posexplode("v").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x")))
    profiles: dict[str, np.ndarray] = {}
    for r in sums.collect():
        profiles.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["i"]] = r["x"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def predict_language(documents: DataFrame, learn_from: Column, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, lang_pred and score (the cosine, 0 to 1) of every document.

    ``learn_from`` marks the documents whose ``lang`` may be learned.
    """
    profiles = language_profiles(documents.where(learn_from), examples)
    names = np.array([*profiles, UNKNOWN], dtype=object)
    known = np.array(list(profiles.values()), dtype=np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [np.zeros(0, int)], [np.zeros(0)]
            for rows in text_vectors(batch.column("text")):
                near = np.full((len(rows), 1), -1.0) if not len(known) else rows @ known.T
                found = rows.any(axis=1) & (len(known) > 0)
                best.append(np.where(found, near.argmax(axis=1), len(known)))
                scores.append(np.where(found, near.max(axis=1).clip(0, 1), 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.concatenate(best)], pa.string()),
                 pa.array(np.concatenate(scores).astype(float))], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")
