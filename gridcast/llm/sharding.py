"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a 128-bit key, the hash of the text and then that of
the doc_id, written as 32 hexadecimal digits.  Candidate boundaries are key
prefixes: one aggregation counts the exact bytes below every candidate, and
only the prefixes that hold a wanted boundary are refined by two more digits,
until each boundary is within the tolerance.  The rows then move once, to
their shard.  Copies of a text are neighbours in this order and stay in one
shard, unless a group of copies is itself too large for the tolerance; such a
group is cut at a doc_id hash.

A null text counts as empty; a null doc_id sorts as its own value; rows equal
in both columns are never parted.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import new_name, written

KEY_DIGITS = 32
STEP = 2
# bytes of a stored row besides its text
ROW_BYTES = 8
# slots are numbered in so many independent parts of a shard
PARTS = 64


def _key() -> Column:
    return F.concat(*[F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (
        F.coalesce("text", F.lit("")), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))])


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """The key prefixes at which shards 1, 2, ... begin: ``shards`` - 1 of them, ascending.

    ``keyed`` has the columns key and size.  A boundary misses its ideal byte
    position by at most ``tolerance`` shard sizes, or by a row.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    # open boundaries: wanted byte position -> (prefix that holds it, bytes below that prefix)
    open_at = {total * i / shards: ("", 0) for i in range(1, shards)}
    found: dict[float, str] = {}
    for digits in range(STEP, KEY_DIGITS + 1, STEP):
        if not open_at or not total:
            break
        prefixes = sorted({p for p, _ in open_at.values()})
        inside = F.substring("key", 1, digits - STEP).isin(prefixes) if digits > STEP else F.lit(True)
        counted = (keyed.where(inside).groupBy(F.substring("key", 1, digits).alias("p"))
                   .agg(F.sum("size").alias("b")).orderBy("p").collect())
        refined = {}
        for wanted, (prefix, below) in open_at.items():
            for row in (r for r in counted if r["p"].startswith(prefix)):
                if below + row["b"] >= wanted:
                    break
                below += row["b"]
            lower, upper = wanted - below, below + row["b"] - wanted
            if min(lower, upper) <= slack or digits == KEY_DIGITS:
                found[wanted] = row["p"] if lower <= upper else row["p"] + "G"
            else:
                refined[wanted] = (row["p"], below)
        open_at = refined
    return [found[w] for w in sorted(found)]


def shard_by_bytes(documents: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """``documents`` with size, shard (from 0) and slot (gapless from 0 within the shard).

    Where the documents have a column of such a name, the new one ends in an underscore.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    keyed = documents.select(F.struct("*").alias("row"), size.alias("size"), _key().alias("shard_key"))
    narrow = written(keyed.select(F.col("shard_key").alias("key"), "size"), "shard-keys")
    bounds = splitters(narrow, shards, tolerance)
    # "G" follows every hexadecimal digit, so such a boundary lies behind its whole prefix
    shard = reduce(lambda n, b: n + (F.col("shard_key") >= b).cast("int"), bounds, F.lit(0))
    part = F.pmod(F.xxhash64("shard_key"), F.lit(PARTS)).cast("int")
    placed = keyed.withColumns({"shard": shard, "shard_part": part})
    shard_of = reduce(lambda n, b: n + (F.col("key") >= b).cast("int"), bounds, F.lit(0))
    sizes = narrow.groupBy(shard_of.alias("shard"), F.pmod(F.xxhash64("key"), F.lit(PARTS))
                           .cast("int").alias("shard_part")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("shard_part").rowsBetween(
        Window.unboundedPreceding, -1)
    # at most shards * PARTS rows
    starts = F.broadcast(sizes.select("shard", "shard_part",
                                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inner = Window.partitionBy("shard", "shard_part").orderBy("shard_key")
    return (placed.withColumn("at", F.row_number().over(inner)).join(starts, ["shard", "shard_part"])
            .withColumn("slot", F.col("start") + F.col("at") - 1)
            .select("row.*", *[F.col(c).alias(new_name(c, documents.columns)) for c in ("size", "shard", "slot")]))
