"""Shared plan helpers: written intermediate tables, checked broadcasts, connected groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import scratch_path

# An id set is broadcast only up to this many 8-byte ids (about 50 MB as a hash table).
BROADCAST_IDS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and return it re-read.

    The result depends on no executor and is computed once however often it is used.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_name(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores behind it as keep it apart from ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The rows whose ``on`` is among the distinct ``ids``, both columns named ``on``.

    Up to ``BROADCAST_IDS`` ids are broadcast, so wide rows stay where they
    are; more ids take a shuffled join.
    """
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids.hint("merge"), on, "left_semi")


def running_sums(rows: DataFrame, group: Sequence[str], order: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``rows`` with each column of ``sums`` replaced by its sum over the group up to and with the row.

    The rows of a group follow ``order``, nulls first.  They are cut into
    ranges, so a group of any size is spread over many tasks: every range adds
    up by itself, and then starts from the totals of the ranges before it.
    """
    spread = rows.repartitionByRange(*group, *order).withColumn("range_no", F.spark_partition_id())
    placed = written(spread, "ranges")
    inner = Window.partitionBy("range_no", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range_no", *group).agg(*[F.sum(c).alias(c) for c in sums])
    # a range continues one group at most, so there are no more of these rows than ranges
    starts = totals.select("range_no", *group, *[F.sum(c).over(before).alias(f"{c}_before") for c in sums]) \
                   .where(F.col(f"{sums[0]}_before").isNotNull()).withColumnsRenamed({g: f"{g}_group" for g in group})
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_group"))
    own = placed.withColumns({c: F.sum(c).over(inner) for c in sums})
    return own.join(F.broadcast(starts.withColumnRenamed("range_no", "range_at")),
                    (F.col("range_no") == F.col("range_at")) & same, "left").select(
        *[(F.col(c) + F.coalesce(F.col(f"{c}_before"), F.lit(0))).alias(c) if c in sums else F.col(c)
          for c in rows.columns])


def connected(links: DataFrame) -> DataFrame:
    """The connected groups of an undirected graph: node, component (its smallest node).

    ``links`` has two bigint columns.  Every round points each node's
    neighbours at the smallest node known nearby (alternating over larger and
    over smaller neighbours), which ends in stars after a number of rounds
    logarithmic in the longest chain.  Nodes without links are absent.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
                    .where("v <> u").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"),
                          F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")).alias("h")).first()
        if (state["n"], state["h"]) == before or not state["n"]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select("u", "u").distinct())
        before = (state["n"], state["h"])
        both = edges.union(edges.select(F.col("u"), F.col("v")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        larger = (both.join(low, "v").where("u > v")
                  .select(F.col("u").alias("v"), F.col("m").alias("u")).distinct())
        low = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = larger.join(low, "v").select(F.explode(F.array(
            F.struct(F.col("u").alias("v"), F.col("m").alias("u")),
            F.struct(F.col("v"), F.col("m").alias("u")))).alias("e")).select("e.*")
        edges = written(smaller.where("v <> u").distinct(), "links")
