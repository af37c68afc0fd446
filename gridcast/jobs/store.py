"""The clean store: latest publication of every period, merged in place by key.

The store is a Parquet table partitioned by the UTC settlement date of
``startTime``.  A merge touches only the dates present in the new rows: it
reads those partitions, resolves old and new rows with the same
latest-publication rule as the cleaning step and replaces just those
partitions, in a way that survives a stop at any moment and leaves readers
undisturbed.  The rule is a ``max`` over an ordering, so merging the same
rows twice, merging batches in any order or all at once give one table, and
a merge re-run after a stop ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.times import utc_date
from gridcast.operators.clean import LONG_COLUMNS, PERIOD_KEY, latest_publication
from gridcast.plans.checkpoint import materialize
from gridcast.plans.partitions import read_partitions, replace_partitions

STORE_SCHEMA = ("series string, kind string, area_id bigint, startTime timestamp, "
                "publishTime timestamp, value double, settlement_date date")
PARTITION = "settlement_date"


def _write(rows: DataFrame, path: str) -> None:
    dated = rows.withColumn("settlement_date", utc_date("startTime"))
    replace_partitions(dated.select(*[c.split(" ")[0] for c in STORE_SCHEMA.split(", ")]), path, PARTITION)


def build_store(long: DataFrame, path: str) -> None:
    """Create (or replace the dates of) the store from long feed rows."""
    _write(latest_publication(long), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored periods: series, kind, area_id, startTime, publishTime, value."""
    return read_partitions(spark, path, STORE_SCHEMA).select(
        "series", "kind", "area_id", "startTime", "publishTime", "value")


def merge_into_store(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Merge long rows into the store so the latest publication of every period wins."""
    # written once: the dates and the union then reuse it
    new = materialize(new_rows.select(*LONG_COLUMNS).where(F.col("startTime").isNotNull()))
    dates = new.select(utc_date("startTime").alias("settlement_date")).distinct()
    current = read_partitions(spark, path, STORE_SCHEMA)
    touched = current.join(dates, "settlement_date", "left_semi").select(*LONG_COLUMNS)
    _write(latest_publication(touched.unionByName(new), PERIOD_KEY), path)
