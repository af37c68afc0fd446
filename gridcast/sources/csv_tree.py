"""Feeds kept as CSV files in a ``<series>/<kind>/data.csv`` folder tree.

Each (series, kind) folder holds one CSV data set with a header and the
columns publishTime, startTime, value and area_id.  A scan reads all present
folders in one job and labels every row with the series and kind of its
path; the header of every file is checked against the expected columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import parse_reading
from gridcast.functions.times import parse_utc
from gridcast.operators.clean import KINDS
from gridcast.plans.checkpoint import materialize
from gridcast.sources.tables import path_exists

SERIES = ("demand", "supply")
CSV_COLUMNS = ("publishTime", "startTime", "value", "area_id")
# times in the tree: UTC with milliseconds, e.g. 2025-11-10T00:30:00.000Z
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_TEXT_SCHEMA = "publishTime string, startTime string, value string, area_id string"


class MissingFeedFilesError(FileNotFoundError):
    """No feed file exists under the tree's base folder."""


def _leaf(base: str, series: str, kind: str) -> str:
    return f"{base.rstrip('/')}/{series}/{kind}/data.csv"


def write_csv_tree(long: DataFrame, base: str) -> list[tuple[str, str]]:
    """Write long feed rows as one CSV data set per present (series, kind); returns them.

    An existing data set is left alone and the write fails, so a tree is never replaced.
    """
    rows = materialize(long.select("series", "kind", *CSV_COLUMNS))
    present = [(r["series"], r["kind"]) for r in rows.select("series", "kind").distinct().collect()]
    for series, kind in present:
        part = rows.where((F.col("series") == series) & (F.col("kind") == kind))
        (part.select(F.date_format("publishTime", CSV_TIME).alias("publishTime"),
                     F.date_format("startTime", CSV_TIME).alias("startTime"),
                     "value", "area_id")
         .write.mode("errorifexists").option("header", True).csv(_leaf(base, series, kind)))
    return present


def scan_csv_tree(spark: SparkSession, base: str) -> DataFrame:
    """All feed rows under ``base`` with series and kind taken from each file's path.

    Fails when no (series, kind) folder exists, or when a file's header does
    not carry the expected columns (for instance lacks ``value``).
    """
    leaves = [(s, k, _leaf(base, s, k)) for s in SERIES for k in KINDS]
    present = [(s, k, p) for s, k, p in leaves if path_exists(spark, p)]
    if not present:
        raise MissingFeedFilesError(f"no feed CSV under {base}")
    reader = (spark.read.schema(_TEXT_SCHEMA).option("header", True)
              .option("enforceSchema", False).option("mode", "FAILFAST"))
    # one source per folder makes its labels constants instead of a search in every row's path
    return reduce(DataFrame.unionByName, [reader.csv(path).select(
        F.lit(series).alias("series"), F.lit(kind).alias("kind"),
        F.col("area_id").try_cast("bigint").alias("area_id"),
        parse_utc("publishTime").alias("publishTime"),
        parse_utc("startTime").alias("startTime"),
        parse_reading("value").alias("value"),
    ) for series, kind, path in present])
