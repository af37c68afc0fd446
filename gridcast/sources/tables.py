"""Reading the raw feed tables and guarding their columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import configure


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed table maps onto the long (series, kind, value) form."""

    table: str
    series: str
    kind: str
    value_field: str
    sum_components: bool = False


# The four raw feeds: table name, series, kind, the record field holding the
# reading, and whether the reading is the sum of per-fuel rows.
RAW_FEEDS: tuple[FeedSpec, ...] = (
    FeedSpec("demand_forecast_history", "demand", "forecast", "nationalDemand"),
    FeedSpec("indicated_forecast_history", "supply", "forecast", "indicatedGeneration"),
    FeedSpec("demand_outturn", "demand", "actual", "initialTransmissionSystemDemandOutturn"),
    FeedSpec("fuel_generation", "supply", "actual", "generation", sum_components=True),
)

FEED_TABLES = tuple(f.table for f in RAW_FEEDS)
FEEDS_BY_TABLE = {f.table: f for f in RAW_FEEDS}


class MissingColumnsError(ValueError):
    """A table lacks a column an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required column(s): {', '.join(missing)}")
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def read_feeds(spark: SparkSession, base_dir: str,
               tables: Iterable[str] = FEED_TABLES) -> dict[str, DataFrame]:
    """The raw feed tables stored as ``<base_dir>/<table>.parquet``."""
    return read_tables(spark, base_dir, tables)


def feeds_subset(tables: Mapping[str, DataFrame], names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: tables[n] for n in names if n in tables}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_glob(base_dir: str, name: str) -> str:
    """A path matching table ``name`` stored as one file or as a folder of part files.

    File stream sources need a folder or a glob; the glob form covers both layouts.
    """
    return f"{base_dir.rstrip('/')}/{{{name}}}.parquet"
