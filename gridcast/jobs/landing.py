"""Landing backfilled feeds as Parquet and CSV, one folder per feed and request day.

Each feed (``<series>_<kind>``) is written under ``<out>/parquet/feed=<name>/
request_day=<day>/`` and the same rows as CSV with a header under
``<out>/csv/...``.  Writes use dynamic partition overwrite, so re-landing a
day replaces exactly that day.  Days are landed in batches and each finished
batch is recorded in ``<out>/_landed`` with a mark of the responses it was made
from.  A later run lands the days that are not recorded with the responses they
have now, so a stopped backfill resumes and a late response lands its day again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.functions.times import parse_utc
from gridcast.operators.backfill import FEED_COLUMNS, backfill_feeds

LANDED = "_landed"
# times in the CSV copy: UTC with milliseconds, e.g. 2025-11-10T00:30:00.000Z
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# request days landed per batch: the unit a stopped backfill resumes from
DAY_BATCH = 31
LANDED_SCHEMA = "request_day date, responses bigint, mark bigint, landed_at timestamp"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def landed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last landing of every request day in ``out_dir``: request_day, responses and mark."""
    try:
        rows = spark.read.schema(LANDED_SCHEMA).parquet(_join(out_dir, LANDED))
    except AnalysisException:
        return spark.createDataFrame([], "request_day date, responses bigint, mark bigint")
    return rows.groupBy("request_day").agg(
        F.max_by(F.struct("responses", "mark"), "landed_at").alias("last")).select(
        "request_day", "last.responses", "last.mark")


def _write_day_batch(feeds: DataFrame, days: DataFrame, out_dir: str) -> None:
    rows = feeds.withColumn("feed", F.concat_ws("_", "series", "kind"))
    cols = [c for c in FEED_COLUMNS if c != "request_day"]
    parquet_dir, csv_dir = _join(out_dir, "parquet"), _join(out_dir, "csv")
    (rows.hint("rebalance", "feed", "request_day").select("feed", "request_day", *cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "request_day").parquet(parquet_dir))
    # the CSV copy is made from the Parquet just written instead of recomputing the feeds
    written = rows.sparkSession.read.parquet(parquet_dir).join(days, "request_day", "left_semi")
    (written.select("feed", "request_day", *cols)
     .withColumn("startTime", F.date_format("startTime", CSV_TIME))
     .withColumn("publishTime", F.date_format("publishTime", CSV_TIME))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy("feed", "request_day").csv(csv_dir))


def land_backfill(spark: SparkSession, payloads: DataFrame, datasets: DataFrame, out_dir: str,
                  resume: bool = True, days_per_batch: int = DAY_BATCH) -> list:
    """Land the backfilled feeds of ``payloads`` into ``out_dir``; returns the days landed now.

    With ``resume`` the days last landed from the same responses are skipped; without
    it every day present in the payloads is written again (overwriting).
    """
    pending = payloads.groupBy("request_day").agg(
        F.count("*").alias("responses"),
        F.sum(F.pmod(F.xxhash64("payload_id", "body"), F.lit(1 << 31))).alias("mark"))
    if resume:
        pending = pending.join(landed_days(spark, out_dir), ["request_day", "responses", "mark"], "left_anti")
    days = sorted(tuple(r) for r in pending.collect())
    done = []
    for i in range(0, len(days), days_per_batch):
        batch = days[i:i + days_per_batch]
        batch_df = spark.createDataFrame(batch, "request_day date, responses bigint, mark bigint")
        chosen = payloads.join(batch_df, "request_day", "left_semi")
        feeds = backfill_feeds(chosen, datasets)
        _write_day_batch(feeds, batch_df, out_dir)
        batch_df.withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(
            _join(out_dir, LANDED))
        done.extend(day for day, _, _ in batch)
    return done


FEED_SCHEMA = ("feed string, request_day date, series string, kind string, area_id bigint, "
               "startTime timestamp, publishTime timestamp, value double")


def read_landed(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                feeds: Iterable[str] | None = None) -> DataFrame:
    """The landed feeds in ``FEED_COLUMNS`` order (Parquet, or the CSV copy)."""
    base = _join(out_dir, fmt)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("basePath", base)
               .schema("series string, kind string, area_id bigint, startTime string, "
                       "publishTime string, value double, feed string, request_day date")
               .csv(base))
        raw = raw.withColumn("startTime", parse_utc("startTime")) \
                 .withColumn("publishTime", parse_utc("publishTime"))
    else:
        raw = spark.read.schema(FEED_SCHEMA).option("basePath", base).parquet(base)
    if feeds is not None:
        raw = raw.where(F.col("feed").isin(list(feeds)))
    return raw.select(*FEED_COLUMNS)
