"""Feeds that arrive as file streams: latest publication, day-ahead forecast, totals, counts, profile, accuracy.

Every job has the same two stages.

1. A Spark streaming aggregation keeps, in the checkpointed state store, the
   sum of the fuel rows of every supply publication and period.  In update
   mode each micro-batch emits the sums it changed.  Readings of single-row
   feeds need no state and join them as they are.  Of both, the latest
   publication of every period in the batch goes on.
2. ``foreachBatch`` merges those versions into a result table partitioned by
   settlement date, rewriting only the dates they touch.  A version replaces
   the stored row of its period when its publication is the same or later
   (a missing publication time counts as latest; of single readings with the
   same publication the largest stays), so rows of any lateness still land,
   and re-applying a batch after a restart changes nothing.

Progress lives in the checkpoint folder: a restarted query neither loses
nor repeats rows.  No watermark is set, because late rows of any delay must
still update their period; the state therefore grows with the number of
supply publications, which the RocksDB state store keeps on local disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.numeric import nan_to_null
from gridcast.functions.times import parse_utc, utc_date
from gridcast.operators import clean, dayahead, profile
from gridcast.plans.partitions import has_table, read_partitions, replace_partitions
from gridcast.session import configure
from gridcast.sources.tables import (FEED_TABLES, FEEDS_BY_TABLE, require_columns, table_glob)

_STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

LATEST_SCHEMA = ("series string, kind string, area_id bigint, startTime timestamp, "
                 "publishTime timestamp, value double, settlement_date date")
TOTALS_SCHEMA = ("area_id bigint, publishTime timestamp, startTime timestamp, value double, "
                 "n_rows bigint, settlement_date date")
COUNTS_SCHEMA = ("series string, kind string, area_id bigint, settlement_date date, "
                 "n_periods bigint, complete boolean")
SNAPSHOT_SCHEMA = ("series string, area_id bigint, startTime timestamp, publishTime timestamp, value double, "
                   "settlement_date date")
DAY_ERROR_SCHEMA = ("series string, area_id bigint, settlement_date date, n bigint, abs_error double, "
                    "error double")
REGION_SCHEMA = "series string, region string, n_areas bigint, n bigint, mae double, mean_error double"
PROFILE_SCHEMA = ("series string, area_id bigint, hour int, mean_actual double, "
                  "std_actual double, mean_forecast double, std_forecast double, std_diff double")


# ---- sources -----------------------------------------------------------------------------

def feed_streams(spark: SparkSession, source_dir: str, tables: Iterable[str] = FEED_TABLES,
                 max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Each raw feed table under ``source_dir`` read as a file stream.

    A table is ``<source_dir>/<table>.parquet``, either one file or a folder
    to which new part files are added.  The schema is taken from the files
    present at start, as streams require a declared schema.
    """
    configure(spark)
    streams = {}
    for name in tables:
        path = table_glob(source_dir, name)
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams[name] = reader.parquet(path)
    return streams


def stream_rows(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Long rows of all feed streams, fuel rows flagged as components of supply actual.

    Fuel rows need both times; single-row feeds keep every row with a startTime.
    """
    parts = []
    for name, df in streams.items():
        spec = FEEDS_BY_TABLE[name]
        require_columns(df, ["area_id", "publishTime", "startTime", spec.value_field], name)
        rows = df.select(
            F.lit(spec.series).alias("series"), F.lit(spec.kind).alias("kind"),
            F.col("area_id").cast("bigint").alias("area_id"),
            parse_utc("publishTime").alias("publishTime"),
            parse_utc("startTime").alias("startTime"),
            nan_to_null(spec.value_field).alias("value"),
            F.lit(spec.sum_components).alias("component"))
        keep = F.col("startTime").isNotNull()
        if spec.sum_components:
            keep = keep & F.col("publishTime").isNotNull() & F.col("area_id").isNotNull()
        parts.append(rows.where(keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_versions(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Readings of the feed streams by (period, publication): single ones as they arrive, fuel rows summed.

    Only the sums are stateful: each has all fuel rows seen so far.
    """
    columns = ["series", "kind", "area_id", "startTime", "publishTime", "value", "n_rows"]
    single = {n: df for n, df in streams.items() if not FEEDS_BY_TABLE[n].sum_components}
    summed = {n: df for n, df in streams.items() if n not in single}
    parts = []
    if single:
        parts.append(stream_rows(single).withColumn("n_rows", F.lit(1).cast("bigint")).select(*columns))
    if summed:
        parts.append(stream_rows(summed).groupBy(*columns[:5]).agg(
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
            F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---- result tables -----------------------------------------------------------------------

DATES = "settlement_date"
PROFILE_PARTS = 64


def upsert_by_date(spark: SparkSession, path: str, schema: str, batch: DataFrame,
                   key: Sequence[str], order: Callable[[], Column]) -> None:
    """Merge ``batch`` into the date-partitioned table at ``path`` by ``key``.

    ``batch`` has one row per key.  Stored rows of its dates compete with it;
    the row with the greatest ``order()`` wins, where ``order`` may use the
    column ``_incoming`` (1 for batch rows, 0 for stored ones).  Only the
    touched dates are rewritten.
    """
    cols = [f.split(" ")[0] for f in schema.split(", ")]
    incoming = batch.withColumn("settlement_date", utc_date("startTime")) \
                    .select(*cols).withColumn("_incoming", F.lit(1))
    merged = incoming
    if has_table(spark, path):
        dates = incoming.select("settlement_date").distinct()
        stored = read_partitions(spark, path, schema).join(dates, "settlement_date", "left_semi")
        merged = _greatest(stored.withColumn("_incoming", F.lit(0)).unionByName(incoming), key, order())
    replace_partitions(merged.select(*cols), path, DATES)


def _greatest(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` of every key."""
    others = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(order.alias("_o"), *others)).alias("_b"))
    return best.select(*key, *[F.col(f"_b.{c}").alias(c) for c in others])


def _publication_order() -> Column:
    # later publication wins, a missing one counts as latest; of equal ones the incoming sum or the largest reading
    pub, value = F.col("publishTime"), F.col("value")
    summed = reduce(Column.__or__, [(F.col("series") == f.series) & (F.col("kind") == f.kind)
                                    for f in FEEDS_BY_TABLE.values() if f.sum_components])
    return F.struct(pub.isNull(), pub, F.when(summed, F.col("_incoming")), value.isNotNull(), value)


def _incoming_order() -> Column:
    return F.col("_incoming")


def newest(versions: DataFrame) -> DataFrame:
    """The latest publication of every period in a batch of versions."""
    return clean.latest_publication(versions)


def merge_latest(spark: SparkSession, path: str, versions: DataFrame) -> None:
    """Apply the :func:`newest` versions of a batch to the latest-publication table at ``path``."""
    upsert_by_date(spark, path, LATEST_SCHEMA,
                   versions.select(*clean.LONG_COLUMNS), clean.PERIOD_KEY, _publication_order)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, LATEST_SCHEMA).select(
        "series", "kind", "area_id", "startTime", "publishTime", "value")


# ---- jobs --------------------------------------------------------------------------------

def _persisted(sink: Callable[[DataFrame, int], None],
               pick: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Run ``sink`` on what ``pick`` takes from a micro-batch, cached as it is read more than once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # the added column drops the sort order of a sorted aggregation, which Spark cannot rebind in a cached batch
        held = pick(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            sink(held, batch_id)
        finally:
            held.unpersist()
    return run


def _start(spark: SparkSession, df: DataFrame, sink: Callable[[DataFrame, int], None],
           checkpoint: str, available_now: bool,
           pick: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    if spark.conf.get(_STATE_STORE[0], None) is None:
        spark.conf.set(*_STATE_STORE)
    writer = (df.writeStream.outputMode("update").foreachBatch(_persisted(sink, pick))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_publication(spark: SparkSession, streams: Mapping[str, DataFrame], out: str,
                             checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to the latest publication of every period of the streamed feeds."""
    versions = period_versions(streams)
    return _start(spark, versions, lambda batch, _id: merge_latest(spark, out, batch),
                  checkpoint, available_now, newest)


def start_supply_totals(spark: SparkSession, fuel: DataFrame, out: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to supply actual per (area, publication, period) of the fuel stream."""
    versions = period_versions({"fuel_generation": fuel})
    totals = versions.select("area_id", "publishTime", "startTime", "value", "n_rows")

    def sink(batch: DataFrame, _id: int) -> None:
        upsert_by_date(spark, out, TOTALS_SCHEMA, batch,
                       ("area_id", "publishTime", "startTime"), _incoming_order)
    return _start(spark, totals, sink, checkpoint, available_now)


def start_day_counts(spark: SparkSession, streams: Mapping[str, DataFrame], out: str,
                     checkpoint: str, allowed: Sequence[int] = clean.ALLOWED_DAY_COUNTS,
                     available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to the distinct-period count of every feed day seen so far."""
    periods = (stream_rows(streams).select("series", "kind", "area_id", "startTime")
               .dropDuplicates(["series", "kind", "area_id", "startTime"]))
    counts = periods.groupBy("series", "kind", "area_id",
                             utc_date("startTime").alias("settlement_date")) \
                    .agg(F.count(F.lit(1)).alias("n_periods"))

    def sink(batch: DataFrame, _id: int) -> None:
        rows = batch.select(
            "series", "kind", "area_id", "n_periods",
            F.col("n_periods").isin(list(allowed)).alias("complete"),
            # upsert_by_date partitions on the date of startTime
            F.to_timestamp("settlement_date").alias("startTime"))
        upsert_by_date(spark, out, COUNTS_SCHEMA + ", startTime timestamp", rows,
                       ("series", "kind", "area_id", "settlement_date"), _incoming_order)
    return _start(spark, counts, sink, checkpoint, available_now)


def read_day_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, COUNTS_SCHEMA).select(
        "series", "kind", "area_id", "settlement_date", "n_periods", "complete")


def refresh_hourly_profile(spark: SparkSession, latest_path: str, profile_path: str,
                           touched: DataFrame) -> None:
    """Recompute the hourly profile of the (series, area) pairs in ``touched``.

    The pairs are dealt into ``PROFILE_PARTS`` partitions, of which only those
    with touched pairs are rewritten: other pairs' rows are kept and the touched
    pairs' rows recomputed from their latest readings.
    """
    pairs = touched.select("series", "area_id").distinct()
    latest = read_latest(spark, latest_path).join(pairs, ["series", "area_id"], "left_semi")
    fresh = profile.hourly_profile(clean.pivot_wide(latest)).select(
        *[f.split(" ")[0] for f in PROFILE_SCHEMA.split(", ")])
    fresh = fresh.withColumn("hour", F.col("hour").cast("int"))
    part = F.pmod(F.xxhash64("series", "area_id"), F.lit(PROFILE_PARTS)).cast("int")
    fresh = fresh.withColumn("part", part)
    schema = PROFILE_SCHEMA + ", part int"
    if has_table(spark, profile_path):
        kept = (read_partitions(spark, profile_path, schema)
                .join(pairs.select(part.alias("part")).distinct(), "part", "left_semi")
                .join(pairs, ["series", "area_id"], "left_anti"))
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    replace_partitions(fresh, profile_path, "part")


def start_hourly_profile(spark: SparkSession, streams: Mapping[str, DataFrame], out: str,
                         latest_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to the hourly profile of the latest readings of the streamed feeds."""
    versions = period_versions(streams)

    def sink(batch: DataFrame, _id: int) -> None:
        merge_latest(spark, latest_path, batch)
        refresh_hourly_profile(spark, latest_path, out, batch)
    return _start(spark, versions, sink, checkpoint, available_now, newest)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, PROFILE_SCHEMA).drop("part")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, TOTALS_SCHEMA).select(
        "area_id", "publishTime", "startTime", "value", "n_rows")


def start_day_ahead_snapshot(spark: SparkSession, streams: Mapping[str, DataFrame], out: str,
                             checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to the day-ahead forecast of every period of the streamed forecasts.

    The state holds one forecast per period, however often it is published.
    """
    best = dayahead.day_ahead_snapshot(stream_rows(streams))

    def sink(batch: DataFrame, _id: int) -> None:
        upsert_by_date(spark, out, SNAPSHOT_SCHEMA, batch, ("series", "area_id", "startTime"), _incoming_order)
    return _start(spark, best, sink, checkpoint, available_now)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, SNAPSHOT_SCHEMA).select(
        "series", "area_id", "startTime", "publishTime", "value")


def refresh_day_errors(spark: SparkSession, periods: str, dates: DataFrame | None = None) -> None:
    """Compute the forecast errors of every pair and date again, or only those of ``dates``.

    A date's sums are replaced as a whole.  A revised actual therefore takes
    back its old error, and repeating a batch after a restart counts nothing twice.
    Dates whose pairs have all gone keep rows with ``n`` = 0.
    """
    actual, forecast = (read_partitions(spark, f"{periods}/{kind}", LATEST_SCHEMA) for kind in ("actual", "forecast"))
    if dates is not None:
        actual, forecast = (t.join(dates, "settlement_date", "left_semi") for t in (actual, forecast))
    period = ["settlement_date", "series", "area_id", "startTime"]
    error = F.col("value") - F.col("expected")
    sums = (actual.join(forecast.select(*period, F.col("value").alias("expected")), period, "left")
            .groupBy("series", "area_id", "settlement_date")
            .agg(F.count(error).alias("n"), F.sum(F.abs(error)).alias("abs_error"), F.sum(error).alias("error")))
    replace_partitions(sums, f"{periods}/errors", DATES)


def write_region_accuracy(spark: SparkSession, periods: str, areas: DataFrame, out: str) -> None:
    """Add up the areas' day sums by region and replace the table at ``out``."""
    days = read_partitions(spark, f"{periods}/errors", DAY_ERROR_SCHEMA).where("n > 0")
    by_area = days.groupBy("series", "area_id").agg(*[F.sum(c).alias(c) for c in ("n", "abs_error", "error")])
    regions = by_area.join(areas.select("area_id", "region"), "area_id").groupBy("series", "region").agg(
        F.count_distinct("area_id").alias("n_areas"), F.sum("n").alias("n"),
        (F.sum("abs_error") / F.sum("n")).alias("mae"), (F.sum("error") / F.sum("n")).alias("mean_error"))
    replace_partitions(regions, out, "series", whole=True)


def start_region_accuracy(spark: SparkSession, actuals: Mapping[str, DataFrame], forecasts: DataFrame,
                          areas: DataFrame, out: str, periods: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Keep ``out`` equal to the forecast error per region while actuals stream in.

    ``forecasts`` (long rows) and ``areas`` are read whole at every start.
    ``periods`` is the job's own folder: the latest actuals and forecasts and
    the error sums per area and date, of which a batch renews the dates it touches.
    """
    latest = clean.latest_publication(forecasts.where("startTime IS NOT NULL"))
    replace_partitions(latest.withColumn("settlement_date", utc_date("startTime")), f"{periods}/forecast", DATES,
                       whole=True)
    if has_table(spark, f"{periods}/actual"):
        refresh_day_errors(spark, periods)
        write_region_accuracy(spark, periods, areas, out)

    def sink(batch: DataFrame, _id: int) -> None:
        merge_latest(spark, f"{periods}/actual", batch)
        refresh_day_errors(spark, periods, batch.select(utc_date("startTime").alias("settlement_date")).distinct())
        write_region_accuracy(spark, periods, areas, out)
    return _start(spark, period_versions(actuals), sink, checkpoint, available_now, newest)


def read_region_accuracy(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, REGION_SCHEMA).select(
        "series", "region", "n_areas", "n", "mae", "mean_error")
