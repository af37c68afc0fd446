"""Streamed feeds arriving in several batches end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from gridcast.operators import clean, dayahead, profile
from gridcast.sources.tables import FEED_TABLES, FEEDS_BY_TABLE, read_feeds
from gridcast.streaming import feeds

FORECASTS = ("demand_forecast_history", "indicated_forecast_history")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(spark, small_dir, target, parts=3):
    """Copy every feed table into ``target`` as a folder of ``parts`` files."""
    for name, df in read_feeds(spark, small_dir).items():
        df.repartition(parts).write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))


@pytest.fixture(scope="module")
def source(spark, small_dir, scratch_dir):
    target = os.path.join(scratch_dir, "stream-source")
    _split(spark, small_dir, target)
    return target


@pytest.fixture(scope="module")
def long(spark, small_dir):
    return clean.normalize_feed(read_feeds(spark, small_dir))


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def test_latest_publication_in_batches(spark, source, long, scratch_dir):
    out, ck = os.path.join(scratch_dir, "s-latest"), os.path.join(scratch_dir, "s-latest-ck")
    streams = feeds.feed_streams(spark, source, max_files_per_trigger=1)
    _drain(feeds.start_latest_publication(spark, streams, out, ck, available_now=True))
    assert _same(feeds.read_latest(spark, out), clean.latest_publication(long))


def test_only_fuel_sums_are_kept_as_state(spark, source, scratch_dir):
    kept = {}
    for table in ("demand_forecast_history", "fuel_generation"):
        out, ck = os.path.join(scratch_dir, f"s-state-{table}"), os.path.join(scratch_dir, f"s-state-{table}-ck")
        _drain(feeds.start_latest_publication(spark, feeds.feed_streams(spark, source, [table]), out, ck,
                                              available_now=True))
        kept[table] = os.path.exists(os.path.join(ck, "state"))
    assert kept == {"demand_forecast_history": False, "fuel_generation": True}


def test_equal_publications_of_one_period(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "s-equal-src"), os.path.join(scratch_dir, "s-equal")
    start, published = "2025-01-02T10:00:00Z", "2025-01-02T11:00:00Z"
    got = []
    # a reading keeps its largest value; a sum follows its rows, also downwards
    for reading, fuel in ((5.0, 7.0), (3.0, -2.0), (None, None)):
        for table, value in (("demand_outturn", reading), ("fuel_generation", fuel)):
            _publications(spark, [(1, published, start, value)], f"{src}/{table}.parquet",
                          FEEDS_BY_TABLE[table].value_field)
        streams = feeds.feed_streams(spark, src, ["demand_outturn", "fuel_generation"])
        _drain(feeds.start_latest_publication(spark, streams, out, f"{out}-ck", available_now=True))
        got.append({r["series"]: r["value"] for r in feeds.read_latest(spark, out).collect()})
    assert got == [{"demand": 5.0, "supply": 7.0}, {"demand": 5.0, "supply": 5.0}, {"demand": 5.0, "supply": 5.0}]


def test_restart_neither_loses_nor_repeats(spark, small_dir, long, scratch_dir):
    src = os.path.join(scratch_dir, "s-restart-src")
    out, ck = os.path.join(scratch_dir, "s-restart"), os.path.join(scratch_dir, "s-restart-ck")
    tables = read_feeds(spark, small_dir)
    halves = {n: df.randomSplit([0.5, 0.5], seed=7) for n, df in tables.items()}
    for n, (first, _) in halves.items():
        first.write.mode("overwrite").parquet(os.path.join(src, f"{n}.parquet"))
    _drain(feeds.start_latest_publication(spark, feeds.feed_streams(spark, src), out, ck,
                                          available_now=True))
    for n, (_, second) in halves.items():
        second.write.mode("append").parquet(os.path.join(src, f"{n}.parquet"))
    _drain(feeds.start_latest_publication(spark, feeds.feed_streams(spark, src), out, ck,
                                          available_now=True))
    # a third run finds nothing new and changes nothing
    _drain(feeds.start_latest_publication(spark, feeds.feed_streams(spark, src), out, ck,
                                          available_now=True))
    assert _same(feeds.read_latest(spark, out), clean.latest_publication(long))


def test_supply_totals_in_batches(spark, source, small_dir, scratch_dir):
    out, ck = os.path.join(scratch_dir, "s-totals"), os.path.join(scratch_dir, "s-totals-ck")
    fuel = feeds.feed_streams(spark, source, ["fuel_generation"], max_files_per_trigger=1)
    _drain(feeds.start_supply_totals(spark, fuel["fuel_generation"], out, ck, available_now=True))
    want = clean.sum_components(read_feeds(spark, small_dir, ["fuel_generation"])["fuel_generation"])
    assert _same(feeds.read_totals(spark, out), want.select(
        "area_id", "publishTime", "startTime", "value", "n_rows"))


def test_day_counts_and_hourly_profile(spark, source, long, scratch_dir):
    streams = feeds.feed_streams(spark, source, FEED_TABLES, max_files_per_trigger=2)
    out, ck = os.path.join(scratch_dir, "s-days"), os.path.join(scratch_dir, "s-days-ck")
    _drain(feeds.start_day_counts(spark, streams, out, ck, available_now=True))
    counts = {(r["series"], r["kind"], r["area_id"], r["settlement_date"]): r["n_periods"]
              for r in feeds.read_day_counts(spark, out).collect()}
    want = (long.where("startTime IS NOT NULL")
            .selectExpr("series", "kind", "area_id", "to_date(startTime) AS d", "startTime")
            .groupBy("series", "kind", "area_id", "d").agg(F.count_distinct("startTime")))
    assert counts == {(r[0], r[1], r[2], r[3]): r[4] for r in want.collect()}

    streams = feeds.feed_streams(spark, source, FEED_TABLES, max_files_per_trigger=1)
    out, ck = os.path.join(scratch_dir, "s-hourly"), os.path.join(scratch_dir, "s-hourly-ck")
    _drain(feeds.start_hourly_profile(spark, streams, out, out + "-latest", ck,
                                      available_now=True))
    got = {(r["series"], r["area_id"], r["hour"]): r for r in feeds.read_profile(spark, out).collect()}
    batch = profile.hourly_profile(clean.aligned_series(long)).collect()
    assert len(got) == len(batch)
    for r in batch:
        g = got[(r["series"], r["area_id"], r["hour"])]
        for c in ("mean_actual", "std_actual", "mean_forecast", "std_forecast"):
            assert (g[c] is None and r[c] is None) or abs(g[c] - r[c]) <= 1e-6 * max(1.0, abs(r[c]))


def test_day_ahead_forecast_in_batches(spark, source, long, scratch_dir):
    out, ck = os.path.join(scratch_dir, "s-ahead"), os.path.join(scratch_dir, "s-ahead-ck")
    streams = feeds.feed_streams(spark, source, FORECASTS, max_files_per_trigger=1)
    _drain(feeds.start_day_ahead_snapshot(spark, streams, out, ck, available_now=True))
    assert _same(feeds.read_snapshot(spark, out), dayahead.day_ahead_snapshot(long))


def _publications(spark, rows, folder, value):
    spark.createDataFrame(rows, f"area_id bigint, publishTime string, startTime string, {value} double") \
         .write.mode("append").parquet(folder)


def test_late_and_repeated_forecasts(spark, scratch_dir):
    src, table = os.path.join(scratch_dir, "s-late-src"), "demand_forecast_history"
    out, ck = os.path.join(scratch_dir, "s-late"), os.path.join(scratch_dir, "s-late-ck")
    start = "2025-01-02T10:00:00Z"
    batches = [[(1, "2025-01-01T12:00:00Z", start, 5.0)],
               # published on the day itself, earlier than the known one, and once more the known one
               [(1, "2025-01-02T00:00:00Z", start, 9.0), (1, "2025-01-01T08:00:00Z", start, 8.0),
                (1, "2025-01-01T12:00:00Z", start, 5.0), (2, None, start, 1.0)],
               [(1, "2025-01-01T23:59:59Z", start, None)]]
    got = []
    for rows in batches:
        _publications(spark, rows, f"{src}/{table}.parquet", FEEDS_BY_TABLE[table].value_field)
        _drain(feeds.start_day_ahead_snapshot(spark, feeds.feed_streams(spark, src, [table]), out, ck,
                                              available_now=True))
        got.append([(r["area_id"], r["value"]) for r in feeds.read_snapshot(spark, out).collect()])
    assert got == [[(1, 5.0)], [(1, 5.0)], [(1, None)]]


def test_region_accuracy_takes_back_revised_actuals(spark, scratch_dir):
    src, base = os.path.join(scratch_dir, "s-region-src"), os.path.join(scratch_dir, "s-region")
    table = "demand_outturn"
    areas = spark.createDataFrame([(1, "north"), (2, "north"), (3, None)], "area_id bigint, region string")
    day = "2025-01-0{}T00:00:00Z"
    forecasts = spark.createDataFrame([("demand", "forecast", a, d, 10.0) for a in (1, 2, 3, 4) for d in (1, 2)],
                                      "series string, kind string, area_id bigint, d int, value double").select(
        "series", "kind", "area_id", F.lit(None).cast("timestamp").alias("publishTime"),
        F.make_timestamp(F.lit(2025), F.lit(1), "d", F.lit(0), F.lit(0), F.lit(0)).alias("startTime"), "value")
    batches = [
        ([(1, day.format(3), day.format(1), 12.0), (2, day.format(3), day.format(2), 6.0),
          (3, day.format(3), day.format(1), 11.0), (4, day.format(3), day.format(1), 0.0)],
         {("north", 2, 2, 3.0, -1.0), (None, 1, 1, 1.0, 1.0)}),
        # revised, and an older publication that comes late
        ([(1, day.format(4), day.format(1), 10.5), (2, day.format(2), day.format(2), 99.0)],
         {("north", 2, 2, 2.25, -1.75), (None, 1, 1, 1.0, 1.0)}),
        # revised to null: the pairs are gone, and with them a region
        ([(2, day.format(5), day.format(2), None), (3, day.format(5), day.format(1), None)],
         {("north", 1, 1, 0.5, 0.5)})]
    for rows, want in batches:
        _publications(spark, rows, f"{src}/{table}.parquet", FEEDS_BY_TABLE[table].value_field)
        _drain(feeds.start_region_accuracy(spark, feeds.feed_streams(spark, src, [table]), forecasts, areas,
                                           f"{base}/table", f"{base}/periods", f"{base}/checkpoint",
                                           available_now=True))
        got = {tuple(r)[1:] for r in feeds.read_region_accuracy(spark, f"{base}/table").collect()}
        assert got == want
