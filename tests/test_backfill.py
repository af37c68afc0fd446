"""Request plans, backfilled feeds and their resumable landing."""

import os

import pytest
from pyspark.sql import functions as F

from gridcast.jobs import landing
from gridcast.operators import backfill
from gridcast.sources.tables import read_table


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return read_table(spark, small_dir, "api_payloads"), read_table(spark, small_dir, "feed_datasets")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_one_day_and_queries(spark, small_dir):
    plan = backfill.request_plan(read_table(spark, small_dir, "feed_datasets"),
                                 read_table(spark, small_dir, "grid_areas"),
                                 "2025-11-10", "2025-11-10")
    rows = {r["dataset_code"]: r["query"] for r in plan.collect()}
    assert rows["demand_forecast"] == "publishTime=2025-11-09T23%3A59%3A59Z"
    assert rows["demand_outturn"] == "settlementDateFrom=2025-11-10&settlementDateTo=2025-11-10"


def test_identical_copies_count_once(landed):
    payloads, datasets = landed
    copies = payloads.withColumn("payload_id", F.col("payload_id") + 10_000_000)
    once = backfill.backfill_feeds(payloads, datasets)
    twice = backfill.backfill_feeds(payloads.unionByName(copies), datasets)
    assert _same(once, twice)


def test_forecasts_are_day_ahead(landed):
    payloads, datasets = landed
    fc = backfill.backfill_feeds(payloads, datasets).where("kind = 'forecast'")
    late = fc.where((F.to_date("startTime") != F.col("request_day"))
                    | (F.col("publishTime") >= F.to_timestamp("request_day")))
    assert late.count() == 0


def test_resumed_landing_equals_one_shot(spark, landed, scratch_dir):
    payloads, datasets = landed
    days = sorted(r[0] for r in payloads.select("request_day").distinct().collect())
    whole = os.path.join(scratch_dir, "landing-whole")
    landing.land_backfill(spark, payloads, datasets, whole)
    # a run stopped after its first days, then restarted over all payloads
    part = os.path.join(scratch_dir, "landing-resumed")
    first = payloads.where(F.col("request_day").isin(days[:2]))
    assert landing.land_backfill(spark, first, datasets, part, days_per_batch=1) == days[:2]
    resumed = landing.land_backfill(spark, payloads, datasets, part, days_per_batch=2)
    assert resumed == days[2:]
    expected = backfill.backfill_feeds(payloads, datasets)
    assert _same(landing.read_landed(spark, whole), expected)
    assert _same(landing.read_landed(spark, part), expected)
    assert _same(landing.read_landed(spark, part, fmt="csv"), expected)


def test_empty_feed_writes_nothing(spark, landed, scratch_dir):
    payloads, datasets = landed
    only_demand = payloads.where("dataset_code = 'demand_outturn'")
    out = os.path.join(scratch_dir, "landing-one-feed")
    landing.land_backfill(spark, only_demand, datasets, out)
    feeds = sorted(os.listdir(os.path.join(out, "parquet")))
    assert [f for f in feeds if f.startswith("feed=")] == ["feed=demand_actual"]


def test_late_response_lands_its_day_again(spark, landed, scratch_dir):
    payloads, datasets = landed
    out = os.path.join(scratch_dir, "landing-late")
    late = payloads.where("dataset_code = 'demand_outturn'")
    landing.land_backfill(spark, payloads.where("dataset_code <> 'demand_outturn'"), datasets, out)
    again = landing.land_backfill(spark, payloads, datasets, out)
    assert again == sorted(r[0] for r in late.select("request_day").distinct().collect())
    assert _same(landing.read_landed(spark, out), backfill.backfill_feeds(payloads, datasets))
    assert landing.land_backfill(spark, payloads, datasets, out) == []
