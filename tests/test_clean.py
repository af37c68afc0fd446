import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import clean
from gridcast.sources.tables import MissingColumnsError

LONG = "series string, kind string, area_id bigint, publishTime timestamp, startTime timestamp, value double"


def ts(d, h=0, m=0, s=0):
    return dt.datetime(2024, 1, d, h, m, s)


def test_latest_publication_null_publish_wins_and_ties_keep_larger(spark):
    rows = [("demand", "actual", 1, ts(2), ts(5), 1.0),
            ("demand", "actual", 1, None, ts(5), 2.0),
            ("demand", "actual", 1, ts(1), ts(5), 3.0),
            ("demand", "actual", 1, ts(3), ts(6), None),
            ("demand", "actual", 1, ts(3), ts(6), 4.0),
            ("demand", "actual", 1, ts(3), ts(6), 9.0),
            ("demand", "actual", 1, ts(4), ts(7), None),
            ("demand", "actual", 1, ts(4), None, 5.0)]
    long = spark.createDataFrame(rows, LONG)
    got = {r.startTime: r.value for r in clean.latest_publication(long).collect()}
    assert got == {ts(5): 2.0, ts(6): 9.0, ts(7): None}


def test_latest_publication_is_idempotent_and_ignores_repeats(spark):
    rows = [("supply", "forecast", 2, ts(1, h), ts(3), float(h)) for h in range(5)]
    long = spark.createDataFrame(rows + rows, LONG)
    once = clean.latest_publication(long)
    twice = clean.latest_publication(once.select(*clean.LONG_COLUMNS))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 1


def test_sum_components(spark):
    rows = [("2024-01-01T00:30:00Z", "2024-01-01T00:00:00Z", 1, "A", 10.0),
            ("2024-01-01T00:30:00Z", "2024-01-01T00:00:00Z", 1, "B", None),
            ("2024-01-01T00:30:00Z", "2024-01-01T00:00:00Z", 1, "C", 5.0),
            ("2024-01-01T00:30:00Z", "2024-01-01T00:00:00Z", 1, "C", 5.0),
            ("2024-01-01T01:00:00Z", "2024-01-01T00:30:00Z", 1, "A", None),
            ("2024-01-01T01:00:00Z", "2024-01-01T00:30:00Z", 1, "B", float("nan")),
            ("bad", "2024-01-01T00:30:00Z", 1, "A", 7.0)]
    fuel = spark.createDataFrame(
        rows, "publishTime string, startTime string, area_id bigint, fuelType string, generation double")
    got = {(r.startTime.minute): (r.value, r.n_rows) for r in clean.sum_components(fuel).collect()}
    assert got == {0: (20.0, 4), 30: (0.0, 2)}


def test_pivot_wide_outer_match_and_duplicate_error(spark):
    rows = [("demand", "actual", 1, ts(1), ts(2), 1.0), ("demand", "forecast", 1, ts(1), ts(3), 2.0)]
    wide = clean.pivot_wide(spark.createDataFrame(rows, LONG)).orderBy("startTime").collect()
    assert [(r.actual, r.forecast) for r in wide] == [(1.0, None), (None, 2.0)]
    dup = spark.createDataFrame(rows + [("demand", "actual", 1, ts(2), ts(2), 5.0)], LONG)
    with pytest.raises(Exception, match="duplicate"):
        clean.pivot_wide(dup).collect()


def test_aligned_series_equals_pivot_of_latest(spark):
    rows = [("demand", k, 1, ts(1, h), ts(2, h % 3, 30), float(h))
            for h in range(12) for k in ("actual", "forecast")]
    rows += [("supply", "actual", 1, None, ts(2), None)]
    long = spark.createDataFrame(rows, LONG)
    a = clean.aligned_series(long)
    b = clean.pivot_wide(clean.latest_publication(long))
    assert sorted(a.collect()) == sorted(b.collect())


def test_day_count_check_grid(spark):
    rows = []
    for day, n in ((1, 48), (2, 47), (3, 46)):
        for p in range(n):
            t = ts(day) + dt.timedelta(minutes=30 * p)
            rows += [("demand", "actual", 1, None, t, 1.0), ("demand", "forecast", 1, None, t, 1.0)]
    rows.append(("demand", "actual", 1, None, ts(4), 1.0))
    rows += [("demand", "actual", 1, None, ts(5) + dt.timedelta(minutes=30 * p), 1.0)
             for p in range(48)]
    got = {(r.kind, r.settlement_date.day): r.n_periods
           for r in clean.day_count_check(spark.createDataFrame(rows, LONG)).collect()}
    assert got == {("actual", 2): 47, ("forecast", 2): 47, ("actual", 4): 1, ("forecast", 4): 0,
                   ("forecast", 5): 0}


def test_normalize_feed_requires_value_column(spark):
    df = spark.createDataFrame([("x", "y", 1)], "publishTime string, startTime string, area_id bigint")
    with pytest.raises(MissingColumnsError):
        clean.normalize_feed({"demand_outturn": df})


def test_label_counts(spark):
    rows = [("demand", "actual", 1, None, None, 1.0)] * 3 + [("supply", "forecast", 1, None, None, 1.0)]
    got = {(r.grouping, r.label): r.n for r in clean.label_counts(spark.createDataFrame(rows, LONG)).collect()}
    assert got == {("series", "demand"): 3, ("series", "supply"): 1, ("kind", "actual"): 3,
                   ("kind", "forecast"): 1, ("all", "all"): 4}


def test_revisions_are_sorted_by_time_before_series(spark):
    long = spark.createDataFrame([], "series string, kind string, area_id bigint, publishTime timestamp, "
                                     "startTime timestamp, value double")
    for rows in (clean.latest_publication(long), clean.aligned_series(long)):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        assert "SortAggregate(key=[startTime" in plan
