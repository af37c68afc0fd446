"""Plans that keep each task's share of a long history small."""

from compare import plan
from gridcast.operators import clean, pointintime
from gridcast.plans.checkpoint import materialize

LONG = "series string, kind string, area_id bigint, publishTime timestamp, startTime timestamp, value double"


def test_materialized_rows_are_read_by_column(spark):
    rows = materialize(spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string"))
    assert sorted(rows.collect()) == [(1, "a"), (2, None)]
    assert "ReadSchema: struct<id:bigint>" in plan(rows.select("id"))


def test_revisions_and_alignment_share_one_exchange(spark):
    long = clean.by_period(spark.createDataFrame([], LONG))
    text = plan(clean.pivot_wide(clean.latest_publication(long)))
    assert text.count("Exchange hashpartitioning") == 1


def test_readings_are_dealt_before_they_are_spread_over_cutoffs(spark):
    text = plan(pointintime.point_in_time_features(spark.createDataFrame([], LONG)))
    # actuals, forecasts, and the slots of all days
    assert text.count("Exchange hashpartitioning") == 3
