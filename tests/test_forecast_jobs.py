"""Point-in-time features, monthly refits and the scoring of new days, by their laws."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridcast import queries
from gridcast.jobs import curated
from gridcast.operators import backtest, clean, correction, features, pointintime, seasonal
from gridcast.sources.tables import read_feeds

START = dt.datetime(2025, 1, 20)


def _wide(spark, n, area=1, seed=1):
    """A made-up daily and weekly pattern with noise, half-hourly from START."""
    rng, i = np.random.default_rng(seed), np.arange(n)
    actual = 1000 + 90 * np.sin(i / 48 * 2 * np.pi) + 40 * (i // 48 % 7 >= 5) + rng.normal(0, 9, n)
    rows = [("demand", area, START + dt.timedelta(minutes=30 * int(k)), float(a), float(a + e))
            for k, a, e in zip(i, actual, rng.normal(30, 5, n))]
    return spark.createDataFrame(rows, "series string, area_id bigint, startTime timestamp, actual double, "
                                       "forecast double")


def test_later_publications_change_only_the_target(spark, small_dir):
    long = clean.normalize_feed(read_feeds(spark, small_dir))
    revised = long.where("kind = 'actual' AND startTime IS NOT NULL").select(
        "series", "kind", "area_id", F.lit(dt.datetime(2030, 1, 1)).alias("publishTime"), "startTime",
        (F.coalesce("value", F.lit(0.0)) + 5000).alias("value")).distinct()
    key = ["series", "area_id", "startTime"]
    before = pointintime.point_in_time_features(long).toPandas().sort_values(key, ignore_index=True)
    after = pointintime.point_in_time_features(long.union(revised)).toPandas().sort_values(key, ignore_index=True)
    assert before["mean_7d"].notna().any() and before["actual_48h"].notna().any()
    pd.testing.assert_frame_equal(before.drop(columns="actual"), after.drop(columns="actual"))
    # a publication without a time counts as the latest, so a few targets keep their value
    assert (after["actual"] != before["actual"]).mean() > 0.9


def _design(rows, levels):
    columns = [rows[c].astype(float) for c in correction.NUMERIC_TERMS]
    columns += [(rows[name] == level).astype(float) for name, values in levels.items() for level in values]
    return np.column_stack([np.ones(len(rows)), *columns])


def test_backtest_equals_a_plain_refit_before_every_month(spark):
    # the first area has 4 months with a gap, the second one month only
    wide = _wide(spark, 4000).where("startTime < '2025-02-20' OR startTime > '2025-03-09'").union(
        _wide(spark, 400, area=2))
    engineered = features.engineer_features(wide)
    got = backtest.walk_forward_backtest(engineered).toPandas().sort_values("month", ignore_index=True)
    rows = engineered.toPandas().dropna(subset=list(correction.REQUIRED))
    rows["month"], rows["hour"] = rows["startTime"].dt.to_period("M"), rows["startTime"].dt.hour
    rows = rows[rows["area_id"] == 1]
    assert set(got["area_id"]) == {1} and len(got) == rows["month"].nunique() - 1 >= 2
    for (_, row), month in zip(got.iterrows(), sorted(rows["month"].unique())[1:]):
        train, own = rows[rows["month"] < month], rows[rows["month"] == month]
        levels = {c: sorted(train[c].unique()) for c in ("hour", "dow")}
        beta = np.linalg.lstsq(_design(train, levels), train["actual"], rcond=None)[0]
        error = own["actual"] - _design(own, levels) @ beta
        assert (row["n_train"], row["n"]) == (len(train), len(own))
        assert np.allclose([row["mae_linreg"], row["rmse_linreg"], row["mae_baseline"], row["rmse_forecast"]],
                           [error.abs().mean(), (error ** 2).mean() ** 0.5,
                            (own["actual"] - own["lag_48"]).abs().mean(),
                            ((own["actual"] - own["forecast"]) ** 2).mean() ** 0.5], rtol=1e-5)


def test_new_periods_are_scored_with_the_stored_model(spark, scratch_dir):
    base = os.path.join(scratch_dir, "new-periods")
    stored = _wide(spark, 900)
    new_day = START + dt.timedelta(days=18)
    known = stored.where(F.col("startTime") < new_day)
    curated.write_model(correction.train_and_score(features.engineer_features(known))[1], base)

    def predictions(rows):
        curated.score_new_periods(rows, known, base)
        return sorted(tuple(r) for r in curated.read_new_predictions(spark, base).collect())

    first = predictions(stored)
    assert len(first) == 900 - 18 * 48 and min(r[2] for r in first) == new_day
    assert np.mean([abs(r[5] - r[4]) for r in first]) < np.mean([abs(r[3] - r[4]) for r in first])
    assert predictions(stored) == first
    unknown = predictions(stored.withColumn("actual", F.when(F.col("startTime") < new_day, F.col("actual"))))
    assert [r[:4] + r[5:] for r in unknown] == [r[:4] + r[5:] for r in first] and {r[4] for r in unknown} == {None}
    assert predictions(known) == []


def test_a_constant_moves_only_the_trend(spark):
    wide = _wide(spark, 1200).where("hour(startTime) <> 5 OR day(startTime) % 3 <> 0")
    parts = [seasonal.seasonal_decomposition(w).orderBy("startTime").toPandas()
             for w in (wide, wide.withColumn("actual", F.col("actual") + 500))]
    for column, moved in (("actual", 500), ("trend", 500), ("seasonal", 0), ("resid", 0)):
        assert np.allclose(parts[0][column] + moved, parts[1][column], equal_nan=True)
    half_week = dt.timedelta(hours=84)
    times = parts[0]["startTime"]
    outside = (times - half_week < times.min()) | (times + half_week > times.max())
    assert (parts[0]["trend"].isna() == outside).all()


def test_new_day_forecasts_clean_the_raw_feeds_once(spark, small_dir, monkeypatch):
    reads, clean_feeds = [], queries.long_feed
    monkeypatch.setattr(queries, "long_feed", lambda *args: reads.append(args) or clean_feeds(*args))
    assert queries.forecast_new_days(spark, small_dir).columns[:3] == ["series", "area_id", "startTime"]
    assert len(reads) == 1
