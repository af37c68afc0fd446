import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.operators import features, splits

WIDE = "series string, area_id bigint, startTime timestamp, actual double, forecast double"
T0 = dt.datetime(2024, 1, 1)


def ramp(spark, n=700, forecast=None):
    rows = [("demand", 1, T0 + dt.timedelta(minutes=30 * i), float(i),
             None if forecast is None else forecast(i)) for i in range(n)]
    return spark.createDataFrame(rows, WIDE)


def by_row(df):
    return {int((r.startTime - T0).total_seconds() // 1800): r for r in df.collect()}


def test_ramp_lags_and_lagged_rolling_stats(spark):
    eng = by_row(features.engineer_features(ramp(spark, forecast=lambda i: i - 1.0)))
    assert eng[47].lag_48 is None and eng[48].lag_48 == 0.0 and eng[500].lag_48 == 452.0
    assert eng[95].lag_96 is None and eng[96].lag_96 == 0.0
    assert eng[190].roll7d_same_time is None
    assert eng[191].roll7d_same_time == pytest.approx(71.5)
    assert eng[500].roll7d_same_time == pytest.approx(284.5)
    assert eng[191].roll7d_std == pytest.approx(41.713307, abs=1e-6)
    assert eng[500].roll7d_std == pytest.approx(97.139076, abs=1e-6)
    assert eng[47].forecast_error_lag1 is None and eng[48].forecast_error_lag1 == 1.0


def test_calendar_columns(spark):
    eng = by_row(features.engineer_features(ramp(spark, n=400, forecast=lambda i: 1.0)))
    # 2024-01-01 is a Monday; row 13 is 06:30
    assert eng[13].dow == 0 and eng[13].is_weekend == 0
    assert eng[13].hour_sin == pytest.approx(math.sin(2 * math.pi * 6 / 24))
    assert eng[12].hour_cos == eng[13].hour_cos
    assert eng[48 * 5].dow == 5 and eng[48 * 5].is_weekend == 1


def test_last_day_does_not_change_day_ahead_features(spark):
    base = ramp(spark, forecast=lambda i: 2.0 * i)
    changed = base.withColumn("actual", F.when(F.col("startTime") >= T0 + dt.timedelta(minutes=30 * 652),
                                               F.col("actual") * 7 + 3).otherwise(F.col("actual")))
    cols = ["startTime", "lag_48", "lag_96", "roll7d_same_time", "roll7d_std", "forecast_error_lag1"]
    a = sorted(features.engineer_features(base).select(*cols).collect())
    b = sorted(features.engineer_features(changed).select(*cols).collect())
    assert a == b


def test_rolling_trend_ramp_and_constant_zscore(spark):
    trend = by_row(features.rolling_trend(ramp(spark, forecast=lambda i: 5.0)))
    assert trend[142].actual_mean_7d is None and trend[143].actual_mean_7d == pytest.approx(71.5)
    assert trend[400].forecast_std_7d == 0.0
    z = by_row(features.rolling_zscore(ramp(spark, forecast=lambda i: 5.0)))
    assert z[400].z_forecast_baseline is None
    assert z[400].z_actual_baseline is not None


def test_anomalies_threshold(spark):
    rows = [("demand", 1, T0 + dt.timedelta(minutes=30 * i), 100.0 + (i % 2), 100.0 + (i % 3))
            for i in range(400)]
    rows[300] = ("demand", 1, T0 + dt.timedelta(minutes=30 * 300), 500.0, 100.0)
    zs = features.rolling_zscore(spark.createDataFrame(rows, WIDE))
    an = features.anomalies(zs).collect()
    assert {(r.baseline, int((r.startTime - T0).total_seconds() // 1800)) for r in an} >= {
        ("forecast", 300), ("actual", 300)}
    assert all(abs(r.z) > 2.5 for r in an)


@pytest.mark.parametrize("n,frac,train", [(10, 0.2, 8), (90, 0.3, 62), (1, 0.2, 0)])
def test_temporal_split_cut(spark, n, frac, train):
    out = splits.temporal_split(ramp(spark, n=n), valid_frac=frac).collect()
    assert sum(r.split == "train" for r in out) == train
    last_train = max((r.startTime for r in out if r.split == "train"), default=None)
    first_valid = min(r.startTime for r in out if r.split == "valid")
    assert last_train is None or last_train < first_valid


def test_chronological_split_keeps_one_training_row(spark):
    out = splits.chronological_split(ramp(spark, n=1, forecast=lambda i: 1.0)).collect()
    assert [r.split for r in out] == ["train"]
    out = splits.chronological_split(ramp(spark, n=10)).collect()
    assert out == []
