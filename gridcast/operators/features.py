"""Calendar, segment, lag and rolling features of aligned (wide) series.

Offsets and frames count rows, not time: gaps are not filled, so after a gap
``lag_48`` is not the same time yesterday.  All window work shares one
partitioning by (series, area_id) and one ordering by startTime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.times import day_of_week, hour_cos, hour_sin
from gridcast.plans.frames import add_running_sums, drop_running_sums, frame_mean_std, ordered
from gridcast.sources.tables import require_columns

PAIR_KEY = ("series", "area_id")
CANDIDATE_FEATURES = ("lag_1", "lag_48", "lag_96", "roll7d_same_time", "roll7d_std", "hour_sin",
                      "hour_cos", "dow", "is_weekend", "forecast_error_lag1")
LAGS = (1, 48, 96)
DAY_ROWS = 48
WEEK_ROWS = 336
MIN_WEEK_VALUES = 144


def calendar_features(wide: DataFrame, time_col: str = "startTime") -> DataFrame:
    """UTC hour, day of week (Monday 0), month, weekend flag and cyclic hour."""
    t = F.col(time_col)
    return (wide.withColumn("hour", F.hour(t))
                .withColumn("dow", day_of_week(t).cast("smallint"))
                .withColumn("month", F.month(t))
                .withColumn("is_weekend", (day_of_week(t) >= 5).cast("tinyint"))
                .withColumn("hour_sin", hour_sin(t))
                .withColumn("hour_cos", hour_cos(t)))


def error_segments(wide: DataFrame, time_col: str = "startTime") -> DataFrame:
    """Forecast error and the calendar segment flags used by the profiles and tests."""
    t = F.col(time_col)
    hour = F.hour(t)
    month = F.month(t)
    error = F.col("actual") - F.col("forecast")
    return (wide.withColumn("error", error)
                .withColumn("abs_error", F.abs(error))
                .withColumn("is_weekend", day_of_week(t) >= 5)
                .withColumn("is_winter", month.isin(12, 1, 2))
                .withColumn("is_summer", month.isin(6, 7, 8))
                .withColumn("is_peak", hour.between(16, 21))
                .withColumn("peak_distance", F.abs(hour - 18).cast("int")))


def lag_features(wide: DataFrame, keys: Sequence[str] = PAIR_KEY, time_col: str = "startTime",
                 lags: Sequence[int] = LAGS, value_col: str = "actual") -> DataFrame:
    w = ordered(keys, time_col)
    for k in lags:
        wide = wide.withColumn(f"lag_{k}", F.lag(value_col, k).over(w))
    return wide


def lagged_forecast_error(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                          time_col: str = "startTime", rows_back: int = DAY_ROWS) -> DataFrame:
    """actual - forecast of the row ``rows_back`` rows earlier (a day ahead by default)."""
    w = ordered(keys, time_col)
    return wide.withColumn("forecast_error_lag1",
                           F.lag(F.col("actual") - F.col("forecast"), rows_back).over(w))


def lagged_rolling_stats(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                         time_col: str = "startTime", frame_rows: int = WEEK_ROWS,
                         end_back: int = DAY_ROWS, min_count: int = MIN_WEEK_VALUES) -> DataFrame:
    """Mean and sample std of actual over rows i-(frame_rows+end_back-1) .. i-end_back."""
    df = add_running_sums(wide, "actual", keys, time_col, "_ra")
    mean, std = frame_mean_std("_ra", keys, time_col, frame_rows + end_back - 1, end_back,
                               min_count)
    df = df.withColumn("roll7d_same_time", mean).withColumn("roll7d_std", std)
    return drop_running_sums(df, "_ra")


def rolling_trend(wide: DataFrame, keys: Sequence[str] = PAIR_KEY, time_col: str = "startTime",
                  frame_rows: int = WEEK_ROWS, min_count: int = MIN_WEEK_VALUES) -> DataFrame:
    """Trailing mean and std (current row included) of actual and of forecast."""
    df = wide
    for c in ("actual", "forecast"):
        df = add_running_sums(df, c, keys, time_col, f"_r{c}")
        mean, std = frame_mean_std(f"_r{c}", keys, time_col, frame_rows - 1, 0, min_count)
        df = df.withColumn(f"{c}_mean_7d", mean).withColumn(f"{c}_std_7d", std)
        df = drop_running_sums(df, f"_r{c}")
    return df


def rolling_zscore(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                   time_col: str = "startTime") -> DataFrame:
    """Z-score of actual against the forecast's and against actual's own rolling baseline.

    A zero or missing deviation gives null, never an infinite score.
    """
    df = rolling_trend(wide, keys, time_col)

    def z(mean: str, std: str):
        return F.when(F.col(std) != 0, (F.col("actual") - F.col(mean)) / F.col(std))

    return (df.withColumn("z_forecast_baseline", z("forecast_mean_7d", "forecast_std_7d"))
              .withColumn("z_actual_baseline", z("actual_mean_7d", "actual_std_7d")))


def anomalies(zscores: DataFrame, threshold: float = 2.5,
              keys: Sequence[str] = PAIR_KEY, time_col: str = "startTime") -> DataFrame:
    """Rows whose |z| exceeds ``threshold`` strictly, one per baseline; null z never counts."""
    stacked = zscores.select(*keys, time_col, "actual", F.inline(F.array(
        F.struct(F.lit("forecast").alias("baseline"), F.col("z_forecast_baseline").alias("z")),
        F.struct(F.lit("actual").alias("baseline"), F.col("z_actual_baseline").alias("z")))))
    return stacked.where(F.abs(F.col("z")) > F.lit(threshold)) \
                  .select(*keys, time_col, "baseline", "actual", "z")


def engineer_features(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                      time_col: str = "startTime") -> DataFrame:
    """The ten model features; warm-up rows are kept with null features.

    lag_1, lag_48, lag_96; roll7d_same_time and roll7d_std over rows
    i-383..i-48 (at least 144 values); hour_sin, hour_cos; dow (Monday 0);
    is_weekend; forecast_error_lag1 (the error 48 rows back).  Nothing looks
    at the current day's rows, so the last 48 rows of a pair never change the
    day-ahead features.
    """
    require_columns(wide, [*keys, time_col, "actual", "forecast"], "wide table")
    df = lag_features(wide, keys, time_col)
    df = lagged_rolling_stats(df, keys, time_col)
    t = F.col(time_col)
    df = (df.withColumn("hour_sin", hour_sin(t))
            .withColumn("hour_cos", hour_cos(t))
            .withColumn("dow", day_of_week(t).cast("smallint"))
            .withColumn("is_weekend", (day_of_week(t) >= 5).cast("tinyint")))
    df = lagged_forecast_error(df, keys, time_col)
    return df.select(*keys, time_col, "actual", "forecast", *CANDIDATE_FEATURES)
