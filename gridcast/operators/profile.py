"""Summary statistics, calendar profiles, percentiles and error metrics of wide series.

All are grouped aggregations with partial aggregation before the shuffle.
The exact percentiles hold a group's distinct values; very long groups can use
:func:`approx_monthly_percentiles`, whose memory is fixed by its accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import round_half_even
from gridcast.functions.times import day_of_week

PAIR_KEY = ("series", "area_id")
# describe() rows, in order: count, mean, std, min, the percentiles, max.
DESCRIBE_PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
DESCRIBE_STATS = ("count", "mean", "std", "min", "5%", "25%", "50%", "75%", "95%", "max")
MONTHLY_PERCENTILES = (0.05, 0.5, 0.95)


def _stat_exprs(c: str) -> list[Column]:
    col = F.col(c)
    pct = F.percentile(col, list(DESCRIBE_PERCENTILES))
    return [
        F.count(col).cast("double").alias(f"{c}_count"),
        F.avg(col).alias(f"{c}_mean"),
        F.stddev_samp(col).alias(f"{c}_std"),
        F.min(col).alias(f"{c}_min"),
        pct.alias(f"{c}_pct"),
        F.max(col).alias(f"{c}_max"),
    ]


def describe_stats(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                   columns: Sequence[str] = ("actual", "forecast")) -> DataFrame:
    """count, mean, std, min, 5%, 25%, 50%, 75%, 95%, max of each column per pair.

    Percentiles interpolate linearly between order statistics; std is the
    sample form.  Result is long: one row per (keys, statistic).
    """
    agg = wide.groupBy(*keys).agg(*[e for c in columns for e in _stat_exprs(c)])

    def value(c: str, stat: str) -> Column:
        if stat.endswith("%"):
            idx = DESCRIBE_PERCENTILES.index(float(stat[:-1]) / 100.0)
            return F.col(f"{c}_pct")[idx]
        return F.col(f"{c}_{stat}")

    rows = [F.struct(F.lit(s).alias("statistic"), F.lit(i + 1).alias("stat_order"),
                     *[value(c, s).cast("double").alias(c) for c in columns])
            for i, s in enumerate(DESCRIBE_STATS)]
    return agg.select(*keys, F.inline(F.array(*rows)))


def summary_compare(described: DataFrame) -> DataFrame:
    """Forecast against actual per statistic: delta = forecast - actual and its % of actual.

    Computed unrounded, then actual, forecast and delta are rounded to one
    decimal and the percentage to two, half to even.
    """
    delta = F.col("forecast") - F.col("actual")
    pct = F.when(F.col("actual") != 0, F.lit(100.0) * delta / F.col("actual"))
    return described.select(
        *[c for c in described.columns if c not in ("actual", "forecast")],
        round_half_even("actual", 1).alias("actual"),
        round_half_even("forecast", 1).alias("forecast"),
        round_half_even(delta, 1).alias("delta"),
        round_half_even(pct, 2).alias("delta_pct"),
    )


def _profile(wide: DataFrame, bucket: Column, name: str, keys: Sequence[str]) -> DataFrame:
    out = wide.groupBy(*keys, bucket.alias(name)).agg(
        F.avg("actual").alias("mean_actual"),
        F.stddev_samp("actual").alias("std_actual"),
        F.avg("forecast").alias("mean_forecast"),
        F.stddev_samp("forecast").alias("std_forecast"),
    )
    return out.withColumn("std_diff", F.col("std_forecast") - F.col("std_actual"))


def hourly_profile(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                   time_col: str = "startTime") -> DataFrame:
    """Mean and sample std of actual and forecast per UTC hour of day."""
    return _profile(wide, F.hour(time_col), "hour", keys)


def weekday_profile(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                    time_col: str = "startTime") -> DataFrame:
    """The same per day of week (Monday 0)."""
    return _profile(wide, day_of_week(time_col), "dow", keys)


def monthly_profile(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                    time_col: str = "startTime") -> DataFrame:
    """The same per calendar month, pooling years."""
    return _profile(wide, F.month(time_col), "month", keys)


def monthly_percentiles(wide: DataFrame, keys: Sequence[str] = PAIR_KEY,
                        time_col: str = "startTime") -> DataFrame:
    """Exact 5th, 50th and 95th percentile of actual per month (linear interpolation)."""
    agg = wide.groupBy(*keys, F.month(time_col).alias("month")).agg(
        F.percentile("actual", list(MONTHLY_PERCENTILES)).alias("p"))
    return agg.select(*keys, "month", *[F.col("p")[i].alias(n)
                                        for i, n in enumerate(("p05", "p50", "p95"))])


def approx_monthly_percentiles(wide: DataFrame, rank_error: float = 0.01,
                               keys: Sequence[str] = PAIR_KEY,
                               time_col: str = "startTime") -> DataFrame:
    """Approximate monthly percentiles with a bounded rank error, in fixed memory per group."""
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    agg = wide.groupBy(*keys, F.month(time_col).alias("month")).agg(
        F.percentile_approx("actual", list(MONTHLY_PERCENTILES), accuracy).alias("p"))
    return agg.select(*keys, "month", *[F.col("p")[i].cast("double").alias(n)
                                        for i, n in enumerate(("p05", "p50", "p95"))])


def error_metrics(df: DataFrame, actual: str = "actual", predicted: str = "forecast",
                  keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """n, MAE and RMSE over rows with both values present."""
    e = F.col(actual) - F.col(predicted)
    return (df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                   F.sqrt(F.avg(e * e)).alias("rmse")))
