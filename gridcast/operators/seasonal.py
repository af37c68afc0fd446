"""Trend, weekly season and remainder of an actual series with gaps.

The trend is a centred week by time, not by row count, with half weight at both
ends.  Its sums are differences of running sums, one pass each, however many
rows a week has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.times import day_of_week, settlement_period

HALF_WEEK = 84 * 3600 * 1_000_000


def seasonal_decomposition(wide: DataFrame, keys: Sequence[str] = ("series", "area_id")) -> DataFrame:
    """actual = trend + seasonal + resid, one row per period with an actual.

    The trend is null within half a week of either end of the series.  The
    seasonal effect of a weekday and half-hour is its mean distance from the
    trend, less the mean of all such effects.
    """
    pair = Window.partitionBy(*keys)
    in_time = pair.orderBy("at")
    rows = wide.where("actual IS NOT NULL").select(*keys, "startTime", "actual", F.unix_micros("startTime").alias("at"))
    # distances from the first value keep the running sums small
    rows = rows.withColumn("base", F.first("actual").over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))

    def week(value: Column) -> Column:
        """Twice the weighted sum: once with and once without the rows at both ends."""
        def up_to(end: int) -> Column:
            return F.coalesce(F.sum(value).over(in_time.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
        return up_to(HALF_WEEK) + up_to(HALF_WEEK - 1) - up_to(-HALF_WEEK - 1) - up_to(-HALF_WEEK)

    inside = ((F.col("at") - HALF_WEEK >= F.min("at").over(pair))
              & (F.col("at") + HALF_WEEK <= F.max("at").over(pair)))
    trend = F.col("base") + week(F.col("actual") - F.col("base")) / week(F.lit(1))
    rows = rows.withColumn("trend", F.when(inside, trend)).withColumn(
        "slot", day_of_week("startTime") * 48 + settlement_period("startTime"))
    effects = rows.groupBy(*keys, "slot").agg(F.avg(F.col("actual") - F.col("trend")).alias("effect"))
    # at most 336 rows per series
    effects = effects.select(*keys, "slot", (F.col("effect") - F.avg("effect").over(pair)).alias("seasonal"))
    return rows.join(effects, [*keys, "slot"], "left").select(
        *keys, "startTime", "actual", "trend", "seasonal",
        (F.col("actual") - F.col("trend") - F.col("seasonal")).alias("resid"))
