"""Training rows built only from what was published before the day-ahead cutoff.

An actual is revised for weeks, so its value depends on the day for which a
forecast is made.  One aggregation per period keeps the value known at each of
the next eight cutoffs.  A period and a cutoff then name the target day and
time they serve, which makes the as-of join over period and publication a
second aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.clean import by_period, latest_order_key
from gridcast.operators.dayahead import day_ahead_snapshot

# the week that ends 24 hours before a period touches eight UTC days
DAYS = 8
MIN_WEEK_VALUES = 144
SLOT = ("series", "area_id", "day", "time")


def _known_actuals(long: DataFrame) -> DataFrame:
    """Every actual's value at the cutoff of the day ``ahead`` days later; 0 stands for its latest value.

    ``day`` and ``time`` are the target day and the time of day in microseconds.
    """
    day, key = F.to_date("startTime"), latest_order_key(F.col("publishTime"), F.col("value"))

    def known(ahead: int) -> Column:
        cutoff = F.to_timestamp(F.date_add(day, ahead)) - F.expr("INTERVAL 1 SECOND")
        return F.max(F.when(F.col("publishTime") <= cutoff, key))["value"] if ahead else F.max(key)["value"]

    periods = (long.where("kind = 'actual' AND startTime IS NOT NULL").groupBy("series", "area_id", "startTime")
               .agg(F.array(*[known(k) for k in range(DAYS + 1)]).alias("values")))
    return periods.select("series", "area_id", "startTime", F.posexplode("values").alias("ahead", "value")).select(
        "series", "area_id", F.date_add(day, F.col("ahead")).alias("day"), _time_of_day(), "ahead", "value")


def _time_of_day() -> Column:
    midnight = F.to_timestamp(F.to_date("startTime"))
    return (F.unix_micros("startTime") - F.unix_micros(midnight)).alias("time")


def point_in_time_features(long: DataFrame) -> DataFrame:
    """One row per day-ahead forecast with the actuals known at its cutoff, and the target.

    actual_24h and actual_48h are the readings one and two days earlier, mean_7d
    the mean of the week that ends 24 hours earlier (at least 144 readings).
    Rows published after the cutoff can change only ``actual``.
    """
    # rows are dealt before the cutoffs make each of them many times as wide
    long = by_period(long)
    targets = day_ahead_snapshot(long).select(
        "series", "area_id", F.to_date("startTime").alias("day"), _time_of_day(),
        F.lit(-1).alias("ahead"), "value")

    def value(ahead: int) -> Column:
        return F.max(F.when(F.col("ahead") == ahead, F.col("value")))

    whole = F.when(F.col("ahead").between(2, DAYS - 1), F.col("value"))
    # one exchange by day serves the slots and the windows over each day
    slots = _known_actuals(long).unionByName(targets).repartition(*SLOT[:3]).groupBy(*SLOT).agg(
        F.max(F.col("ahead") == -1).alias("wanted"), value(-1).alias("forecast"), value(0).alias("actual"),
        value(1).alias("actual_24h"), value(2).alias("actual_48h"), value(DAYS).alias("first_day"),
        F.sum(whole).alias("whole"), F.count(whole).alias("n_whole"))
    day = Window.partitionBy(*SLOT[:3])
    # of the last day the times up to the period's own count, of the first day those after it
    up_to = day.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = day.orderBy("time").rowsBetween(1, Window.unboundedFollowing)
    n = F.sum("n_whole").over(day) + F.count("actual_24h").over(up_to) + F.count("first_day").over(after)
    total = sum((F.coalesce(c, F.lit(0.0)) for c in (
        F.sum("actual_24h").over(up_to), F.sum("first_day").over(after))),
        F.coalesce(F.sum("whole").over(day), F.lit(0.0)))
    start = F.timestamp_micros(F.unix_micros(F.to_timestamp("day")) + F.col("time"))
    return slots.withColumn("mean_7d", F.when(n >= MIN_WEEK_VALUES, total / n)).where("wanted").select(
        "series", "area_id", start.alias("startTime"), "forecast", "actual_24h", "actual_48h", "mean_7d", "actual")
