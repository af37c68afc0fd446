"""Day-ahead forecast selection: the as-of choice of forecast by publication cutoff.

The cutoff derives from each row's own period (the end of the previous UTC
day), so the as-of selection is a filter plus a latest-wins aggregation; no
range join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.clean import latest_order_key

_DAY_KEY = ("series", "area_id")


def day_ahead_snapshot(long: DataFrame) -> DataFrame:
    """For each forecast period, the latest forecast published by D-1 23:59:59 UTC."""
    fc = long.where((F.col("kind") == "forecast") & F.col("publishTime").isNotNull()
                    & F.col("startTime").isNotNull())
    cutoff = F.to_timestamp(F.to_date("startTime")) - F.expr("INTERVAL 1 SECOND")
    best = (fc.where(F.col("publishTime") <= cutoff)
            .groupBy("series", "area_id", "startTime")
            .agg(F.max(latest_order_key(F.col("publishTime"), F.col("value"))).alias("best")))
    return best.select("series", "area_id", "startTime",
                       F.col("best.pub").alias("publishTime"), F.col("best.value").alias("value"))


def publication_window_fallback(long: DataFrame, window_start_hours: float = 2.0,
                                fallback_start_hours: float = 6.0) -> DataFrame:
    """Day-ahead forecast from the previous evening's publication window.

    Candidates of day D are publications in [D-1 22:00:00, D-1 23:59:59]
    (tier 1); a (series, area_id, D) without any uses [D-1 18:00:00,
    D-1 23:59:59] (tier 2); otherwise the day gives no rows.  The hours are
    counted back from midnight of D.
    """
    fc = long.where((F.col("kind") == "forecast") & F.col("publishTime").isNotNull()
                    & F.col("startTime").isNotNull())
    day = F.to_date("startTime")
    midnight = F.to_timestamp(day)
    end = midnight - F.expr("INTERVAL 1 SECOND")
    w1 = midnight - F.make_dt_interval(secs=F.lit(window_start_hours * 3600.0))
    w2 = midnight - F.make_dt_interval(secs=F.lit(fallback_start_hours * 3600.0))
    pub = F.col("publishTime")
    cand = (fc.withColumn("D", day)
            .withColumn("in_tier1", (pub >= w1) & (pub <= end))
            .where((pub >= w2) & (pub <= end))
            # one shuffle serves both the per-period choice and the per-day tier
            .repartition("series", "area_id", "D"))
    key = latest_order_key(pub, F.col("value"))
    per_start = cand.groupBy("series", "area_id", "D", "startTime").agg(
        F.max(F.when(F.col("in_tier1"), key)).alias("best1"),
        F.max(key).alias("best2"))
    day_w = Window.partitionBy("series", "area_id", "D")
    has1 = F.max(F.col("best1").isNotNull()).over(day_w)
    chosen = per_start.select(
        "series", "area_id", "startTime",
        F.when(has1, F.col("best1")).otherwise(F.col("best2")).alias("best"),
        F.when(has1, F.lit(1)).otherwise(F.lit(2)).alias("tier"))
    return chosen.where(F.col("best").isNotNull()).select(
        "series", "area_id", "startTime", F.col("best.pub").alias("publishTime"),
        F.col("best.value").alias("value"), F.col("tier").cast("int"))
