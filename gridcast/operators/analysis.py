"""Cross-feed analyses: day-ahead accuracy, error by lead time, fuel totals, balance, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import nan_to_null
from gridcast.functions.times import parse_utc
from gridcast.operators.clean import latest_order_key, latest_publication
from gridcast.operators.dayahead import day_ahead_snapshot

PERIOD = ("series", "area_id", "startTime")


def latest_actuals(long: DataFrame) -> DataFrame:
    """Latest non-null actual per (series, area_id, startTime)."""
    act = latest_publication(long.where(F.col("kind") == "actual"))
    return act.where(F.col("value").isNotNull()).select(*PERIOD, F.col("value").alias("actual"))


def area_forecast_accuracy(long: DataFrame) -> DataFrame:
    """Day-ahead forecast against the latest actual: n, MAE, RMSE and mean error per pair."""
    snap = day_ahead_snapshot(long).where(F.col("value").isNotNull()) \
        .select(*PERIOD, F.col("value").alias("forecast"))
    pairs = snap.join(latest_actuals(long), list(PERIOD))
    e = F.col("actual") - F.col("forecast")
    return pairs.groupBy("series", "area_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("mean_error"))


def error_by_lead_time(long: DataFrame) -> DataFrame:
    """Error of every distinct published forecast by whole hours between publication and period."""
    fc = (long.where((F.col("kind") == "forecast") & F.col("publishTime").isNotNull()
                     & F.col("startTime").isNotNull() & F.col("value").isNotNull())
              .select(*PERIOD, "publishTime", "value").distinct())
    pairs = fc.join(latest_actuals(long), list(PERIOD))
    lead = F.floor((F.unix_micros("startTime") - F.unix_micros("publishTime")) / F.lit(3.6e9))
    e = F.col("actual") - F.col("value")
    return pairs.groupBy("series", "area_id", lead.cast("int").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("mean_error"))


def fuel_daily_totals(fuel: DataFrame) -> DataFrame:
    """Daily generation per area and fuel type from the latest publication of each reading."""
    parsed = fuel.select("area_id", "fuelType", parse_utc("publishTime").alias("publishTime"),
                         parse_utc("startTime").alias("startTime"),
                         nan_to_null("generation").alias("generation")) \
                 .where(F.col("startTime").isNotNull())
    latest = parsed.groupBy("area_id", "fuelType", "startTime").agg(
        F.max(latest_order_key(F.col("publishTime"), F.col("generation"))).alias("best"))
    daily = latest.groupBy("area_id", "fuelType", F.to_date("startTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum("best.value").alias("total_generation"),
        F.avg("best.value").alias("mean_generation"))
    return daily


def supply_demand_balance(wide: DataFrame) -> DataFrame:
    """Half-hourly margin of supply actual over demand actual per area."""
    both = wide.where(F.col("series").isin("demand", "supply") & F.col("actual").isNotNull()) \
        .groupBy("area_id", "startTime").agg(
            F.max(F.when(F.col("series") == "demand", F.col("actual"))).alias("demand"),
            F.max(F.when(F.col("series") == "supply", F.col("actual"))).alias("supply"))
    return both.where(F.col("demand").isNotNull() & F.col("supply").isNotNull()) \
               .withColumn("margin", F.col("supply") - F.col("demand"))


def region_accuracy(wide: DataFrame, areas: DataFrame) -> DataFrame:
    """Published-forecast error rolled up from areas to regions (region text as stored)."""
    pairs = wide.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull()) \
        .join(areas.select("area_id", "region"), "area_id")
    e = F.col("actual") - F.col("forecast")
    return pairs.groupBy("series", "region").agg(
        F.count_distinct("area_id").alias("n_areas"), F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("mean_error"))


def national_totals(wide: DataFrame) -> DataFrame:
    """Actual and forecast of every half-hour summed over the areas that have both."""
    return (wide.where("actual IS NOT NULL AND forecast IS NOT NULL").groupBy("series", "startTime")
            .agg(F.count("*").alias("n_areas"), F.sum("actual").alias("actual"),
                 F.sum("forecast").alias("forecast")))
