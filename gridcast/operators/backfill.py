"""Backfill from the grid data service: request plans, resumption and revision-resolved feeds.

A backfill fetches one response per (dataset, area, request day).  The plan
is generated on the executors (one exploded day range per area row), the
gaps are an anti-join against the usable landed responses, and the landed
bodies become daily feeds through the same latest-publication aggregation as
the raw tables.  Identical copies of one request are collapsed before the
records are summed, so landing a request twice never double-counts a fuel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.times import parse_utc
from gridcast.operators.clean import latest_order_key
from gridcast.sources.payloads import payload_records, record_fields, with_shape
from gridcast.sources.tables import require_columns

REQUEST_KEY = ("dataset_code", "area_id", "request_day")
FEED_COLUMNS = ("series", "kind", "area_id", "request_day", "startTime", "publishTime", "value")
USABLE_SHAPES = ("array", "object")


def _as_date(day) -> F.Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day).cast("date")


def request_query(time_param: F.Column, day: F.Column) -> F.Column:
    """The query string of one request.

    Forecast histories are asked for the publications as of the end of the
    previous day (``publishTime=D-1T23:59:59Z``, colons URL-encoded); outturn
    datasets for the settlement day itself.
    """
    cutoff = F.to_timestamp(day) - F.expr("INTERVAL 1 SECOND")
    as_of = F.concat(F.lit("publishTime="),
                     F.date_format(cutoff, "yyyy-MM-dd'T'HH'%3A'mm'%3A'ss'Z'"))
    d = F.date_format(day, "yyyy-MM-dd")
    by_day = F.concat(F.lit("settlementDateFrom="), d, F.lit("&settlementDateTo="), d)
    return (F.when(time_param == "publishTime", as_of)
            .when(time_param == "settlementDate", by_day))


def request_plan(datasets: DataFrame, areas: DataFrame, first_day, last_day) -> DataFrame:
    """One request per dataset, area and day of the inclusive range, with route and query.

    The plan is the product of the dataset catalog, the areas and the days by
    definition; the day range is exploded per area row on the executors and
    the catalog (a handful of datasets) joins by a size-checked broadcast.
    """
    require_columns(datasets, ["dataset_code", "route", "time_param"], "feed_datasets")
    require_columns(areas, ["area_id"], "grid_areas")
    days = areas.select(F.col("area_id").cast("bigint").alias("area_id"),
                        F.explode(F.sequence(_as_date(first_day), _as_date(last_day),
                                             F.expr("INTERVAL 1 DAY"))).alias("request_day"))
    catalog = datasets.select("dataset_code", "route", "time_param")
    plan = days.crossJoin(catalog)
    return plan.select("dataset_code", "area_id", "request_day", "route",
                       request_query(F.col("time_param"), F.col("request_day")).alias("query"))


def missing_requests(plan: DataFrame, payloads: DataFrame) -> DataFrame:
    """Planned requests without a usable response (HTTP 200 and a JSON array or object)."""
    usable = (with_shape(payloads)
              .where((F.col("http_status") == 200) & F.col("shape").isin(*USABLE_SHAPES))
              .select(*REQUEST_KEY))
    return plan.select(*REQUEST_KEY).join(usable, on=list(REQUEST_KEY), how="left_anti")


def distinct_copies(payloads: DataFrame) -> DataFrame:
    """One payload per (request, body): identical re-landings of a request count once.

    Bodies are compared by a SHA-256 digest so the grouping key stays small;
    partial aggregation collapses copies before the shuffle.
    """
    keyed = payloads.withColumn("_digest", F.sha2(F.coalesce(F.col("body"), F.lit("")), 256))
    return keyed.dropDuplicates([*REQUEST_KEY, "_digest"]).drop("_digest")


def feed_records(payloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Records of the distinct landed responses with parsed times and their dataset's feed labels.

    Columns: dataset_code, series, kind, sum_components, area_id, request_day,
    publishTime and startTime (UTC timestamps, null when unparseable) and value.
    """
    require_columns(datasets, ["dataset_code", "series", "kind", "value_field", "sum_components"],
                    "feed_datasets")
    records = payload_records(distinct_copies(payloads))
    catalog = datasets.select("dataset_code", "series", "kind", "sum_components",
                              F.col("value_field").alias("_value_field"))
    joined = records.join(catalog, "dataset_code")
    typed = record_fields(joined, F.col("_value_field"))
    return typed.select(
        "dataset_code", "series", "kind", F.col("sum_components").cast("boolean"),
        F.col("area_id").cast("bigint"), "request_day",
        parse_utc("publishTime").alias("publishTime"),
        parse_utc("startTime").alias("startTime"), "value")


def _summed_components(records: DataFrame) -> DataFrame:
    """Per-fuel records summed per (request, publishTime, startTime); null keys dropped."""
    comp = records.where(F.col("sum_components"))
    summed = (comp.where(F.col("publishTime").isNotNull() & F.col("startTime").isNotNull())
              .groupBy("dataset_code", "series", "kind", "area_id", "request_day",
                       "publishTime", "startTime")
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value")))
    single = records.where(~F.col("sum_components")).drop("sum_components")
    return single.unionByName(summed)


def _latest_per_day(rows: DataFrame) -> DataFrame:
    """Latest publication per (dataset, area, request day, startTime); null startTime dropped."""
    best = (rows.where(F.col("startTime").isNotNull())
            .groupBy("dataset_code", "series", "kind", "area_id", "request_day", "startTime")
            .agg(F.max(latest_order_key(F.col("publishTime"), F.col("value"))).alias("best")))
    return best.select("dataset_code", "series", "kind", "area_id", "request_day", "startTime",
                       F.col("best.pub").alias("publishTime"), F.col("best.value").alias("value"))


def daily_actuals(payloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Latest actual reading per period within each fetched settlement day."""
    actual_codes = datasets.where(F.col("kind") == "actual").select("dataset_code")
    records = feed_records(payloads, datasets).join(actual_codes, "dataset_code", "left_semi")
    latest = _latest_per_day(_summed_components(records))
    return latest.select("dataset_code", "area_id", "request_day", "startTime",
                         "publishTime", "value")


def backfill_feeds(payloads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Four revision-resolved daily feeds from the landed responses.

    Forecasts keep what was published by the end of the day before their
    request day, for periods on that day (day-ahead); actuals keep every
    period; fuel rows are summed to supply first.  Then the latest
    publication per (series, kind, area, request day, startTime) wins.
    """
    records = feed_records(payloads, datasets)
    day_start = F.to_timestamp(F.col("request_day"))
    day_ahead = ((F.to_date("startTime") == F.col("request_day"))
                 & F.col("publishTime").isNotNull()
                 & (F.col("publishTime") <= day_start - F.expr("INTERVAL 1 SECOND")))
    kept = records.where((F.col("kind") != "forecast") | day_ahead)
    latest = _latest_per_day(_summed_components(kept))
    return latest.select(*FEED_COLUMNS)
