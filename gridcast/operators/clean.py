"""Typing, revision resolution, alignment and completeness checks of the raw feeds.

Everything here is a declarative DataFrame plan: the per-fuel sums and the
latest-publication choice are hash/sort aggregations with map-side partial
aggregation, so a hot area or a heavily revised period never has to fit one
task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numeric import nan_to_null
from gridcast.functions.times import parse_utc, settlement_period as period_of, utc_date
from gridcast.sources.tables import FEEDS_BY_TABLE, FeedSpec, require_columns

LONG_COLUMNS = ("series", "kind", "area_id", "publishTime", "startTime", "value")
PERIOD_KEY = ("series", "kind", "area_id", "startTime")
PAIR_KEY = ("series", "area_id")
KINDS = ("actual", "forecast")
ALLOWED_DAY_COUNTS = (46, 48, 50)


def latest_order_key(publish: Column, value: Column) -> Column:
    """Ordering for 'latest publication wins' as a struct compared with ``max``.

    A null publishTime counts as later than any time; among equal publish
    times the larger value wins and a null value loses.
    """
    return F.struct(publish.isNull().alias("pub_null"), publish.alias("pub"),
                    value.isNotNull().alias("has_value"), value.alias("value"))


def sum_components(fuel: DataFrame) -> DataFrame:
    """Supply actual per (area_id, publishTime, startTime): the sum of its fuel rows.

    Rows whose times do not parse are left out; null and NaN generation add
    nothing and an all-null group sums to 0; a repeated fuel row is summed and
    counted each time.

    The rows are first summed per raw time text, so only one text per period
    and publication is parsed instead of one per fuel type; a second
    aggregation on the parsed times then merges texts that spell the same
    instant differently.  Sums and counts compose, so the result is the same.
    """
    require_columns(fuel, ["area_id", "publishTime", "startTime", "generation"], "fuel_generation")
    by_text = fuel.groupBy("area_id", "publishTime", "startTime").agg(
        F.sum(nan_to_null("generation")).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"))
    parsed = by_text.select(
        "area_id",
        parse_utc("publishTime").alias("publishTime"),
        parse_utc("startTime").alias("startTime"),
        "_sum", "_rows",
    ).where(F.col("area_id").isNotNull() & F.col("publishTime").isNotNull()
            & F.col("startTime").isNotNull())
    return parsed.groupBy("area_id", "publishTime", "startTime").agg(
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("value"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )


def _normalize_one(df: DataFrame, spec: FeedSpec) -> DataFrame:
    require_columns(df, ["area_id", "publishTime", "startTime", spec.value_field], spec.table)
    if spec.sum_components:
        body = sum_components(df.withColumnRenamed(spec.value_field, "generation")
                              if spec.value_field != "generation" else df).drop("n_rows")
    else:
        body = df.select(
            "area_id",
            parse_utc("publishTime").alias("publishTime"),
            parse_utc("startTime").alias("startTime"),
            nan_to_null(spec.value_field).alias("value"),
        )
    return body.select(F.lit(spec.series).alias("series"), F.lit(spec.kind).alias("kind"),
                       "area_id", "publishTime", "startTime", "value")


def normalize_feed(tables: Mapping[str, DataFrame],
                   specs: Iterable[FeedSpec] | None = None) -> DataFrame:
    """Long form (series, kind, area_id, publishTime, startTime, value) of the raw feeds.

    ``tables`` maps raw table names to DataFrames.  Each feed keeps one row per
    raw row (unparseable times become null, NaN readings null) except the fuel
    feed, which is summed per publication and period first.
    """
    specs = list(specs) if specs is not None else [FEEDS_BY_TABLE[n] for n in tables
                                                   if n in FEEDS_BY_TABLE]
    if not specs:
        raise ValueError("no raw feed table given")
    parts = [_normalize_one(tables[s.table], s) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_period(long: DataFrame) -> DataFrame:
    """``long`` dealt by period, so that choosing revisions and aligning kinds move no rows again.

    Raw rows are narrow and highly compressed in their files.  Choosing among
    them before they are dealt would sort all rows of a file part in one task.
    """
    return long.repartition("series", "area_id", "startTime")


def latest_publication(long: DataFrame, keys: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """One row per period key holding its latest publication (revisions resolved).

    Rows without a startTime are dropped.  The choice is a ``max`` over an
    ordering struct, so it is idempotent, ignores input order and repeats, and
    is partially aggregated before the shuffle.  That aggregation sorts rows by
    the keys in reverse: times differ more often than series and compare faster.
    """
    keys = list(keys)
    require_columns(long, [*keys, "publishTime", "value"], "long feed")
    best = (long.where(F.col("startTime").isNotNull())
            .groupBy(*reversed(keys))
            .agg(F.max(latest_order_key(F.col("publishTime"), F.col("value"))).alias("best")))
    others = [c for c in LONG_COLUMNS if c not in keys and c not in ("publishTime", "value")]
    if others:
        raise ValueError(f"key {keys} leaves columns {others} undetermined")
    return best.select(*keys, F.col("best.pub").alias("publishTime"),
                       F.col("best.value").alias("value"))


def pivot_wide(latest: DataFrame) -> DataFrame:
    """Align actual and forecast of each (series, area_id, startTime) in one row.

    A full outer match on the period: a kind that is absent gives null.  A
    second row for one (series, kind, area_id, startTime) fails the job.
    """
    require_columns(latest, ["series", "kind", "area_id", "startTime", "value"], "latest feed")
    agg = latest.groupBy("series", "area_id", "startTime").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in KINDS],
        *[F.max(F.when(F.col("kind") == k, F.col("value"))).alias(k) for k in KINDS],
    )
    dup = (F.col("n_actual") > 1) | (F.col("n_forecast") > 1)
    return agg.select(
        "series", "area_id", "startTime",
        F.when(dup, F.raise_error(F.concat(
            F.lit("duplicate (series, kind, area_id, startTime) in pivot input: "),
            F.col("series"), F.lit("/"), F.col("area_id").cast("string"), F.lit("/"),
            F.col("startTime").cast("string")))).otherwise(F.col("actual")).alias("actual"),
        F.col("forecast"),
    )


def aligned_series(long: DataFrame) -> DataFrame:
    """``pivot_wide(latest_publication(long))`` planned as a single aggregation.

    Both kinds of one (series, area_id, startTime) are resolved in the same
    group, so the revisions and the alignment cost one shuffle instead of two.
    """
    require_columns(long, LONG_COLUMNS, "long feed")
    key = latest_order_key(F.col("publishTime"), F.col("value"))
    agg = (long.where(F.col("startTime").isNotNull())
           .groupBy("startTime", "area_id", "series")  # sorted in this order: times differ most often
           .agg(*[F.max(F.when(F.col("kind") == k, key)).alias(k) for k in KINDS]))
    return agg.select("series", "area_id", "startTime",
                      *[F.col(f"{k}.value").alias(k) for k in KINDS])


def with_settlement_period(latest: DataFrame) -> DataFrame:
    """Attach the UTC settlement date and half-hour number (1..48) of startTime."""
    return latest.withColumn("settlement_date", utc_date("startTime")) \
                 .withColumn("settlement_period", period_of("startTime"))


def day_count_check(latest: DataFrame, allowed: Iterable[int] = ALLOWED_DAY_COUNTS,
                    keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Settlement days whose distinct-period count per kind is not an allowed count.

    The days of a pair are the UTC dates seen for either kind; a kind without
    rows on such a day counts 0.
    """
    keys = list(keys)
    per_day = (latest.where(F.col("startTime").isNotNull())
               .withColumn("settlement_date", utc_date("startTime"))
               .groupBy(*keys, "settlement_date")
               .agg(*[F.count_distinct(F.when(F.col("kind") == k, F.col("startTime"))).alias(k)
                      for k in KINDS]))
    stacked = per_day.select(*keys, "settlement_date", F.inline(F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("n_periods"))
          for k in KINDS])))
    return stacked.where(~F.col("n_periods").isin(list(allowed))) \
                  .select(*keys, "kind", "settlement_date", "n_periods")


def label_counts(long: DataFrame) -> DataFrame:
    """Row totals of the long feed per series, per kind and overall."""
    base = long.groupBy("series", "kind").agg(F.count(F.lit(1)).alias("n"))
    by_series = base.groupBy(F.col("series").alias("label")).agg(F.sum("n").alias("n")) \
                    .select(F.lit("series").alias("grouping"), "label", "n")
    by_kind = base.groupBy(F.col("kind").alias("label")).agg(F.sum("n").alias("n")) \
                  .select(F.lit("kind").alias("grouping"), "label", "n")
    total = base.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")) \
                .select(F.lit("all").alias("grouping"), F.lit("all").alias("label"), "n")
    return by_series.unionByName(by_kind).unionByName(total) \
                    .withColumn("n", F.col("n").cast("bigint"))


def feed_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Data-quality counts of each raw feed table, before any cleaning.

    Repeated rows compare every column with nulls equal; unusable times are
    null or unparseable; missing values are null or NaN.
    """
    parts = []
    for name, df in tables.items():
        spec = FEEDS_BY_TABLE[name]
        require_columns(df, ["publishTime", "startTime", spec.value_field], name)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        flags = grouped.select(
            "_n",
            parse_utc("publishTime").isNull().cast("bigint").alias("_bad_pub"),
            parse_utc("startTime").isNull().cast("bigint").alias("_bad_start"),
            nan_to_null(spec.value_field).isNull().cast("bigint").alias("_null_value"),
        )
        parts.append(flags.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.coalesce(F.sum(F.col("_n") * F.col("_bad_pub")), F.lit(0)).alias("n_bad_publish"),
            F.coalesce(F.sum(F.col("_n") * F.col("_bad_start")), F.lit(0)).alias("n_bad_start"),
            F.coalesce(F.sum(F.col("_n") * F.col("_null_value")), F.lit(0)).alias("n_null_value"),
        ).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint"),
            (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
            F.col("n_bad_publish").cast("bigint"), F.col("n_bad_start").cast("bigint"),
            F.col("n_null_value").cast("bigint"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revision_stats(long: DataFrame) -> DataFrame:
    """How often and how late each (series, kind, area_id) revises its periods."""
    per_period = (long.where(F.col("startTime").isNotNull())
                  .groupBy(*PERIOD_KEY)
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.min("publishTime").alias("first_pub"),
                       F.max("publishTime").alias("last_pub")))
    revised = F.col("last_pub") > F.col("first_pub")
    span_hours = (F.unix_micros("last_pub") - F.unix_micros("first_pub")) / F.lit(3.6e9)
    return per_period.groupBy("series", "kind", "area_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_periods"),
        F.count(F.when(revised, 1)).alias("n_revised"),
        F.coalesce(F.max(F.when(revised, span_hours)), F.lit(0.0)).alias("max_span_hours"),
    )
