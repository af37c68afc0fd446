"""Named jobs over a folder of raw tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``<data_dir>/<table>.parquet``).
The functions compose the operators; they are what a scheduler or a notebook
calls.  Jobs that also write (landing, stores, exports) live in
:mod:`gridcast.jobs` and take their output folders as arguments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import analysis, clean, correction, dayahead, features, profile
from gridcast.operators import backtest, pointintime, regression, seasonal, selection, splits
from gridcast.operators.features import CANDIDATE_FEATURES
from gridcast.jobs import curated, landing, report, store
from gridcast.operators import backfill
from gridcast.plans.checkpoint import materialize
from gridcast.session import scratch_path
from gridcast.sources import csv_tree, payloads
from gridcast.sources.tables import path_exists, read_feeds, read_table
from gridcast.streaming import feeds

CANDIDATE = "lag_48"
BASE = ("forecast",)
FORECAST_TABLES = ("demand_forecast_history", "indicated_forecast_history")


# ---- shared stages ---------------------------------------------------------------------

def long_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_feed(read_feeds(spark, data_dir))


def wide_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.aligned_series(long_feed(spark, data_dir))


def engineered_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.engineer_features(wide_feed(spark, data_dir))


# ---- cleaning and alignment ------------------------------------------------------------

def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_feed(spark, data_dir)


def sum_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sum_components(read_table(spark, data_dir, "fuel_generation"))


def latest_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.latest_publication(long_feed(spark, data_dir))


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.pivot_wide(clean.latest_publication(clean.by_period(long_feed(spark, data_dir))))


def settlement_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.with_settlement_period(latest_publication(spark, data_dir)) \
        .select("series", "kind", "area_id", "startTime", "settlement_date", "settlement_period")


def day_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.day_count_check(latest_publication(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.label_counts(long_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.feed_validation(read_feeds(spark, data_dir))


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.revision_stats(long_feed(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_split(wide_feed(spark, data_dir)) \
        .select("series", "area_id", "startTime", "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_split(wide_feed(spark, data_dir)) \
        .select("series", "area_id", "startTime", "split")


def preprocess_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated tables to a new folder and return the wide one with its split."""
    base = scratch_path(spark, "curated")
    curated.write_curated(long_feed(spark, data_dir), base)
    return curated.read_wide(spark, base)


def saved_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the wide, train and valid tables per series, one series only as CSV, and read them back."""
    rows = preprocess_feeds(spark, data_dir)
    base = scratch_path(spark, "saved")
    present = []
    for series, fmt in (("demand", "parquet"), ("supply", "csv")):
        own = rows.where(F.col("series") == series)
        for name, part in (("wide", own), *((s, own.where(F.col("split") == s)) for s in ("train", "valid"))):
            curated.save_table(part, f"{base}/{series}", name, fmt)
            if path_exists(spark, f"{base}/{series}/{name}.{fmt}"):
                present.append(curated.scan_all_saved(spark, base, [series], [name]))
    return reduce(DataFrame.unionByName, present)


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.national_totals(wide_feed(spark, data_dir))


# ---- day-ahead selection ---------------------------------------------------------------

def day_ahead_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feeds(spark, data_dir, FORECAST_TABLES)
    return dayahead.day_ahead_snapshot(clean.normalize_feed(tables))


def publication_window_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feeds(spark, data_dir, FORECAST_TABLES)
    return dayahead.publication_window_fallback(clean.normalize_feed(tables))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pointintime.point_in_time_features(long_feed(spark, data_dir))


# ---- features --------------------------------------------------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "hour", "dow", "month", "is_weekend", "hour_sin",
        "hour_cos")


def error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.error_segments(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "error", "abs_error", "is_weekend", "is_winter",
        "is_summer", "is_peak", "peak_distance")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "lag_1", "lag_48", "lag_96")


def lagged_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lagged_rolling_stats(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "roll7d_same_time", "roll7d_std")


def lagged_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lagged_forecast_error(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "forecast_error_lag1")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the engineered table to a new folder and return it."""
    base = scratch_path(spark, "engineered")
    return curated.write_engineered(wide_feed(spark, data_dir), base)


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_trend(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "actual_mean_7d", "actual_std_7d", "forecast_mean_7d",
        "forecast_std_7d")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_zscore(wide_feed(spark, data_dir)).select(
        "series", "area_id", "startTime", "actual", "z_forecast_baseline", "z_actual_baseline")


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.anomalies(features.rolling_zscore(wide_feed(spark, data_dir)))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal.seasonal_decomposition(wide_feed(spark, data_dir))


# ---- profiles and tests ----------------------------------------------------------------

def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_stats(wide_feed(spark, data_dir))


def summary_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_compare(profile.describe_stats(wide_feed(spark, data_dir)))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_profile(wide_feed(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_profile(wide_feed(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_profile(wide_feed(spark, data_dir))


def monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_percentiles(wide_feed(spark, data_dir))


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_monthly_percentiles(wide_feed(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.error_metrics(wide_feed(spark, data_dir))


# ---- regression diagnostics ------------------------------------------------------------

def candidate_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.evaluate_candidate(engineered_feed(spark, data_dir), CANDIDATE, BASE)


def _fits(spark: SparkSession, data_dir: str):
    eng = engineered_feed(spark, data_dir)
    cols = ["actual", *BASE, CANDIDATE]
    sample = regression.candidate_sample(eng, cols)
    train = sample.where(F.col("split") == "train")
    mom = regression.moments(train, ["series", "area_id"], cols) \
        .withColumn("base", F.array(*[F.lit(b) for b in BASE])) \
        .withColumn("candidate", F.lit(CANDIDATE))
    return sample, regression.solve_candidate_fits(mom, ["series", "area_id"], cols), cols


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits, _ = _fits(spark, data_dir)
    return fits.select("series", "area_id", "n", F.col("rank_ext").alias("rank"),
                       F.inline(F.arrays_zip(
                           F.col("ext_terms").alias("term"), F.col("ext_coef").alias("coef"),
                           F.col("ext_se").alias("std_err"), F.col("ext_t").alias("t"),
                           F.col("ext_p").alias("p_value")))) \
        .select("series", "area_id", "term", "n", "rank", "coef", "std_err", "t", "p_value")


def adj_r2_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits, _ = _fits(spark, data_dir)
    return fits.select("series", "area_id", "n", "adj_r2_base", "adj_r2_ext",
                       (F.col("adj_r2_ext") - F.col("adj_r2_base")).alias("delta_adj_r2"))


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits, _ = _fits(spark, data_dir)
    terms = F.transform("ext_terms", lambda t: F.when(t == "intercept", "const").otherwise(t))
    out = fits.select("series", "area_id", F.array_max("vif").alias("_max"),
                      F.inline(F.arrays_zip(terms.alias("term"), F.col("vif").alias("vif"))))
    return out.select("series", "area_id", "term", "vif", (F.col("vif") == F.col("_max"))
                      .alias("is_max"))


def condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fits, _ = _fits(spark, data_dir)
    return fits.select("series", "area_id", "cond_number")


def holdout_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    sample, fits, cols = _fits(spark, data_dir)
    keys = ["series", "area_id"]
    hold = regression.holdout_scores(sample.where(F.col("split") == "valid"), fits, keys, cols)
    return fits.select(*keys).join(hold, keys, "left").select(
        *keys, F.coalesce(F.col("n_valid"), F.lit(0)).alias("n_valid"), "mae_base", "mae_ext",
        "delta_mae", "rmse_base", "rmse_ext", "delta_rmse")


def feature_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_evaluation(spark, data_dir).select(
        "series", "area_id", "feature", F.col("spearman_rho").alias("rho"), "spearman_p",
        "ols_pvalue", "vif_candidate", "recommend")


def evaluate_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_evaluation(spark, data_dir)


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.forward_selection(engineered_feed(spark, data_dir))


# ---- correction model ------------------------------------------------------------------

def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and export the correction models in a new folder; returns the exported predictions."""
    base = scratch_path(spark, "correction")
    curated.train_and_export(engineered_feed(spark, data_dir), base)
    return curated.read_predictions(spark, base)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coefficients as stored."""
    base = scratch_path(spark, "models")
    curated.write_model(correction.train_and_score(engineered_feed(spark, data_dir))[1], base)
    return curated.read_model(spark, base)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction.model_metrics(correction.train_and_score(engineered_feed(spark, data_dir))[0])


def one_hot_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction.one_hot_design(engineered_feed(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    from pyspark.sql import Window
    preds = correction.train_and_score(engineered_feed(spark, data_dir))[0]
    w = Window.partitionBy("series", "area_id").orderBy(F.col("startTime").desc())
    return preds.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.walk_forward_backtest(engineered_feed(spark, data_dir))


def forecast_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the models on the raw feeds, merge the landed responses, and score the periods they add."""
    base = scratch_path(spark, "new-days")
    latest = materialize(latest_publication(spark, data_dir))
    known = materialize(clean.pivot_wide(latest))
    curated.write_model(correction.train_and_score(features.engineer_features(known))[1], base)
    stored = clean.pivot_wide(_merged_store(spark, data_dir, latest))
    curated.score_new_periods(stored, known, base)
    return curated.read_new_predictions(spark, base)


# ---- cross-feed analyses ---------------------------------------------------------------

def area_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.area_forecast_accuracy(long_feed(spark, data_dir))


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.error_by_lead_time(long_feed(spark, data_dir))


def fuel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.fuel_daily_totals(read_table(spark, data_dir, "fuel_generation"))


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_feeds(spark, data_dir, ("demand_outturn", "fuel_generation"))
    return analysis.supply_demand_balance(clean.aligned_series(clean.normalize_feed(tables)))


def region_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.region_accuracy(wide_feed(spark, data_dir),
                                    read_table(spark, data_dir, "grid_areas"))


# ---- landed API responses and backfill -------------------------------------------------

# The backfill window of the request plan (inclusive).
BACKFILL_FIRST_DAY = "2025-11-10"
BACKFILL_LAST_DAY = "2025-11-25"


def _payloads(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "api_payloads"), read_table(spark, data_dir, "feed_datasets")


def json_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.json_payload_rows(*_payloads(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_quarantine(read_table(spark, data_dir, "api_payloads"))


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.request_plan(read_table(spark, data_dir, "feed_datasets"),
                                 read_table(spark, data_dir, "grid_areas"),
                                 BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.missing_requests(request_plan(spark, data_dir),
                                     read_table(spark, data_dir, "api_payloads"))


def daily_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.daily_actuals(*_payloads(spark, data_dir))


def backfill_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the backfilled feeds into a new folder of the working folder and read them back."""
    out = scratch_path(spark, "backfill")
    landing.land_backfill(spark, *_payloads(spark, data_dir), out)
    return landing.read_landed(spark, out)


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean store from the raw feeds, merge the backfilled feeds into it, read it."""
    return _merged_store(spark, data_dir, long_feed(spark, data_dir))


def _merged_store(spark: SparkSession, data_dir: str, long: DataFrame) -> DataFrame:
    path = scratch_path(spark, "clean-store")
    store.build_store(long, path)
    new_rows = backfill.backfill_feeds(*_payloads(spark, data_dir)).drop("request_day")
    store.merge_into_store(spark, path, new_rows)
    return store.read_store(spark, path)


def csv_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long feed as a series/kind CSV tree, then scan the tree back."""
    base = scratch_path(spark, "csv-tree")
    csv_tree.write_csv_tree(long_feed(spark, data_dir), base)
    return csv_tree.scan_csv_tree(spark, base)


# ---- streaming -------------------------------------------------------------------------

def _drain(query) -> None:
    """Wait until an available-now streaming query has processed everything it found."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_latest_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-latest")
    _drain(feeds.start_latest_publication(spark, feeds.feed_streams(spark, data_dir),
                                          f"{base}/table", f"{base}/checkpoint",
                                          available_now=True))
    return feeds.read_latest(spark, f"{base}/table")


def streaming_supply_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-totals")
    fuel = feeds.feed_streams(spark, data_dir, ["fuel_generation"])["fuel_generation"]
    _drain(feeds.start_supply_totals(spark, fuel, f"{base}/table", f"{base}/checkpoint",
                                     available_now=True))
    return feeds.read_totals(spark, f"{base}/table")


def streaming_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-day-counts")
    _drain(feeds.start_day_counts(spark, feeds.feed_streams(spark, data_dir),
                                  f"{base}/table", f"{base}/checkpoint", available_now=True))
    return feeds.read_day_counts(spark, f"{base}/table")


def streaming_day_ahead_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-day-ahead")
    streams = feeds.feed_streams(spark, data_dir, FORECAST_TABLES)
    _drain(feeds.start_day_ahead_snapshot(spark, streams, f"{base}/table", f"{base}/checkpoint",
                                          available_now=True))
    return feeds.read_snapshot(spark, f"{base}/table")


def region_streaming_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals arrive as streams; forecasts and areas are read whole."""
    base = scratch_path(spark, "stream-regions")
    _drain(feeds.start_region_accuracy(
        spark, feeds.feed_streams(spark, data_dir, ["demand_outturn", "fuel_generation"]),
        clean.normalize_feed(read_feeds(spark, data_dir, FORECAST_TABLES)), read_table(spark, data_dir, "grid_areas"),
        f"{base}/table", f"{base}/periods", f"{base}/checkpoint", available_now=True))
    return feeds.read_region_accuracy(spark, f"{base}/table")


def streaming_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-hourly")
    _drain(feeds.start_hourly_profile(spark, feeds.feed_streams(spark, data_dir),
                                      f"{base}/table", f"{base}/latest", f"{base}/checkpoint",
                                      available_now=True))
    return feeds.read_profile(spark, f"{base}/table")


# ---- report ----------------------------------------------------------------------------

def fundamentals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.fundamentals_report(wide_feed(spark, data_dir))
