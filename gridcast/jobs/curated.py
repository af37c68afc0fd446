"""Curated tables for later stages: clean, wide, train, valid, engineered, models and predictions.

Every table lies under a base folder and is partitioned by series.  Writing
replaces only the series that occur in the rows, so an empty series writes
nothing and leaves earlier tables alone.  Saved wide tables are read back from
Parquet, or from the CSV of the same name where no Parquet exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import parse_reading
from gridcast.functions.times import parse_utc
from gridcast.operators import clean, correction, features, splits
from gridcast.plans.checkpoint import materialize
from gridcast.plans.partitions import has_table, read_partitions, replace_partitions
from gridcast.sources.tables import path_exists, require_columns

BY = "series"
WIDE_COLUMNS = ("series", "area_id", "startTime", "settlement_date", "settlement_period", "actual",
                "forecast")
WIDE_SCHEMA = ("series string, area_id bigint, startTime timestamp, settlement_date date, settlement_period int, "
               "actual double, forecast double, split string")
SAVED_COLUMNS = ("area_id", "startTime", "actual", "forecast")
MODEL_SCHEMA = "series string, area_id bigint, term string, coefficient double"
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def write_curated(long: DataFrame, base: str) -> DataFrame:
    """Write the clean, wide, train and valid tables of long feed rows; returns the incomplete days.

    The report of incomplete days is the table ``day_report`` and covers the rows of this run.
    """
    latest = materialize(clean.latest_publication(long))
    replace_partitions(clean.with_settlement_period(latest), f"{base}/clean", BY, gather=False)
    wide = clean.with_settlement_period(clean.pivot_wide(latest))
    split = materialize(splits.temporal_split(wide).select(*WIDE_COLUMNS, "split"))
    replace_partitions(split, f"{base}/wide", BY, gather=False)
    for part in ("train", "valid"):
        replace_partitions(split.where(F.col("split") == part).drop("split"), f"{base}/{part}", BY, gather=False)
    return _report(clean.day_count_check(latest), f"{base}/day_report")


def read_wide(spark: SparkSession, base: str, name: str = "wide") -> DataFrame:
    """The table ``wide`` with its column ``split``, or one of its parts ``train`` and ``valid``."""
    rows = read_partitions(spark, f"{base}/{name}", WIDE_SCHEMA)
    return rows.select(*WIDE_COLUMNS, *(["split"] if name == "wide" else []))


def _report(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_engineered(wide: DataFrame, base: str) -> DataFrame:
    """Write wide rows with all engineered features to the table ``engineered``; returns the table."""
    require_columns(wide, ["actual", "forecast"], "wide table")
    rows = features.engineer_features(wide)
    replace_partitions(rows, f"{base}/engineered", BY)
    return read_partitions(wide.sparkSession, f"{base}/engineered", rows.schema).select(*rows.columns)


def write_model(model: DataFrame, base: str) -> None:
    """Store coefficients in the table ``models``, replacing earlier models of the same pairs."""
    path, pairs = f"{base}/models", model.select("series", "area_id").distinct()
    rows = model.select("series", "area_id", "term", "coefficient")
    if has_table(model.sparkSession, path):
        stored = read_partitions(model.sparkSession, path, MODEL_SCHEMA)
        touched = stored.join(pairs.select("series").distinct(), "series", "left_semi")
        rows = rows.unionByName(touched.join(pairs, ["series", "area_id"], "left_anti"))
    replace_partitions(rows, path, BY)


def read_model(spark: SparkSession, base: str) -> DataFrame:
    """The stored coefficients of all pairs."""
    return read_partitions(spark, f"{base}/models", MODEL_SCHEMA).select(
        "series", "area_id", "term", "coefficient")


def train_and_export(engineered: DataFrame, base: str) -> DataFrame:
    """Fit the correction models, store them and the predictions (CSV); returns the error metrics.

    The metrics are also the table ``metrics`` and cover the pairs of this run.
    """
    rows = materialize(correction.model_rows(engineered))
    model = materialize(correction.fit_correction(correction.cell_moments(rows.where("split = 'train'"))))
    write_model(model, base)
    predictions = materialize(correction.validation_predictions(rows, model))
    (predictions.withColumn("startTime", F.date_format("startTime", CSV_TIME)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy(BY)
     .csv(f"{base}/predictions"))
    return _report(correction.model_metrics(predictions), f"{base}/metrics")


def read_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The exported predictions with typed columns."""
    rows = spark.read.option("header", True).schema(
        "area_id bigint, startTime string, actual double, pred_linreg double, pred_baseline double, "
        "series string").csv(f"{base}/predictions")
    return rows.withColumn("startTime", parse_utc("startTime")).select(
        "series", "area_id", "startTime", "actual", "pred_linreg", "pred_baseline")


def score_new_periods(stored: DataFrame, known: DataFrame, base: str) -> None:
    """Correct the forecast of periods in ``stored`` that ``known`` lacks, with the models stored at ``base``.

    ``stored`` has the aligned rows of all periods, old ones included, as the
    features look back.  The predictions go to the CSV table ``new_predictions``
    and replace those of an earlier run, so a repeated run changes nothing.
    """
    period = ["series", "area_id", "startTime"]
    rows = features.engineer_features(stored).dropna(
        subset=[c for c in correction.REQUIRED if c != "actual"]).join(known.select(*period), period, "left_anti")
    rows = rows.withColumn("hour", F.hour("startTime"))
    scored = correction.score(rows, read_model(stored.sparkSession, base))
    (scored.select("series", "area_id", F.date_format("startTime", CSV_TIME).alias("startTime"), "forecast", "actual",
                   "pred_linreg", F.col("lag_48").alias("pred_baseline"))
     .write.mode("overwrite").option("header", True).csv(f"{base}/new_predictions"))


def read_new_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The predictions of new periods with typed columns; ``actual`` is null where it is not known yet."""
    rows = spark.read.option("header", True).schema(
        "series string, area_id bigint, startTime string, forecast double, actual double, pred_linreg double, "
        "pred_baseline double").csv(f"{base}/new_predictions")
    return rows.withColumn("startTime", parse_utc("startTime"))


def save_table(rows: DataFrame, folder: str, name: str, fmt: str = "parquet") -> None:
    """Save one series' rows as ``<folder>/<name>.<fmt>``; a table without rows is not saved."""
    rows = rows.select(*SAVED_COLUMNS)
    if rows.isEmpty():
        return
    if fmt == "csv":
        rows = rows.withColumn("startTime", F.date_format("startTime", CSV_TIME))
    rows.write.mode("errorifexists").option("header", True).format(fmt).save(f"{folder}/{name}.{fmt}")


def scan_saved(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A saved table's area_id, startTime, actual and forecast, from Parquet or else from CSV."""
    if path_exists(spark, f"{folder}/{name}.parquet"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
    elif path_exists(spark, f"{folder}/{name}.csv"):
        rows = spark.read.option("header", True).csv(f"{folder}/{name}.csv")
    else:
        raise FileNotFoundError(f"{folder}/{name} is saved neither as Parquet nor as CSV")
    require_columns(rows, SAVED_COLUMNS, name)
    text = {c: F.col(c).cast("string") for c in SAVED_COLUMNS}
    time = (F.col("startTime") if dict(rows.dtypes)["startTime"] == "timestamp" else parse_utc("startTime"))
    return rows.select(text["area_id"].try_cast("bigint").alias("area_id"), time.alias("startTime"),
                       parse_reading(text["actual"]).alias("actual"),
                       parse_reading(text["forecast"]).alias("forecast"))


def scan_all_saved(spark: SparkSession, base: str, series: Sequence[str],
                   names: Sequence[str] = ("wide", "train", "valid")) -> DataFrame:
    """The tables ``names`` of every series folder under ``base``, labelled series and table_name."""
    parts = None
    for s in series:
        for name in names:
            rows = scan_saved(spark, f"{base}/{s}", name).select(
                F.lit(s).alias("series"), F.lit(name).alias("table_name"), *SAVED_COLUMNS)
            parts = rows if parts is None else parts.unionByName(rows)
    return parts
