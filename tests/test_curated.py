"""Written tables read back: curated, engineered, saved in two formats, models and predictions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridcast.jobs import curated
from gridcast.operators import clean, features
from gridcast.plans.partitions import read_partitions, replace_partitions
from gridcast.sources.tables import read_feeds

START = dt.datetime(2025, 1, 1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _wide(spark, values, series="demand"):
    rows = [(series, 1, START + dt.timedelta(minutes=30 * i), a, f) for i, (a, f) in enumerate(values)]
    return spark.createDataFrame(rows, "series string, area_id bigint, startTime timestamp, "
                                       "actual double, forecast double")


def test_curated_tables(spark, small_dir, scratch_dir):
    base = os.path.join(scratch_dir, "curated")
    long = clean.normalize_feed(read_feeds(spark, small_dir))
    report = curated.write_curated(long, base)
    assert _same(report, clean.day_count_check(clean.latest_publication(long)))
    assert report.count() > 0 and _same(report, spark.read.parquet(f"{base}/day_report"))
    wide = curated.read_wide(spark, base).drop("split")
    parts = curated.read_wide(spark, base, "train").unionByName(curated.read_wide(spark, base, "valid"))
    assert wide.count() > 0 and _same(wide.select(*parts.columns), parts)
    before = curated.read_wide(spark, base).where("series = 'supply'").count()
    curated.write_curated(long.where("series = 'demand' AND area_id < 0"), base)
    assert curated.read_wide(spark, base).where("series = 'supply'").count() == before


def test_rows_can_be_written_where_they_lie(spark, scratch_dir):
    rows = spark.range(0, 90, 1, 3).selectExpr("id", "'demand' AS series")
    path = os.path.join(str(scratch_dir), "ungathered")
    replace_partitions(rows, path, "series", gather=False)
    table = read_partitions(spark, path, "id bigint, series string")
    assert len(table.inputFiles()) == 3
    assert sorted(r.id for r in table.collect()) == list(range(90))


def test_saved_tables_in_either_format(spark, scratch_dir):
    rows = _wide(spark, [(1.5, None), (float("nan"), 2.0), (3.0, 4.0)])
    got = []
    for fmt in ("parquet", "csv"):
        folder = os.path.join(scratch_dir, f"saved-{fmt}")
        curated.save_table(rows, folder, "wide", fmt)
        curated.save_table(rows.limit(0), folder, "train", fmt)
        got.append(sorted(tuple(r) for r in curated.scan_saved(spark, folder, "wide").collect()))
        with pytest.raises(FileNotFoundError):
            curated.scan_saved(spark, folder, "train")
    assert got[0] == got[1]
    assert [r[2:] for r in got[0]] == [(1.5, None), (None, 2.0), (3.0, 4.0)]


def test_model_replaces_only_its_pairs(spark, scratch_dir):
    base = os.path.join(scratch_dir, "model")

    def model(rows):
        return spark.createDataFrame(rows, curated.MODEL_SCHEMA)

    curated.write_model(model([("demand", 1, "intercept", 1.0), ("demand", 1, "hour_3", 2.0),
                               ("demand", 2, "intercept", 3.0), ("supply", 1, "intercept", 4.0)]), base)
    curated.write_model(model([("demand", 1, "intercept", 9.0)]), base)
    stored = curated.read_model(spark, base).collect()
    assert sorted(tuple(r) for r in stored) == [
        ("demand", 1, "intercept", 9.0), ("demand", 2, "intercept", 3.0), ("supply", 1, "intercept", 4.0)]


def test_flat_stretch_has_no_deviation(spark):
    values = [(100.1 + 0.37 * (i % 7), 100.1 + 0.37 * (i % 7)) for i in range(400)] + [(55.3, 55.3)] * 600
    rows = features.rolling_zscore(_wide(spark, values))
    flat = rows.where(F.col("startTime") >= START + dt.timedelta(minutes=30 * (400 + 336)))
    assert flat.where("z_forecast_baseline IS NOT NULL OR z_actual_baseline IS NOT NULL").count() == 0
    assert flat.count() > 0


def test_training_stores_model_predictions_and_metrics(spark, scratch_dir):
    base = os.path.join(scratch_dir, "trained")
    # a made-up series in which the actual is always the forecast plus 50
    values = [(1050.0 + i * 37 % 101, 1000.0 + i * 37 % 101) for i in range(900)]
    curated.train_and_export(features.engineer_features(_wide(spark, values)), base)
    predictions = curated.read_predictions(spark, base).orderBy("startTime").collect()
    assert len(predictions) == 180 and [r["actual"] for r in predictions] == [a for a, _ in values[-180:]]
    assert all(abs(r["pred_linreg"] - r["actual"]) < 1e-3 for r in predictions)
    assert [r["pred_baseline"] for r in predictions] == [a for a, _ in values[-228:-48]]
    metrics = spark.read.parquet(f"{base}/metrics").collect()
    assert len(metrics) == 1 and metrics[0]["n"] == 180 and metrics[0]["mae_linreg"] < 1e-3
    persistence = sum(abs(r["pred_baseline"] - r["actual"]) for r in predictions) / 180
    assert abs(metrics[0]["mae_baseline"] - persistence) < 1e-6
