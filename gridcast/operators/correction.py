"""Linear correction of the published forecast, scored against persistence.

Design per (series, area_id): forecast, lag_48, lag_96, roll7d_same_time,
is_weekend and one indicator per hour and per day-of-week level seen in the
pair's training rows, with an intercept.  The 36 x 36 normal matrix is
assembled from moments per (hour, dow) cell: the indicators are constant in a
cell, so one grouped aggregation (at most 168 rows per pair) carries every
cross product.  The fit is the minimum-norm least-squares solution on the
mean-centred, unscaled columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.regression import _pairs
from gridcast.operators.splits import temporal_split
from gridcast.plans.linalg import psd_pinv

PAIR_KEY = ("series", "area_id")
VARYING = ("forecast", "lag_48", "lag_96", "roll7d_same_time")
NUMERIC_TERMS = (*VARYING, "is_weekend")
REQUIRED = ("actual", "forecast", "lag_48", "lag_96", "roll7d_same_time")
HOURS = tuple(range(24))
DOWS = tuple(range(7))


def model_rows(engineered: DataFrame, valid_frac: float = 0.2, keys: Sequence[str] = PAIR_KEY,
               time_col: str = "startTime") -> DataFrame:
    """Split all engineered rows in time order, then keep the complete ones."""
    split = temporal_split(engineered, valid_frac, keys, time_col)
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return (split.where(cond)
                 .withColumn("hour", F.hour(time_col))
                 .withColumn("dow", F.col("dow").cast("int"))
                 .withColumn("is_weekend", F.col("is_weekend").cast("int")))


def cell_moments(train: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Count, means and within-cell covariances per (keys, hour, dow)."""
    cols = [*VARYING, "actual"]
    covs = [F.covar_pop(cols[i], cols[j]) for i, j in _pairs(len(cols))]
    return train.groupBy(*keys, "hour", "dow").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in cols]).alias("mean"),
        F.array(*covs).alias("cov"))


def _solve_cells(cells: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    hours = sorted(int(h) for h in cells["hour"].unique())
    dows = sorted(int(d) for d in cells["dow"].unique())
    terms = [*NUMERIC_TERMS, *[f"hour_{h}" for h in hours], *[f"dow_{d}" for d in dows]]
    nv = len(VARYING) + 1                    # varying columns and the target
    p = len(terms)
    dim = p + 1                              # design columns and the target
    vary_idx = [0, 1, 2, 3, p]               # positions of VARYING and actual in the full vector
    counts = cells["n"].to_numpy(dtype=float)
    N = counts.sum()
    M = np.zeros((len(cells), dim))
    W = np.zeros((len(cells), dim, dim))
    for r, row in enumerate(cells.itertuples(index=False)):
        mean = np.asarray(row.mean, dtype=float)
        m = np.zeros(dim)
        m[vary_idx] = mean
        m[4] = 1.0 if int(row.dow) >= 5 else 0.0
        m[len(NUMERIC_TERMS) + hours.index(int(row.hour))] = 1.0
        m[len(NUMERIC_TERMS) + len(hours) + dows.index(int(row.dow))] = 1.0
        M[r] = m
        cw = np.zeros((nv, nv))
        for (i, j), v in zip(_pairs(nv), row.cov):
            cw[i, j] = cw[j, i] = 0.0 if v is None or np.isnan(v) else v
        W[r][np.ix_(vary_idx, vary_idx)] = cw
    mu = counts @ M / N
    D = M - mu
    C = (np.einsum("r,rij->ij", counts, W) + (D * counts[:, None]).T @ D) / N
    Cxx = C[:p, :p]
    cxy = C[:p, p]
    P, _ = psd_pinv(Cxx)
    beta = P @ cxy
    intercept = mu[p] - float(beta @ mu[:p])
    key_vals = {k: cells[k].iloc[0] for k in keys}
    rows = [{**key_vals, "term": "intercept", "coefficient": float(intercept)}]
    rows += [{**key_vals, "term": t, "coefficient": float(b)} for t, b in zip(terms, beta)]
    return pd.DataFrame(rows)


def fit_correction(cells: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Coefficient table (keys, term, coefficient) of the correction model per pair."""
    keys = list(keys)
    schema = T.StructType([*[cells.schema[k] for k in keys],
                           T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return cells.groupBy(*keys).applyInPandas(lambda pdf: _solve_cells(pdf, keys), schema)


def score(rows: DataFrame, model: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Predictions from the coefficient table; levels unseen in training contribute zero."""
    keys = list(keys)
    coefs = model.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias("coef"))

    def c(term) -> Column:
        return F.coalesce(F.col("coef")[term], F.lit(0.0))

    pred = c(F.lit("intercept"))
    for t in NUMERIC_TERMS:
        pred = pred + c(F.lit(t)) * F.col(t).cast("double")
    pred = pred + c(F.concat(F.lit("hour_"), F.col("hour").cast("string")))
    pred = pred + c(F.concat(F.lit("dow_"), F.col("dow").cast("string")))
    return rows.join(coefs, keys).withColumn("pred_linreg", pred).drop("coef")


def train_and_score(engineered: DataFrame, valid_frac: float = 0.2,
                    keys: Sequence[str] = PAIR_KEY,
                    time_col: str = "startTime") -> tuple[DataFrame, DataFrame]:
    """(predictions, model): validation rows with pred_linreg and pred_baseline = lag_48."""
    keys = list(keys)
    rows = model_rows(engineered, valid_frac, keys, time_col)
    model = fit_correction(cell_moments(rows.where(F.col("split") == "train"), keys), keys)
    return validation_predictions(rows, model, keys, time_col), model


def validation_predictions(rows: DataFrame, model: DataFrame, keys: Sequence[str] = PAIR_KEY,
                           time_col: str = "startTime") -> DataFrame:
    """pred_linreg and pred_baseline = lag_48 of the validation rows among the model rows."""
    return score(rows.where(F.col("split") == "valid"), model, keys).select(
        *keys, time_col, "actual", "pred_linreg", F.col("lag_48").alias("pred_baseline"))


def model_metrics(predictions: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Validation MAE and RMSE of the model and of the persistence baseline per pair."""
    el = F.col("actual") - F.col("pred_linreg")
    eb = F.col("actual") - F.col("pred_baseline")
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(el)).alias("mae_linreg"), F.sqrt(F.avg(el * el)).alias("rmse_linreg"),
        F.avg(F.abs(eb)).alias("mae_baseline"), F.sqrt(F.avg(eb * eb)).alias("rmse_baseline"))


def one_hot_design(engineered: DataFrame, valid_frac: float = 0.2,
                   keys: Sequence[str] = PAIR_KEY, time_col: str = "startTime") -> DataFrame:
    """Design rows: pass-through numerics and indicators of hour and dow levels seen in training."""
    keys = list(keys)
    rows = model_rows(engineered, valid_frac, keys, time_col)
    seen = rows.where(F.col("split") == "train").groupBy(*keys).agg(
        F.collect_set("hour").alias("_hours"), F.collect_set("dow").alias("_dows"))
    out = rows.join(seen, keys, "left")
    hours = [(F.col("hour") == h) & F.coalesce(F.array_contains("_hours", h), F.lit(False))
             for h in HOURS]
    dows = [(F.col("dow") == d) & F.coalesce(F.array_contains("_dows", d), F.lit(False))
            for d in DOWS]
    return out.select(*keys, time_col, "split", "actual", "forecast", "lag_48", "lag_96",
                      "roll7d_same_time", F.col("is_weekend").cast("int"),
                      *[e.cast("int").alias(f"hour_{h}") for h, e in zip(HOURS, hours)],
                      *[e.cast("int").alias(f"dow_{d}") for d, e in zip(DOWS, dows)])
