"""Walk-forward backtest of the correction model: refitted before every month, scored on that month.

Counts, means and covariances of an hour and weekday add up over months.  Each
refit therefore takes the sums of the earlier months as they are, and the rows
are read once for all fits and once for all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.correction import PAIR_KEY, REQUIRED, _solve_cells, cell_moments, score
from gridcast.plans.checkpoint import materialize


def _add_cells(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The cells of two disjoint sets of rows together; a cell has n, mean and cov (the upper triangle)."""
    both = known.merge(new, on=["hour", "dow"], how="outer", suffixes=("", "_new"))
    width, pairs = (len(new[c].iloc[0]) for c in ("mean", "cov"))

    def side(suffix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = both[f"n{suffix}"].fillna(0).to_numpy(float)[:, None]
        mean, cov = (np.stack([v if isinstance(v, np.ndarray) else np.zeros(size) for v in both[f"{c}{suffix}"]])
                     for c, size in (("mean", width), ("cov", pairs)))
        return n, mean, np.nan_to_num(cov)

    (n, mean, cov), (m, mean_new, cov_new) = side(""), side("_new")
    i, j = np.triu_indices(width)
    apart = mean_new - mean
    total = n + m
    cov = (n * cov + m * cov_new) / total + n * m / total ** 2 * apart[:, i] * apart[:, j]
    return pd.DataFrame({"hour": both["hour"], "dow": both["dow"], "n": total[:, 0],
                         "mean": list(mean + apart * m / total), "cov": list(cov)})


def monthly_models(cells: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """keys, month, term, coefficient and n_train of a model per month but the first, from all earlier months."""
    keys = list(keys)

    def fit(months: pd.DataFrame) -> pd.DataFrame:
        known, models = None, []
        for month, new in months.groupby("month", sort=True):
            if known is not None:
                model = _solve_cells(known.assign(**{k: months[k].iloc[0] for k in keys}), keys)
                models.append(model.assign(month=month, n_train=int(known["n"].sum())))
            new = new[["hour", "dow", "n", "mean", "cov"]]
            known = new if known is None else _add_cells(known, new)
        return pd.concat(models)[names] if models else pd.DataFrame(columns=names)

    schema = T.StructType([*[cells.schema[k] for k in keys], T.StructField("month", T.DateType()),
                           *T._parse_datatype_string("term string, coefficient double, n_train bigint")])
    names = schema.names
    return cells.groupBy(*keys).applyInPandas(fit, schema)


def walk_forward_backtest(engineered: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Errors per month of the model, of persistence and of the published forecast.

    A month's model knows only the rows before it, so later rows never change
    a month's result.  The first month of a series has no model and no row.
    """
    keys = list(keys)
    complete = materialize(engineered.dropna(subset=list(REQUIRED)).select(
        *keys, "startTime", *REQUIRED, F.trunc("startTime", "month").alias("month"), F.hour("startTime").alias("hour"),
        F.col("dow").cast("int").alias("dow"), F.col("is_weekend").cast("int").alias("is_weekend")))
    by_month = [*keys, "month"]
    models = materialize(monthly_models(cell_moments(complete, by_month), keys))
    scored = score(complete, models, by_month)
    errors = {"linreg": "pred_linreg", "baseline": "lag_48", "forecast": "forecast"}
    metrics = []
    for name, column in errors.items():
        error = F.col("actual") - F.col(column)
        metrics += [F.avg(F.abs(error)).alias(f"mae_{name}"), F.sqrt(F.avg(error * error)).alias(f"rmse_{name}")]
    trained = models.where("term = 'intercept'").select(*by_month, "n_train")
    return scored.groupBy(*by_month).agg(F.count("*").alias("n"), *metrics).join(trained, by_month).select(
        *by_month, "n_train", "n", *[f"{m}_{name}" for name in errors for m in ("mae", "rmse")])
