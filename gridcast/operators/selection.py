"""Feature evaluation and greedy forward selection per (series, area_id).

Every evaluation needs the whole sample of its key: the complete rows in time
order, their training moments, the errors of the validation rows and the ranks.
Keys do not depend on each other, so Spark groups the engineered rows by key
once and each group is evaluated where it lies, for all steps of a selection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.features import CANDIDATE_FEATURES
from gridcast.operators.regression import fit_candidate, verdict
from gridcast.operators.stats import spearman
from gridcast.plans.groups import column, summarize_groups

PAIR_KEY = ("series", "area_id")
EVALUATION_FIELDS = ("feature", "spearman_rho", "spearman_p", "ols_coef", "ols_pvalue",
                     "adj_r2_base", "adj_r2_ext", "delta_adj_r2", "vif_candidate", "vif_max",
                     "cond_number", "mae_base", "mae_ext", "delta_mae", "rmse_base", "rmse_ext",
                     "delta_rmse", "recommend")
_SCHEMA = ", ".join([*(f"{f} {'string' if f in ('feature', 'recommend') else 'double'}" for f in EVALUATION_FIELDS),
                     "n_train bigint", "n_valid bigint"])


def _difference(a: float | None, b: float | None) -> float | None:
    return None if a is None or b is None else a - b


def evaluate_sample(sample: dict[str, np.ndarray], candidate: str, base: Sequence[str], target: str,
                    valid_frac: float) -> dict:
    """The evaluation row of ``candidate`` from complete rows in time order (see :func:`evaluate_candidate`)."""
    cols = list(sample)
    n = len(sample[target])
    cut = max(1, math.floor(n * (1.0 - valid_frac)))
    X = np.column_stack([sample[c] for c in cols])
    train, valid = X[:cut], X[cut:]
    mu = train.mean(0)
    centred = train - mu
    fit = fit_candidate(cut, mu, centred.T @ centred / cut, cols, base, candidate, target)
    out = {"feature": candidate, "ols_coef": fit["ext_coef"][-1], "ols_pvalue": fit["ext_p"][-1],
           "vif_candidate": fit["vif"][-1], "vif_max": max(fit["vif"]), "cond_number": fit["cond_number"],
           "n_train": cut, "n_valid": n - cut}
    for name in ("base", "ext"):
        out[f"adj_r2_{name}"] = fit[f"adj_r2_{name}"]
        weights = np.array(fit[f"{name}_w"])
        error = valid[:, cols.index(target)] - weights[0] - valid @ weights[1:]
        out[f"mae_{name}"] = float(np.abs(error).mean()) if len(error) else None
        out[f"rmse_{name}"] = math.sqrt(float((error * error).mean())) if len(error) else None
    for measure in ("adj_r2", "mae", "rmse"):
        out[f"delta_{measure}"] = _difference(out[f"{measure}_ext"], out[f"{measure}_base"])
    ranks = spearman(sample[candidate], sample[target])
    out |= {"spearman_rho": ranks["rho"], "spearman_p": ranks["p_value"]}
    return out | {"recommend": verdict(*[out[c] for c in (
        "ols_pvalue", "spearman_rho", "spearman_p", "vif_candidate", "delta_adj_r2", "delta_mae", "delta_rmse")])}


def _evaluate_steps(group: pa.Table, candidates: Sequence[str], base: Sequence[str], target: str,
                    valid_frac: float, time_col: str) -> list[dict]:
    """Evaluate the candidates in order; an accepted one joins the base set of those after it."""
    group = group.take(pc.sort_indices(group, sort_keys=[(time_col, "ascending")], null_placement="at_start"))
    base, out = list(base), []
    for step, candidate in enumerate(candidates, start=1):
        columns = {c: column(group, c) for c in dict.fromkeys([target, *base, candidate])}
        complete = np.logical_and.reduce([present for _, present in columns.values()])
        if not complete.any():
            continue
        sample = {c: values[complete] for c, (values, _) in columns.items()}
        row = evaluate_sample(sample, candidate, base, target, valid_frac)
        out.append(row | {"step": step, "base_features": list(base)})
        if row["recommend"].startswith("KEEP"):
            base = list(dict.fromkeys([*base, candidate]))
    return out


def _numbers(engineered: DataFrame, columns: Sequence[str], others: Sequence[str]) -> DataFrame:
    return engineered.select(*others, *[F.col(c).cast("double").alias(c) for c in dict.fromkeys(columns)])


def evaluate_candidate(engineered: DataFrame, candidate: str,
                       base: Sequence[str] | DataFrame = ("forecast",),
                       keys: Sequence[str] = PAIR_KEY, target: str = "actual",
                       valid_frac: float = 0.2, time_col: str = "startTime",
                       features: Sequence[str] | None = None) -> DataFrame:
    """One evaluation row per key for ``candidate`` against a base feature set.

    Fields: the candidate's Spearman rho and p with the target over the whole
    sample; its OLS coefficient and p-value in the extended training fit;
    adjusted R^2 without and with it; its VIF and the largest VIF (constant
    included); the condition number of the extended design; validation MAE
    and RMSE of both fits and their differences; and the verdict.

    ``base`` is a list of columns shared by all keys, or a DataFrame of
    (keys, base array<string>) giving each key its own set out of ``features``.
    """
    keys = list(keys)
    own = isinstance(base, DataFrame)
    used = (features or ("forecast", *CANDIDATE_FEATURES)) if own else list(base)
    rows = _numbers(engineered, [target, *used, candidate], [*keys, time_col])
    if own:
        rows = rows.join(base.select(*keys, "base"), keys)

    def summarize(_key: dict, group: pa.Table) -> list[dict]:
        start = group.column("base")[0].as_py() if own else used
        return _evaluate_steps(group, [candidate], start, target, valid_frac, time_col)

    return summarize_groups(rows, keys, _SCHEMA, summarize)


def forward_selection(engineered: DataFrame, candidates: Sequence[str] = CANDIDATE_FEATURES,
                      base: Sequence[str] = ("forecast",), keys: Sequence[str] = PAIR_KEY,
                      target: str = "actual", valid_frac: float = 0.2,
                      time_col: str = "startTime") -> DataFrame:
    """One greedy pass in list order; a verdict starting with KEEP joins the key's base set.

    Returns every step's evaluation with its ``step`` (1-based) and the base
    set it was evaluated against.  Rows without a full key are left out.
    """
    keys, candidates, base = list(keys), list(candidates), list(base)
    rows = _numbers(engineered.dropna(subset=keys), [target, *base, *candidates], [*keys, time_col])

    def summarize(_key: dict, group: pa.Table) -> list[dict]:
        return _evaluate_steps(group, candidates, base, target, valid_frac, time_col)

    out = summarize_groups(rows, keys, f"{_SCHEMA}, step int, base_features array<string>", summarize)
    return out.select("step", *keys, *EVALUATION_FIELDS, "base_features", "n_train", "n_valid")
