"""Least-squares diagnostics for a candidate feature against a base design.

Plan per (series, area_id): pick the complete sample, split it in time
order, reduce the training rows to moments in one aggregation, solve the
small systems per key in ``mapInPandas``, then score the validation rows with
the fitted weights joined back by key.  Fact rows never leave Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.splits import temporal_split
from gridcast.plans.linalg import condition_number_with_constant, ols_summary, vif_with_constant

PAIR_KEY = ("series", "area_id")
SIGNIFICANCE = 0.05


def _pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def moments(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """n, means and population covariances (upper triangle) of ``cols`` per key."""
    cols = list(cols)
    covs = [F.covar_pop(cols[i], cols[j]) for i, j in _pairs(len(cols))]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.array(*[F.avg(c) for c in cols]).alias("mean"),
                                 F.array(*covs).alias("cov"))


def unpack_moments(mean, cov, p: int) -> tuple[np.ndarray, np.ndarray]:
    mu = np.asarray(mean, dtype=float)
    C = np.zeros((p, p))
    for (i, j), v in zip(_pairs(p), cov):
        C[i, j] = C[j, i] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
    return mu, C


def _fit_schema(key_fields: list[T.StructField]) -> T.StructType:
    d, arr_d, arr_s = T.DoubleType(), T.ArrayType(T.DoubleType()), T.ArrayType(T.StringType())
    return T.StructType([*key_fields,
                         T.StructField("candidate", T.StringType()),
                         T.StructField("n", T.LongType()),
                         T.StructField("rank_base", T.IntegerType()),
                         T.StructField("rank_ext", T.IntegerType()),
                         T.StructField("adj_r2_base", d), T.StructField("adj_r2_ext", d),
                         T.StructField("ext_terms", arr_s), T.StructField("ext_coef", arr_d),
                         T.StructField("ext_se", arr_d), T.StructField("ext_t", arr_d),
                         T.StructField("ext_p", arr_d),
                         T.StructField("vif", arr_d), T.StructField("cond_number", d),
                         T.StructField("base_w", arr_d), T.StructField("ext_w", arr_d)])


def _none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def fit_candidate(n: int, mu: np.ndarray, C: np.ndarray, cols: Sequence[str], base: Sequence[str],
                  candidate: str, target: str = "actual") -> dict:
    """Base and extended OLS, VIF and condition number from the moments of ``cols``."""
    index = {c: i for i, c in enumerate(cols)}
    ti = index[target]
    base = [c for c in base if c != target]
    ext = [*base, candidate]

    def fit(design):
        di = [index[c] for c in design]
        return ols_summary(float(n), mu[di], C[np.ix_(di, di)], mu[ti], C[di, ti], C[ti, ti])

    def weights(names, solved):
        w = np.zeros(len(cols) + 1)
        w[0] = solved["intercept"]
        for name, coefficient in zip(names, solved["beta"]):
            w[index[name] + 1] += coefficient
        return [float(x) for x in w]

    b, e = fit(base), fit(ext)
    di = [index[c] for c in ext]
    vif_const, vifs = vif_with_constant(mu[di], C[np.ix_(di, di)])
    return {"candidate": candidate, "n": n, "rank_base": int(b["rank"]), "rank_ext": int(e["rank"]),
            "adj_r2_base": _none(b["adj_r2"]), "adj_r2_ext": _none(e["adj_r2"]),
            "ext_terms": ["intercept", *ext],
            "ext_coef": [_none(x) for x in e["coef"]], "ext_se": [_none(x) for x in e["std_err"]],
            "ext_t": [_none(x) for x in e["t"]], "ext_p": [_none(x) for x in e["p"]],
            "vif": [float(vif_const), *[float(v) for v in vifs]],
            "cond_number": float(condition_number_with_constant(float(n), mu[di], C[np.ix_(di, di)])),
            "base_w": weights(base, b), "ext_w": weights(ext, e)}


def solve_candidate_fits(train_moments: DataFrame, keys: Sequence[str], cols: Sequence[str],
                         target: str = "actual") -> DataFrame:
    """Base and extended OLS, VIF and condition number per key, from moment rows.

    ``train_moments`` carries ``base`` (array of column names) and
    ``candidate`` per row, so every key may have its own design.  Weights are
    returned aligned to (intercept, *cols) with zeros for unused columns.
    """
    cols = list(cols)
    keys = list(keys)
    key_fields = [train_moments.schema[k] for k in keys]
    schema = _fit_schema(key_fields)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                mu, C = unpack_moments(r["mean"], r["cov"], len(cols))
                out.append({k: r[k] for k in keys}
                           | fit_candidate(int(r["n"]), mu, C, cols, list(r["base"]), r["candidate"], target))
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return train_moments.mapInPandas(solve, schema)


def predict(weights: str, cols: Sequence[str]) -> Column:
    """intercept + sum of weight * column, weights aligned to (intercept, *cols)."""
    expr = F.col(weights)[0]
    for i, c in enumerate(cols):
        expr = expr + F.col(weights)[i + 1] * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return expr


def holdout_scores(valid: DataFrame, fits: DataFrame, keys: Sequence[str],
                   cols: Sequence[str], target: str = "actual") -> DataFrame:
    """Validation MAE and RMSE of the base and extended fits, and their differences."""
    keys = list(keys)
    scored = valid.join(fits.select(*keys, "base_w", "ext_w"), keys)
    eb = F.col(target) - predict("base_w", cols)
    ee = F.col(target) - predict("ext_w", cols)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.avg(F.abs(eb)).alias("mae_base"), F.avg(F.abs(ee)).alias("mae_ext"),
        F.sqrt(F.avg(eb * eb)).alias("rmse_base"), F.sqrt(F.avg(ee * ee)).alias("rmse_ext"))
    return (agg.withColumn("delta_mae", F.col("mae_ext") - F.col("mae_base"))
               .withColumn("delta_rmse", F.col("rmse_ext") - F.col("rmse_base")))


def verdict(ols_p: float | None, rho: float | None, spearman_p: float | None, vif_c: float | None,
            delta_adj_r2: float | None, delta_mae: float | None, delta_rmse: float | None) -> str:
    """Four-way verdict; a comparison with a missing value counts as false."""
    ols_p, rho, spearman_p, vif_c, delta_adj_r2, delta_mae, delta_rmse = (
        math.nan if v is None else v
        for v in (ols_p, rho, spearman_p, vif_c, delta_adj_r2, delta_mae, delta_rmse))
    sig = ols_p < SIGNIFICANCE
    spear = abs(rho) >= 0.2 and spearman_p < SIGNIFICANCE
    perf = delta_rmse < 0 or delta_mae < 0
    if perf and sig and vif_c < 5:
        return "KEEP"
    if perf and (sig or spear) and vif_c < 10:
        return "KEEP (watch collinearity)"
    if sig and delta_adj_r2 > 0 and not perf:
        return "BORDERLINE (statistically significant, but no error gain)"
    return "DROP"


def recommendation(ols_p: Column, rho: Column, spearman_p: Column, vif_c: Column,
                   delta_adj_r2: Column, delta_mae: Column, delta_rmse: Column) -> Column:
    """:func:`verdict` of columns."""
    return F.udf(verdict, "string")(ols_p, rho, spearman_p, vif_c, delta_adj_r2, delta_mae, delta_rmse)


def candidate_sample(engineered: DataFrame, required: Sequence[str], valid_frac: float = 0.2,
                     keys: Sequence[str] = PAIR_KEY, time_col: str = "startTime") -> DataFrame:
    """Rows with every ``required`` column present, split in time order (one train row at least)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return temporal_split(engineered.where(cond), valid_frac, keys, time_col, min_train=1)
