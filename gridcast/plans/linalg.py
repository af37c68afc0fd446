"""Small dense solves on aggregated moments (one row per key, run inside tasks).

A regression over millions of rows is reduced by Spark to ``n``, the means
``mu`` and the population covariance ``C`` of its columns; only those small
arrays are solved here with NumPy.  Least squares on the centred columns is
``C beta = c`` (the minimum-norm solution when ``C`` is singular) and the
intercept is ``mu_y - beta . mu``.  Rank is decided on the correlation-scaled
matrix, where an exact collinearity shows as an eigenvalue near machine
precision whatever the units of the columns.
"""

from __future__ import annotations

import math

import numpy as np

from gridcast.functions.tdist import t_two_sided_p_value

RANK_TOL = 1e-10


def psd_rank(C: np.ndarray, tol: float = RANK_TOL) -> int:
    if C.size == 0:
        return 0
    d = np.diag(C).copy()
    scale = np.where(d > 0, 1.0 / np.sqrt(np.where(d > 0, d, 1.0)), 0.0)
    S = C * scale[:, None] * scale[None, :]
    ev = np.linalg.eigvalsh(S)
    top = max(float(ev.max()), 0.0)
    if top <= 0.0:
        return 0
    return int((ev > tol * top).sum())


def psd_pinv(C: np.ndarray, tol: float = RANK_TOL) -> tuple[np.ndarray, int]:
    """Pseudo-inverse of a covariance matrix keeping its ``rank`` leading directions."""
    p = C.shape[0]
    if p == 0:
        return np.zeros((0, 0)), 0
    rank = psd_rank(C, tol)
    w, V = np.linalg.eigh(C)
    order = np.argsort(w)[::-1][:rank]
    Vk = V[:, order]
    wk = w[order]
    return (Vk / wk) @ Vk.T, rank


def fit_centered(n: float, mu: np.ndarray, C: np.ndarray, mu_y: float, c: np.ndarray,
                 var_y: float) -> dict:
    """Least squares with intercept from moments; minimum-norm on the centred columns."""
    P, rank_c = psd_pinv(C)
    beta = P @ c if len(c) else np.zeros(0)
    intercept = mu_y - float(beta @ mu) if len(c) else mu_y
    rss = max(n * (var_y - float(beta @ c)), 0.0) if len(c) else n * var_y
    return {"beta": beta, "intercept": intercept, "rank": rank_c + 1, "rss": rss,
            "tss": n * var_y, "pinv": P, "full_rank": rank_c == len(c)}


def ols_summary(n: float, mu: np.ndarray, C: np.ndarray, mu_y: float, c: np.ndarray,
                var_y: float) -> dict:
    """OLS with intercept: coefficients, std errors, t, two-sided p, R^2 and adjusted R^2.

    Full-rank designs use the centred block form of (X'X)^-1.  A
    rank-deficient design uses the pseudo-inverse of the uncentred X'X, which
    also gives the minimum-norm coefficients over (intercept, columns).
    """
    fit = fit_centered(n, mu, C, mu_y, c, var_y)
    p = len(c)
    rank = fit["rank"]
    dof = n - rank
    sigma2 = fit["rss"] / dof if dof >= 1 else None
    if fit["full_rank"]:
        coef = np.concatenate([[fit["intercept"]], fit["beta"]])
        P = fit["pinv"]
        var_diag = None
        if sigma2 is not None:
            var_b0 = sigma2 * (1.0 / n + float(mu @ P @ mu) / n)
            var_b = sigma2 * np.diag(P) / n
            var_diag = np.concatenate([[var_b0], var_b])
    else:
        xtx = np.empty((p + 1, p + 1))
        xtx[0, 0] = 1.0
        xtx[0, 1:] = mu
        xtx[1:, 0] = mu
        xtx[1:, 1:] = C + np.outer(mu, mu)
        xtx *= n
        xty = n * np.concatenate([[mu_y], c + mu * mu_y])
        # rank-deficient: pseudo-inverse of the uncentred normal matrix
        w, V = np.linalg.eigh(xtx)
        order = np.argsort(w)[::-1][:rank]
        Pu = (V[:, order] / w[order]) @ V[:, order].T
        coef = Pu @ xty
        var_diag = sigma2 * np.diag(Pu) if sigma2 is not None else None
    std_err = (np.sqrt(np.maximum(var_diag, 0.0)) if var_diag is not None
               else np.full(p + 1, np.nan))
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(std_err > 0, coef / std_err, np.nan)
    pvals = [t_two_sided_p_value(None if np.isnan(x) else float(x), dof if dof >= 1 else None)
             for x in t]
    tss = fit["tss"]
    r2 = 1.0 - fit["rss"] / tss if tss > 0 else None
    adj = (1.0 - (1.0 - r2) * (n - 1) / dof) if (r2 is not None and dof >= 1) else None
    return {"coef": coef, "std_err": std_err, "t": t, "p": pvals, "rank": rank,
            "r2": r2, "adj_r2": adj, "intercept": fit["intercept"], "beta": fit["beta"]}


def vif_with_constant(mu: np.ndarray, C: np.ndarray) -> tuple[float, np.ndarray]:
    """VIF of the constant and of each column of a design (const, columns).

    Column j: 1/(1-R_j^2) of j on the constant and the other columns.  The
    constant: uncentred R^2 of 1 on the columns, i.e. 1 + mu' C^-1 mu.
    Exact collinearity gives +inf.
    """
    p = len(mu)
    full = psd_rank(C)
    vifs = np.empty(p)
    for j in range(p):
        if C[j, j] <= 0.0:
            vifs[j] = math.inf
            continue
        others = [k for k in range(p) if k != j]
        if len(others) == 0:
            vifs[j] = 1.0
            continue
        Co = C[np.ix_(others, others)]
        if full < psd_rank(Co) + 1:
            vifs[j] = math.inf
            continue
        Po, _ = psd_pinv(Co)
        cj = C[others, j]
        r2 = float(cj @ Po @ cj) / C[j, j]
        vifs[j] = math.inf if 1.0 - r2 <= 1e-12 else 1.0 / (1.0 - r2)
    P, rank = psd_pinv(C)
    if rank < p:
        resid = mu - C @ (P @ mu)
        if np.linalg.norm(resid) > 1e-9 * max(1.0, np.linalg.norm(mu)):
            return math.inf, vifs
    return 1.0 + float(mu @ P @ mu), vifs


def condition_number_with_constant(n: float, mu: np.ndarray, C: np.ndarray) -> float:
    """2-norm condition number of the uncentred n x (p+1) design (const, columns).

    Uses a triangular factor R of X'X rebuilt from the moments, R = [[sqrt n,
    sqrt n mu'], [0, S]] with S'S = n C, whose singular values equal X's.
    """
    p = len(mu)
    if n <= 0:
        return math.nan
    if psd_rank(C) < p:
        return math.inf
    w, V = np.linalg.eigh(C)
    S = (np.sqrt(np.maximum(w, 0.0) * n)[:, None]) * V.T
    R = np.zeros((p + 1, p + 1))
    R[0, 0] = math.sqrt(n)
    R[0, 1:] = math.sqrt(n) * mu
    R[1:, 1:] = S
    sv = np.linalg.svd(R, compute_uv=False)
    return math.inf if sv.min() <= 0 else float(sv.max() / sv.min())
