import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import correction, regression, selection
from gridcast.plans.linalg import condition_number_with_constant, ols_summary, vif_with_constant

T0 = dt.datetime(2024, 1, 1)


def test_ols_example_through_spark(spark):
    rows = [("s", 1, float(x), float(y)) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))]
    df = spark.createDataFrame(rows, "series string, area_id bigint, x double, actual double")
    mom = regression.moments(df, ["series", "area_id"], ["actual", "x"]) \
        .withColumn("base", F.array().cast("array<string>")).withColumn("candidate", F.lit("x"))
    fit = regression.solve_candidate_fits(mom, ["series", "area_id"], ["actual", "x"]).collect()[0]
    assert fit.ext_coef == pytest.approx([2.2, 0.6])
    assert fit.ext_p[1] == pytest.approx(0.124027, abs=1e-6)
    assert fit.adj_r2_ext == pytest.approx(0.466667, abs=1e-6)
    assert fit.vif == pytest.approx([5.5, 1.0])
    assert fit.cond_number == pytest.approx(8.365746, abs=1e-6)
    scores = regression.holdout_scores(df, fit and spark.createDataFrame(
        [("s", 1, [0.0, 0.0], [2.2, 0.6])], "series string, area_id bigint, base_w array<double>, ext_w array<double>"),
        ["series", "area_id"], ["x"]).collect()[0]
    assert scores.mae_ext == pytest.approx(0.64)
    assert scores.rmse_ext == pytest.approx(0.692820, abs=1e-6)


def test_collinear_design_gives_infinite_vif_and_condition():
    mu = np.array([3.0, 6.0])
    C = np.array([[2.0, 4.0], [4.0, 8.0]])
    const, vifs = vif_with_constant(mu, C)
    assert np.isinf(vifs).all()
    assert np.isinf(condition_number_with_constant(5, mu, C))


def test_ols_summary_matches_numpy(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(200, 3)) * [100.0, 10.0, 1.0] + [3000.0, 50.0, 0.0]
    y = X @ [0.5, -2.0, 3.0] + 12.0 + rng.normal(size=200)
    n = len(y)
    res = ols_summary(n, X.mean(0), np.cov(X.T, bias=True), y.mean(),
                      np.array([np.mean((X[:, j] - X[:, j].mean()) * (y - y.mean())) for j in range(3)]),
                      y.var())
    A = np.column_stack([np.ones(n), X])
    coef, rss, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert res["coef"] == pytest.approx(coef, rel=1e-8)
    sigma2 = rss[0] / (n - 4)
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(A.T @ A)))
    assert res["std_err"] == pytest.approx(se, rel=1e-6)


def _engineered_rows(spark, weeks=6, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for series in ("demand", "supply"):
        for i in range(weeks * 336):
            t = T0 + dt.timedelta(minutes=30 * i)
            f = 3000 + 500 * np.sin(i / 48 * 2 * np.pi) + rng.normal() * 50
            rows.append((series, 1, t, float(f + 100 + rng.normal() * 30), float(f),
                         float(f + rng.normal() * 80), float(f + rng.normal() * 90),
                         float(3000 + rng.normal() * 10), int(t.hour), int(t.weekday()),
                         int(t.weekday() >= 5)))
    schema = ("series string, area_id bigint, startTime timestamp, actual double, forecast double, "
              "lag_48 double, lag_96 double, roll7d_same_time double, hour int, dow int, is_weekend int")
    return spark.createDataFrame(rows, schema), rows


def test_correction_fit_matches_minimum_norm_lstsq(spark):
    df, rows = _engineered_rows(spark)
    train = df.withColumn("split", F.lit("train"))
    model = correction.fit_correction(correction.cell_moments(train))
    coefs = {(r.series, r.term): r.coefficient for r in model.collect()}
    # brute force for one series: full one-hot design, centred, minimum norm
    sel = [r for r in rows if r[0] == "demand"]
    y = np.array([r[3] for r in sel])
    num = np.array([[r[4], r[5], r[6], r[7], r[10]] for r in sel])
    hours = np.array([[1.0 if r[8] == h else 0.0 for h in range(24)] for r in sel])
    dows = np.array([[1.0 if r[9] == d else 0.0 for d in range(7)] for r in sel])
    X = np.column_stack([num, hours, dows])
    Xc = X - X.mean(0)
    beta = np.linalg.pinv(Xc) @ (y - y.mean())
    intercept = y.mean() - beta @ X.mean(0)
    terms = ["forecast", "lag_48", "lag_96", "roll7d_same_time", "is_weekend",
             *[f"hour_{h}" for h in range(24)], *[f"dow_{d}" for d in range(7)]]
    got = np.array([coefs[("demand", t)] for t in terms])
    assert np.linalg.matrix_rank(np.column_stack([np.ones(len(y)), X])) == 34
    assert got == pytest.approx(beta, rel=1e-5, abs=1e-6)
    assert coefs[("demand", "intercept")] == pytest.approx(intercept, rel=1e-7)
    scored = correction.score(df.where(F.col("series") == "demand"), model).orderBy("startTime")
    pred = np.array([r.pred_linreg for r in scored.select("pred_linreg").collect()])
    assert pred == pytest.approx(intercept + X @ beta, rel=1e-9)


def test_evaluate_and_forward_selection_shapes(spark):
    df, _ = _engineered_rows(spark, weeks=3)
    eng = df.select("series", "area_id", "startTime", "actual", "forecast", "lag_48", "lag_96",
                    "roll7d_same_time")
    ev = selection.evaluate_candidate(eng, "lag_48").collect()
    assert len(ev) == 2 and all(r.recommend for r in ev)
    fs = selection.forward_selection(eng, candidates=("lag_48", "roll7d_same_time")).collect()
    assert sorted((r.step, r.series) for r in fs) == [(1, "demand"), (1, "supply"),
                                                       (2, "demand"), (2, "supply")]
    for r in fs:
        if r.step == 2:
            prev = [p for p in fs if p.step == 1 and p.series == r.series][0]
            want = ["forecast", "lag_48"] if prev.recommend.startswith("KEEP") else ["forecast"]
            assert list(r.base_features) == want


def test_forward_selection_is_one_pass_over_the_rows(spark):
    df, _ = _engineered_rows(spark, weeks=1)
    eng = df.select("series", "area_id", "startTime", "actual", "forecast", "lag_48", "lag_96")
    spark.sparkContext.setJobGroup("selection-plan", "no step may start a job of its own")
    fs = selection.forward_selection(eng, candidates=("lag_48", "lag_96"))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("selection-plan")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 0
    assert fs._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1


def test_evaluation_reads_its_sample_once(spark):
    df, _ = _engineered_rows(spark, weeks=1)
    eng = df.select("series", "area_id", "startTime", "actual", "forecast", "lag_48")
    plan = selection.evaluate_candidate(eng, "lag_48")._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1


def test_selection_matches_least_squares_on_rows_with_gaps(spark):
    df, rows = _engineered_rows(spark, weeks=2)
    eng = df.select("series", "area_id", "startTime", "actual", "forecast",
                    F.when(F.minute("startTime") == 0, F.col("lag_48")).alias("lag_48"))
    got = {r.series: r for r in selection.evaluate_candidate(eng, "lag_48").collect()}["supply"]
    kept = np.array([[r[3], r[4], r[5]] for r in rows if r[0] == "supply" and r[2].minute == 0])
    cut = int(len(kept) * 0.8)
    A = np.column_stack([np.ones(len(kept)), kept[:, 1:]])
    coef = np.linalg.lstsq(A[:cut], kept[:cut, 0], rcond=None)[0]
    error = kept[cut:, 0] - A[cut:] @ coef
    assert (got.n_train, got.n_valid) == (cut, len(kept) - cut)
    assert got.ols_coef == pytest.approx(coef[2], rel=1e-6)
    assert got.mae_ext == pytest.approx(np.abs(error).mean(), rel=1e-8)


def test_every_recommendation(spark):
    # ols_p, rho, spearman_p, vif, delta_adj_r2, delta_mae, delta_rmse
    cases = [((0.01, 0.1, 0.5, 2.0, 0.1, -1.0, -1.0), "KEEP"),
             ((0.01, 0.1, 0.5, 7.0, 0.1, -1.0, 1.0), "KEEP (watch collinearity)"),
             ((0.5, -0.3, 0.01, 2.0, 0.1, 1.0, -1.0), "KEEP (watch collinearity)"),
             ((0.01, 0.1, 0.5, 2.0, 0.1, 1.0, 1.0),
              "BORDERLINE (statistically significant, but no error gain)"),
             ((0.01, 0.9, 0.01, 12.0, 0.1, -1.0, -1.0), "DROP"),
             ((0.5, 0.1, 0.01, 2.0, 0.1, -1.0, -1.0), "DROP"),
             ((None, None, None, None, None, None, None), "DROP")]
    names = ["ols_p", "rho", "spearman_p", "vif", "r2", "mae", "rmse"]
    rows = spark.createDataFrame([(i, *values) for i, (values, _) in enumerate(cases)],
                                 "i int, " + ", ".join(f"{n} double" for n in names))
    got = rows.select("i", regression.recommendation(*[F.col(n) for n in names]).alias("r")).orderBy("i")
    assert [r["r"] for r in got.collect()] == [want for _, want in cases]
