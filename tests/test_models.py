"""Models against closed forms and invariants; jobs against their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY
from tabulon.operators import models, sampling, tuning
from tabulon.operators.features import fit_linear_features
from tabulon.plans import claims, renewals, signal


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2))
    y = 3.0 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.5, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    fit = models.ridge_regression(label="y", reg=0.01).fit(data)
    cov = np.cov(x, rowvar=False, bias=True)
    v = np.array([np.mean((x[:, j] - x[:, j].mean()) * (y - y.mean())) for j in range(2)])
    b = np.linalg.solve(cov + (0.01 / y.std()) * np.diag(np.diag(cov)), v)
    assert fit.coefficients.toArray() == pytest.approx(b, rel=1e-8)
    assert fit.intercept == pytest.approx(y.mean() - b @ x.mean(axis=0), rel=1e-8)


def test_gamma_scores_levels_absent_from_positive_rows(spark):
    rows = [("a", 1.0, 10.0 + i) for i in range(20)] + [("b", 2.0, 30.0 + i) for i in range(20)]
    rows += [("c", 1.5, 0.0)] * 5  # level c only ever has zero amounts
    df = spark.createDataFrame(rows, "cat string, x double, amount double")
    feats = fit_linear_features(df, ["cat"], ["x"], out="lf")
    glr = models.gamma_regression("lf", "amount", prediction="sev").fit(feats.transform(df.where("amount > 0")))
    model = PipelineModel(stages=feats.stages + [glr])
    test = spark.createDataFrame([("a", 1.0), ("c", 1.5), ("new", 1.2)], "cat string, x double")
    preds = [r["sev"] for r in model.transform(test).collect()]
    assert all(p > 0 for p in preds)


def test_forest_rows_lie_by_leaf_within_their_task(spark):
    # Four bands of x with labels 0, 1, 0, 1; rows of all bands alternate, and each comes twice.
    rows = [(float(i % 4), float(i % 2), i // 2 * 7919 % 1000) for i in range(400)] * 2
    df = spark.createDataFrame(rows, f"x double, label double, {ROW_KEY} long")
    prepared = models.prepare_training(models.binary_label(df)).repartition(2, ROW_KEY)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"), models.random_forest(maxDepth=3)])
    tasks = lambda part: [[tuple(r) for r in task] for task in part.rdd.glom().collect()]
    before, after = tasks(prepared), tasks(models.ordered_by_leaf(pipe, prepared, least=1))
    assert [sorted(task) for task in after] == [sorted(task) for task in before]
    changes = lambda task: sum(a[0] != b[0] for a, b in zip(task, task[1:]))
    assert [changes(task) for task in after] == [3, 3] and min(map(changes, before)) > 3
    assert models.ordered_by_leaf(pipe, prepared) is prepared


def test_search_winner_and_best_params(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] + 0.3 * rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(int(i), float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "id long, a double, b double, label double")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    data = models.binary_label(sampling.assign_folds(data, 3, key="id"))
    grid = [{"maxDepth": 1, "numTrees": 5}, {"maxDepth": 5, "numTrees": 5}]
    results = tuning.cross_validate(data, models.random_forest(seed=3), grid, parallelism=2)
    assert [r["params"] for r in results] == [{"maxDepth": "1", "numTrees": "5"}, {"maxDepth": "5", "numTrees": "5"}]
    best = tuning.best_candidate(results)
    assert best["mean"] == max(r["mean"] for r in results)
    assert all(len(r["folds"]) == 3 and r["std"] is not None for r in results)
    fitted = models.random_forest(seed=3, **best["candidate"]).fit(data)
    params = dict(tuning.best_params(fitted))
    assert params["maxDepth"] == best["params"]["maxDepth"] and params["numTrees"] == "5"


def test_forest_fit_beats_majority_and_importances(spark, sf001):
    scored = signal.signal_forest_fit(spark, sf001)
    rows = scored.collect()
    test = signal.signal_stage_splits(spark, sf001).where("split = 'test'")
    assert len(rows) == test.count()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in rows)
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    share = test.where("label = 1").count() / len(rows)
    assert acc > max(share, 1 - share)
    imp = signal.signal_feature_importances(spark, sf001).collect()
    for model in ("random_forest", "gradient_boosting"):
        vals = [r["importance"] for r in imp if r["model"] == model]
        assert len(vals) == 28 and min(vals) >= 0 and sum(vals) == pytest.approx(1.0, abs=1e-9)
    top = signal.signal_top_features(spark, sf001).collect()
    for model in ("random_forest", "gradient_boosting"):
        ranked = [r["importance"] for r in sorted(top, key=lambda r: r["rank"]) if r["model"] == model]
        assert ranked == sorted(ranked, reverse=True) and len(ranked) == 3


def test_stage_splits_are_reused(spark, sf001):
    first = sorted(map(str, signal.signal_stage_splits(spark, sf001).select("event_id", "split").collect()))
    again = sorted(map(str, signal.signal_stage_splits(spark, sf001).select("event_id", "split").collect()))
    assert first == again


def test_two_part_model_laws(spark, sf001):
    rows = claims.claims_two_part_model(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["severity_pred"] > 0
        assert (r["prediction"] == 0.0) == (r["claim_pred"] == 0.0)
        if r["claim_pred"] == 1.0:
            assert r["prediction"] == r["severity_pred"]


def test_renewals_scoring_quarantines_the_rest(spark, sf001):
    scored = renewals.renewals_scoring(spark, sf001)
    total = spark.read.parquet(f"{sf001}/vehicle_renewals.parquet").count()
    ok, bad = renewals.scorable(spark.read.parquet(f"{sf001}/vehicle_renewals.parquet"))
    assert scored.count() + bad.count() == total
    assert scored.where(F.col("severity_pred") <= 0).count() == 0
    assert bad.where(F.size("missing_columns") == 0).count() == 0


def test_ridge_test_error_law(spark, sf001):
    r = claims.claims_ridge_test_error(spark, sf001).first()
    assert r["mse"] >= r["mae"] ** 2
