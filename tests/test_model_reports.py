"""Learning curves, shuffled features and releases of the final models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY
from tabulon.operators import models
from tabulon.plans import releases, signal, signal_reports


def test_each_row_gives_its_values_to_one_other(spark):
    table = spark.range(500).select(F.xxhash64("id").alias(ROW_KEY), "id", (F.col("id") % 7).alias("repeated"))
    rows = signal_reports.with_donors(table, ["id", "repeated"], seed=3).collect()
    assert sorted(r["_donor"]["id"] for r in rows) == sorted(r["id"] for r in rows) == list(range(500))
    assert all(r["_donor"]["id"] != r["id"] and r["_donor"]["repeated"] == r["_donor"]["id"] % 7 for r in rows)
    assert signal_reports.with_donors(table.limit(0), ["id"], seed=3).count() == 0


def test_permutation_importance(spark, sf001):
    rows = signal_reports.signal_permutation_importance(spark, sf001).collect()
    unused = {(r["model"], r["feature"]) for r in signal.signal_feature_importances(spark, sf001).collect() if r["importance"] == 0}
    for family in signal.FAMILIES:
        ranked = sorted((r for r in rows if r["model"] == family), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, 29))
        assert ranked == sorted(ranked, key=lambda r: (-r["accuracy_drop"], r["feature"]))
    assert all((r["accuracy_drop"], r["auc_drop"]) == (0, 0) for r in rows if (r["model"], r["feature"]) in unused)
    assert max(r["auc_drop"] for r in rows if r["model"] == "random_forest") > 0


def test_learning_curve(spark, sf001):
    rows = signal_reports.signal_learning_curve(spark, sf001).collect()
    assert len(rows) == 15
    everything = signal.signal_stage_splits(spark, sf001).where("split = 'train'").count()
    sizes = {}
    for r in rows:
        assert sizes.setdefault(r["train_percent"], r["train_rows"]) == r["train_rows"]
        share = r["train_percent"] / 100
        assert abs(r["train_rows"] - share * everything) <= 4 * math.sqrt(share * (1 - share) * everything) + 1
        assert r["fit_seconds"] is None or (0 <= r["train_accuracy"] <= 1 and 0 <= r["test_accuracy"] <= 1)
    assert sizes[100] == everything


def test_release_replaces_the_earlier_one_only_if_predictions_agree(spark, sf001, tmp_path, monkeypatch):
    train, test = signal.train_test(spark, sf001, 42)
    prepared = models.prepare_training(models.binary_label(train, "label"))
    fits = [signal.fit_prepared("random_forest", prepared, 42, {"numTrees": 3, "maxDepth": depth})[0] for depth in (2, 4)]
    workload = {"random_forest": (models.score_binary, [fits[0]], test)}
    report = releases.release(spark, str(tmp_path), workload).collect()
    assert [(r["model"], r["test_rows"], r["changed_rows"]) for r in report] == [("random_forest", test.count(), 0)]
    first = releases.latest_version(spark, str(tmp_path))
    monkeypatch.setattr(releases, "_load", lambda version, name: [fits[1]])
    with pytest.raises(releases.ReleaseRejected, match="random_forest"):
        releases.release(spark, str(tmp_path), workload)
    assert releases.latest_version(spark, str(tmp_path)) == first


def test_released_models_score_claims(spark, sf001):
    report = {r["model"]: r for r in releases.model_release(spark, sf001).collect()}
    released = releases.released_models(spark, sf001)
    assert set(report) == set(released) == {*signal.FAMILIES, "two_part"}
    assert all(r["changed_rows"] == 0 for r in report.values()) and report["two_part"]["mean_prediction"] > 0
    claims = releases.claims.preparation_train_test(spark, sf001, 42)[1]
    mean = models.two_part_predict(*released["two_part"], claims, []).agg(F.avg("prediction")).first()[0]
    assert math.isclose(mean, report["two_part"]["mean_prediction"], rel_tol=1e-9)
