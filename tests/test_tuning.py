"""Searches that share fits give what separate fits give."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY
from tabulon.operators import models, tuning
from tabulon.plans import signal


def test_shared_boosting_fits_equal_separate_ones(spark):
    rows = spark.range(120).select(
        F.rand(1).alias("x"), F.rand(2).alias("y"), (F.col("id") % 3).cast("int").alias("fold"))
    rows = rows.withColumn("label", ((F.col("x") + F.col("y") * F.col("y")) > 0.9).cast("double"))
    data = models.binary_label(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows)).coalesce(1).cache()
    grid = tuning.cartesian({"maxDepth": [1, 8], "maxIter": [2, 5], "maxBins": [10, 100, 200]})
    learner = models.gradient_boosting()
    shared = tuning.cross_validate(data, learner, grid)
    for candidate, result in zip(grid, shared):
        if candidate["maxBins"] == 200:
            alone = tuning.cross_validate(data, learner, [candidate])[0]
            assert alone["folds"] == result["folds"], candidate


@pytest.mark.parametrize("categories", [0, 6])
def test_shared_forest_fits_equal_separate_ones(spark, categories):
    rows = spark.range(240).select(
        F.rand(1).alias("x"), F.floor(F.rand(2) * 6).cast("double").alias("y"), (F.col("id") % 3).cast("int").alias("fold"))
    rows = rows.withColumn("label", ((F.col("x") + F.col("y") % 3 / 4 + F.rand(3) / 3) > 0.9).cast("double"))
    if categories:
        rows = rows.withColumn("y", F.col("y").alias("y", metadata={"ml_attr": {"type": "nominal", "num_vals": categories}}))
    data = models.binary_label(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(rows)).coalesce(1).cache()
    grid = tuning.cartesian({"maxDepth": [1, 2, 4, 7], "numTrees": [9], "featureSubsetStrategy": ["all"], "subsamplingRate": [0.5]})
    shared = tuning.cross_validate(data, models.random_forest(), grid)
    for candidate, result in zip(grid, shared):
        for fold in range(3):
            model = models.random_forest(**candidate).fit(data.where(F.col("fold") != fold))
            assert tuning._accuracies([model.transform(data.where(F.col("fold") == fold))], "label")[0] == result["folds"][fold], candidate


@pytest.mark.parametrize("learner,trees", [(models.random_forest, "numTrees"), (models.gradient_boosting, "maxIter")])
def test_uneven_grids(spark, learner, trees):
    rows = spark.range(60).select(F.rand(1).alias("x"), (F.col("id") % 2).cast("double").alias("label"), (F.col("id") % 3).cast("int").alias("fold"))
    data = models.binary_label(VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)).coalesce(1).cache()
    grid = [{"maxDepth": 8, trees: 2}, {"maxDepth": 9, trees: 5}, {"maxDepth": 10, trees: 3}, {"maxDepth": 1, trees: 4}]
    results = tuning.cross_validate(data, learner(), grid)
    assert [r["candidate"] for r in results] == grid and all(None not in r["folds"] for r in results)


def test_first_trees_are_a_forest_of_their_own(spark):
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.range(60).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("label")))
    full = models.random_forest(numTrees=6).fit(models.binary_label(rows))
    short = tuning.first_trees(full, 2)
    assert [t.toDebugString for t in short.trees] == [t.toDebugString for t in full.trees[:2]]
    assert short.transform(rows).count() == 60


def test_few_training_rows_are_cached_in_one_task(spark):
    rows = models.prepare_training(spark.range(20).withColumn(ROW_KEY, F.xxhash64("id")))
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 20
    rows.unpersist()


def test_training_rows_use_every_core_once(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = models.prepare_training(spark.range(2_000 * cores).withColumn(ROW_KEY, F.xxhash64("id")))
    assert rows.rdd.getNumPartitions() == cores and rows.count() == 2_000 * cores
    rows.unpersist()
    assert [models.training_tasks(n, 12) for n in (0, 2_000, 2_001, 1_700_000, 12_000_001)] == [1, 1, 2, 12, 24]


def test_fold_metrics_come_from_searches_that_run_at_once(spark, monkeypatch):
    together = Barrier(len(signal.FAMILIES), timeout=20)

    def search(spark, data_dir, seed, family):
        together.wait()
        return spark.createDataFrame([({"of": family}, [3, 1], [1.0, 0.0])], "params map<string,string>, fold_rows array<long>, folds array<double>")

    monkeypatch.setattr(signal, "stored_splits", lambda *_: None)
    monkeypatch.setattr(signal, "stored_search", search)
    found = {(r["grid"], r["params"]["of"], r["fold"], r["rows"], r["accuracy"]) for r in signal.signal_search_fold_metrics(spark, "").collect()}
    assert found == {(grid, family, *fold) for family, grid in signal.SEARCH_NAMES.items() for fold in ((0, 3, 1.0), (1, 1, 0.0))}
