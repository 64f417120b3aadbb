"""Boosted trees grown side by side judge candidates as separate fits do."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabulon.operators import models, tuning


def _data(spark, categories: int = 0):
    rows = spark.range(600).select(
        F.rand(1).alias("x"), F.floor(F.rand(2) * 6).cast("double").alias("y"), F.rand(4).alias("z"), (F.col("id") % 3).cast("int").alias("fold"))
    rows = rows.withColumn("label", ((F.col("x") + F.col("y") % 3 / 4 + F.rand(3) / 2) > 1).cast("double"))
    if categories:
        rows = rows.withColumn("y", F.col("y").alias("y", metadata={"ml_attr": {"type": "nominal", "num_vals": categories}}))
    return models.binary_label(VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(rows)).repartition(6 if categories else 1, "x").cache()


@pytest.mark.parametrize("categories", [0, 7])
def test_accuracies_equal_those_of_separate_fits(spark, categories):
    data = _data(spark, categories)
    grid = tuning.cartesian({"maxDepth": [1, 3], "maxBins": [8, 32], "maxIter": [2, 5]})
    results = tuning.cross_validate(data, models.gradient_boosting(), grid)
    for candidate, result in zip(grid, results):
        if (candidate["maxDepth"], candidate["maxIter"]) in ((1, 2), (3, 5)):
            model = models.gradient_boosting(**candidate).fit(data.where("fold != 1"))
            alone = tuning._accuracies([model.transform(data.where("fold = 1"))], "label")[0]
            assert result["folds"][1] == pytest.approx(alone, abs=1e-12), candidate


def test_search_runs_few_jobs(spark):
    """Jobs follow the levels of the longest candidate, not the number of candidates."""
    data = _data(spark)
    grid = tuning.cartesian({"maxDepth": [1, 2, 3], "maxIter": [3], "maxBins": [8, 16, 32], "subsamplingRate": [0.4, 0.7, 1.0],
                             "featureSubsetStrategy": ["all", "sqrt"]})
    context = spark.sparkContext
    context.setJobGroup("boosted search", "")
    try:
        results = tuning.cross_validate(data, models.gradient_boosting(), grid)
        jobs = len(context.statusTracker().getJobIdsForGroup("boosted search"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 100
    share = data.agg(F.avg("label")).first()[0]
    assert np.mean([r["mean"] for r in results]) > max(share, 1 - share)


def test_other_settings_are_fitted_on_their_own():
    grid = [{"maxDepth": 2}]
    assert tuning.grows_together(models.gradient_boosting(), grid)
    assert not tuning.grows_together(models.gradient_boosting(minInfoGain=0.1), grid)
    assert not tuning.grows_together(models.gradient_boosting(), [{"featureSubsetStrategy": "onethird"}])
    assert not tuning.grows_together(models.random_forest(), grid)
