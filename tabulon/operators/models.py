"""Model families, fitting and scoring on MLlib.

Training is MLlib's own distributed code (tree induction, L-BFGS, iteratively
reweighted least squares). This module prepares the input (partitioning,
caching, label metadata), times the fit, and turns model output into plain
columns: ``prediction`` 0/1 and ``probability`` of class 1.
"""

from __future__ import annotations

import math
import time
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY

ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# Fewer training rows than the first are not worth a task of their own; more than the second are too many for one.
TASK_ROWS, MOST_TASK_ROWS = 2_000, 1_000_000
# From so many rows on, a forest fit gains more from rows in the order of a tree's leaves than that tree costs.
ORDERED_ROWS = 100_000
# Searches that run at once share the session's settings, so only one may change them at a time.
_settings = Lock()


def binary_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Declare ``label`` a two-class nominal column, so a learner never infers one class
    from a small or one-sided sample."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": label}}
    return df.withColumn(label, F.col(label).cast("double").alias(label, metadata=meta))


def training_tasks(rows: int, cores: int) -> int:
    """Tasks for each pass over ``rows``: as many as there are cores, or whole multiples for very many rows.

    One task more than cores would double the time of a pass, and each task of a forest fit
    sends statistics of all open nodes, however few rows it has.
    """
    return max(1, min(math.ceil(rows / TASK_ROWS), cores * math.ceil(rows / (cores * MOST_TASK_ROWS))))


def prepare_training(df: DataFrame) -> DataFrame:
    """Spread training rows evenly over tasks in a repeatable order, and cache them.

    Iterative learners pass over their input many times, so it is cached once, before any
    fit is timed. Rows are placed by their ``_row_key`` (file and position), not by a
    business key, so no key - however hot - lands in one task, and a task retried after an
    executor loss rebuilds the same rows in the same order. The number of rows decides how many
    tasks there are, since a fit works long on few bytes. For tables without that key adaptive
    execution joins small partitions, which it does in cached ones only if the session is told so.
    """
    if ROW_KEY in df.columns:
        df = df.repartition(training_tasks(df.count(), df.sparkSession.sparkContext.defaultParallelism), ROW_KEY).sortWithinPartitions(ROW_KEY)
    conf = df.sparkSession.conf
    with _settings:
        before = conf.get(ADAPTIVE_CACHE)
        conf.set(ADAPTIVE_CACHE, "true")
        try:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            conf.set(ADAPTIVE_CACHE, before)
    df.count()
    return df


def random_forest(features: str = "features", label: str = "label", seed: int = 42, **params) -> RandomForestClassifier:
    """Bagged Gini trees."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **params)


def gradient_boosting(features: str = "features", label: str = "label", seed: int = 42, **params) -> GBTClassifier:
    """Binary boosted trees with logistic loss."""
    return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, lossType="logistic", **params)


def neural_network(n_features: int, hidden: tuple[int, ...] = (20, 10), features: str = "features",
                   label: str = "label", seed: int = 42, n_classes: int = 2, **params) -> MultilayerPerceptronClassifier:
    """Feed-forward classifier; the input width is the feature count, not a column count."""
    layers = [int(n_features)] + [int(h) for h in hidden] + [int(n_classes)]
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, seed=seed, layers=layers, **params)


def ridge_regression(features: str = "features", label: str = "label", reg: float = 0.01,
                     prediction: str = "prediction") -> LinearRegression:
    """L2-penalised least squares (normal equations; features standardised internally)."""
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol=prediction, regParam=reg,
                            elasticNetParam=0.0, solver="normal", standardization=True)


def gamma_regression(features: str = "features", label: str = "label", reg: float = 0.01, tol: float = 1e-6,
                     max_iter: int = 100, prediction: str = "prediction") -> GeneralizedLinearRegression:
    """Gamma GLM with log link: predictions are always positive."""
    return GeneralizedLinearRegression(featuresCol=features, labelCol=label, predictionCol=prediction,
                                       family="gamma", link="log", regParam=reg, tol=tol, maxIter=max_iter)


def fit_timed(estimator: Estimator, df: DataFrame, params: dict | None = None):
    """Fit and return (model, seconds of wall time spent in fit)."""
    start = time.perf_counter()
    model = estimator.fit(df, params) if params else estimator.fit(df)
    return model, time.perf_counter() - start


def classifier_pipeline(assembler, classifier) -> Pipeline:
    return Pipeline(stages=[assembler, classifier])


def ordered_by_leaf(pipeline: Pipeline, df: DataFrame, least: int = ORDERED_ROWS) -> DataFrame:
    """Rows for a forest fit, those of each task in the order of the leaves that they reach in one tree of its settings.

    Each pass of the fit updates the node that a row has reached in every tree, and mostly waits
    for memory. Rows that are neighbours in one tree are often so in the others, so that their
    nodes are still in the processor's cache. Fewer rows than ``least`` stay as they are.
    """
    if ROW_KEY not in df.columns or df.count() < least:
        return df
    *before, forest = pipeline.getStages()
    tree = DecisionTreeClassifier(featuresCol=forest.getFeaturesCol(), labelCol=forest.getLabelCol(), maxDepth=forest.getMaxDepth(),
                                  maxBins=forest.getMaxBins(), seed=forest.getSeed(), leafCol="_leaf")
    placed = Pipeline(stages=[*before, tree]).fit(df).transform(df)
    return placed.select(*df.columns, "_leaf").sortWithinPartitions("_leaf", ROW_KEY).drop("_leaf")


def score_binary(model: PipelineModel, df: DataFrame, keep: list[str], probability: str = "probability",
                 prediction: str = "prediction") -> DataFrame:
    """Append ``prediction`` (1.0 exactly when P(class 1) > 0.5) and ``probability`` of class 1."""
    scored = model.transform(df)
    p1 = vector_to_array(F.col(probability))[1]
    return scored.select(
        *keep,
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias(prediction),
        p1.alias(probability),
    )


def feature_importances(model: PipelineModel, names: list[str], model_name: str) -> list[tuple[str, str, float]]:
    """(model, feature, importance) for the last stage of a fitted tree pipeline.

    Importances are the normalised total impurity reduction per feature; the
    vector has one entry per feature, so it is small and read on the driver.
    """
    vec = model.stages[-1].featureImportances.toArray()
    return [(model_name, n, float(v)) for n, v in zip(names, vec)]


def two_part_predict(gate: PipelineModel, severity: PipelineModel, df: DataFrame, keep: list[str],
                     gate_col: str = "claim_pred", severity_col: str = "severity_pred") -> DataFrame:
    """Hard-gated two-part prediction: 0 where the gate predicts no claim, else the severity.

    Both parts keep their own columns, so the ungated severity stays available.
    The gate's 0/1 comes from its probability of class 1 being above one half.
    """
    gated = gate.transform(df)
    p1 = vector_to_array(F.col("claim_probability"))[1]
    gated = gated.withColumn(gate_col, F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    both = severity.transform(gated)
    return both.select(
        *keep,
        F.col(gate_col),
        F.col(severity_col),
        F.when(F.col(gate_col) == 0.0, F.lit(0.0)).otherwise(F.col(severity_col)).alias("prediction"),
    )
