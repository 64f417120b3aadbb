"""Search spaces and k-fold cross-validated model selection.

Folds are keyed draws (``sampling.assign_folds``), so they repeat exactly on a
rerun. Both parts of each fold are cached once, then every candidate is fitted and
scored on the held-out part. Boosted trees of all candidates and folds grow side by side;
fits of other learners run concurrently from a thread pool (each is itself a distributed
MLlib job). Every candidate gets the mean and
sample standard deviation of its fold accuracies and a rank.
"""

from __future__ import annotations

import itertools
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import format_value
from tabulon.operators.boosting import Setting, boosted_accuracies
from tabulon.operators.forests import forest_nodes, smaller_accuracies
from tabulon.session import storage_root


def cartesian(axes: dict[str, list]) -> list[dict]:
    """Every combination of the axes' values, in axis order."""
    names = list(axes)
    return [dict(zip(names, combo)) for combo in itertools.product(*[axes[n] for n in names])]


# Search spaces of the event classifiers (the values searched on the event table).
SIGNAL_FOREST_AXES = {
    "maxDepth": [1, 5, 10],
    "maxBins": [10, 20, 32],
    "numTrees": [20, 50, 100],
    "featureSubsetStrategy": ["all", "sqrt", "log2"],
    "subsamplingRate": [0.1, 0.5, 0.9],
}
SIGNAL_BOOSTING_AXES = {
    "maxDepth": [1, 5, 10],
    "maxBins": [10, 20, 32],
    "maxIter": [10, 20, 30],
    "subsamplingRate": [0.1, 0.5, 0.9],
}
SIGNAL_NETWORK_HIDDEN = [(20, 10), (50, 20, 10), (50, 20), (80, 40, 20)]
SIGNAL_NETWORK_GD_STEPS = [0.03, 0.05, 0.1]
# Search space of the claim-occurrence classifier.
CLAIMS_BOOSTING_AXES = {
    "maxDepth": [1, 5, 10],
    "maxIter": [10, 20, 30],
    "featureSubsetStrategy": ["all", "sqrt", "log2"],
    "subsamplingRate": [0.4, 0.7, 1.0],
}


def signal_forest_grid() -> list[dict]:
    return cartesian(SIGNAL_FOREST_AXES)


def signal_boosting_grid() -> list[dict]:
    return cartesian(SIGNAL_BOOSTING_AXES)


def signal_network_grid(n_features: int, n_classes: int = 2) -> list[dict]:
    """Architectures x solvers; the step size is searched for gradient descent only,
    because L-BFGS does not use it."""
    grid = []
    for hidden in SIGNAL_NETWORK_HIDDEN:
        layers = [n_features, *hidden, n_classes]
        grid.append({"layers": layers, "solver": "l-bfgs"})
        grid += [{"layers": layers, "solver": "gd", "stepSize": s} for s in SIGNAL_NETWORK_GD_STEPS]
    return grid


def claims_boosting_grid() -> list[dict]:
    return cartesian(CLAIMS_BOOSTING_AXES)


def final_stage(estimator: Estimator) -> Estimator:
    return estimator.getStages()[-1] if isinstance(estimator, Pipeline) else estimator


def param_grid(estimator: Estimator, candidates: list[dict]) -> list[dict]:
    """Bind candidate values to the parameters of ``estimator`` (its last stage for a pipeline).

    A name the estimator does not own raises, instead of being silently ignored.
    """
    target = final_stage(estimator)
    maps = []
    for cand in candidates:
        pm = {}
        for name, value in cand.items():
            if not target.hasParam(name):
                raise ValueError(f"{type(target).__name__} has no parameter {name!r}")
            pm[target.getParam(name)] = value
        maps.append(pm)
    return maps


def params_text(candidate: dict) -> dict[str, str]:
    return {k: format_value(v) for k, v in candidate.items()}


# Trees are grown one after another, so a longer model starts with the shorter ones.
TREE_COUNTS = ("numTrees", "maxIter")


def first_trees(model: PipelineModel | Model, count: int) -> PipelineModel | Model:
    """The model of the first ``count`` trees of a fitted forest or boosted-tree classifier (a pipeline's last stage).

    For boosting this is what a shorter fit gives; for a forest it is as good a forest of that size.
    """
    stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    full, jvm = stage._java_obj, SparkContext._active_spark_context._jvm
    trees = full.trees()[:count]
    if isinstance(stage, GBTClassificationModel):
        weights = full.treeWeights()[:count]
        java = jvm.org.apache.spark.ml.classification.GBTClassificationModel(full.uid(), trees, weights, full.numFeatures(), full.numClasses())
    else:
        java = jvm.org.apache.spark.ml.classification.RandomForestClassificationModel(full.uid(), trees, full.numFeatures(), full.numClasses())
    short = type(stage)(full.copyValues(java, full.extractParamMap()))
    return PipelineModel(stages=model.stages[:-1] + [short]) if isinstance(model, PipelineModel) else short


def features_tried(strategy: str, features: int) -> int | str:
    """How many features a split looks at; strategies that come to the same number grow the same trees."""
    counts = {"all": features, "sqrt": math.ceil(math.sqrt(features)), "log2": max(1, math.ceil(math.log2(features)))}
    return counts.get(strategy, strategy)


def shared_fits(candidates: list[dict], rows: int, features: int) -> list[list[list[int]]]:
    """Candidates by number: chains of groups, where one fit serves a group.

    In a group they differ in the number of trees only, the most first, in bins beyond the
    number of training rows, which MLlib never uses, or in the name of a feature strategy. The groups of a chain differ in the
    greatest depth only, the least first.
    """
    chains: dict[tuple, dict[int, list[int]]] = {}
    for i, candidate in enumerate(candidates):
        alike = {"maxBins": lambda v: min(v, rows), "featureSubsetStrategy": lambda v: features_tried(v, features)}
        same = {k: alike.get(k, lambda v: v)(v) for k, v in candidate.items() if k not in (*TREE_COUNTS, "maxDepth")}
        chain = chains.setdefault(tuple(sorted((k, format_value(v)) for k, v in same.items())), {})
        chain.setdefault(candidate.get("maxDepth", 0), []).append(i)
    trees = lambda i: max([candidates[i].get(k, 0) for k in TREE_COUNTS])
    return [[sorted(chain[depth], key=trees, reverse=True) for depth in sorted(chain)] for chain in chains.values()]


# Parameters that boosted trees grown side by side follow, and those that do not change them.
BOOSTED_TOGETHER = {"maxDepth", "maxBins", "maxIter", "subsamplingRate", "featureSubsetStrategy", "stepSize", "seed", "lossType"}
WITHOUT_EFFECT = {"featuresCol", "labelCol", "predictionCol", "probabilityCol", "rawPredictionCol", "leafCol", "cacheNodeIds", "checkpointInterval",
                  "maxMemoryInMB"}


def grows_together(learner: Estimator, candidates: list[dict]) -> bool:
    """Whether all candidates are boosted trees with no other settings than ``boosted_accuracies`` follows."""
    used = {p.name for p in learner.params if learner.isSet(p)}.union(*candidates)
    strategies = {c.get("featureSubsetStrategy", "all") for c in candidates} if isinstance(learner, GBTClassifier) else set()
    return bool(strategies) and used <= BOOSTED_TOGETHER | WITHOUT_EFFECT and strategies | {learner.getFeatureSubsetStrategy()} <= {"all", "sqrt", "log2"}


def _accuracies(scored: list[DataFrame], label: str) -> list[float | None]:
    """Share of right predictions of each table, in one job."""
    union = None
    for i, df in enumerate(scored):
        part = df.select(F.lit(i).alias("i"), (F.col(label) == F.col("prediction")).cast("double").alias("right"))
        union = part if union is None else union.union(part)
    found = {r["i"]: r["a"] for r in union.groupBy("i").agg(F.avg("right").alias("a")).collect()}
    return [found.get(i) for i in range(len(scored))]


def cross_validate(
    data: DataFrame,
    estimator: Estimator,
    candidates: list[dict],
    label: str = "label",
    fold_col: str = "fold",
    k: int = 3,
    parallelism: int = 8,
) -> list[dict]:
    """Fit every candidate on k - 1 folds and score it on the held-out fold.

    ``data`` already has ``fold_col``. Candidates that differ only in the number of trees
    share the fit of the largest. The stages before the learner are fitted once per fold.
    Returns one dict per candidate, in grid order: params (text), fold metrics, mean,
    sample std and rank (1 + candidates with a strictly higher mean).
    """
    maps = param_grid(estimator, candidates)
    metrics = [[None] * k for _ in candidates]
    learner = final_stage(estimator)
    before = Pipeline(stages=estimator.getStages()[:-1] if isinstance(estimator, Pipeline) else [])
    folds = []
    for f in range(k):
        train, test = data.where(F.col(fold_col) != f), data.where(F.col(fold_col) == f)
        if train.isEmpty():
            raise ValueError(f"fold {f}: no training rows; the sample is too small for {k}-fold search")
        prepare = before.fit(train)
        columns = [learner.getFeaturesCol(), label]
        # Every task of a fit carries the plan behind its rows, so that plan ends at a checkpoint.
        folds.append([prepare.transform(part).select(*columns).checkpoint().persist(StorageLevel.MEMORY_AND_DISK) for part in (train, test)])

    def run_forests(fold: int, chain: list[list[int]]) -> list[tuple[int, float | None]]:
        """One forest of the greatest depth and size holds all others of the chain."""
        train, test = folds[fold]
        values = lambda i: tuple(candidates[i].get(name, learner.getOrDefault(name)) for name in ("maxDepth", "numTrees"))
        sizes = {i: values(i) for group in chain for i in group}
        model = learner.fit(train, {**maps[chain[-1][0]], learner.numTrees: max(trees for _, trees in sizes.values())})
        spark = train.sparkSession
        nodes = forest_nodes(spark, model, f"{storage_root(spark)}/tabulon/searched/{uuid.uuid4().hex}")
        found = smaller_accuracies(nodes, test, list(sizes.values()), learner.getFeaturesCol(), label)
        return [(i, found[size]) for i, size in sizes.items()]

    def run(fold: int, chain: list[list[int]]) -> list[tuple[int, float | None]]:
        if isinstance(learner, RandomForestClassifier):
            return run_forests(fold, chain)
        train, test = folds[fold]
        out, found, deepest, held = [], {}, None, 0
        for group in chain:
            trees = [next((candidates[i][c] for c in TREE_COUNTS if c in candidates[i]), None) for i in group]
            # Trees that the last limit did not stop are the same under a higher one.
            if deepest is None or deepest >= candidates[last]["maxDepth"] or (trees[0] or 0) > held:
                model, last, held, found = learner.fit(train, maps[group[0]]), group[0], trees[0] or 0, {}
            models = {n: model if n in (None, held) else first_trees(model, n) for n in dict.fromkeys(trees) if n not in found}
            if models:
                found |= dict(zip(models, _accuracies([m.transform(test) for m in models.values()], label)))
                deepest = max(tree.depth() for tree in model._java_obj.trees()) if "maxDepth" in candidates[last] else None
            out += [(i, found[n]) for i, n in zip(group, trees)]
        return out

    width = len(folds[0][0].first()[0])
    rows = [train.count() for train, _ in folds]
    # Chains of all folds share the pool, so no thread waits for the slowest chain of a fold.
    tasks = [(f, chain) for f in range(k) for chain in shared_fits(candidates, rows[f], width)]
    if grows_together(learner, candidates):
        value = lambda i, name: candidates[i].get(name, learner.getOrDefault(name))
        groups = [(f, group) for f, chain in tasks for group in chain]
        settings = [Setting(f, value(i, "maxDepth"), min(value(i, "maxBins"), rows[f]), value(i, "maxIter"), value(i, "subsamplingRate"),
                            features_tried(value(i, "featureSubsetStrategy"), width), value(i, "stepSize")) for f, (i, *_) in groups]
        sizes = [sorted({value(i, "maxIter") for i in group}) for _, group in groups]
        found = boosted_accuracies(folds, settings, sizes, learner.getFeaturesCol(), label, learner.getSeed())
        for (f, group), accuracies in zip(groups, found):
            for i in group:
                metrics[i][f] = accuracies[value(i, "maxIter")]
    else:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for (f, _), chain in zip(tasks, pool.map(run, *zip(*tasks))):
                for i, accuracy in chain:
                    metrics[i][f] = accuracy
    for part in (part for fold in folds for part in fold):
        part.unpersist()
    results = []
    for cand, fold_metrics in zip(candidates, metrics):
        vals = [m for m in fold_metrics if m is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = (math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) > 1 else None)
        results.append({"candidate": cand, "params": params_text(cand), "folds": fold_metrics,
                        "mean": mean, "std": std})
    for r in results:
        r["rank"] = 1 + sum(1 for o in results if o["mean"] is not None and r["mean"] is not None and o["mean"] > r["mean"])
        if r["mean"] is None:
            r["rank"] = len(results)
    return results


def best_candidate(results: list[dict]) -> dict:
    """The first rank-1 candidate in grid order."""
    return next(r for r in results if r["rank"] == 1)


SEARCH_SCHEMA = T.StructType([
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("mean_accuracy", T.DoubleType()),
    T.StructField("std_accuracy", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("folds", T.ArrayType(T.DoubleType())),
])


def search_table(spark, results: list[dict]) -> DataFrame:
    """One row per candidate: params, mean_accuracy, std_accuracy, rank and the accuracy in each fold (as many rows as the grid)."""
    rows = [(r["params"], r["mean"], r["std"], int(r["rank"]), r["folds"]) for r in results]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def best_params(model_stage) -> list[tuple[str, str]]:
    """Every parameter of a fitted estimator, defaults included, as (name, text value)."""
    pm = model_stage.extractParamMap()
    return sorted((p.name, format_value(v)) for p, v in pm.items())
