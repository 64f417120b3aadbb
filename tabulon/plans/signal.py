"""Jobs over the event table: is an event signal or background?

Flow: ingest -> profile -> usable events -> stored 70/30 split -> search each
model family by 3-fold cross-validation on a 1% sample of the training split ->
refit the winners on the whole training split -> score and compare on the test
split -> explain with feature importances.

Every job takes the data folder (holding ``collisions.parquet``) and a seed.
Stored splits, models and search results go under the session's shared
checkpoint folder, keyed by the input path and seed, so reruns reuse them.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, row_key
from tabulon.operators import metrics, models, profile, sampling, tuning
from tabulon.operators.features import assemble_features
from tabulon.schemas import (
    EVENT_COLUMNS,
    EVENT_FEATURE_DISPLAY_NAMES,
    EVENT_FEATURES,
    EVENT_ID,
    EVENT_LABEL,
    EVENT_SCHEMA,
)
from tabulon.session import job_path
from tabulon.sources.ingest import ingest_by_position
from tabulon.sources.staging import model_or_fit, save_model, stored_or_build
from tabulon.sources.tables import csv_path, read_table, table_path, table_version

T = TypeVar("T")

TABLE = "collisions"
DEFAULT_SEED = 42
TUNING_FRACTION = 0.01
FOLDS = 3
FAMILIES = ["random_forest", "gradient_boosting", "neural_network"]
SEARCH_NAMES = {"random_forest": "signal_forest", "gradient_boosting": "signal_boosting", "neural_network": "signal_network"}

# Final settings of each family when refitted without a search.
FINAL_PARAMS = {
    "random_forest": {"numTrees": 100, "maxDepth": 10, "maxBins": 20, "featureSubsetStrategy": "all",
                      "subsamplingRate": 0.9},
    "gradient_boosting": {"maxIter": 30, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1, "subsamplingRate": 0.9},
    "neural_network": {"layers": [len(EVENT_FEATURES), 20, 10, 2], "maxIter": 100, "solver": "l-bfgs"},
}

OUTPUT_SCHEMA_COMPARISON = "model string, train_rows long, test_rows long, fit_seconds double, " \
                           "accuracy double, hard_label_auc double, roc_auc double"


def events(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    return read_table(spark, data_dir, TABLE, with_row_key)


def usable(df: DataFrame) -> DataFrame:
    """Events with a label and all 28 features present (neither NULL nor NaN); copies kept."""
    return df.dropna(how="any", subset=[EVENT_LABEL] + EVENT_FEATURES)


# ---------------------------------------------------------------- ingest and profiles


def signal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw event export by position against the declared schema and store it.

    The declared schema is event_id bigint then 29 doubles; names come from
    position (label, then the 28 features, normalised). A wrong column count or
    type fails before anything is written.
    """
    source = table_path(data_dir, TABLE)
    target = job_path(spark, "signal_ingest", source)
    names = [EVENT_ID, EVENT_LABEL] + EVENT_FEATURE_DISPLAY_NAMES
    return ingest_by_position(spark, source, EVENT_SCHEMA, names, target)


def signal_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from ``collisions.csv``: CSV without a header, compressed or not, columns in table order.

    One malformed line fails the job, and the table stored before stays.
    """
    source = csv_path(data_dir, TABLE)
    names = [EVENT_ID, EVENT_LABEL] + EVENT_FEATURE_DISPLAY_NAMES
    return ingest_by_position(spark, source, EVENT_SCHEMA, names, job_path(spark, "signal_csv_ingest", source), fmt="csv")


def signal_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every event column in one pass."""
    return profile.null_counts(events(spark, data_dir), with_nan=True)


def signal_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each label value; a missing label is its own row."""
    return profile.class_balance(events(spark, data_dir).select(EVENT_LABEL), EVENT_LABEL)


def signal_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature, skipping NULL and NaN."""
    return profile.describe_columns(events(spark, data_dir), EVENT_FEATURES)


def signal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five events with the smallest event_id, all columns."""
    return profile.preview(events(spark, data_dir), 5, [EVENT_ID])


def signal_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the more frequent label (1.0 on a tie): the floor to beat."""
    df = events(spark, data_dir).where(F.col(EVENT_LABEL).isin(0.0, 1.0))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(EVENT_LABEL) == 1.0).alias("positives"))
    has = F.col("rows") > 0
    majority = F.when(has, F.when(F.col("positives") * 2 >= F.col("rows"), F.lit(1.0)).otherwise(F.lit(0.0)))
    top = F.greatest(F.col("positives"), F.col("rows") - F.col("positives"))
    return agg.select(
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        majority.alias("majority_label"),
        F.when(has, top / F.col("rows")).cast("double").alias("accuracy"),
        F.when(has, F.lit(0.5)).cast("double").alias("hard_label_auc"),
    )


def _features_long(df: DataFrame) -> DataFrame:
    return df.select(EVENT_LABEL, *EVENT_FEATURES).unpivot(
        [EVENT_LABEL], EVENT_FEATURES, "feature", "value"
    )


def _per_feature(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Attach results to the fixed list of 28 features, so every feature has a row."""
    names = spark.createDataFrame([(f, i) for i, f in enumerate(EVENT_FEATURES)], "feature string, _pos int")
    out = names.join(df, "feature", "left")
    return out.orderBy("_pos").select(
        "feature",
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.col("auc").cast("double"),
    )


def signal_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rank-based ROC area of each feature used alone as a score (ties count one half)."""
    long = _features_long(events(spark, data_dir).where(F.col(EVENT_LABEL).isin(0.0, 1.0)))
    return _per_feature(spark, metrics.rank_auc(long, "value", EVENT_LABEL, by="feature"))


def approx_feature_auc(df: DataFrame, features: list[str], label: str, bins: int = 200,
                       accuracy: int = 1000) -> DataFrame:
    """Approximate ROC area per feature from quantile bins, without sorting the data.

    Pass 1: approximate quantiles of each feature within each class (one grouped
    aggregate over the (feature, class, value) rows).
    Their union cuts each feature into bins holding at most about 1/bins of
    either class. Pass 2: positives and negatives per (feature, bin) (one
    grouped aggregate, combined map-side). Pairs in different bins are ordered
    exactly; pairs inside one bin count one half, so the error is below about
    1/(2 * bins). Only (features x bins) numbers reach the driver.
    """
    probs = [i / bins for i in range(1, bins)]
    y = F.col(label)
    long = df.select(y.alias("_y"), F.inline(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("_v")) for f in features])))
    quantiles = long.where(F.col("_y").isin(0.0, 1.0) & F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy("feature", "_y").agg(
        F.percentile_approx("_v", probs, accuracy).alias("_q"))
    edges_of: dict[str, set] = {f: set() for f in features}
    for r in quantiles.collect():  # features x classes rows of at most ``bins`` values
        edges_of[r["feature"]].update(v for v in (r["_q"] or []) if v is not None and math.isfinite(v))
    # A feature without values still needs one edge.
    splits = [[-math.inf] + sorted(edges_of[f] or {0.0}) + [math.inf] for f in features]
    # Bin j holds values in [edge j, edge j+1): equal values always share a bin.
    binned = Bucketizer(splitsArray=splits, inputCols=features, outputCols=[f"_b{i}" for i in range(len(features))],
                        handleInvalid="keep").transform(df.select(label, *features))
    structs = [F.struct(F.lit(f).alias("feature"), F.when(~F.isnan(F.col(f)), F.col(f"_b{i}")).alias("bin"))
               for i, f in enumerate(features)]
    long = binned.select(y.alias("_y"), F.inline(F.array(*structs))).where(F.col("bin").isNotNull())
    counts = long.groupBy("feature", "bin").agg(
        F.count_if(F.col("_y") == 1.0).alias("pos"), F.count_if(F.col("_y") == 0.0).alias("neg")
    )
    w = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    acc = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    out = acc.groupBy("feature").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("u"),
    )
    return out.select(
        "feature", "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("u") / (F.col("n_pos") * F.col("n_neg"))))).alias("auc"),
    )


def signal_feature_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-feature ROC area for cheap screening at full scale (no sort)."""
    df = events(spark, data_dir).where(F.col(EVENT_LABEL).isin(0.0, 1.0))
    return _per_feature(spark, approx_feature_auc(df, EVENT_FEATURES, EVENT_LABEL))


# ---------------------------------------------------------------- features, samples, splits


def signal_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 features of each usable event packed, in table order, into one array."""
    df = usable(events(spark, data_dir))
    assembled = assemble_features(EVENT_FEATURES).transform(df)
    return assembled.select(EVENT_ID, EVENT_LABEL, vector_to_array("features").alias("features"))


def signal_bernoulli_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible 1% sample of all events, each row kept independently."""
    df = events(spark, data_dir, with_row_key=True)
    return sampling.bernoulli_sample(df, TUNING_FRACTION, seed).select(*EVENT_COLUMNS)


def signal_assign_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each usable event in one of three folds, uniformly and independently of its values."""
    df = usable(events(spark, data_dir, with_row_key=True))
    return sampling.assign_folds(df, seed, FOLDS).select(EVENT_ID, EVENT_LABEL, "fold")


def splits_path(spark: SparkSession, data_dir: str, seed: int) -> str:
    return job_path(spark, "signal_splits", table_path(data_dir, TABLE), table_version(spark, data_dir, TABLE), seed)


def stored_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable events with ``split``, drawn once (70/30) and stored partitioned by split."""

    def build() -> DataFrame:
        df = usable(events(spark, data_dir, with_row_key=True))
        return sampling.train_test_split(df, seed).select(*EVENT_COLUMNS, "split")

    return stored_or_build(spark, splits_path(spark, data_dir, seed), build, partition_by="split",
                           columns=EVENT_COLUMNS + ["split"])


def signal_stage_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Usable events split 70/30 into train and test; a rerun returns the stored membership."""
    return stored_splits(spark, data_dir, seed)


def train_test(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Stored train and test splits, each with ``_row_key`` from its stored files."""
    path = splits_path(spark, data_dir, seed)
    stored_splits(spark, data_dir, seed)
    df = spark.read.parquet(path).withColumn(ROW_KEY, row_key(path.rsplit("/", 1)[-1]))
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")


# ---------------------------------------------------------------- models


def _estimator(family: str, seed: int, params: dict | None = None):
    params = dict(params or {})
    if family == "random_forest":
        est = models.random_forest(seed=seed)
    elif family == "gradient_boosting":
        est = models.gradient_boosting(seed=seed)
    elif family == "neural_network":
        est = models.neural_network(len(EVENT_FEATURES), seed=seed)
    else:
        raise ValueError(f"unknown model family {family!r}")
    for name, value in params.items():
        est.set(est.getParam(name), value)
    return est


def _grid(family: str) -> list[dict]:
    if family == "random_forest":
        return tuning.signal_forest_grid()
    if family == "gradient_boosting":
        return tuning.signal_boosting_grid()
    return tuning.signal_network_grid(len(EVENT_FEATURES))


def _assembled(df: DataFrame) -> DataFrame:
    keep = [c for c in (EVENT_ID, EVENT_LABEL, ROW_KEY, "fold") if c in df.columns]
    out = VectorAssembler(inputCols=EVENT_FEATURES, outputCol="features").transform(df)
    return models.binary_label(out.select(*keep, "features"), EVENT_LABEL)


def fit_prepared(family: str, prepared: DataFrame, seed: int, params: dict):
    """Fit assembler + classifier on rows from ``prepare_training``; return (model, seconds)."""
    pipe = models.classifier_pipeline(assemble_features(EVENT_FEATURES), _estimator(family, seed, params))
    start = time.perf_counter()
    rows = models.ordered_by_leaf(pipe, prepared) if family == "random_forest" else prepared
    return pipe.fit(rows), time.perf_counter() - start


def _fit_pipeline(family: str, train: DataFrame, seed: int, params: dict):
    """The same for one family only, from rows as they are stored."""
    prepared = models.prepare_training(models.binary_label(train, EVENT_LABEL))
    try:
        return fit_prepared(family, prepared, seed, params)
    finally:
        prepared.unpersist()


def _model_path(spark: SparkSession, data_dir: str, seed: int, family: str, params: dict) -> str:
    return job_path(spark, "signal_models", splits_path(spark, data_dir, seed), family,
                    sorted(tuning.params_text(params).items()))


def fitted_model(spark: SparkSession, data_dir: str, seed: int, family: str, params: dict):
    """The family's model for ``params`` on the stored training split, fitted once and stored."""
    train, _ = train_test(spark, data_dir, seed)
    path = _model_path(spark, data_dir, seed, family, params)
    return model_or_fit(spark, path, lambda: _fit_pipeline(family, train, seed, params)[0])


def _fit_and_score(spark: SparkSession, data_dir: str, seed: int, family: str) -> DataFrame:
    _, test = train_test(spark, data_dir, seed)
    model = fitted_model(spark, data_dir, seed, family, FINAL_PARAMS[family])
    return models.score_binary(model, test, [EVENT_ID, EVENT_LABEL])


def signal_forest_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random forest (100 trees, depth 10, 20 bins, all features, subsample 0.9) scored on test."""
    return _fit_and_score(spark, data_dir, seed, "random_forest")


def signal_boosting_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Boosted trees (30 rounds, depth 5, 32 bins, step 0.1, subsample 0.9) scored on test."""
    return _fit_and_score(spark, data_dir, seed, "gradient_boosting")


def signal_network_fit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feed-forward network 28-20-10-2 (L-BFGS, 100 iterations, unscaled inputs) scored on test."""
    return _fit_and_score(spark, data_dir, seed, "neural_network")


def signal_selection_cuts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Signal and background that each final classifier keeps at every probability cut from 0 to 100 percent.

    One histogram holds, for each row, how many cuts it survives; running sums over its 102
    bins give all cuts at once.
    """
    p, cuts = F.col("probability"), 101
    near = F.ceil(p * 100).cast("int")
    # Rounding may put a row one cut off; comparing with the cuts themselves settles it.
    survived = F.when(p > near / 100, near + 1).when(p <= (near - 1) / 100, near - 1).otherwise(near)
    rows = None
    for family in FAMILIES:
        part = _fit_and_score(spark, data_dir, seed, family).select(F.lit(family).alias("model"), EVENT_LABEL, survived.alias("survived"))
        rows = part if rows is None else rows.union(part)
    kinds = {"signal": 1.0, "background": 0.0}
    counts = rows.groupBy("model", "survived").agg(*[F.count_if(F.col(EVENT_LABEL) == label).alias(kind) for kind, label in kinds.items()])
    grid = spark.createDataFrame([(f,) for f in FAMILIES], "model string").join(spark.range(cuts + 1).select(F.col("id").cast("int").alias("survived")))
    above = Window.partitionBy("model").orderBy(F.desc("survived"))
    kept = grid.join(counts, ["model", "survived"], "left").select(
        "model", (F.col("survived") - 1).alias("cut_percent"), *[F.sum(F.coalesce(kind, F.lit(0))).over(above).alias(f"{kind}_kept") for kind in kinds],
        *[F.sum(kind).over(Window.partitionBy("model")).alias(f"all_{kind}") for kind in kinds])
    return kept.where("cut_percent >= 0").select(
        "model", "cut_percent", "signal_kept", "background_kept", F.try_divide("signal_kept", "all_signal").alias("signal_efficiency"),
        (1 - F.try_divide("background_kept", "all_background")).alias("background_rejection"),
        F.try_divide(F.col("signal_kept"), F.col("signal_kept") + F.col("background_kept")).alias("purity"))


def evaluate(scored: dict[str, DataFrame]) -> dict[str, dict]:
    """Accuracy, hard-label area and ranking area of each model, from one pass per metric kind."""
    union = None
    for name, df in scored.items():
        part = df.select(F.lit(name).alias("model"), EVENT_LABEL, "prediction", "probability")
        union = part if union is None else union.unionByName(part)
    union = union.persist(StorageLevel.MEMORY_AND_DISK)
    summary = {r["model"]: r.asDict() for r in metrics.classification_summary(union, EVENT_LABEL, by="model").collect()}
    aucs = {r["model"]: r["auc"] for r in metrics.rank_auc(union, "probability", EVENT_LABEL, by="model").collect()}
    for name in summary:
        summary[name]["roc_auc"] = aucs.get(name)
    union.unpersist()
    return summary


def _report(spark: SparkSession, results: list[tuple]) -> DataFrame:
    return spark.createDataFrame(results, OUTPUT_SCHEMA_COMPARISON)


def signal_rerun_full_fits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Refit the three families with their final settings on the stored splits; report time and metrics.

    The splits are read back, never redrawn. Each fit is timed and its model
    stored, replacing an earlier one, for the importance and scoring jobs.
    """
    train, test = train_test(spark, data_dir, seed)
    counts = {r["split"]: r["count"] for r in train.unionByName(test).groupBy("split").count().collect()}
    scored, seconds = {}, {}
    prepared = models.prepare_training(models.binary_label(train, EVENT_LABEL))
    for family in FAMILIES:
        params = FINAL_PARAMS[family]
        model, secs = fit_prepared(family, prepared, seed, params)
        save_model(spark, model, _model_path(spark, data_dir, seed, family, params))
        seconds[family] = secs
        scored[family] = models.score_binary(model, test, [EVENT_ID, EVENT_LABEL])
    prepared.unpersist()
    ev = evaluate(scored)
    rows = [(f, counts.get("train", 0), counts.get("test", 0), seconds[f], ev[f]["accuracy"],
             ev[f]["hard_label_auc"], ev[f]["roc_auc"]) for f in FAMILIES]
    return _report(spark, rows)


def signal_feature_importances(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Importance of each feature in the final forest and boosting models (28 rows per model)."""
    rows = []
    for family in ("random_forest", "gradient_boosting"):
        model = fitted_model(spark, data_dir, seed, family, FINAL_PARAMS[family])
        rows += models.feature_importances(model, EVENT_FEATURES, family)
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def top_features(importances: DataFrame, k: int = 3) -> DataFrame:
    """The k most important features of each model, by importance, ties by feature name."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = importances.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("model", "rank", "feature", "importance")


def signal_top_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The three most important features of each tree model, sorted by importance."""
    return top_features(signal_feature_importances(spark, data_dir, seed))


# ---------------------------------------------------------------- search and refit


def tuning_sample(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """1% of the training split (never a test row), with folds, assembled features, cached."""
    train, _ = train_test(spark, data_dir, seed)
    sample = sampling.bernoulli_sample(train, TUNING_FRACTION, seed, salt="tuning_sample")
    sample = sampling.assign_folds(sample, seed, FOLDS)
    return models.prepare_training(_assembled(sample))


def stored_search(spark: SparkSession, data_dir: str, seed: int, family: str) -> DataFrame:
    """Cross-validated search of one family, a row per candidate; stored and reused by later jobs."""
    grid = _grid(family)
    path = job_path(spark, "signal_search", splits_path(spark, data_dir, seed), family,
                    [sorted(tuning.params_text(c).items()) for c in grid])

    def build() -> DataFrame:
        sample = tuning_sample(spark, data_dir, seed)
        try:
            in_fold = {r["fold"]: r["count"] for r in sample.groupBy("fold").count().collect()}
            results = tuning.cross_validate(sample, _estimator(family, seed), grid, EVENT_LABEL, "fold", FOLDS)
        finally:
            sample.unpersist()
        fold_rows = F.array(*[F.lit(in_fold.get(f, 0)).cast("long") for f in range(FOLDS)])
        return tuning.search_table(spark, results).withColumns({
            "fold_rows": fold_rows, "sample_rows": F.lit(sum(in_fold.values())).cast("long"), "_order": F.monotonically_increasing_id()})

    return stored_or_build(spark, path, build).orderBy("_order")


def search(spark: SparkSession, data_dir: str, seed: int, family: str) -> tuple[DataFrame, list[dict], int]:
    """The search of one family as its result table, as a list in grid order, and the rows it sampled."""
    stored = stored_search(spark, data_dir, seed, family)
    rows = stored.collect()  # one row per grid candidate
    by_text = {tuple(sorted(tuning.params_text(c).items())): c for c in _grid(family)}
    results = [{"candidate": by_text[tuple(sorted(r["params"].items()))], "params": dict(r["params"]),
                "mean": r["mean_accuracy"], "std": r["std_accuracy"], "rank": r["rank"]} for r in rows]
    sample_rows = int(rows[0]["sample_rows"]) if rows else 0
    return stored.select("params", "mean_accuracy", "std_accuracy", "rank"), results, sample_rows


def at_once(job: Callable[[str], T]) -> dict[str, T]:
    """``job`` of every family. The fits of a search are many short jobs, which leave room for those of the others."""
    with ThreadPoolExecutor(len(FAMILIES)) as pool:
        return dict(zip(FAMILIES, pool.map(job, FAMILIES)))


def signal_forest_tuning(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """3-fold search over 243 random-forest settings on a 1% training sample, all candidates ranked."""
    return search(spark, data_dir, seed, "random_forest")[0]


def signal_boosting_tuning(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """3-fold search over 81 boosting settings on a 1% training sample, all candidates ranked."""
    return search(spark, data_dir, seed, "gradient_boosting")[0]


def signal_network_tuning(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """3-fold search over 16 network architectures / solvers / step sizes on a 1% training sample."""
    return search(spark, data_dir, seed, "neural_network")[0]


def signal_search_fold_metrics(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out accuracy of every candidate in every fold of the three searches, from which their means and ranks derive."""
    stored_splits(spark, data_dir, seed)  # drawn before the searches share them
    searches, rows = at_once(lambda family: stored_search(spark, data_dir, seed, family)), None
    for family, grid in SEARCH_NAMES.items():
        folds = F.posexplode(F.arrays_zip("fold_rows", "folds")).alias("fold", "held_out")
        part = searches[family].select(F.lit(grid).alias("grid"), "params", folds)
        rows = part if rows is None else rows.union(part)
    return rows.select("grid", "params", "fold", F.col("held_out.fold_rows").alias("rows"), F.col("held_out.folds").alias("accuracy"))


def tuning_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of the parameter searches; the networks are as wide as the event table has features."""
    features = len([c for c in events(spark, data_dir).columns if c not in (EVENT_ID, EVENT_LABEL)])
    grids = {"signal_forest": tuning.signal_forest_grid(), "signal_boosting": tuning.signal_boosting_grid(),
             "signal_network": tuning.signal_network_grid(features), "claims_boosting": tuning.claims_boosting_grid()}
    rows = [(name, tuning.params_text(c)) for name, grid in grids.items() for c in grid]
    return spark.createDataFrame(rows, "grid string, params map<string,string>")


def _winners(spark: SparkSession, data_dir: str, seed: int, fit_fresh: bool):
    """Search each family, refit its rank-1 candidate on the whole training split, score test."""
    train, test = train_test(spark, data_dir, seed)
    out = {}
    for family, (_, results, sample_rows) in at_once(lambda family: search(spark, data_dir, seed, family)).items():
        best = tuning.best_candidate(results)
        params = best["candidate"]
        path = _model_path(spark, data_dir, seed, family, params)
        if fit_fresh:
            model, secs = _fit_pipeline(family, train, seed, params)
            save_model(spark, model, path)
        else:
            start = time.perf_counter()
            model = model_or_fit(spark, path, lambda: _fit_pipeline(family, train, seed, params)[0])
            secs = time.perf_counter() - start
        out[family] = {"best": best, "model": model, "seconds": secs, "sample_rows": sample_rows,
                       "scored": models.score_binary(model, test, [EVENT_ID, EVENT_LABEL])}
    return train, test, out


def signal_tune_then_refit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Search each family on a 1% training sample, refit the winner on all training rows, test it."""
    train, _, winners = _winners(spark, data_dir, seed, fit_fresh=False)
    train_rows = train.count()
    ev = evaluate({f: w["scored"] for f, w in winners.items()})
    rows = [(f, w["best"]["params"], w["sample_rows"], train_rows, w["best"]["mean"], ev[f]["accuracy"])
            for f, w in winners.items()]
    return spark.createDataFrame(
        rows, "model string, params map<string,string>, sample_rows long, train_rows long, "
              "cv_accuracy double, test_accuracy double")


def signal_best_params(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every parameter of each search winner's fitted estimator, defaults included, as text rows."""
    _, _, winners = _winners(spark, data_dir, seed, fit_fresh=False)
    rows = [(f, name, value) for f, w in winners.items() for name, value in tuning.best_params(w["model"].stages[-1])]
    return spark.createDataFrame(rows, "model string, param string, value string")


def signal_classifier_comparison(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split, search three families on a 1% training sample, refit winners, compare them on test.

    Also stores the importances and the top three features of each tree model
    next to the stored splits.
    """
    train, test, winners = _winners(spark, data_dir, seed, fit_fresh=True)
    counts = {r["split"]: r["count"] for r in train.unionByName(test).groupBy("split").count().collect()}
    ev = evaluate({f: w["scored"] for f, w in winners.items()})
    imp_rows = []
    for family in ("random_forest", "gradient_boosting"):
        imp_rows += models.feature_importances(winners[family]["model"], EVENT_FEATURES, family)
    importances = spark.createDataFrame(imp_rows, "model string, feature string, importance double")
    base = job_path(spark, "signal_comparison", splits_path(spark, data_dir, seed))
    importances.write.mode("overwrite").parquet(f"{base}/feature_importances")
    top_features(spark.read.parquet(f"{base}/feature_importances")).write.mode("overwrite").parquet(
        f"{base}/top_features")
    rows = [(f, counts.get("train", 0), counts.get("test", 0), w["seconds"], ev[f]["accuracy"],
             ev[f]["hard_label_auc"], ev[f]["roc_auc"]) for f, w in winners.items()]
    return _report(spark, rows)

