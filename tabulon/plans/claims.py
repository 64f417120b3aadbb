"""Jobs over the vehicle-year claims table: how much will each vehicle claim?

Flow: ingest -> profile (missing values, levels, summaries, correlations) ->
prune and clean columns -> flag non-zero amounts -> rebalance and split ->
encode categories -> ridge baseline against a two-part model (a boosted-tree
claim classifier gating a Gamma severity regression) -> errors.

Every job takes the data folder (holding ``vehicle_claims.parquet``) and a seed.
Stored splits, models, quarantines and search results go under the session's
shared checkpoint folder, keyed by the input path and seed.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, nonzero_flag, row_key
from tabulon.operators import clean, metrics, models, profile, sampling, tuning
from tabulon.operators.features import (
    IDX,
    TREE_IDX,
    fit_linear_features,
    index_categories,
    index_table,
    linear_slot_names,
    tree_features,
)
from tabulon.schemas import (
    CLAIMS_CATEGORIES,
    CLAIMS_CLEAN_COLUMNS,
    CLAIMS_FLAG,
    CLAIMS_ID,
    CLAIMS_IDENTIFIERS,
    CLAIMS_NUMERIC,
    CLAIMS_RATINGS,
    CLAIMS_REQUIRED,
    CLAIMS_SCHEMA,
    CLAIMS_TARGET,
    CLAIMS_YEAR_COLUMNS,
)
from tabulon.session import job_path
from tabulon.sources.ingest import ingest_by_name
from tabulon.sources.staging import model_or_fit, stored_or_build
from tabulon.sources.tables import csv_path, read_table, table_path, table_version

TABLE = "vehicle_claims"
DEFAULT_SEED = 42
ZERO_KEEP_RATE = 0.011
ZERO_PER_CLAIM = 1.5
MAX_MISSING = 0.35
MAX_LEVELS = 8
FOLDS = 3
# Fixed settings of the claim-occurrence classifier used as the gate.
GATE_PARAMS = {"maxDepth": 5, "maxIter": 20}
RIDGE_REG = 0.01
GAMMA_REG, GAMMA_TOL, GAMMA_MAX_ITER = 0.01, 1e-6, 100

FLAGGED_COLUMNS = CLAIMS_CLEAN_COLUMNS + [CLAIMS_FLAG]
SPLIT_COLUMNS = FLAGGED_COLUMNS + ["split"]


def claims(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    return read_table(spark, data_dir, TABLE, with_row_key)


def clean_claims(df: DataFrame) -> DataFrame:
    """The cleaned claims rows: sentinel '?' is NULL, incomplete rows dropped, years as text.

    A row is kept when none of the model columns (and Var8) is NULL or NaN after
    the sentinel is nulled; repeated rows are kept. Unusable columns are dropped.
    """
    nulled = clean.nullify_sentinels(df)
    complete = clean.drop_incomplete(nulled, CLAIMS_REQUIRED)
    typed = clean.cast_columns(complete, {c: "string" for c in CLAIMS_YEAR_COLUMNS})
    extra = [ROW_KEY] if ROW_KEY in df.columns else []
    return typed.select(*CLAIMS_CLEAN_COLUMNS, *extra)


def cleaned(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    return clean_claims(claims(spark, data_dir, with_row_key))


def flagged(df: DataFrame) -> DataFrame:
    return df.withColumn(CLAIMS_FLAG, nonzero_flag(CLAIMS_TARGET))


# ---------------------------------------------------------------- ingest, cleaning and profiles


def claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw claims export by column name and type and store it as Parquet."""
    source = table_path(data_dir, TABLE)
    return ingest_by_name(spark, source, CLAIMS_SCHEMA, job_path(spark, "claims_ingest", source))


def claims_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from ``vehicle_claims.csv``: CSV with a header, columns in any order.

    A missing column or malformed field fails the job, and the table stored before stays.
    """
    source = csv_path(data_dir, TABLE)
    return ingest_by_name(spark, source, CLAIMS_SCHEMA, job_path(spark, "claims_csv_ingest", source), fmt="csv")


def claims_nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string value exactly '?' becomes NULL; nothing else changes."""
    return clean.nullify_sentinels(claims(spark, data_dir))


def claims_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable columns dropped, sentinels nulled, incomplete rows dropped, years as categories."""
    return cleaned(spark, data_dir)


def claims_nonzero_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """claim = 1.0 for a non-zero amount, 0.0 for zero, NULL when the amount is unknown."""
    return claims(spark, data_dir).select(CLAIMS_ID, CLAIMS_TARGET, nonzero_flag(CLAIMS_TARGET).alias(CLAIMS_FLAG))


def claims_severity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a positive amount; negative amounts go to a quarantine table.

    Negative amounts are corrections, not claim sizes, so a severity model must
    not see them. They are stored with reason 'negative_amount' for review.
    """
    rows = cleaned(spark, data_dir)
    quarantine = rows.where(F.col(CLAIMS_TARGET) < 0).withColumn("reason", F.lit("negative_amount"))
    quarantine.write.mode("overwrite").parquet(
        job_path(spark, "claims_quarantine", table_path(data_dir, TABLE)))
    return rows.where(F.col(CLAIMS_TARGET) > 0)


def claims_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True NULLs per column in one pass ('?' and NaN are values here)."""
    return profile.null_counts(claims(spark, data_dir))


def claims_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and rate per column, counting NULL, NaN and the whole-value sentinel '?'."""
    return profile.missing_profile(claims(spark, data_dir))


def claims_prune_columns(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Keep/drop decision per column: identifiers, >35% missing, or >8 levels are dropped."""
    return profile.prune_columns(claims(spark, data_dir), MAX_MISSING, MAX_LEVELS,
                                 identifiers=tuple(CLAIMS_IDENTIFIERS), keep=(CLAIMS_TARGET,), approx=approx)


def claims_prune_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruning decision with sketched level counts (exact for small counts)."""
    return claims_prune_columns(spark, data_dir, approx=True)


def claims_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each rating and the amount."""
    return profile.describe_columns(claims(spark, data_dir), CLAIMS_RATINGS + [CLAIMS_TARGET])


def claims_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each rating with the amount over pairwise complete rows."""
    return profile.target_correlation(claims(spark, data_dir), CLAIMS_TARGET, CLAIMS_RATINGS)


def claims_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings ranked by signed correlation with the amount (largest first, NULL last)."""
    return profile.rank_correlations(claims_target_correlation(spark, data_dir))


def claims_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson r of the ratings and the amount, one row per ordered pair."""
    return profile.correlation_matrix(claims(spark, data_dir), CLAIMS_RATINGS + [CLAIMS_TARGET])


def claims_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar year and overall (calendar_year NULL), with the column count."""
    out = profile.table_shape(claims(spark, data_dir), "Calendar_Year")
    return out.select(F.col("Calendar_Year").alias("calendar_year"), "rows", F.col("columns").cast("int"))


def claims_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the smallest Row_ID, all columns, strings untruncated."""
    return profile.preview(claims(spark, data_dir), 5, [CLAIMS_ID])


def claims_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with and without a claim, and their share, per calendar year (unknown amounts left out)."""
    df = claims(spark, data_dir).where(F.col(CLAIMS_TARGET).isNotNull())
    df = df.select("Calendar_Year", nonzero_flag(CLAIMS_TARGET).alias(CLAIMS_FLAG))
    out = profile.class_balance(df, CLAIMS_FLAG, by="Calendar_Year")
    return out.select(F.col("Calendar_Year").alias("calendar_year"), CLAIMS_FLAG, "rows", "share")


def claims_zero_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting zero, per calendar year and overall."""
    a = F.col(CLAIMS_TARGET)
    out = cleaned(spark, data_dir).rollup("Calendar_Year").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(a * a).alias("mse"), F.avg(F.abs(a)).alias("mae"),
        F.grouping("Calendar_Year").alias("_total"))
    # One scan: the rollup's total row is the overall error. Without any rows it is missing, and added here.
    none = spark.range(1).select(F.lit(None).cast("string").alias("Calendar_Year"), F.lit(0).cast("long").alias("rows"),
                                 F.lit(None).cast("double").alias("mse"), F.lit(None).cast("double").alias("mae"), F.lit(1).alias("_total"))
    out = out.withColumn("_total", F.col("_total").cast("int"))
    out = out.unionByName(none).groupBy("Calendar_Year", "_total").agg(
        F.sum("rows").alias("rows"), F.max("mse").alias("mse"), F.max("mae").alias("mae"))
    return out.select(
        F.when(F.col("_total") == 0, F.col("Calendar_Year")).alias("calendar_year"),
        F.col("rows").cast("long"), "mse", "mae")


# ---------------------------------------------------------------- samples and splits


def claims_stratified_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every claim row and 1.1% of the zero-amount rows of the cleaned table."""
    df = flagged(cleaned(spark, data_dir, with_row_key=True))
    return sampling.stratified_sample(df, CLAIMS_FLAG, {1.0: 1.0, 0.0: ZERO_KEEP_RATE}, seed).select(*FLAGGED_COLUMNS)


def claims_undersample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every claim row and about 1.5 zero-amount rows per claim row (rate from the class counts)."""
    df = flagged(cleaned(spark, data_dir, with_row_key=True))
    return sampling.undersample_majority(df, CLAIMS_FLAG, seed, ZERO_PER_CLAIM).select(*FLAGGED_COLUMNS)


def claims_assign_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each cleaned row in one of three folds, uniformly and independently of its values."""
    df = cleaned(spark, data_dir, with_row_key=True)
    return sampling.assign_folds(df, seed, FOLDS).select(CLAIMS_ID, CLAIMS_TARGET, "fold")


def _stage_path(spark: SparkSession, data_dir: str, seed: int) -> str:
    return job_path(spark, "claims_stage_splits", table_path(data_dir, TABLE), table_version(spark, data_dir, TABLE), seed)


def claims_stage_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cleaned, flagged rows split 70/30 and stored by split; a rerun returns the stored rows."""

    def build() -> DataFrame:
        df = flagged(cleaned(spark, data_dir, with_row_key=True))
        return sampling.train_test_split(df, seed).select(*SPLIT_COLUMNS)

    return stored_or_build(spark, _stage_path(spark, data_dir, seed), build, "split", SPLIT_COLUMNS)


def claims_balanced_training_set(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split first, then undersample zero-amount rows in the training split only.

    The test split keeps population rates, so test errors describe the population
    the model will score, not the rebalanced training data.
    """
    claims_stage_splits(spark, data_dir, seed)
    path = job_path(spark, "claims_balanced", _stage_path(spark, data_dir, seed), seed)

    def build() -> DataFrame:
        path_of = _stage_path(spark, data_dir, seed)
        stored = spark.read.parquet(path_of).withColumn(ROW_KEY, row_key(path_of.rsplit("/", 1)[-1]))
        train = stored.where(F.col("split") == "train")
        test = stored.where(F.col("split") == "test")
        kept = sampling.undersample_majority(train, CLAIMS_FLAG, seed, ZERO_PER_CLAIM)
        return kept.unionByName(test).select(*SPLIT_COLUMNS)

    return stored_or_build(spark, path, build, "split", SPLIT_COLUMNS)


def _prep_path(spark: SparkSession, data_dir: str, seed: int) -> str:
    return job_path(spark, "claims_preparation", table_path(data_dir, TABLE), table_version(spark, data_dir, TABLE), seed)


def preparation_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cleaned rows, every claim and 1.1% of zero rows, then split 70/30; stored by split."""

    def build() -> DataFrame:
        df = flagged(cleaned(spark, data_dir, with_row_key=True))
        kept = sampling.stratified_sample(df, CLAIMS_FLAG, {1.0: 1.0, 0.0: ZERO_KEEP_RATE}, seed)
        return sampling.train_test_split(kept, seed).select(*SPLIT_COLUMNS)

    return stored_or_build(spark, f"{_prep_path(spark, data_dir, seed)}/splits", build, "split", SPLIT_COLUMNS)


def claims_preparation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Profile, prune, clean, flag, rebalance and split the claims; report class shares per split.

    Stored next to the splits: NULL counts before and after the sentinel is
    nulled, and the column-pruning decision.
    """
    raw = claims(spark, data_dir)
    base = _prep_path(spark, data_dir, seed)
    profile.null_counts(raw).write.mode("overwrite").parquet(f"{base}/nulls_before_sentinels")
    profile.null_counts(clean.nullify_sentinels(raw)).write.mode("overwrite").parquet(f"{base}/nulls_after_sentinels")
    claims_prune_columns(spark, data_dir).write.mode("overwrite").parquet(f"{base}/column_decision")
    splits = preparation_splits(spark, data_dir, seed)
    return profile.class_balance(splits.select("split", CLAIMS_FLAG), CLAIMS_FLAG, by="split")


def preparation_train_test(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    preparation_splits(spark, data_dir, seed)
    df = spark.read.parquet(f"{_prep_path(spark, data_dir, seed)}/splits").withColumn(ROW_KEY, row_key("splits"))
    return df.where(F.col("split") == "train"), df.where(F.col("split") == "test")


# ---------------------------------------------------------------- encodings


def claims_index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each level of the six model categories, most frequent first, ties by level."""
    return index_table(cleaned(spark, data_dir), CLAIMS_CATEGORIES)


def claims_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slot of each cleaned row's category levels (the last level has no slot)."""
    rows = cleaned(spark, data_dir)
    indexer = index_categories(CLAIMS_CATEGORIES).fit(rows)
    sizes = {c: len(labels) for c, labels in zip(CLAIMS_CATEGORIES, indexer.labelsArray)}
    indexed = indexer.transform(rows)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(sizes[c] - 1).alias("size"),
                 F.when(F.col(c + IDX) < sizes[c] - 1, F.col(c + IDX).cast("int")).alias("slot"))
        for c in CLAIMS_CATEGORIES
    ]
    return indexed.select(CLAIMS_ID, F.inline(F.array(*structs)))


def claims_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-model features per cleaned row: one-hot categories then the eleven ratings."""
    rows = cleaned(spark, data_dir)
    model = fit_linear_features(rows, CLAIMS_CATEGORIES, CLAIMS_NUMERIC)
    return model.transform(rows).select(CLAIMS_ID, CLAIMS_TARGET, vector_to_array("features").alias("features"))


def claims_tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-model features per cleaned row: six category indices then the eleven ratings."""
    rows = cleaned(spark, data_dir)
    model = tree_features(CLAIMS_CATEGORIES, CLAIMS_NUMERIC).fit(rows)
    return model.transform(rows).select(
        CLAIMS_ID, nonzero_flag(CLAIMS_TARGET).alias(CLAIMS_FLAG), vector_to_array("features").alias("features"))


def fit_ridge(train: DataFrame) -> tuple[PipelineModel, float]:
    """Ridge regression of the amount on one-hot categories and ratings; returns (model, fit seconds)."""
    start = time.perf_counter()
    feats = fit_linear_features(train, CLAIMS_CATEGORIES, CLAIMS_NUMERIC, out="linear_features")
    # The normal equations need one pass, so the rows are used as they are read.
    lr = models.ridge_regression("linear_features", CLAIMS_TARGET, RIDGE_REG, prediction="ridge_pred").fit(feats.transform(train))
    return PipelineModel(stages=feats.stages + [lr]), time.perf_counter() - start


def predict_ridge(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``ridge_pred``, without the model's encoded columns, whose names other models use too."""
    return model.transform(rows).select(*rows.columns, "ridge_pred")


def claims_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one coefficient per feature slot of the ridge fit on all cleaned rows."""
    model, _ = fit_ridge(cleaned(spark, data_dir, with_row_key=True))
    lr = model.stages[-1]
    names = linear_slot_names(model, CLAIMS_CATEGORIES, CLAIMS_NUMERIC)
    rows = [("intercept", -1, float(lr.intercept))] + [
        (n, i, float(v)) for i, (n, v) in enumerate(zip(names, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def claims_ridge_test_error(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test-split squared and absolute error of the ridge baseline fitted on the training split."""
    train, test = preparation_train_test(spark, data_dir, seed)
    model, _ = fit_ridge(train)
    err = metrics.regression_errors(model.transform(test), CLAIMS_TARGET, "ridge_pred")
    return err.select(F.lit(train.count()).cast("long").alias("train_rows"),
                      F.col("rows").cast("long").alias("test_rows"), "mse", "mae")


# ---------------------------------------------------------------- occurrence and two-part models


def _max_bins(train: DataFrame) -> int:
    """Bins must cover every category level plus the one reserved for unseen levels."""
    levels = index_table(train, CLAIMS_CATEGORIES).groupBy("column_name").count().agg(F.max("count")).first()[0]
    return max(32, int(levels or 0) + 1)


def occurrence_pipeline(seed: int, max_bins: int, params: dict | None = None, gate: bool = False):
    """Tree features + boosted-tree classifier of claim; ``gate`` names its outputs for the two-part model."""
    out = {"probabilityCol": "claim_probability", "rawPredictionCol": "claim_raw",
           "predictionCol": "claim_model_pred"} if gate else {}
    gbt = models.gradient_boosting("tree_features", CLAIMS_FLAG, seed, maxBins=max_bins)
    for name, value in {**out, **(params or {})}.items():
        gbt.set(gbt.getParam(name), value)
    feats = tree_features(CLAIMS_CATEGORIES, CLAIMS_NUMERIC, out="tree_features", suffix=TREE_IDX)
    return Pipeline(stages=feats.getStages() + [gbt])


def fit_gate(train: DataFrame, seed: int, params: dict) -> tuple[PipelineModel, float]:
    prepared = models.prepare_training(models.binary_label(train, CLAIMS_FLAG))
    try:
        return models.fit_timed(occurrence_pipeline(seed, _max_bins(prepared), params, gate=True), prepared)
    finally:
        prepared.unpersist()


def fit_severity(train: DataFrame) -> tuple[PipelineModel, float]:
    """Gamma log-link regression on positive amounts; categories indexed on all training rows."""
    start = time.perf_counter()
    feats = fit_linear_features(train, CLAIMS_CATEGORIES, CLAIMS_NUMERIC, out="linear_features")
    positive = models.prepare_training(feats.transform(train.where(F.col(CLAIMS_TARGET) > 0)))
    try:
        glr = models.gamma_regression("linear_features", CLAIMS_TARGET, GAMMA_REG, GAMMA_TOL, GAMMA_MAX_ITER,
                                      prediction="severity_pred").fit(positive)
    finally:
        positive.unpersist()
    return PipelineModel(stages=feats.stages + [glr]), time.perf_counter() - start


def two_part_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED):
    """(gate, severity) fitted once on the preparation training split and stored."""
    train, _ = preparation_train_test(spark, data_dir, seed)
    base = job_path(spark, "claims_models", _prep_path(spark, data_dir, seed), sorted(GATE_PARAMS.items()))
    gate = model_or_fit(spark, f"{base}/gate", lambda: fit_gate(train, seed, GATE_PARAMS)[0])
    severity = model_or_fit(spark, f"{base}/severity", lambda: fit_severity(train)[0])
    return gate, severity


def claims_occurrence_classifier(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Boosted trees (depth 5, 20 rounds) of non-zero claims, scored on every test row."""
    _, test = preparation_train_test(spark, data_dir, seed)
    gate, _ = two_part_models(spark, data_dir, seed)
    p1 = vector_to_array(F.col("claim_probability"))[1]
    return gate.transform(test).select(
        CLAIMS_ID, CLAIMS_FLAG, F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p1.alias("probability"))


def claims_two_part_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per test row: the gate's 0/1, the Gamma severity, and the gated prediction."""
    _, test = preparation_train_test(spark, data_dir, seed)
    gate, severity = two_part_models(spark, data_dir, seed)
    return models.two_part_predict(gate, severity, test, [CLAIMS_ID, CLAIMS_TARGET])


def occurrence_search(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> tuple[DataFrame, list[dict]]:
    """3-fold search of the occurrence classifier on the training split; stored and reused."""
    grid = tuning.claims_boosting_grid()
    path = job_path(spark, "claims_search", _prep_path(spark, data_dir, seed),
                    [sorted(tuning.params_text(c).items()) for c in grid])

    def build() -> DataFrame:
        train, _ = preparation_train_test(spark, data_dir, seed)
        data = models.prepare_training(models.binary_label(sampling.assign_folds(train, seed, FOLDS), CLAIMS_FLAG))
        try:
            pipe = occurrence_pipeline(seed, _max_bins(data))
            results = tuning.cross_validate(data, pipe, grid, CLAIMS_FLAG, "fold", FOLDS)
        finally:
            data.unpersist()
        return tuning.search_table(spark, results).withColumn("_order", F.monotonically_increasing_id())

    stored = stored_or_build(spark, path, build).orderBy("_order")
    rows = stored.collect()  # one row per grid candidate
    by_text = {tuple(sorted(tuning.params_text(c).items())): c for c in grid}
    results = [{"candidate": by_text[tuple(sorted(r["params"].items()))], "params": dict(r["params"]),
                "mean": r["mean_accuracy"], "std": r["std_accuracy"], "rank": r["rank"]} for r in rows]
    return stored.select("params", "mean_accuracy", "std_accuracy", "rank"), results


def claims_occurrence_tuning(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """3-fold search over 81 boosted-tree settings; category indices refitted inside each fold."""
    return occurrence_search(spark, data_dir, seed)[0]


def claims_occurrence_best_params(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every parameter of the search winner refitted on the whole training split, as text rows."""
    _, results = occurrence_search(spark, data_dir, seed)
    best = tuning.best_candidate(results)["candidate"]
    train, _ = preparation_train_test(spark, data_dir, seed)
    path = job_path(spark, "claims_models", _prep_path(spark, data_dir, seed), sorted(best.items()), "best")
    model = model_or_fit(spark, path, lambda: fit_gate(train, seed, best)[0])
    return spark.createDataFrame(tuning.best_params(model.stages[-1]), "param string, value string")


def claims_amount_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ridge baseline against the gated two-part model (and the ungated Gamma), by test errors.

    The occurrence search is run (or reused) and its table stored; the gate uses
    the fixed depth-5, 20-round settings.
    """
    occurrence_search(spark, data_dir, seed)
    train, test = preparation_train_test(spark, data_dir, seed)
    ridge, ridge_s = fit_ridge(train)
    gate, gate_s = fit_gate(train, seed, GATE_PARAMS)
    severity, sev_s = fit_severity(train)
    scored = models.two_part_predict(gate, severity, predict_ridge(ridge, test), [CLAIMS_TARGET, "ridge_pred"])
    long = scored.select(
        CLAIMS_TARGET,
        F.inline(F.array(
            F.struct(F.lit("ridge").alias("model"), F.col("ridge_pred").alias("p")),
            F.struct(F.lit("two_part").alias("model"), F.col("prediction").alias("p")),
            F.struct(F.lit("gamma_ungated").alias("model"), F.col("severity_pred").alias("p")),
        )))
    errs = metrics.regression_errors(long, CLAIMS_TARGET, "p", by="model")
    secs = spark.createDataFrame(
        [("ridge", ridge_s), ("two_part", gate_s + sev_s), ("gamma_ungated", sev_s)],
        "model string, fit_seconds double")
    return errs.join(secs, "model").select(
        "model", F.col("rows").cast("long").alias("test_rows"), "mse", "mae", "fit_seconds")
