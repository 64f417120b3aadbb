"""Reports on the final event classifiers: how many rows they need, and which features they rely on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, keyed_uniform
from tabulon.operators import metrics, models, sampling
from tabulon.plans.signal import DEFAULT_SEED, FAMILIES, FINAL_PARAMS, evaluate, fit_prepared, fitted_model, train_test
from tabulon.schemas import EVENT_FEATURES, EVENT_ID, EVENT_LABEL

CURVE_PERCENTS = [1, 3, 10, 30, 100]


def signal_learning_curve(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit time and accuracy of each final classifier on 1, 3, 10, 30 and 100 percent of the training rows.

    A row has one draw for all samples, so each holds the smaller ones. A sample without both
    labels is not fitted, and its metrics are NULL.
    """
    train, test = train_test(spark, data_dir, seed)
    rows = []
    for percent in CURVE_PERCENTS:
        # Draws lie below 1, so the last sample holds every row.
        sample = models.prepare_training(models.binary_label(sampling.bernoulli_sample(train, percent / 100, seed, salt="learning_curve"), EVENT_LABEL))
        labels = {r[EVENT_LABEL]: r["count"] for r in sample.groupBy(EVENT_LABEL).count().collect()}
        if len(labels) < 2:
            rows += [(family, percent, sum(labels.values()), None, None, None, None) for family in FAMILIES]
        else:
            fits = {family: fit_prepared(family, sample, seed, FINAL_PARAMS[family]) for family in FAMILIES}
            score = lambda part: {family: models.score_binary(model, part, [EVENT_ID, EVENT_LABEL]) for family, (model, _) in fits.items()}
            fitted = None
            for family, scored in score(sample).items():
                part = scored.withColumn("model", F.lit(family))
                fitted = part if fitted is None else fitted.union(part)
            on_train = {r["model"]: r["accuracy"] for r in metrics.classification_summary(fitted, EVENT_LABEL, by="model").collect()}
            on_test = evaluate(score(test))
            for family, (_, seconds) in fits.items():
                found = on_test.get(family, {})
                rows.append((family, percent, sum(labels.values()), seconds, on_train[family], found.get("accuracy"), found.get("roc_auc")))
        sample.unpersist()
    return spark.createDataFrame(rows, "model string, train_percent int, train_rows long, fit_seconds double, "
                                       "train_accuracy double, test_accuracy double, roc_auc double")


def with_donors(df: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """Add ``_donor``: the values of ``columns`` in another row, each row giving to exactly one.

    Rows stand in a random circle and take from their neighbour, so one join shuffles any number of columns.
    """
    circle = df.withColumns({"_draw": keyed_uniform(seed, "shuffle", ROW_KEY), "_one": F.lit(1).cast("long")})
    placed = metrics.running_sums(circle, [], ["_draw", ROW_KEY], {"_one": "_place"}).drop("_one", "_draw")
    rows = placed.count()
    donors = placed.select((F.col("_place") % max(rows, 1) + 1).alias("_place"), F.struct(*columns).alias("_donor"))
    return placed.join(donors, "_place").drop("_place")


def signal_permutation_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """What each final classifier loses on the test rows when one feature's values are shuffled among them.

    Every row is scored as it is and once for each feature with that value taken from its donor.
    """
    _, test = train_test(spark, data_dir, seed)
    shuffled = F.explode(F.array(F.lit(""), *[F.lit(f) for f in EVENT_FEATURES])).alias("feature")
    variants = with_donors(test.select(EVENT_LABEL, ROW_KEY, *EVENT_FEATURES), EVENT_FEATURES, seed).select("*", shuffled).select(
        EVENT_LABEL, "feature", *[F.when(F.col("feature") == f, F.col(f"_donor.{f}")).otherwise(F.col(f)).alias(f) for f in EVENT_FEATURES])
    scored = None
    for family in FAMILIES:
        model = fitted_model(spark, data_dir, seed, family, FINAL_PARAMS[family])
        part = models.score_binary(model, variants, [F.lit(family).alias("model"), "feature", EVENT_LABEL])
        scored = part if scored is None else scored.union(part)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    by = ["model", "feature"]
    areas = metrics.rank_auc(scored, "probability", EVENT_LABEL, by=by).select(*by, "auc")
    quality = metrics.classification_summary(scored, EVENT_LABEL, by=by).join(areas, by).select(*by, "accuracy", "auc")
    found = quality.collect()  # a row for each model and feature
    scored.unpersist()
    whole = {r["model"]: r for r in found if not r["feature"]}
    drop = lambda before, after: None if after is None else before - after
    drops = [(r["model"], r["feature"], drop(whole[r["model"]]["accuracy"], r["accuracy"]), drop(whole[r["model"]]["auc"], r["auc"]))
             for r in found if r["feature"]]
    worst_first = Window.partitionBy("model").orderBy(F.desc("accuracy_drop"), "feature")
    return spark.createDataFrame(drops, "model string, feature string, accuracy_drop double, auc_drop double").withColumn(
        "rank", F.row_number().over(worst_first))
