"""Reports on the claim-amount models and the portfolio: can the forecasts be trusted, and what drives claims?"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, is_nan_or_null
from tabulon.operators import metrics, models, sampling
from tabulon.plans.claims import (
    DEFAULT_SEED,
    GATE_PARAMS,
    ZERO_KEEP_RATE,
    ZERO_PER_CLAIM,
    claims,
    claims_balanced_training_set,
    claims_stage_splits,
    cleaned,
    fit_gate,
    fit_ridge,
    fit_severity,
    flagged,
    predict_ridge,
)
from tabulon.schemas import CLAIMS_FLAG, CLAIMS_ID, CLAIMS_TARGET, MISSING_SENTINELS

RATING_FACTORS = ["Calendar_Year", "Model_Year", "Blind_Make"] + [f"Cat{i}" for i in range(1, 13)] + ["OrdCat", "NVCat"]
GROUPS = 10
# Codes from coarse to fine, and how many rows at the coarser rate each rate starts from.
VEHICLE_CODES = {"make_rate": "Blind_Make", "model_rate": "Blind_Model", "submodel_rate": "Blind_Submodel"}
PRIOR_ROWS = 100


def score_population(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Test rows at population rates, scored by a gate and severity fitted on the rebalanced training split."""
    splits = claims_balanced_training_set(spark, data_dir, seed).withColumn(ROW_KEY, F.xxhash64(CLAIMS_ID))
    train, test = splits.where("split = 'train'"), splits.where("split = 'test'")
    gate, severity = fit_gate(train, seed, GATE_PARAMS)[0], fit_severity(train)[0]
    return models.two_part_predict(gate, severity, test, [
        CLAIMS_ID, CLAIMS_TARGET, CLAIMS_FLAG, vector_to_array("claim_probability")[1].alias("probability")])


def equal_groups(df: DataFrame, order: list[str], groups: int, out: str) -> DataFrame:
    """Number rows 1 to ``groups`` in the given order; sizes differ by at most one, larger groups first."""
    placed = metrics.running_sums(df.withColumn("_one", F.lit(1).cast("long")), [], order, {"_one": "_place"})
    rows = placed.count()
    size, larger = divmod(rows, groups)
    first = F.ceil(F.col("_place") / (size + 1))
    rest = larger + F.ceil((F.col("_place") - larger * (size + 1)) / max(size, 1))
    return placed.withColumn(out, F.when(F.col("_place") <= larger * (size + 1), first).otherwise(rest).cast("int")).drop("_one", "_place")


def claims_two_part_calibration(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predicted against observed amounts in ten equal groups of test rows, by rising claim probability.

    A gate trained on rebalanced rows finds claims too likely; the groups show by how much.
    """
    scored = equal_groups(score_population(spark, data_dir, seed), ["probability", CLAIMS_ID], GROUPS, "decile")
    return scored.groupBy("decile").agg(
        F.count("*").alias("rows"), F.avg("probability").alias("mean_probability"), F.avg(CLAIMS_FLAG).alias("claim_rate"),
        F.avg("prediction").alias("mean_predicted"), F.avg(CLAIMS_TARGET).alias("mean_observed"))


def claims_corrected_forecast(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Total forecasts against what was paid: gated, weighted by claim probability, and with the probability corrected.

    Training kept a zero row with probability q only, which inflates the odds of a claim by 1/q.
    """
    train = claims_stage_splits(spark, data_dir, seed).where("split = 'train'")
    q = F.lit(sampling.majority_keep_rate(train, CLAIMS_FLAG, ratio=ZERO_PER_CLAIM))
    p, s = F.col("probability"), F.col("severity_pred")
    forecasts = {"gated": F.col("prediction"), "weighted": p * s, "corrected": q * p / (q * p + 1 - p) * s}
    long = score_population(spark, data_dir, seed).select(CLAIMS_TARGET, F.inline(F.array(
        *[F.struct(F.lit(name).alias("forecast"), amount.alias("predicted")) for name, amount in forecasts.items()])))
    return _totals(long, "forecast")


def _totals(long: DataFrame, *by: str) -> DataFrame:
    """Rows, paid and predicted totals and errors of each forecast."""
    error = F.col(CLAIMS_TARGET) - F.col("predicted")
    return long.groupBy(*by).agg(
        F.count("*").alias("test_rows"), F.sum(CLAIMS_TARGET).alias("paid"), F.sum("predicted").alias("predicted"),
        F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"))


def claims_year_ahead_backtest(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well each calendar year would have been forecast from the years before it.

    Three forecasts of every row of a year: zero, the ridge regression and the two-part model. The last is
    fitted on rebalanced rows of the earlier years, the ridge on all of them.
    """
    rows = flagged(cleaned(spark, data_dir)).dropDuplicates([CLAIMS_ID]).withColumn(ROW_KEY, F.xxhash64(CLAIMS_ID))
    rows = rows.withColumn("_year", F.col("Calendar_Year").cast("int"))
    counts = {r["_year"]: r["count"] for r in rows.groupBy("_year").count().collect()}  # one row per calendar year
    report = None
    for year in sorted(counts)[1:]:
        history, test = rows.where(F.col("_year") < year), rows.where(F.col("_year") == year)
        ridge, _ = fit_ridge(history)
        kept = sampling.stratified_sample(history, CLAIMS_FLAG, {1.0: 1.0, 0.0: ZERO_KEEP_RATE}, seed)
        gate, severity = fit_gate(kept, seed, GATE_PARAMS)[0], fit_severity(kept)[0]
        scored = models.two_part_predict(gate, severity, predict_ridge(ridge, test), [CLAIMS_TARGET, "ridge_pred"])
        past = sum(n for y, n in counts.items() if y < year)
        long = scored.select(F.lit(year).alias("calendar_year"), F.lit(past).cast("long").alias("history_rows"), CLAIMS_TARGET, F.inline(F.array(
            *[F.struct(F.lit(name).alias("model"), amount.alias("predicted")) for name, amount in
              (("zero", F.lit(0.0)), ("ridge", F.col("ridge_pred")), ("two_part", F.col("prediction")))])))
        report = long if report is None else report.union(long)
    columns = "calendar_year int, model string, history_rows long, test_rows long, paid double, predicted double, mse double, mae double"
    if report is None:
        return spark.createDataFrame([], columns)
    return _totals(report, "calendar_year", "model", "history_rows").select(*[c.split()[0] for c in columns.split(", ")])


def known_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with a known amount, each ``Row_ID`` once."""
    return claims(spark, data_dir).where(~is_nan_or_null(CLAIMS_TARGET)).dropDuplicates([CLAIMS_ID])


def claims_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim frequency, average claim and cost relative to the whole portfolio for each level of each rating factor.

    NULL and the sentinel '?' together are the level NULL.
    """
    long = known_claims(spark, data_dir).select(CLAIMS_TARGET, *[F.col(c).cast("string").alias(c) for c in RATING_FACTORS]).unpivot(
        [CLAIMS_TARGET], RATING_FACTORS, "factor", "level")
    level = F.when(~F.col("level").isin(*MISSING_SENTINELS), F.col("level"))
    positive = F.when(F.col(CLAIMS_TARGET) > 0, F.col(CLAIMS_TARGET))
    levels = long.groupBy("factor", level.alias("level")).agg(
        F.count("*").alias("vehicle_years"), F.count(positive).alias("claims"), F.sum(CLAIMS_TARGET).alias("paid"), F.avg(positive).alias("average_claim"))
    # Every factor adds up to the whole portfolio, so one of them gives its mean cost.
    overall = levels.where(F.col("factor") == "Calendar_Year").agg((F.sum("paid") / F.sum("vehicle_years")).alias("mean_cost"))
    return levels.join(F.broadcast(overall)).select(
        "factor", "level", "vehicle_years", "claims", "paid", (F.col("claims") / F.col("vehicle_years")).alias("frequency"), "average_claim",
        F.try_divide(F.col("paid") / F.col("vehicle_years"), F.col("mean_cost")).alias("relativity"))


def earlier_years(known: DataFrame, keys: list[str]) -> DataFrame:
    """For each key and calendar year, the ``rows`` and ``claims`` of all earlier years of that key.

    Totals by year come first, so a window holds one row for each year, however many rows a key has.
    """
    yearly = known.groupBy(*keys, "Calendar_Year").agg(F.sum("rows").alias("_rows"), F.sum("claims").alias("_claims"))
    before = Window.partitionBy(*keys or [F.lit(0)]).orderBy("Calendar_Year").rowsBetween(Window.unboundedPreceding, -1)
    return yearly.select(*keys, "Calendar_Year", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(c) for c in ("rows", "claims")])


def claims_experience_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier claims of each row's household, and the earlier claim rate of its make, model and submodel.

    Only earlier calendar years count. A rate starts from the one a level up, as if that had been seen in 100
    rows, so rare codes stay near their parent; the code '?' takes it as it is. In the first year rates are NULL.
    """
    once, codes = claims(spark, data_dir).dropDuplicates([CLAIMS_ID]), list(VEHICLE_CODES.values())
    known = ~is_nan_or_null(CLAIMS_TARGET)
    counted = {"rows": known.cast("long"), "claims": (known & (F.col(CLAIMS_TARGET) > 0)).cast("long")}
    rows = once.select(CLAIMS_ID, "Calendar_Year", "Household_ID", *codes, *[F.coalesce(c, F.lit(0)).alias(name) for name, c in counted.items()])
    # Rates are worked out for each combination of codes and year, then joined to the rows once.
    vehicles = rows.groupBy(*codes, "Calendar_Year").agg(F.sum("rows").alias("rows"), F.sum("claims").alias("claims"))
    rates = vehicles.drop("rows", "claims").join(earlier_years(vehicles, []), "Calendar_Year").select(
        *codes, "Calendar_Year", F.try_divide("claims", "rows").alias("overall_rate"))
    parent = "overall_rate"
    for level, (rate, code) in enumerate(VEHICLE_CODES.items(), 1):
        smoothed = (F.col("claims") + PRIOR_ROWS * F.col(parent)) / (F.col("rows") + PRIOR_ROWS)
        rates = rates.join(earlier_years(vehicles, codes[:level]), [*codes[:level], "Calendar_Year"]).withColumn(
            rate, F.when(F.col(code) == "?", F.col(parent)).otherwise(smoothed)).drop("rows", "claims")
        parent = rate
    households = earlier_years(rows, ["Household_ID"]).withColumnsRenamed({"rows": "household_years", "claims": "household_claims"})
    return rows.drop("rows", "claims").join(households, ["Household_ID", "Calendar_Year"]).join(rates, [*codes, "Calendar_Year"]).select(
        CLAIMS_ID, "household_years", "household_claims", "overall_rate", *VEHICLE_CODES)
