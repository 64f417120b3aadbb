"""Jobs over next year's vehicle rows: validate them, check their levels, score them.

The scoring model is the two-part claim model of ``plans.claims`` fitted on the
claims history (stored once, reused by batch and stream scoring alike).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import is_missing
from tabulon.operators import clean, metrics, models
from tabulon.plans import claims as claims_plan
from tabulon.schemas import (
    CLAIMS_CATEGORIES,
    CLAIMS_ID,
    CLAIMS_NUMERIC,
    CLAIMS_TARGET,
    CLAIMS_YEAR_COLUMNS,
    RENEWALS_REQUIRED,
    RENEWALS_SCHEMA,
)
from tabulon.session import job_path
from tabulon.sources.ingest import ingest_by_name
from tabulon.sources.tables import read_table, table_path

TABLE = "vehicle_renewals"
DEFAULT_SEED = claims_plan.DEFAULT_SEED
SCORE_COLUMNS = [CLAIMS_ID, "claim_pred", "severity_pred", "prediction"]


def renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def renewals_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate next year's rows by name and type (no amount column allowed) and store them."""
    source = table_path(data_dir, TABLE)
    return ingest_by_name(spark, source, RENEWALS_SCHEMA, job_path(spark, "renewals_ingest", source),
                          forbidden=(CLAIMS_TARGET,))


def _category_levels(df: DataFrame) -> DataFrame:
    typed = clean.cast_columns(df.select(*CLAIMS_CATEGORIES), {c: "string" for c in CLAIMS_YEAR_COLUMNS})
    long = clean.nullify_sentinels(typed).unpivot([], CLAIMS_CATEGORIES, "column_name", "level")
    return long.where(F.col("level").isNotNull())


def renewals_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels of next year's rows that the cleaned claims history never shows.

    Both sides are reduced to distinct (column, level) pairs by map-side combining
    aggregates before the anti join, so the join input is as small as the level
    sets; Spark chooses a broadcast at run time when that side is small.
    """
    seen = claims_plan.cleaned(spark, data_dir).select(*CLAIMS_CATEGORIES).unpivot(
        [], CLAIMS_CATEGORIES, "column_name", "level").distinct()
    new = _category_levels(renewals(spark, data_dir)).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))
    return new.join(seen, ["column_name", "level"], "left_anti")


def scorable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows ready for scoring, rows to quarantine with the missing columns named).

    A row is scorable when no model input is NULL or NaN after the sentinel '?'
    is nulled. Years become text categories, as in training.
    """
    missing = [F.when(is_missing(c, df.schema[c].dataType), F.lit(c)) for c in RENEWALS_REQUIRED]
    tagged = df.withColumn("_missing", F.array_compact(F.array(*missing)))
    ok = clean.nullify_sentinels(tagged.where(F.size("_missing") == 0).drop("_missing"))
    ok = clean.cast_columns(ok, {c: "string" for c in CLAIMS_YEAR_COLUMNS})
    bad = tagged.where(F.size("_missing") > 0).select(
        *df.columns, F.col("_missing").alias("missing_columns"),
        F.concat(F.lit("missing:"), F.array_join("_missing", ",")).alias("reason"))
    return ok, bad


def score_renewals(gate, severity, rows: DataFrame) -> DataFrame:
    return models.two_part_predict(gate, severity, rows, [CLAIMS_ID]).select(*SCORE_COLUMNS)


def renewals_scoring(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score next year's vehicles with the stored two-part model; quarantine unscorable rows.

    Levels unseen in training (the new calendar year, new model years, new makes)
    are scored, never rejected. Scored rows and the quarantine are written as tables.
    """
    gate, severity = claims_plan.two_part_models(spark, data_dir, seed)
    ok, bad = scorable(renewals(spark, data_dir))
    base = job_path(spark, "renewals_scoring", table_path(data_dir, TABLE), seed)
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    score_renewals(gate, severity, ok).write.mode("overwrite").parquet(f"{base}/scored")
    return spark.read.parquet(f"{base}/scored")


def _long_features(df: DataFrame, features: list[str], kind: str, side: str) -> DataFrame:
    """Rows (feature, value, side) of each ``Row_ID`` once; missing values are NULL."""
    once = df.select(CLAIMS_ID, *features).dropDuplicates([CLAIMS_ID])
    known = [F.when(~is_missing(c, df.schema[c].dataType), F.col(c)).cast(kind).alias(c) for c in features]
    return once.select(*known).unpivot([], features, "feature", "value").withColumn("side", F.lit(side))


def renewals_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far next year's vehicles differ from the claims history in each model feature, from 0 (alike) to 1.

    For a category it is the share of rows that would have to change their level, for a
    number the largest difference between the two distribution functions.
    """
    sides = {"history": claims_plan.claims(spark, data_dir), "renewal": renewals(spark, data_dir)}

    def counted(features: list[str], kind: str) -> DataFrame:
        both = None
        for side, df in sides.items():
            part = _long_features(df, features, kind, side)
            both = part if both is None else both.union(part)
        return both.groupBy("feature", "value").agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])

    categories, numbers = counted([c for c in CLAIMS_CATEGORIES if c != "Calendar_Year"], "string"), counted(CLAIMS_NUMERIC, "double")

    def report(counts: DataFrame, apart) -> DataFrame:
        """One row per feature; ``apart`` combines the differences of shares."""
        known = counts.where("value is not null")
        rows = counts.groupBy("feature").agg(
            *[F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)).alias(f"{side}_rows") for side in sides],
            *[F.sum(side).alias(f"{side}_all") for side in sides])
        if apart is F.max:
            known = metrics.running_sums(known, ["feature"], ["value"], {side: f"{side}_upto" for side in sides}).select(
                "feature", *[F.col(f"{side}_upto").alias(side) for side in sides])
        # One row per feature, so broadcasting it is bounded.
        shares = known.join(F.broadcast(rows), "feature")
        share = lambda side: F.try_divide(F.col(side), F.col(f"{side}_rows"))
        distance = shares.groupBy("feature").agg(apart(F.abs(share("history") - share("renewal"))).alias("distance"))
        return rows.join(distance, "feature", "left").select(
            "feature", "history_rows", "renewal_rows",
            *[F.try_divide(F.col(f"{side}_all") - F.col(f"{side}_rows"), F.col(f"{side}_all")).alias(f"{side}_missing_rate") for side in sides],
            F.least(F.lit(1.0), F.col("distance")).alias("distance"))

    half_sum = lambda difference: F.sum(difference) / 2
    found = report(categories, half_sum).union(report(numbers, F.max))
    # Two empty tables still have every feature.
    names = spark.createDataFrame([(c,) for c in [c for c in CLAIMS_CATEGORIES if c != "Calendar_Year"] + CLAIMS_NUMERIC], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", *[F.coalesce(f"{side}_rows", F.lit(0)).cast("long").alias(f"{side}_rows") for side in sides],
        "history_missing_rate", "renewal_missing_rate",
        F.when((F.col("history_rows") > 0) & (F.col("renewal_rows") > 0), F.col("distance")).alias("distance"))


def renewals_household_forecast(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each renewing household's forecast for next year beside what its vehicles have cost so far."""
    gate, severity = claims_plan.two_part_models(spark, data_dir, seed)
    once = renewals(spark, data_dir).dropDuplicates([CLAIMS_ID])
    ok, _ = scorable(once)
    forecast = models.two_part_predict(gate, severity, ok, ["Household_ID"]).groupBy("Household_ID").agg(
        F.count("*").alias("scored_vehicles"), F.sum("prediction").alias("forecast"))
    amount = F.when(~F.isnan(CLAIMS_TARGET), F.col(CLAIMS_TARGET))
    past = claims_plan.claims(spark, data_dir).select(CLAIMS_ID, "Household_ID", CLAIMS_TARGET).dropDuplicates([CLAIMS_ID]).groupBy("Household_ID").agg(
        F.count("*").alias("vehicle_years"), F.count_if(amount > 0).alias("claims"), F.sum(amount).alias("paid"))
    households = once.groupBy("Household_ID").agg(F.count("*").alias("vehicles"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return households.join(forecast, "Household_ID", "left").join(past, "Household_ID", "left").select(
        F.col("Household_ID").alias("household_id"), "vehicles", none("scored_vehicles"), "forecast",
        none("vehicle_years"), none("claims"), F.coalesce("paid", F.lit(0.0)).alias("paid"))
