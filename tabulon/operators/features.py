"""Category indexing, one-hot encoding and feature assembly with MLlib stages.

Three feature shapes are used:

* numeric only: ``VectorAssembler`` over numeric columns;
* tree features: category indices (most frequent level first) followed by the
  numeric columns; unseen levels get one extra index;
* linear features: one-hot blocks with the last level dropped, followed by the
  numeric columns; an unseen level is encoded like the dropped level (all
  zeros), so it contributes nothing to a linear model.

Encoders are fitted on training rows only. The level dictionaries are the only
fitted state; they are as large as the number of levels, not the number of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDX = "_idx"
TREE_IDX = "_tidx"
LVL = "_lvl"
OHE = "_ohe"


def index_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Level dictionary: one row per (column, level) with its row count and index.

    Index 0 is the most frequent level, then by descending count, ties by level in
    code-point order (Spark compares strings by their UTF-8 bytes). Counting is a
    grouped aggregate that combines map-side; the ranking runs over the distinct
    levels only.
    """
    long = df.select([F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "level")
    counts = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("level").asc())
    return counts.select(
        "column_name", "level", F.col("rows").cast("long"), (F.row_number().over(w) - 1).cast("int").alias("idx")
    )


def index_categories(cols: list[str], unseen: str = "error", suffix: str = IDX) -> StringIndexer:
    """Estimator mapping each category column to indices, most frequent first, ties alphabetical.

    ``unseen='keep'`` gives a level never seen in fitting the index ``k`` (one past
    the last); ``'error'`` fails on it.
    """
    return StringIndexer(
        inputCols=cols, outputCols=[c + suffix for c in cols], handleInvalid=unseen, stringOrderType="frequencyDesc"
    )


def assemble_features(cols: list[str], out: str = "features") -> VectorAssembler:
    """Concatenate scalar and vector columns, in the given order, into one vector."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error")


def tree_features(categories: list[str], numeric: list[str], out: str = "features",
                  suffix: str = TREE_IDX) -> Pipeline:
    """Pipeline: category indices (unseen levels kept) then numeric columns.

    The assembled vector carries nominal metadata, so tree learners split the
    indices as categories.
    """
    return Pipeline(stages=[index_categories(categories, unseen="keep", suffix=suffix),
                            assemble_features([c + suffix for c in categories] + numeric, out)])


def fit_linear_features(train: DataFrame, categories: list[str], numeric: list[str],
                        out: str = "features") -> PipelineModel:
    """Fit one-hot linear features on ``train``: k - 1 slots per category, then numeric columns.

    Stages: indexer (unseen kept as index k) -> clamp index k to k - 1, the dropped
    level -> one-hot with the last level dropped -> assembler. The one-hot sizes
    come from the fitted dictionaries, not from another pass over the data.
    """
    indexer = index_categories(categories, unseen="keep").fit(train)
    sizes = [len(labels) for labels in indexer.labelsArray]
    clamp = SQLTransformer(
        statement="SELECT *, "
        + ", ".join(f"least(`{c}{IDX}`, {max(k - 1, 0)}D) AS `{c}{LVL}`" for c, k in zip(categories, sizes))
        + " FROM __THIS__"
    )
    spark = train.sparkSession
    # One row holding the largest index of each column fixes the encoder's sizes (k levels).
    top = spark.createDataFrame([tuple(float(max(k - 1, 0)) for k in sizes)], [c + LVL for c in categories])
    encoder = OneHotEncoder(
        inputCols=[c + LVL for c in categories], outputCols=[c + OHE for c in categories], dropLast=True
    ).fit(top)
    assembler = assemble_features([c + OHE for c in categories] + numeric, out)
    return PipelineModel(stages=[indexer, clamp, encoder, assembler])


def indexer_of(model: PipelineModel) -> StringIndexerModel:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return stage
    raise ValueError("no fitted category indexer in this model")


def linear_slot_names(model: PipelineModel, categories: list[str], numeric: list[str]) -> list[str]:
    """Name of each slot of the linear feature vector: 'COLUMN=LEVEL' for one-hot slots."""
    indexer = indexer_of(model)
    names = []
    for c, labels in zip(categories, indexer.labelsArray):
        names += [f"{c}={lvl}" for lvl in labels[: max(len(labels) - 1, 0)]]
    return names + list(numeric)
