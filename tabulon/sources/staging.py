"""Stored splits, tables and models that a rerun reuses instead of redrawing or refitting.

A random split must be frozen once drawn: models fitted on it, their scores and
their metrics only make sense against that one membership. ``stored_or_build``
writes a table the first time and reads it back on every later call, so a job
that stops and reruns continues from the same rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabulon.session import folders_in, is_complete, mark_complete


def new_version(path: str) -> str:
    """Where the next version of what is published at ``path`` goes. Later versions sort after earlier ones."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The last complete version published at ``path``."""
    return next((v for v in sorted(folders_in(spark, path), reverse=True) if is_complete(spark, v)), None)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and read it back.

    A version counts only once it is complete, so a job that fails leaves the earlier
    one in place, and readers never see half a table. Earlier versions are kept.
    """
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.parquet(version)


def stored_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read the table stored at ``path``; if no complete copy exists, build, store, then read it."""
    if not is_complete(spark, path):
        built = build()
        writer = built.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        # Without rows a partitioned table has no file that would tell its schema.
        df = spark.read.schema(built.schema).parquet(path)
    else:
        df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def model_or_fit(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Load the model stored at ``path``; if no complete one is stored, fit it once and store it."""
    if is_complete(spark, path):
        return PipelineModel.load(path)
    model = fit()
    save_model(spark, model, path)
    return model


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Store ``model``, replacing an earlier one. The marker comes last, so a save that was stopped does not count."""
    model.write().overwrite().save(path)
    mark_complete(spark, path)
