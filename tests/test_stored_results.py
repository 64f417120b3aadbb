"""Stored splits and models are reused only while they are complete and their input is unchanged."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from tabulon.functions.columns import ROW_KEY
from tabulon.operators.profile import table_shape
from tabulon.session import path_exists
from tabulon.sources.staging import model_or_fit
from tabulon.sources.tables import read_table, table_version


def test_rows_in_partition_folders_have_keys_of_their_own(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 10 AS part").coalesce(1).write.partitionBy("part").parquet(f"{tmp_path}/t.parquet")
    assert read_table(spark, str(tmp_path), "t", with_row_key=True).select(ROW_KEY).distinct().count() == 1000


def test_version_follows_the_files(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/t.parquet")
    first = table_version(spark, str(tmp_path), "t")
    assert table_version(spark, str(tmp_path), "t") == first
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/t.parquet")
    assert table_version(spark, str(tmp_path), "t") != first


def test_half_saved_model_is_fitted_again(spark, tmp_path):
    fits = []

    def fit():
        fits.append(1)
        return Pipeline(stages=[VectorAssembler(inputCols=["id"], outputCol="v")]).fit(spark.range(3))

    path = f"{tmp_path}/model"
    fit().write().save(path)  # as if stopped before the marker was written
    for _ in range(2):
        assert model_or_fit(spark, path, fit).transform(spark.range(2)).count() == 2
    assert len(fits) == 2 and path_exists(spark, f"{path}/_SUCCESS")


def test_empty_table_has_an_overall_row(spark):
    rows = table_shape(spark.createDataFrame([], "year int, x int"), "year").collect()
    assert [tuple(r) for r in rows] == [(None, 0, 2)]
