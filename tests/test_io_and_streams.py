"""Ingest validation, CSV round trips and stream restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from tabulon.sources.ingest import SchemaMismatch, ingest_by_name, ingest_by_position, read_csv_headerless


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tabulon-io-")


def test_ingest_by_position_rejects_wrong_types_and_writes_nothing(spark):
    folder = _fresh()
    src = os.path.join(folder, "src")
    spark.createDataFrame([(1, "x")], "id long, v string").write.parquet(src)
    declared = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])
    target = os.path.join(folder, "out")
    with pytest.raises(SchemaMismatch):
        ingest_by_position(spark, src, declared, ["id", "v"], target)
    assert not os.path.exists(target)


def test_ingest_by_name_checks_missing_and_forbidden_columns(spark):
    folder = _fresh()
    src = os.path.join(folder, "src")
    spark.createDataFrame([(2, 1.5, 0.0)], "b long, a double, extra double").write.parquet(src)
    declared = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.LongType())])
    out = ingest_by_name(spark, src, declared, os.path.join(folder, "ok"))
    assert out.columns == ["a", "b"] and out.first()["b"] == 2
    with pytest.raises(SchemaMismatch):
        ingest_by_name(spark, src, declared, os.path.join(folder, "no"), forbidden=("extra",))
    missing = T.StructType(declared.fields + [T.StructField("c", T.StringType())])
    with pytest.raises(SchemaMismatch):
        ingest_by_name(spark, src, missing, os.path.join(folder, "no2"))


def test_headerless_csv_round_trip(spark):
    folder = _fresh()
    rows = [(1, 0.5, None), (2, None, 3.25), (2, None, 3.25)]
    schema = "id long, x double, y double"
    spark.createDataFrame(rows, schema).write.csv(os.path.join(folder, "csv"))
    declared = T._parse_datatype_string(schema)
    back = read_csv_headerless(spark, os.path.join(folder, "csv"), declared)
    out = ingest_by_position(spark, os.path.join(folder, "csv"), declared, ["ID", "x value", "y-val"],
                             os.path.join(folder, "pq"), fmt="csv")
    assert out.columns == ["id", "x_value", "yval"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
