"""What the operators share: intermediate tables in the folder all executors reach, schemas, row ids."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, _parse_datatype_string

from tabulon.session import storage_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path of its own for each call, under the session's ``spark.checkpoint.dir``."""
    return f"{storage_root(spark)}/tabulon/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage: what follows neither recomputes the work nor depends on
    an executor that may be lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with_id(id_type: DataType, rest: str) -> StructType:
    """Schema of an ``id`` column followed by the columns that ``rest`` declares."""
    return StructType([StructField("id", id_type), *_parse_datatype_string(rest).fields])


def id_and_text(docs: DataFrame, id_col: str | Column, text_col: str) -> DataFrame:
    """Columns ``id`` and ``text`` (as UTF-8 bytes). The id may be a whole row, given as a struct."""
    key = docs[id_col] if isinstance(id_col, str) else id_col
    return docs.select(key.alias("id"), docs[text_col].cast("string").cast("binary").alias("text"))


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, to be carried through an operator as its id."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns])
