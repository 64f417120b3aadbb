"""Ingest raw exports with a declared schema, validate them and store them as Parquet.

Schema inference costs a full extra pass over the input (minutes on a large
gzip file), so ingest never infers. It reads the file's own schema from metadata
(Parquet footers, or the CSV header line), checks it against the declaration and
fails before writing anything when a column is missing or has another type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.schemas import normalise_name
from tabulon.sources.staging import publish


class SchemaMismatch(ValueError):
    """The export does not match the declared schema; nothing was written."""


# An unquoted empty field is NULL and "" an empty string; no field is equal to this stand-in for NULL.
CSV_OPTIONS = {"mode": "FAILFAST", "escape": '"', "nullValue": "\0", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def typed_field(column: Column, field: T.StructField) -> Column:
    """A text field as the declared type. One that does not fit fails the job instead of becoming NULL."""
    if isinstance(field.dataType, T.StringType):
        return column.alias(field.name)
    # Java reads "1d" and "1f" as numbers too.
    value = F.when(~column.rlike("[0-9.][dDfF]$"), column.try_cast(field.dataType))
    problem = F.concat(F.lit(f"column {field.name} is no {field.dataType.simpleString()}: "), column)
    return F.when(column.isNull() | value.isNotNull(), value).otherwise(F.raise_error(problem).cast(field.dataType)).alias(field.name)


def _as_text(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV without a header, typed by position from ``schema`` (no inference pass); a record is one line.

    A line with another number of fields, a blank one included, or a field that does not fit fails the job.
    """
    fields = F.from_csv("value", _as_text([f"c{i}" for i in range(len(schema))]).simpleString()[7:-1].replace(":", " "), CSV_OPTIONS)
    rows = spark.read.text(path).select(fields.alias("r"))
    return rows.select([typed_field(F.col(f"r.c{i}"), f) for i, f in enumerate(schema.fields)])


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line; columns are matched by the header names, typed by ``schema``.

    The order of columns does not matter; all files of a folder share it. Quoted fields may hold
    line breaks, so a file is read by one task.
    """
    header = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"declared columns missing from the header: {missing}")
    # enforceSchema=false compares every file's header with the first one.
    raw = spark.read.options(**CSV_OPTIONS).options(header="true", multiLine="true", enforceSchema="false").schema(_as_text(header)).csv(path)
    return raw.select([typed_field(F.col(f"`{f.name}`"), f) for f in schema.fields])


def _read_any(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def validate_by_position(actual: T.StructType, declared: T.StructType) -> None:
    """Column count and types must equal the declaration, position by position."""
    if len(actual.fields) != len(declared.fields):
        raise SchemaMismatch(
            f"expected {len(declared.fields)} columns, found {len(actual.fields)}"
        )
    for i, (a, d) in enumerate(zip(actual.fields, declared.fields)):
        if a.dataType != d.dataType:
            raise SchemaMismatch(
                f"column {i} ({a.name}) has type {a.dataType.simpleString()}, "
                f"declared {d.dataType.simpleString()}"
            )


def validate_by_name(actual: T.StructType, declared: T.StructType, forbidden: tuple[str, ...] = ()) -> None:
    """Every declared column must be present with its declared type; ``forbidden`` ones absent."""
    found = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"declared columns missing: {missing}")
    wrong = [
        f"{f.name}: {found[f.name].simpleString()} (declared {f.dataType.simpleString()})"
        for f in declared.fields
        if found[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"columns with another type: {wrong}")
    present = [c for c in forbidden if c in found]
    if present:
        raise SchemaMismatch(f"columns that must not be present: {present}")


def ingest_by_position(
    spark: SparkSession,
    source: str,
    declared: T.StructType,
    names: list[str],
    target: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate ``source`` by position, name its columns from ``names`` and store it at ``target``.

    Names are normalised (lower case, spaces to underscores, hyphens dropped).
    Values are copied unchanged. The stored table replaces earlier output once it is complete.
    """
    if fmt == "csv":
        df = read_csv_headerless(spark, source, declared)
    else:
        df = _read_any(spark, source, fmt)
        validate_by_position(df.schema, declared)
    df = df.toDF(*[normalise_name(n) for n in names])
    return publish(df, target)


def ingest_by_name(
    spark: SparkSession,
    source: str,
    declared: T.StructType,
    target: str,
    fmt: str = "parquet",
    forbidden: tuple[str, ...] = (),
) -> DataFrame:
    """Validate ``source`` by column name and type and store the declared columns at ``target``."""
    if fmt == "csv":
        df = read_csv_header(spark, source, declared)
        header = spark.read.option("header", "true").csv(source).columns
        present = [c for c in forbidden if c in header]
        if present:
            raise SchemaMismatch(f"columns that must not be present: {present}")
    else:
        df = _read_any(spark, source, fmt)
        validate_by_name(df.schema, declared, forbidden)
        df = df.select([f.name for f in declared.fields])
    return publish(df, target)
