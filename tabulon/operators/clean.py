"""Projections and filters used to clean a table.

All of these are narrow transformations: no shuffle, and Catalyst folds
consecutive projections into one. The pruning decision itself is a profile
(``operators.profile.prune_columns``); ``apply_pruning`` acts on it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import nonzero_flag as _nonzero_flag_expr
from tabulon.schemas import normalise_name


def assign_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Name columns by position; names are normalised for storage."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*[normalise_name(n) for n in names])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame, types: dict[str, str | T.DataType]) -> DataFrame:
    """Cast several columns in one projection (integer years to text categories, flags to doubles)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select([f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def nullify_sentinels(df: DataFrame, tokens: tuple[str, ...] = ("?",)) -> DataFrame:
    """A string value equal to a sentinel (whole value, case-sensitive) becomes NULL.

    Other columns and other spellings (``' ? '``, ``'??'``) are left alone.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    return df.withColumns(
        {c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)) for c in strings}
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop a row when any column in ``subset`` is NULL, or NaN for floating-point columns."""
    return df.dropna(how="any", subset=subset)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def nonzero_flag(df: DataFrame, amount: str, out: str = "claim") -> DataFrame:
    """Add ``out``: 1.0 for a non-zero amount, 0.0 for zero, NULL when the amount is unknown."""
    return df.withColumn(out, _nonzero_flag_expr(amount))


def apply_pruning(df: DataFrame, decision: DataFrame) -> DataFrame:
    """Drop the columns a pruning decision marked as not kept (the decision has one row per column)."""
    dropped = [r["column_name"] for r in decision.where(~F.col("kept")).select("column_name").collect()]
    return df.drop(*dropped)
