"""Column expressions: keyed random draws, missing-value tests and value formatting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KEY = "_row_key"
_TWO_POW_53 = float(1 << 53)


def row_key(table: str) -> Column:
    """A 64-bit identity of a row of a file scan: hash of (file path from ``table`` on, row position).

    ``table`` is the name of the table's file or folder. Files in different partition
    folders may share a name, so the folders count too; where the table lies does not.

    It only exists on DataFrames read straight from files (it uses the hidden
    ``_metadata`` column). It does not depend on how the files are split into
    tasks, so draws keyed on it repeat exactly when a task is retried on another
    executor, when the cluster is resized, or when the job runs again. Copies of a
    row sit at different positions, so they draw independently.
    """
    below = F.substring_index(F.col("_metadata.file_path"), f"/{table}", -1)
    return F.xxhash64(F.concat(F.lit(table), below), F.col("_metadata.row_index"))


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) that depends only on (seed, salt, keys).

    Different salts give independent draws from the same keys (one for the split,
    one for folds, one for sampling), so draws for different purposes do not
    correlate.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def is_nan_or_null(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = F.col(c) if isinstance(c, str) else c
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_missing(c: str, dtype: T.DataType, sentinels: tuple[str, ...] = ("?",)) -> Column:
    """Missing means NULL, NaN (floating point) or a whole-value sentinel string (strings).

    The sentinel match is exact: case-sensitive, no trimming, so ``' ? '`` is a value.
    """
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        return col.isNull() | col.isin(*sentinels)
    return is_nan_or_null(col, dtype)


def valid_double(c: str) -> Column:
    """The column's value, or NULL where it is NaN, so aggregates skip NaN like NULL."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def nonzero_flag(amount: str) -> Column:
    """1.0 for a non-zero amount (negative included), 0.0 for zero, NULL for NULL."""
    a = F.col(amount)
    return F.when(a.isNull(), F.lit(None).cast("double")).when(a == 0, F.lit(0.0)).otherwise(F.lit(1.0))


def format_value(value: object) -> str:
    """Text form of a parameter value: numbers in shortest decimal form, lists comma-joined."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if value != value or value in (float("inf"), float("-inf")):
            return repr(value)
        text = format(Decimal(repr(value)), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text if text not in ("", "-0") else "0"
    if isinstance(value, (list, tuple)):
        return ",".join(format_value(v) for v in value)
    return str(value)
