"""Column expressions shared by the operators."""

from tabulon.functions.columns import (
    format_value,
    is_missing,
    is_nan_or_null,
    keyed_uniform,
    nonzero_flag,
    row_key,
    valid_double,
)

__all__ = [
    "format_value",
    "is_missing",
    "is_nan_or_null",
    "keyed_uniform",
    "nonzero_flag",
    "row_key",
    "valid_double",
]
