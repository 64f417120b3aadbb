"""Samples, splits and folds drawn from keyed uniform values.

Every draw is ``keyed_uniform(seed, salt, key)``: a hash of the seed, a salt
naming the purpose and a row key. Unlike ``rand(seed)``, this does not depend
on how rows are spread over tasks, so a retried task, a resized cluster or a
rerun draws exactly the same rows, and the split, the folds and the samples of
one table are independent of each other. The draws are plain filters and
projections: no shuffle.

When the DataFrame carries ``_row_key`` (added by ``read_table(...,
with_row_key=True)``) it is the default key; otherwise pass key columns that
identify a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, keyed_uniform


def _keys(df: DataFrame, key: list[str] | str | None) -> list[str]:
    if key is None:
        if ROW_KEY not in df.columns:
            raise ValueError("no key given and the DataFrame has no _row_key column")
        return [ROW_KEY]
    return [key] if isinstance(key, str) else list(key)


def draw(df: DataFrame, seed: int, salt: str, key: list[str] | str | None = None) -> Column:
    return keyed_uniform(seed, salt, *_keys(df, key))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str] | str | None = None,
                     salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    return df.where(draw(df, seed, salt, key) < F.lit(float(fraction)))


def train_test_split(df: DataFrame, seed: int, weights: tuple[float, float] = (0.7, 0.3),
                     key: list[str] | str | None = None, split_col: str = "split",
                     salt: str = "split") -> DataFrame:
    """Add ``split`` = 'train' with probability weights[0] / sum(weights), else 'test'."""
    p_train = float(weights[0]) / float(sum(weights))
    u = draw(df, seed, salt, key)
    return df.withColumn(split_col, F.when(u < F.lit(p_train), F.lit("train")).otherwise(F.lit("test")))


def stratified_sample(df: DataFrame, label: str, fractions: dict[float, float], seed: int,
                      key: list[str] | str | None = None, salt: str = "stratified") -> DataFrame:
    """Keep rows of class c with probability fractions[c]; classes without a rate are dropped."""
    rate = None
    for cls, frac in fractions.items():
        cond = F.col(label) == F.lit(cls)
        rate = F.when(cond, F.lit(float(frac))) if rate is None else rate.when(cond, F.lit(float(frac)))
    if rate is None:
        return df.limit(0)
    return df.where(draw(df, seed, salt, key) < rate)


def majority_keep_rate(df: DataFrame, label: str, majority: float = 0.0, minority: float = 1.0,
                       ratio: float = 1.5) -> float:
    """Rate q = min(1, ratio * n_minority / n_majority) from one count aggregate."""
    row = df.agg(
        F.count_if(F.col(label) == minority).alias("n1"), F.count_if(F.col(label) == majority).alias("n0")
    ).first()
    n1, n0 = int(row["n1"]), int(row["n0"])
    return 1.0 if n0 == 0 else min(1.0, ratio * n1 / n0)


def undersample_majority(df: DataFrame, label: str, seed: int, ratio: float = 1.5,
                         key: list[str] | str | None = None, majority: float = 0.0,
                         minority: float = 1.0, salt: str = "undersample") -> DataFrame:
    """Keep every minority row and each majority row with probability min(1, ratio * n1 / n0).

    The rate comes from the class counts (two numbers reach the driver), so about
    ``ratio`` majority rows remain per minority row.
    """
    q = majority_keep_rate(df, label, majority, minority, ratio)
    return stratified_sample(df, label, {minority: 1.0, majority: q}, seed, key, salt)


def assign_folds(df: DataFrame, seed: int, k: int = 3, key: list[str] | str | None = None,
                 fold_col: str = "fold", salt: str = "fold") -> DataFrame:
    """Put each row in one of ``k`` folds uniformly, independently of its values."""
    u = draw(df, seed, salt, key)
    return df.withColumn(fold_col, F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int"))
