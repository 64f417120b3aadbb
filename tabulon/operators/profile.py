"""Table profiles: shapes, missing values, summaries, class balance and correlations.

Every profile is a single aggregation pass over the data, which Spark runs as a
map-side partial aggregate followed by a final merge, however many columns are
profiled. The one-row result is then turned into one row per column; that last
step touches a handful of rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import is_missing, is_nan_or_null, valid_double


def _rows_from_single(agg_row_df: DataFrame, fields: list[tuple[str, list[tuple[str, str]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``fields``.

    ``fields`` is ``[(column_name, [(output_name, aggregate_alias), ...]), ...]``.
    """
    structs = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(alias).alias(out) for out, alias in parts])
        for name, parts in fields
    ]
    return agg_row_df.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, by: str | None = None) -> DataFrame:
    """Row count per value of ``by`` plus an overall row (``by`` NULL), and the column count.

    A rollup computes the groups and the total in one scan.
    """
    ncols = len(df.columns)
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.col("rows").cast("long"), F.lit(ncols).alias("columns")
        )
    out = df.rollup(by).agg(F.count(F.lit(1)).alias("rows"), F.grouping(by).cast("int").alias("_total"))
    # A rollup of no rows has no total either; this adds the missing row, or nothing to the one there is.
    none = df.sparkSession.range(1).select(F.lit(None).cast(df.schema[by].dataType).alias(by), F.lit(0).cast("long").alias("rows"), F.lit(1).alias("_total"))
    out = out.unionByName(none).groupBy(by, "_total").agg(F.sum("rows").alias("rows"))
    return out.select(
        F.when(F.col("_total") == 0, F.col(by)).alias(by), F.col("rows").cast("long"), F.lit(ncols).alias("columns")
    )


def null_counts(df: DataFrame, with_nan: bool = False) -> DataFrame:
    """NULLs per column in one pass; optionally NaNs too (NaN is not NULL and is counted apart)."""
    aggs = []
    fields = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        parts = [("null_count", f"n{i}")]
        if with_nan:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"x{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"x{i}"))
            parts.append(("nan_count", f"x{i}"))
        fields.append((f.name, parts))
    return _rows_from_single(df.agg(*aggs), fields)


def missing_profile(df: DataFrame, tokens: tuple[str, ...] = ("?",)) -> DataFrame:
    """Missing count and rate per column: NULL, NaN or a whole-value sentinel string."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(f.name, f.dataType, tokens)).alias(f"m{i}"))
        fields.append((f.name, [("missing", f"m{i}"), ("_rows", "_rows")]))
    out = _rows_from_single(df.agg(*aggs), fields)
    # An empty table has no rate: try_divide by zero rows gives NULL.
    return out.select(
        "column_name",
        F.col("missing").cast("long"),
        F.try_divide(F.col("missing").cast("double"), F.col("_rows").cast("double")).alias("missing_rate"),
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, skipping NULL and NaN.

    The columns are unpivoted to (column, value) rows and summarised by one grouped
    aggregate of five functions, which stays compact for any number of columns and
    combines map-side.
    """
    long = df.select([valid_double(c).alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    out = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return names.join(out, "column_name", "left").orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
    )


def class_balance(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Rows and share of each label value (NULL is its own value), within each ``by`` group.

    Counting is one grouped aggregate; the shares are computed over its result,
    which has one row per (group, class) and stays tiny whatever the data size.
    """
    keys = ([by] if by else []) + [label]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w)).select(
        *keys, F.col("rows").cast("long"), F.col("share").cast("double")
    )


def pairwise_correlation(df: DataFrame, pairs: list[tuple[str, str]], mirror: bool = False) -> DataFrame:
    """Pearson r for each (a, b) pair over the rows where both are neither NULL nor NaN.

    r is NULL with fewer than two such rows or when either side is constant over
    them (no division by zero). A pair (a, a) gives exactly 1 for a non-constant
    column. Each row is expanded into one (pair, x, y) row per pair, masked to
    complete pairs, and one grouped aggregate of four functions covers all pairs in
    one scan, combining map-side. ``mirror`` also emits (b, a) for each a != b.
    """
    structs = []
    for i, (a, b) in enumerate(pairs):
        ok = ~is_nan_or_null(a) & ~is_nan_or_null(b)
        structs.append(F.struct(F.lit(i).alias("_pair"), F.when(ok, F.col(a)).alias("x"),
                                F.when(ok, F.col(b)).alias("y")))
    long = df.select(F.inline(F.array(*structs)))
    agg = long.groupBy("_pair").agg(
        F.count("x").alias("n"), F.covar_samp("x", "y").alias("c"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    names = []
    for i, (a, b) in enumerate(pairs):
        names.append((i, a, b, a == b))
        if mirror and a != b:
            names.append((i, b, a, False))
    ids = df.sparkSession.createDataFrame(names, "_pair int, col_a string, col_b string, _diag boolean")
    r = F.try_divide(F.col("c"), F.col("sx") * F.col("sy"))
    # least/greatest skip NULL, so clamp rounding overshoot only where r exists.
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    diag = F.when((F.col("n") >= 2) & (F.col("sx") > 0), F.lit(1.0))
    return ids.join(agg, "_pair", "left").orderBy("_pair", "col_a").select(
        "col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("_diag"), diag).otherwise(r).cast("double").alias("r"))


def target_correlation(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """Pearson r of each column with the target, pairwise complete; the target itself is left out."""
    pairs = [(c, target) for c in cols if c != target]
    return pairwise_correlation(df, pairs).select(F.col("col_a").alias("column_name"), "n", "r")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """All ordered pairs, one row per cell, from one pass: each unordered pair is computed once and mirrored."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    return pairwise_correlation(df, pairs, mirror=True)


def rank_correlations(corr: DataFrame) -> DataFrame:
    """Rank columns by signed r, largest first, NULL last, ties by name (one row per column)."""
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column_name").asc())
    return corr.select(F.row_number().over(w).cast("int").alias("rank"), "column_name", "r")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order: a per-partition top-n, never a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _level_rows(df: DataFrame, cols: list[str], tokens: tuple[str, ...]) -> DataFrame:
    long = df.select(*cols).unpivot([], cols, "column_name", "level")
    return long.where(F.col("level").isNotNull() & ~F.col("level").isin(*tokens))


def level_counts(df: DataFrame, cols: list[str], tokens: tuple[str, ...] = ("?",)) -> DataFrame:
    """Exact number of distinct non-missing values per string column.

    Distinct values are found by one grouped aggregate on (column, value), which
    combines map-side, so a hot value costs one row per task, not one per input row.
    """
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, levels long")
    distinct = _level_rows(df, cols, tokens).groupBy("column_name", "level").agg(F.lit(1).alias("_one"))
    return distinct.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("levels"))


def approx_level_counts(
    df: DataFrame, cols: list[str], tokens: tuple[str, ...] = ("?",), rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Distinct counts by HyperLogLog (relative error ``rsd``), exact for small counts.

    One sketch pass estimates every column. Columns whose estimate is at most
    ``exact_below`` are then counted exactly, reading only those (low-cardinality)
    columns, so small counts carry no sketch error.
    """
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, levels long")
    aggs = [
        F.approx_count_distinct(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*tokens), F.col(c)), rsd).alias(f"d{i}")
        for i, c in enumerate(cols)
    ]
    est = _rows_from_single(df.agg(*aggs), [(c, [("levels", f"d{i}")]) for i, c in enumerate(cols)])
    est_rows = est.collect()  # one row per column: bounded by the schema
    small = [r["column_name"] for r in est_rows if r["levels"] <= exact_below]
    big = [(r["column_name"], int(r["levels"])) for r in est_rows if r["levels"] > exact_below]
    spark = df.sparkSession
    parts = []
    if small:
        parts.append(level_counts(df, small, tokens))
    if big:
        parts.append(spark.createDataFrame(big, "column_name string, levels long"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prune_columns(
    df: DataFrame,
    max_missing: float = 0.35,
    max_levels: int | None = 8,
    identifiers: tuple[str, ...] = (),
    keep: tuple[str, ...] = (),
    tokens: tuple[str, ...] = ("?",),
    approx: bool = False,
) -> DataFrame:
    """Decide which columns to keep: one row per column with missing_rate, levels and kept.

    A column is dropped when it is an identifier, when it is missing in more than
    ``max_missing`` of the rows, or when it is a string column with more than
    ``max_levels`` distinct non-missing values. Columns in ``keep`` (the target)
    are always kept.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    prof = missing_profile(df, tokens)
    levels = approx_level_counts(df, strings, tokens) if approx else level_counts(df, strings, tokens)
    order = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(df.columns)], "column_name string, _pos int"
    )
    joined = order.join(prof, "column_name", "left").join(levels, "column_name", "left")
    is_string = F.col("column_name").isin(*strings) if strings else F.lit(False)
    levels_col = F.when(is_string, F.coalesce(F.col("levels"), F.lit(0).cast("long")))
    too_many = F.lit(False) if max_levels is None else F.coalesce(levels_col > max_levels, F.lit(False))
    too_sparse = F.coalesce(F.col("missing_rate") > max_missing, F.lit(False))
    ident = F.col("column_name").isin(*identifiers) if identifiers else F.lit(False)
    kept_rule = ~(ident | too_sparse | too_many)
    kept = (F.col("column_name").isin(*keep) | kept_rule) if keep else kept_rule
    return joined.orderBy("_pos").select(
        "column_name", F.col("missing_rate").cast("double"), levels_col.cast("long").alias("levels"), kept.alias("kept")
    )
