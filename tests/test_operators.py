"""Operators on small tables built here, including odd rows (NULL, NaN, sentinels, ties)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, format_value
from tabulon.operators import clean, models, profile, sampling, tuning
from tabulon.operators.features import fit_linear_features, index_categories, index_table, linear_slot_names

NAN = float("nan")


@pytest.fixture()
def missing_df(spark):
    return spark.createDataFrame(
        [("?", 1.0), ("a", NAN), (None, 3.0), ("b", 4.0), (" ?", 6.0)], "s string, n double")


def test_null_counts_ignore_sentinels_and_nan(missing_df):
    got = {r["column_name"]: r["null_count"] for r in profile.null_counts(missing_df).collect()}
    assert got == {"s": 1, "n": 0}


def test_null_and_nan_counts_apart(missing_df):
    got = {r["column_name"]: (r["null_count"], r["nan_count"])
           for r in profile.null_counts(missing_df, with_nan=True).collect()}
    assert got == {"s": (1, 0), "n": (0, 1)}


def test_missing_profile_counts_sentinel_null_and_nan(missing_df):
    got = {r["column_name"]: (r["missing"], r["missing_rate"]) for r in profile.missing_profile(missing_df).collect()}
    assert got == {"s": (2, 0.4), "n": (1, 0.2)}


def test_missing_profile_of_empty_table_has_no_rate(spark):
    empty = spark.createDataFrame([], "s string, n double")
    rows = profile.missing_profile(empty).collect()
    assert [(r["missing"], r["missing_rate"]) for r in rows] == [(0, None), (0, None)]


def test_nullify_then_drop_incomplete_keeps_last_two(missing_df):
    out = clean.drop_incomplete(clean.nullify_sentinels(missing_df)).collect()
    assert sorted((r["s"], r["n"]) for r in out) == [(" ?", 6.0), ("b", 4.0)]


def test_nullify_is_idempotent(missing_df):
    once = clean.nullify_sentinels(missing_df)
    twice = clean.nullify_sentinels(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_index_ties_are_alphabetical(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacddd"], "v string")
    table = {r["level"]: r["idx"] for r in index_table(df, ["v"]).collect()}
    assert table == {"d": 0, "a": 1, "b": 2, "c": 3}
    model = index_categories(["v"]).fit(df)
    assert model.labelsArray[0] == ["d", "a", "b", "c"]


def test_linear_features_drop_last_level_and_zero_unseen(spark):
    df = spark.createDataFrame([(v, 1.0) for v in "bbaacddd"], "v string, x double")
    model = fit_linear_features(df, ["v"], ["x"])
    assert linear_slot_names(model, ["v"], ["x"]) == ["v=d", "v=a", "v=b", "x"]
    unseen = spark.createDataFrame([("c", 2.0), ("zz", 3.0), ("d", 4.0)], "v string, x double")
    vecs = [r["features"].toArray().tolist() for r in model.transform(unseen).orderBy("x").collect()]
    assert vecs == [[0.0, 0.0, 0.0, 2.0], [0.0, 0.0, 0.0, 3.0], [1.0, 0.0, 0.0, 4.0]]


def test_unseen_level_raises_by_default_and_is_kept_on_request(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacddd"], "v string")
    unseen = spark.createDataFrame([("zz",)], "v string")
    with pytest.raises(Exception):
        index_categories(["v"]).fit(df).transform(unseen).collect()
    kept = index_categories(["v"], unseen="keep").fit(df).transform(unseen).first()["v_idx"]
    assert kept == 4.0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "x double, k double")
    rows = profile.pairwise_correlation(df, [("x", "k"), ("x", "x"), ("k", "k")]).collect()
    got = {(r["col_a"], r["col_b"]): r["r"] for r in rows}
    assert got == {("x", "k"): None, ("x", "x"): 1.0, ("k", "k"): None}


def test_correlation_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (NAN, 1.0), (4.0, 8.5)], "a double, b double")
    row = profile.pairwise_correlation(df, [("a", "b")]).first()
    assert row["n"] == 3
    xs, ys = [1.0, 2.0, 4.0], [2.0, 4.0, 8.5]
    mx, my = sum(xs) / 3, sum(ys) / 3
    want = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert row["r"] == pytest.approx(want, rel=1e-12)


def test_nonzero_flag_keeps_unknown_amounts_unknown(spark):
    df = spark.createDataFrame([(0.0,), (12.5,), (None,), (-3.0,)], "amount double")
    assert [r["claim"] for r in clean.nonzero_flag(df, "amount").collect()] == [0.0, 1.0, None, 1.0]


def test_stratified_sample_drops_unlisted_class(spark):
    df = spark.createDataFrame([(float(i % 3), i) for i in range(300)], "label double, id long")
    out = sampling.stratified_sample(df, "label", {0.0: 1.0, 1.0: 1.0}, seed=7, key="id")
    assert {r["label"] for r in out.select("label").distinct().collect()} == {0.0, 1.0}
    assert out.count() == 200


def test_keyed_split_is_disjoint_exhaustive_and_ignores_partitioning(spark):
    base = spark.range(5000).withColumnRenamed("id", "k")
    a = sampling.train_test_split(base.repartition(3), seed=11, key="k")
    b = sampling.train_test_split(base.repartition(17), seed=11, key="k")
    got_a = {r["k"]: r["split"] for r in a.collect()}
    got_b = {r["k"]: r["split"] for r in b.collect()}
    assert got_a == got_b and len(got_a) == 5000
    n_train = sum(1 for v in got_a.values() if v == "train")
    assert abs(n_train - 3500) <= 4 * math.sqrt(0.21 * 5000) + 1


def test_folds_are_uniform(spark):
    base = spark.range(9000).withColumnRenamed("id", "k")
    counts = {r["fold"]: r["count"] for r in sampling.assign_folds(base, 3, key="k").groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    for c in counts.values():
        assert abs(c - 3000) <= 4 * math.sqrt(2 * 9000 / 9) + 1


def test_row_key_draws_split_copies_independently(spark, sf001):
    df = spark.read.parquet(f"{sf001}/collisions.parquet").withColumn(ROW_KEY, F.xxhash64(
        F.col("_metadata.file_name"), F.col("_metadata.row_index")))
    assert df.select(ROW_KEY).distinct().count() == df.count()


def test_undersample_rate_from_counts(spark):
    df = spark.createDataFrame([(1.0 if i < 100 else 0.0, i) for i in range(2100)], "claim double, id long")
    q = sampling.majority_keep_rate(df, "claim", ratio=1.5)
    assert q == pytest.approx(150 / 2000)
    out = sampling.undersample_majority(df, "claim", seed=3, key="id")
    assert out.where("claim = 1").count() == 100


def test_prune_columns_rule(spark):
    rows = [(i, "?" if i % 2 else "x", str(i % 10), "a") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, sparse string, wide string, ok string")
    got = {r["column_name"]: (r["levels"], r["kept"]) for r in
           profile.prune_columns(df, 0.35, 8, identifiers=("id",)).collect()}
    assert got == {"id": (None, False), "sparse": (1, False), "wide": (10, False), "ok": (1, True)}
    approx = {r["column_name"]: (r["levels"], r["kept"]) for r in
              profile.prune_columns(df, 0.35, 8, identifiers=("id",), approx=True).collect()}
    assert approx == got


def test_grid_sizes_and_validation():
    assert len(tuning.signal_forest_grid()) == 243
    assert len(tuning.signal_boosting_grid()) == 81
    assert len(tuning.signal_network_grid(28)) == 16
    assert len(tuning.claims_boosting_grid()) == 81
    with pytest.raises(ValueError):
        tuning.param_grid(models.gradient_boosting(), [{"numTrees": 10}])


def test_format_value():
    assert [format_value(v) for v in (10, 0.9, 1.0, 1e-06, [28, 20, 2], "all", True)] == [
        "10", "0.9", "1", "0.000001", "28,20,2", "all", "true"]
