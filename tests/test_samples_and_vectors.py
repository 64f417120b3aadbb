"""Jobs that draw rows keep what they promise about counts and membership; feature vectors hold their row's values."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tabulon.plans import claims, signal
from tabulon.schemas import CLAIMS_CATEGORIES, CLAIMS_NUMERIC, EVENT_FEATURES


def rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    """Rows with their number of copies; as text, since NaN differs from itself."""
    return Counter(repr(tuple(r)) for r in df.select(*(columns or df.columns)).collect())


def drawn(count: int, total: int, rate: float) -> bool:
    return abs(count - rate * total) <= 4 * math.sqrt(rate * (1 - rate) * total) + 1


@pytest.fixture(scope="module")
def usable_events(spark, sf001) -> list:
    table = spark.read.parquet(f"{sf001}/collisions.parquet").collect()
    values = [[r["label"], *(r[c] for c in EVENT_FEATURES)] for r in table]
    return [r for r, v in zip(table, values) if all(x is not None and not math.isnan(x) for x in v)]


@pytest.fixture(scope="module")
def flagged_claims(spark, sf001) -> DataFrame:
    return claims.claims_clean_table(spark, sf001).selectExpr("*", "if(Claim_Amount = 0, 0.0D, 1.0D) AS claim").cache()


def test_event_vectors_hold_the_features_in_order(spark, sf001, usable_events):
    expected = Counter(repr((r["event_id"], r["label"], [r[c] for c in EVENT_FEATURES])) for r in usable_events)
    assert rows(signal.signal_assemble_features(spark, sf001)) == expected


def test_event_sample_is_a_hundredth_of_all_rows(spark, sf001):
    table = rows(spark.read.parquet(f"{sf001}/collisions.parquet"))
    sample = rows(signal.signal_bernoulli_sample(spark, sf001))
    assert sample <= table
    assert drawn(sample.total(), table.total(), 0.01)


def test_folds_hold_each_usable_row_once(spark, sf001, usable_events, flagged_claims):
    for folds, key, expected in (
        (signal.signal_assign_folds(spark, sf001), ["event_id", "label"], Counter(repr((r["event_id"], r["label"])) for r in usable_events)),
        (claims.claims_assign_folds(spark, sf001), ["Row_ID", "Claim_Amount"], rows(flagged_claims, ["Row_ID", "Claim_Amount"])),
    ):
        assert rows(folds, key) == expected
        sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
        assert sorted(sizes) == [0, 1, 2]
        assert all(drawn(n, expected.total(), 1 / 3) for n in sizes.values())


def test_stored_splits_hold_each_usable_row_once(spark, sf001, usable_events, flagged_claims):
    for job, expected in ((signal.signal_stage_splits, Counter(repr(tuple(r)) for r in usable_events)), (claims.claims_stage_splits, rows(flagged_claims))):
        split = job(spark, sf001)
        assert rows(split.drop("split")) == expected
        assert drawn(split.where("split = 'train'").count(), expected.total(), 0.7)
        assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "test"}
        assert rows(job(spark, sf001)) == rows(split)


def test_claim_samples_keep_all_claims(spark, sf001, flagged_claims):
    paid, unpaid = rows(flagged_claims.where("claim = 1")), rows(flagged_claims.where("claim = 0"))
    for job, rate in ((claims.claims_stratified_sample, 0.011), (claims.claims_undersample, min(1, 1.5 * paid.total() / unpaid.total()))):
        sample = job(spark, sf001)
        assert rows(sample.where("claim = 1")) == paid
        kept = rows(sample.where("claim = 0"))
        assert kept <= unpaid
        assert drawn(kept.total(), unpaid.total(), rate)


def test_only_the_training_split_is_balanced(spark, sf001):
    split, balanced = claims.claims_stage_splits(spark, sf001), claims.claims_balanced_training_set(spark, sf001)
    for part in ("split = 'test'", "split = 'train' AND claim = 1"):
        assert rows(balanced.where(part)) == rows(split.where(part), balanced.columns)
    paid, unpaid = (split.where(f"split = 'train' AND claim = {c}").count() for c in (1, 0))
    kept = rows(balanced.where("split = 'train' AND claim = 0"))
    assert kept <= rows(split.where("split = 'train' AND claim = 0"), balanced.columns)
    assert drawn(kept.total(), unpaid, min(1, 1.5 * paid / unpaid))


def test_preparation_reports_both_splits(spark, sf001, flagged_claims):
    report = {(r["split"], r["claim"]): r for r in claims.claims_preparation(spark, sf001).collect()}
    of = lambda claim: sum(r["rows"] for (_, c), r in report.items() if c == claim)
    assert of(1.0) == flagged_claims.where("claim = 1").count()
    assert drawn(of(0.0), flagged_claims.where("claim = 0").count(), 0.011)
    for split, rate in (("train", 0.7), ("test", 0.3)):
        parts = [r for (s, _), r in report.items() if s == split]
        total = sum(r["rows"] for r in parts)
        assert drawn(total, of(0.0) + of(1.0), rate)
        assert all(math.isclose(r["share"], r["rows"] / total) for r in parts)


def test_claim_vectors_hold_categories_then_ratings(spark, sf001, flagged_claims):
    index: dict[str, dict[str, int]] = {c: {} for c in CLAIMS_CATEGORIES}
    for r in claims.claims_index_categories(spark, sf001).collect():
        index[r["column_name"]][r["level"]] = r["idx"]
    linear, trees = Counter(), Counter()
    for r in flagged_claims.collect():
        places = [index[c][r[c]] for c in CLAIMS_CATEGORIES]
        ratings = [r[c] for c in CLAIMS_NUMERIC]
        slots = [float(i == place) for c, place in zip(CLAIMS_CATEGORIES, places) for i in range(len(index[c]) - 1)]
        linear[repr((r["Row_ID"], r["Claim_Amount"], slots + ratings))] += 1
        trees[repr((r["Row_ID"], r["claim"], [float(p) for p in places] + ratings))] += 1
    assert rows(claims.claims_feature_vectors(spark, sf001)) == linear
    assert rows(claims.claims_tree_feature_vectors(spark, sf001)) == trees


def test_search_candidates_are_full_products(spark, sf001):
    found = [(r["grid"], tuple(sorted(r["params"].items()))) for r in signal.tuning_grid_candidates(spark, sf001).collect()]
    assert len(found) == len(set(found))
    assert Counter(grid for grid, _ in found) == {"signal_forest": 243, "signal_boosting": 81, "signal_network": 16, "claims_boosting": 81}
