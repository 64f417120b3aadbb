"""Reports on fitted models keep the laws that tie their columns together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tabulon.plans import claims, claims_reports, renewals, signal


@pytest.mark.parametrize("rows", [0, 3, 10, 57, 400])
def test_equal_groups_follow_the_order(spark, rows):
    table = spark.range(rows).select(F.pmod(F.xxhash64("id"), F.lit(20)).alias("p"), "id")
    got = claims_reports.equal_groups(table, ["p", "id"], 10, "g").orderBy("p", "id").collect()
    sizes = [len(range(k, rows, 10)) for k in range(10)]
    assert [r["g"] for r in got] == [k + 1 for k, n in enumerate(sizes) for _ in range(n)]


def test_calibration_and_corrected_forecast(spark, sf001):
    rows = claims_reports.claims_two_part_calibration(spark, sf001).orderBy("decile").collect()
    tests = claims.claims_balanced_training_set(spark, sf001).where("split = 'test'")
    assert sum(r["rows"] for r in rows) == tests.count() and max(r["rows"] for r in rows) - min(r["rows"] for r in rows) <= 1
    assert all(a["mean_probability"] <= b["mean_probability"] for a, b in zip(rows, rows[1:]))
    totals = {r["forecast"]: r for r in claims_reports.claims_corrected_forecast(spark, sf001).collect()}
    assert len({(r["test_rows"], r["paid"]) for r in totals.values()}) == 1
    assert 0 < totals["corrected"]["predicted"] <= totals["weighted"]["predicted"]
    assert abs(totals["gated"]["predicted"] - sum(r["rows"] * r["mean_predicted"] for r in rows)) < 1e-6 * totals["gated"]["predicted"]


def test_backtest_never_sees_the_year_it_predicts(spark, sf001, tmp_path):
    report = claims_reports.claims_year_ahead_backtest(spark, sf001).collect()
    assert {(r["calendar_year"], r["model"]) for r in report} == {(y, m) for y in (2017, 2018) for m in ("zero", "ridge", "two_part")}
    assert all(r["mse"] >= r["mae"] ** 2 and (r["model"] != "zero" or r["predicted"] == 0) for r in report)
    # The same claims, with other amounts in the last year: its predictions must not move.
    changed = F.when(F.col("Calendar_Year") == 2018, F.col("Claim_Amount") + 1000).otherwise(F.col("Claim_Amount"))
    spark.read.parquet(f"{sf001}/vehicle_claims.parquet").withColumn("Claim_Amount", changed).coalesce(1).write.parquet(f"{tmp_path}/vehicle_claims.parquet")
    again = {(r["calendar_year"], r["model"]): r for r in claims_reports.claims_year_ahead_backtest(spark, str(tmp_path)).collect()}
    for r in report:
        other = again[r["calendar_year"], r["model"]]
        assert abs(other["predicted"] - r["predicted"]) <= 1e-6 * max(r["predicted"], 1)
        assert (other["paid"] > r["paid"]) == (r["calendar_year"] == 2018)


def test_household_forecast_adds_up(spark, sf001):
    rows = renewals.renewals_household_forecast(spark, sf001).collect()
    once = spark.read.parquet(f"{sf001}/vehicle_renewals.parquet").dropDuplicates(["Row_ID"])
    assert sum(r["vehicles"] for r in rows) == once.count() and len({r["household_id"] for r in rows}) == len(rows)
    scored = renewals.renewals_scoring(spark, sf001).dropDuplicates(["Row_ID"]).agg(F.count("*"), F.sum("prediction")).first()
    assert sum(r["scored_vehicles"] for r in rows) == scored[0]
    assert abs(sum(r["forecast"] or 0 for r in rows) - scored[1]) < 1e-6 * scored[1]
    assert all((r["forecast"] is None) == (r["scored_vehicles"] == 0) for r in rows)


def test_selection_cuts_agree_with_the_scores(spark, sf001):
    rows = {(r["model"], r["cut_percent"]): r for r in signal.signal_selection_cuts(spark, sf001).collect()}
    assert len(rows) == 303
    scored = signal.signal_forest_fit(spark, sf001).collect()
    for cut in range(101):
        kept = [r["label"] for r in scored if r["probability"] > cut / 100]
        found = rows["random_forest", cut]
        assert (found["signal_kept"], found["background_kept"]) == (kept.count(1.0), kept.count(0.0))
        assert found["purity"] == (kept.count(1.0) / len(kept) if kept else None)
