from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import STAGES, drop_copies


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    before = docs.count()
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns
        ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
        gone = {r["doc_id"] for r in docs.select("doc_id").collect()} - ids
        clean = [i for i, r in labels.items() if r["quality"] == 1 and r["toxic"] == 0 and i in ids | gone]
        if name in ("quality", "toxicity"):
            assert gone and sum(i in gone for i in clean) <= 0.03 * len(clean)
        docs = kept
    pieces = STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.count() < before


def test_stages_of_odd_and_empty_tables(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, id int"
    rows = [(1, None, None, None, None, None, 1), (2, "", "en", "a", 0, "x", 1), (None, "w " * 200_000, None, None, None, None, 2),
            (3, "Some ordinary words.", "en", "a", 3, "x", 3), (3, "Some ordinary words.", "en", "a", 3, "x", 3)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in STAGES:
        for table in (docs, docs.limit(0)):
            got = stage(spark, table, sf001)
            assert got.count() <= (table.count() if name != "packing" else 1000)
            assert got.columns == docs.columns or name == "packing"
    assert sorted(str(r["doc_id"]) for r in drop_copies(spark, docs, sf001).collect()) == ["1", "2", "3", "None"]


def test_run_packs_the_table(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_copies_with_four_fifths_in_common_are_dropped(spark, sf001):
    words = [f"w{i}" for i in range(64)]
    # Of 60 runs of five words each, 54 are shared: a similarity of 54 / 66, or 0.82.
    texts = [" ".join(words), " ".join(words[:58] + ["other"] * 6), " ".join(words[:50] + ["third"] * 14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_copies(spark, docs, sf001).collect()) == [0, 2]
