from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulon.llm.cutting_stock import plan_bins
from tabulon.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece_and_nears_the_optimum(seed):
    # Full bins are cut at random, so their number is the optimum.
    rng = np.random.default_rng(seed)
    bins, histogram = 20_000, Counter()
    for _ in range(bins):
        cuts = sorted({0, 100, *rng.integers(1, 100, rng.integers(0, 6)).tolist()})
        histogram.update(b - a for a, b in zip(cuts, cuts[1:]))
    plan, held = plan_bins(histogram, 100), Counter()
    for sizes, number in plan:
        assert sum(sizes) <= 100
        for size in sizes:
            held[size] += number
    assert held == histogram
    assert bins <= sum(n for _, n in plan) <= 1.002 * bins + 100


def test_plan_of_small_histograms():
    assert plan_bins({}, 8) == []
    assert sum(n for _, n in plan_bins({8: 3}, 8)) == 3
    assert sum(n for _, n in plan_bins({1: 17}, 8)) == 3
    with pytest.raises(ValueError):
        plan_bins({9: 1}, 8)


def test_pieces_restore_every_document(spark):
    texts = [None, "", "short one", "short one", "some longer words. " * 40, *(f"word {i} " * (i % 23) for i in range(200))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, TOKENIZER, capacity=64, unit=4, keep_ids=True).collect()
    library = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
        assert [r["start"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert list(sequences) == list(range(len(sequences))) and max(sequences.values()) <= 64
    assert len(sequences) <= 1.15 * sum(sequences.values()) / 64 + 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, TOKENIZER).count() == 0
