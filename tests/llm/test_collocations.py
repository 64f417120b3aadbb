from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tabulon.llm.collocations import find_collocations, tile_counts


def plain_collocations(rows: list[tuple], longest: int, least: int) -> set[tuple]:
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p for p, n in counts.items() if len(p) > 2 and n >= least}
    found = set()
    for lang, *words in frequent:
        a, size = counts[lang, *words], len(words)
        longer = [p for p in frequent if p[0] == lang and len(p) - 1 > size and any(list(p[i : i + size]) == words for i in range(1, len(p)))]
        if any(100 * counts[p] >= 50 * a for p in longer):
            continue
        cuts = [(1000000 * a * a // (l * r), k, l, r) for k in range(1, size) for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        found.add((lang, " ".join(words), a, l, r, totals[lang], score))
    return found


@pytest.mark.parametrize("longest,ranked", [(3, 1 << 14), (3, 7), (4, 3), (2, 1)])
def test_phrases_equal_a_plain_count(spark, longest, ranked):
    rng = np.random.default_rng(3)
    words = ["New", "york", "City", "the", "Ünter", "ÜNTER", "a", "b c", "\x00", "日本", "of"]
    text = lambda size: "".join(rng.choice(words, p=np.r_[0.2, 0.2, 0.1, np.full(8, 0.0625)]) + rng.choice([" ", "  ", "\t", ", ", "\r\n", "! "], p=[0.6, 0.1, 0.1, 0.1, 0.05, 0.05]) for _ in range(size))
    rows = [(lang, text(size)) for lang in ("en", "de", None) for size in (0, 1, 2, 30, 400, 900)]
    rows += [("en", None), ("fr", "new york " * 9), ("fr", "."), ("x y", "a a a a a a a a a a a a")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    got = [tuple(r) for r in find_collocations(docs, longest=longest, ranked=ranked).collect()]
    assert len(got) == len(set(got)) > 20
    assert set(got) == plain_collocations(rows, longest, 10)


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(4)
    first, second = (np.minimum(rng.geometric(0.05, size=5000), 60) for _ in range(2))
    i, j, times = tile_counts(first, second, tile=16)
    assert dict(zip(zip(i.tolist(), j.tolist()), times.tolist())) == Counter(zip(first.tolist(), second.tolist()))


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
