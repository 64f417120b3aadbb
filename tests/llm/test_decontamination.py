from __future__ import annotations

import random
import re

import pytest

from tabulon.llm.decontamination import contaminated, find_benchmark_passages, words_of
from tabulon.llm.phrase_search import PhraseSearch

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text: str | None, items: list[tuple], window: int) -> tuple[int, int, list[str]]:
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for k in range(max(1, len(own) - window + 1) if own else 0):
            part = own[k : k + window]
            for start in range(len(words) - len(part) + 1):
                if words[start : start + len(part)] == part:
                    hit.update(range(start, start + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found - {None}))


def test_search_finds_every_occurrence():
    rng = random.Random(1)
    phrases = {"".join(rng.choices("ab", k=rng.randint(1, 40))).encode() for _ in range(60)}
    text = "".join(rng.choices("ab", k=3000)).encode()
    expected = sorted((i, p) for p in phrases for i in range(len(text)) if text.startswith(p, i))
    assert sorted(PhraseSearch(phrases).find(text)) == expected
    assert list(PhraseSearch([]).find(text)) == []


def test_words_follow_the_pattern():
    text = "Ünï-CODE, x_1\x00y [Z] {q} don't\t9/8 ÀB~é"
    assert [w.decode() for w in words_of(text.encode())] == split(text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_passages_equal_brute_force(spark, block_bytes):
    rng = random.Random(2)
    vocabulary = ["a", "B", "c.", "dé", "10"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(4, 12)))) for i in range(12)]
    items += [(12, "b"), (12, "dé dé"), (13, None), (14, ""), (15, "..."), (None, "c a c a c")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", "?!", "x " * 3000 + items[0][1], texts[0], items[1][1]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(docs, benchmark, window=5, block_bytes=block_bytes)
    assert {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()} == {
        i: by_brute_force(t, items, 5) for i, t in enumerate(texts)
    }


def test_empty_tables_and_share(spark):
    docs = spark.createDataFrame([(1, "one two three " * 10 + "four")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first()["n_hit"] == 0
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
    found = spark.createDataFrame([(0, 0), (100, 5), (101, 5), (20, 1)], "n_words long, n_hit long")
    assert [r[0] for r in found.select(contaminated(found)).collect()] == [False, True, False, True]
