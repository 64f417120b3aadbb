from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import minhash
from tabulon.llm.components import connected_components
from tabulon.llm.minhash import OnePermutation, find_near_duplicates, likely_needed, link_within, settle_around_hubs
from tabulon.llm.shingles import Shingler, mix


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(pairs: list[tuple], nodes: list) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((7, i) for i in range(8, 90)), (1, 1), (2, 3), (3, 2), (2, 3), (900, 899), (899, 901)]
    got = connected_components(spark.createDataFrame([*edges, (5, None)], "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == smallest_reachable(edges, sorted({n for e in edges for n in e}))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_hashes_stand_for_shingles():
    texts = ["A b c d e f", "a  B\tc d e f g", "x", "", None, "a\x1cb é", "one two three four", "w " * 9, "b c d e f g a b c d e f"]
    sets = list(Shingler().sets([t.encode() if t is not None else None for t in texts]))
    expected = [shingle_set(t) for t in texts]
    for a, x in zip(sets, expected):
        for b, y in zip(sets, expected):
            assert len(np.intersect1d(a, b)) == len(x & y)


@pytest.mark.parametrize("size", [3, 40, 2000])
def test_signatures_agree_as_often_as_sets_are_similar(size):
    rng, minhash = np.random.default_rng(size), OnePermutation()
    agree = []
    for _ in range(300):
        both = mix(rng.integers(0, 1 << 62, size, np.uint64))
        cut = size // 3
        agree.append((minhash.signature(np.sort(both[cut:])) == minhash.signature(np.sort(both))).mean())
    assert abs(np.mean(agree) - (size - size // 3) / size) < 0.05


def test_links_do_not_depend_on_estimates(monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(OnePermutation, "signature", lambda self, hashes: rng.integers(0, 1 << 62, self.bins, np.uint64))
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(w).encode() for w in (words, words[:-5] + ["x"] * 5, words[:-20] + ["y"] * 20)]
    assert link_within(texts, [b"a", b"b", b"c"], [0, 0, 0], 5, 85) == [b"a", b"a", b"c"]


@pytest.mark.parametrize("tile_docs", [1000, 15])
def test_links_equal_brute_force(spark, tile_docs):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnop") + str(rng.randint(0, 30))
    texts: list[str | None] = [None, "", "  ", "one", "One", "two words", "a b c d"]
    for length, copies in ((40, 30), (200, 40), (90, 5), (12, 10)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, max(1, length // 60))):
                own[rng.randrange(length)] = word()
            texts.append(" ".join(own))
    texts += [" ".join(word() for _ in range(50)) for _ in range(30)]
    texts += [texts[10], texts[60], "very long " * 20_000]
    rng.shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    docs = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, set_key binary")
    got = find_near_duplicates(docs, tile_docs=tile_docs).collect()
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert {r["id"]: r["component_id"] for r in got} == smallest_reachable(pairs, list(range(len(texts))))


def test_a_large_group_is_settled_around_its_hub(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(w if i != k else f"new{k}" for i, w in enumerate(base)) for k in range(100)]
    # The last text is linked with the one before it only.
    texts += [" ".join(base[:-n] + [f"other{i}" for i in range(n)][::-1]) for n in (10, 20)]
    rng.shuffle(texts)
    compared = []
    monkeypatch.setattr(minhash, "settle_around_hubs", lambda rows, large, *rest: compared.append(large.count()) or settle_around_hubs(rows, large, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_near_duplicates(docs, tile_docs=20)
    sets = [shingle_set(t) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    assert {r["id"]: r["component_id"] for r in got.collect()} == smallest_reachable(pairs, list(range(len(texts))))
    assert compared and compared[0] >= 100


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "g"), (2, "h"), (None, "g")], "doc_id long, text string")
    assert sorted((str(r["id"]), r["component_id"]) for r in find_near_duplicates(docs).collect()) == [("1", 1), ("1", 1), ("2", 2), ("2", 2), ("None", 2)]
    assert find_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_texts_that_resemble_no_other_are_dropped_before_they_are_joined(spark, id_type):
    rows = spark.range(-20_000, 20_000).select(F.nullif("id", F.lit(0)).cast(id_type).alias("id"), F.lit(b"text").alias("text"))
    members = rows.where("id is null or id % 10 = 0").select(F.col("id").alias("first_id"))
    kept = likely_needed(rows, members)
    assert kept.columns == rows.columns and kept.join(members, kept["id"].eqNullSafe(members["first_id"])).count() == 4_000
    assert kept.count() < 4_000 + 36_000 / 10
    assert likely_needed(rows, members.limit(0)).count() == 0
