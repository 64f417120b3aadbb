from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tabulon.llm.language_model import dealt, fit_language_model, score_likelihood, window_counts, windows


def by_hand(text: str | None) -> list[int]:
    c = b"  " + (text or " ").encode() + b"  "
    return [int.from_bytes([c[i], c[i - 2], c[i - 1], c[i + 1], c[i + 2]]) for i in range(2, len(c) - 2)]


def test_windows_and_counts_of_odd_texts(spark):
    texts = ["Hello, wörld 12!", "", None, "a", "aa", "Hello, wörld 12!", "x\n\t" * 900_000]
    codes, starts = windows([(t or "").encode() for t in texts])
    assert codes.tolist() == [w for t in texts for w in by_hand(t)]
    assert starts.tolist() == [0, *np.cumsum([len(by_hand(t)) for t in texts])[:-1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, window int")
    assert {r["window"]: r["count"] for r in window_counts(docs).collect()} == Counter(w for t in texts for w in by_hand(t))


def test_model_prefers_text_like_its_corpus(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    prose = lambda: " ".join(rng.choices(words, k=40))
    docs = spark.createDataFrame([(i, prose()) for i in range(400)], "doc_id long, text string")
    model = fit_language_model(docs)
    assert np.allclose(np.exp(model.forward(np.array([0, 12345, (1 << 40) - 1]))[1].astype(float)).sum(axis=1), 1, atol=0.001)
    fresh = [prose() for _ in range(50)]
    mixed = ["".join(rng.sample(t, len(t))) for t in fresh]
    tests = spark.createDataFrame([*enumerate(fresh + mixed), (200, None), (201, ""), (None, "a")], "doc_id long, text string")
    got = {r["id"]: r for r in score_likelihood(tests, model).collect()}
    assert all(got[i]["perplexity"] < got[50 + i]["perplexity"] for i in range(50))
    codes = np.array(by_hand(fresh[0]))
    direct = model.forward(codes)[1][np.arange(len(codes)), codes >> 32].sum()
    assert abs(got[0]["log_likelihood"] - direct) < 0.01 * abs(direct) and got[0]["n_symbols"] == len(fresh[0])
    assert got[200][1:] == got[201][1:] == (0, 0.0, None)


def test_letters_beyond_ascii_digits_and_case_are_told_apart(spark):
    rng = random.Random(8)
    for consonants, vowels in (("бвгдклмнрст", "аеиоу"), ("BDKLMN", "aeiou"), ("13579", "02468")):
        words = ["".join(rng.choice(consonants) + rng.choice(vowels) for _ in range(rng.randint(2, 4))) for _ in range(100)]
        prose = lambda: " ".join(rng.choices(words, k=40))
        model = fit_language_model(spark.createDataFrame([(i, prose()) for i in range(200)], "doc_id long, text string"))
        fresh = [prose() for _ in range(20)]
        turned = [" ".join(w[::-1] for w in t.split(" ")) for t in fresh]
        scores = model.log_likelihoods([t.encode() for t in fresh + turned])
        assert (scores[:20] > scores[20:]).all()


def test_every_window_is_learnt_as_often_as_it_occurs():
    counts = np.array([1] * 5000 + [100_000, 7])
    learnt = np.zeros(len(counts))
    for places, weights in dealt(counts, 2, np.random.default_rng(0)):
        np.add.at(learnt, places, weights)
    assert np.allclose(learnt / learnt.sum(), counts / counts.sum(), rtol=1e-3)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_likelihood(docs, fit_language_model(docs)).count() == 0
