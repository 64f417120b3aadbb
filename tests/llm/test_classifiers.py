from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm.classifiers import calibration, labelled_sample, probability, score_documents
from tabulon.llm.quality import fit_quality, fit_quality_model
from tabulon.llm.toxicity import fit_toxicity, fit_toxicity_model, vectors

RNG = random.Random(6)
WORDS = ["".join(RNG.choices("abcdefghilmnorstu", k=RNG.randint(3, 8))) for _ in range(400)]
# Stand-ins for insults, made up for the test.
INSULTS = ["grobnik", "vlarquez", "zzumpf"]


def prose(n: int) -> list[str]:
    return RNG.choices(WORDS, k=n)


def toxic_text(insult: str) -> str:
    words = prose(RNG.randint(5, 80))
    words.insert(RNG.randrange(len(words)), insult)
    return " ".join(words)


def agreement(model, texts, labels, cut=0.5) -> float:
    return ((model.scores([t.encode() for t in texts]) >= cut) == labels).mean()


def test_quality_on_held_out_texts():
    def bad():
        return RNG.choice([" ".join(w + "###" for w in prose(30)), " ".join(w for w in prose(5) for _ in range(9)), " | ".join(prose(40))])

    make = lambda n: ([" ".join(prose(RNG.randint(5, 100))) if i % 2 else bad() for i in range(n)], np.arange(n) % 2)
    texts, labels = make(400)
    model = fit_quality([t.encode() for t in texts], labels)
    assert agreement(model, *make(300)) > 0.97
    assert 0 <= model.scores([b""])[0] <= 1


def test_toxicity_on_held_out_texts_and_changed_spellings():
    make = lambda n: ([toxic_text(RNG.choice(INSULTS)) if i % 3 == 0 else " ".join(prose(60)) for i in range(n)], np.arange(n) % 3 == 0)
    texts, labels = make(600)
    model = fit_toxicity([t.encode() for t in texts], labels.astype(int))
    assert agreement(model, *make(300), cut=0.3) > 0.97
    changed = [toxic_text(w) for w in ("GROBNIK!", "grob-nik", "vlarqxuez", "zzum.pf", "vlar.quez") for _ in range(4)]
    assert agreement(model, changed, np.ones(20, bool), cut=0.3) >= 0.75


def test_toxicity_of_words_spelled_out():
    # Insults made up for the test, with signs or blanks between all letters.
    texts = [toxic_text(INSULTS[i % 3]) if i % 3 == 0 or i % 7 == 0 else " ".join(prose(60)) for i in range(600)]
    labels = np.array([any(w in t for w in INSULTS) for t in texts])
    model = fit_toxicity([t.encode() for t in texts], labels.astype(int))
    for between in ("-", "--", " ", " * ", "\u00b7", "\u200b", "\u00a0"):
        changed = [toxic_text(between.join(w)) for w in INSULTS for _ in range(5)]
        assert agreement(model, changed, np.ones(15, bool), cut=0.3) >= 0.9
    spelled = [" ".join("".join(prose(2) + [w] + prose(2))) for w in INSULTS for _ in range(5)]
    assert agreement(model, spelled, np.ones(15, bool), cut=0.3) >= 0.8


def test_kernel_counts_gapped_subsequences():
    same, gapped, other = vectors([b"abc", b"a-b-c", b"xyz"])
    assert same @ gapped > 0 and same @ other == 0 and same @ same > same @ gapped


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_one_label_or_no_texts(fit):
    assert fit([], np.zeros(0, int)).scores([b"x", b""]).tolist() == [0.5, 0.5]
    assert fit([b"a b", b"c"], np.ones(2, int)).scores([b"x"])[0] > 0.5


def test_calibration_follows_the_labels():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 3, 4000)
    labels = (rng.random(4000) < probability(margins, 1.5, -1.0)).astype(int)
    assert calibration(margins, labels) == pytest.approx((1.5, -1.0), abs=0.25)


def test_sample_and_scores_of_odd_rows(spark):
    rows = [(i, " ".join(prose(20)), "x") for i in range(50)] + [(50, None, "x"), (51, "", "x"), (52, "w " * 200_000, "x"), (None, "a", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2, None if i % 5 else 1) for i in range(60)], "doc_id long, quality int, toxic int")
    texts, known = labelled_sample(docs, labels, "quality", 1000)
    assert len(texts) == len(known) == 54 and known.sum() == 27
    assert len(labelled_sample(docs, labels, "quality", 10, labels["doc_id"] < 50)[0]) in (10, 11)
    for model in (fit_quality_model(docs, labels), fit_toxicity_model(docs, labels)):
        scores = score_documents(docs, model)
        assert scores.count() == len(rows) and scores.where(F.col("score").between(0, 1)).count() == len(rows)
        assert score_documents(docs.limit(0), model).count() == 0
