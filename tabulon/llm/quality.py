"""Quality of texts by naive Bayes support vectors over n-gram indicators."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.classifiers import calibration, labelled_sample, probability, score_documents, unseen_margins
from tabulon.llm.shingles import mix

FEATURE_BITS = 18
MOST_LABELLED = 4000
REPEATS = 4


def ngram_indicators(text: bytes) -> np.ndarray:
    """The distinct n-grams of a text as hashed numbers: runs of four bytes, and runs of one to four times the same word."""
    data = np.frombuffer(b" " * 3 + text.lower() + b" ", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    present = np.zeros(1 << FEATURE_BITS, bool)
    present[(grams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)] = True
    words = text.lower().split()
    run = longest = 0
    previous = None
    for word in words:
        run = run + 1 if word == previous else 1
        longest = max(longest, run)
        previous = word
    present[: min(longest, REPEATS)] = True
    return np.flatnonzero(present)


@dataclass
class NaiveBayesSvm:
    """A linear model of indicators scaled by ``ratios``; each text's scaled vector has length one."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        products, squares = self.weights * self.ratios, self.ratios**2
        return np.array([products[i].sum() / np.sqrt(squares[i].sum() + 1e-12) + self.bias for i in rows])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return probability(self.margins(map(ngram_indicators, texts)), self.slope, self.offset)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, 1 << FEATURE_BITS), smoothing)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_svm(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 15, seed: int = 0) -> NaiveBayesSvm:
    """Linear hinge-loss model by dual coordinate descent; the classes weigh the same."""
    ratios = log_count_ratios(rows, labels)
    signs, weights, bias = 2.0 * labels - 1, np.zeros(len(ratios)), 0.0
    upper = cost * len(labels) / (2 * np.bincount(labels, minlength=2).clip(1))[labels]
    values = [ratios[row] / np.sqrt((ratios[row] ** 2).sum() + 1e-12) for row in rows]
    duals, rng = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(rounds):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            new = min(max(duals[i] - gradient / 2, 0.0), upper[i])  # squared length: one, and one for the bias
            if change := new - duals[i]:
                weights[rows[i]] += change * signs[i] * values[i]
                bias += change * signs[i]
                duals[i] = new
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    return NaiveBayesSvm(ratios.astype(np.float32), weights.astype(np.float32), bias)


def fit_quality(texts: list[bytes], labels: np.ndarray) -> NaiveBayesSvm:
    """The model of all texts, calibrated on margins by models of the other texts.

    Without texts of both labels there is nothing to tell apart: every score is then the
    share of label 1, or one half without any text.
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        none = np.zeros(1 << FEATURE_BITS, np.float32)
        return NaiveBayesSvm(none, none, 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [ngram_indicators(t) for t in texts]
    model = fit_svm(rows, labels)
    pick = lambda where: [r for r, w in zip(rows, where) if w]
    unseen = unseen_margins(lambda learn, judge: fit_svm(pick(learn), labels[learn]).margins(pick(judge)), labels)
    model.slope, model.offset = calibration(model.margins(rows) if unseen is None else unseen, labels)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, use: Column | None = None, most: int = MOST_LABELLED) -> NaiveBayesSvm:
    """Fit on at most ``most`` labelled documents (columns ``doc_id`` and ``quality`` of ``labels``)."""
    return fit_quality(*labelled_sample(docs, labels, "quality", most, use))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a held-out third."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = lambda column: F.crc32(column.cast("string")) % 3 == 1
    scored = score_documents(docs, fit_quality_model(docs, labels, ~held_out(labels["doc_id"])))
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
