"""How likely texts are under a masked byte model of the whole corpus.

Every byte is predicted from the two before and the two after it. The corpus is reduced to
exact counts of such windows. These stay distributed, and a small network learns from all
of them: each task trains a copy on its share, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.frames import id_and_text, schema_with_id, stored

SIDE = 2
PLACES = [p for p in range(2 * SIDE + 1) if p != SIDE]
MARGIN = b" " * SIDE
GROUP_BYTES = 4 << 20
MOST_HELD = 1 << 22
SHARE_WINDOWS = 1 << 17
HIDDEN, BATCH, ROUNDS, LEAST_STEPS = 64, 1024, 3, 500


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One number per byte, made of the byte itself and then its neighbours from left to right; and where each text starts.

    Texts are set in blanks. An empty text is one blank.
    """
    texts = [t or b" " for t in texts]
    line = np.frombuffer(MARGIN + MARGIN.join(texts) + MARGIN, np.uint8)
    size = len(line) - 2 * SIDE
    codes = line[SIDE : SIDE + size].astype(np.int64)
    for place in PLACES:
        codes <<= 8
        codes |= line[place : place + size]
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + SIDE)[:-1]])
    between = np.ones(size, bool)
    between[(starts[1:, None] - np.arange(1, SIDE + 1)).ravel()] = False
    return codes[between], np.concatenate([[0], np.cumsum(lengths)[:-1]])


def groups(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    group, held = [], 0
    for text in texts:
        group.append(text or b"")
        held += len(group[-1])
        if held > GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def window_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``window`` and ``count`` over all bytes of all texts. Tasks add up their own before anything is shuffled."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(where, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda part: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in part], ["window", "count"])
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for group in groups(batch.column(1).to_pylist()):
                parts.append(np.unique(windows(group)[0], return_counts=True))
                if sum(len(codes) for codes, _ in parts) > MOST_HELD:
                    parts = [merge(parts)]
                    if len(parts[0][0]) > MOST_HELD // 2:
                        yield batch_of(parts.pop())
        if parts:
            yield batch_of(merge(parts))

    rows = id_and_text(docs, F.lit(0), text_col)
    return rows.mapInArrow(count, "window long, count long").groupBy("window").agg(F.sum("count").alias("count"))


@dataclass
class WindowNetwork:
    """A byte from those around it: one hidden layer over the neighbours, and a soft maximum over all 256 bytes."""

    neighbours: np.ndarray  # place, byte, hidden unit
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, hidden: int = HIDDEN, seed: int = 0) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return cls(small(len(PLACES), 256, hidden), np.zeros(hidden, np.float32), small(hidden, 256), np.zeros(256, np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in astuple(self)])

    def filled(self, flat: np.ndarray) -> WindowNetwork:
        """A network of this shape with the weights of ``flat``."""
        shapes = [w.shape for w in astuple(self)]
        parts = np.split(flat.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return WindowNetwork(*[part.reshape(shape) for part, shape in zip(parts, shapes)])

    @staticmethod
    def split(codes: np.ndarray) -> list[np.ndarray]:
        """The neighbours from left to right."""
        return [(codes >> 8 * k & 255).astype(np.uint8) for k in reversed(range(len(PLACES)))]

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and log-probabilities of all bytes in the middle of each window."""
        hidden = self.hidden_bias + self.neighbours[0][(places := self.split(codes))[0]]
        for weights, place in zip(self.neighbours[1:], places[1:]):
            hidden += weights[place]
        np.tanh(hidden, out=hidden)
        logits = hidden @ self.output + self.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return hidden, logits

    def log_likelihoods(self, texts: list[bytes]) -> np.ndarray:
        """Sum over the bytes of each text. Windows that occur again are worked out once."""
        codes, starts = windows(texts)
        distinct, where = np.unique(codes, return_inverse=True)
        logs = np.empty(len(distinct))
        for start in range(0, len(distinct), BATCH):
            some = distinct[start : start + BATCH]
            logs[start : start + BATCH] = self.forward(some)[1][np.arange(len(some)), some >> 8 * len(PLACES)]
        return np.add.reduceat(logs[where], starts)


def dealt(counts: np.ndarray, passes: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of (places in ``counts``, weights) in which every window has its count as weight in each pass.

    Very frequent windows are dealt several times with a part of their weight, so that none rules a batch.
    """
    times = np.ceil(counts / counts.mean()).astype(np.int64)
    places = np.repeat(np.arange(len(counts)), times)
    weights = (counts / times)[places]
    weights = (weights / (weights.mean() * min(BATCH, len(weights)))).astype(np.float32)
    for _ in range(passes):
        order = rng.permutation(len(places))
        for start in range(0, len(order), BATCH):
            some = order[start : start + BATCH]
            yield places[some], weights[some]


def train(network: WindowNetwork, codes: np.ndarray, counts: np.ndarray, passes: int = 1, begun: float = 0.0, ended: float = 1.0) -> WindowNetwork:
    """Adam from the weights of ``network`` on. ``begun`` and ``ended`` are shares of the whole training, over which steps get smaller."""
    weights = astuple(network)
    network = WindowNetwork(*weights)
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    batches = list(dealt(counts, passes, np.random.default_rng(len(codes))))
    for step, (drawn, shares) in enumerate(batches, 1):
        some = codes[drawn]
        layer, error = network.forward(some)
        np.exp(error, out=error)
        error[np.arange(len(some)), some >> 8 * len(PLACES)] -= 1
        error *= shares[:, None]
        back = (error @ network.output.T) * (1 - layer**2)
        inputs = np.zeros_like(network.neighbours)
        for slope, place in zip(inputs, network.split(some)):
            by_byte = np.argsort(place, kind="stable")
            first = np.flatnonzero(np.diff(place[by_byte].astype(int), prepend=-1))
            slope[place[by_byte[first]]] = np.add.reduceat(back[by_byte], first, axis=0)
        rate = 0.01 * (1 - begun - (ended - begun) * step / (len(batches) + 1))
        for weight, mean, square, slope in zip(weights, means, squares, (inputs, back.sum(axis=0), layer.T @ error, error.sum(axis=0))):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= rate / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def fit_language_model(docs: DataFrame, text_col: str = "text") -> WindowNetwork:
    """A network trained on the windows of ``docs``.

    The number of shares grows with the number of distinct windows. Copies of the network
    are added up in tasks first, so the Spark driver receives about the square root of that many.
    """
    spark = docs.sparkSession
    counted = stored(window_counts(docs, text_col), "windows")
    network, distinct = WindowNetwork.untrained(), counted.count()
    if not distinct:
        return network
    shares = -(-distinct // SHARE_WINDOWS)
    passes = int(np.ceil(LEAST_STEPS / max(1, distinct / shares / BATCH)))
    branches = int(np.ceil(np.sqrt(shares)))
    kinds = "branch int, total double, weights binary"

    def row(branch: int, total: float, flat: np.ndarray) -> pa.Table:
        return pa.table({"branch": pa.array([branch], pa.int32()), "total": [total], "weights": pa.array([flat.astype(np.float64).tobytes()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        flat = sum(np.frombuffer(w.as_py()) for w in table.column("weights"))
        return row(table.column("branch")[0].as_py(), sum(table.column("total").to_pylist()), flat)

    for k in range(ROUNDS):
        shipped = spark.sparkContext.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch], k: int = k, shipped=shipped) -> Iterator[pa.RecordBatch]:
            own = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
            if own:
                codes, counts = (np.concatenate(x) for x in zip(*own))
                total = float(counts.sum())
                learnt = train(shipped.value, codes, counts, passes, k / ROUNDS, (k + 1) / ROUNDS)
                yield from row(int(codes.min() % branches), total, learnt.flat() * total).to_batches()

        sums = counted.repartition(shares).mapInArrow(learn, kinds).groupBy("branch").applyInArrow(add, kinds).toArrow()
        whole = add(sums)
        network = network.filled(np.frombuffer(whole.column("weights")[0].as_py()) / whole.column("total")[0].as_py())
    return network


def score_likelihood(docs: DataFrame, model: WindowNetwork, id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_symbols``, ``log_likelihood`` (sum over all bytes of the text) and ``perplexity`` (per byte) of each row.

    Null and empty texts have no symbols, a likelihood of one (logarithm 0) and no perplexity.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    rows = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lengths = np.array([len(t or b"") for t in texts], np.int64)
            scores = np.concatenate([shipped.value.log_likelihoods(group) for group in groups(texts)] or [np.zeros(0)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths), pa.array(np.where(lengths > 0, scores, 0.0))], ["id", "n_symbols", "log_likelihood"])

    scored = rows.mapInArrow(score, schema_with_id(rows.schema["id"].dataType, "n_symbols long, log_likelihood double"))
    return scored.withColumn("perplexity", F.when(F.col("n_symbols") > 0, F.exp(-F.col("log_likelihood") / F.col("n_symbols"))))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model trained on all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_likelihood(docs, fit_language_model(docs)).withColumnRenamed("id", "doc_id")
