"""What the text classifiers share: labelled samples, calibration, and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.frames import id_and_text, schema_with_id


class TextModel(Protocol):
    def scores(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1 for each text, higher where label 1 is likelier."""


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, use: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels (0 or 1) of at most ``most`` documents, the same ones each time.

    Only models are fitted on a sample; ``most`` bounds what the Spark driver holds. ``use``
    restricts the labels that may be learnt from. Null labels are left out, null texts are empty.
    """
    known = labels.where(labels[label_col].isin(0, 1) & (use if use is not None else F.lit(True)))
    chosen = known.select(known[id_col].alias("id"), known[label_col].cast("int").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(most)
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("id", "label", "text").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["id"], r["label"], r["text"] or b""))
    return [r["text"] or b"" for r in rows], np.array([r["label"] for r in rows], int)


def calibration(margins: np.ndarray, labels: np.ndarray, rounds: int = 2000) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities by the logistic function.

    Labels are softened, and steps use the greatest possible curvature, so that few or
    perfectly separated margins do no harm.
    """
    ones = labels.sum()
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    center, scale = margins.mean(), margins.std() or 1.0
    x = np.column_stack([(margins - center) / scale, np.ones(len(margins))])
    step = np.linalg.inv(x.T @ x / 4 + 1e-3 * np.eye(2)) @ x.T
    slope = offset = 0.0
    for _ in range(rounds):
        change = step @ (targets - probability(x[:, 0], slope, offset))
        slope, offset = slope + change[0], offset + change[1]
        if abs(change).max() < 1e-6:
            break
    slope = max(slope / scale, 0.0)
    return float(slope), float(offset - slope * center)


def unseen_margins(margins_by: Callable[[np.ndarray, np.ndarray], np.ndarray], labels: np.ndarray, folds: int = 3) -> np.ndarray | None:
    """Margins of all texts by models that did not see them, or None if a fold would leave one label only.

    ``margins_by`` takes two masks, of the texts to learn from and of those to judge.
    """
    fold = np.zeros(len(labels), int)
    for label in (0, 1):
        fold[labels == label] = np.arange((labels == label).sum()) % folds
    if min(np.bincount(labels, minlength=2)) < 2:
        return None
    out = np.zeros(len(labels))
    for k in range(folds):
        if (fold == k).any():
            out[fold == k] = margins_by(fold != k, fold == k)
    return out


def probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))


def score_documents(docs: DataFrame, model: TextModel, id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` of each row, from the whole of its text; null texts are scored as empty ones."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    rows = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shipped.value.scores([t or b"" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return rows.mapInArrow(score, schema_with_id(rows.schema["id"].dataType, "score double"))


def grouped_by_bytes(texts: list[bytes], most: int, run: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """``run`` over neighbouring texts of about ``most`` bytes together, so that arrays stay small."""
    out, start, held = [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= most or i == len(texts) - 1:
            out.append(run(texts[start : i + 1]))
            start, held = i + 1, 0
    return np.concatenate(out) if out else np.zeros(0)
