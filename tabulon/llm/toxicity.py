"""Toxicity of texts by a subsequence string kernel with Nyström landmarks.

Two words are similar if they share subsequences of three letters; every letter skipped
makes a subsequence count less. An insult with inserted or missing letters so stays close
to its usual form. Signs within words are skipped altogether and letters that stand alone
are joined, so spelling a word out does not change it. A support vector machine over the similarities to landmark words judges
single words, and a text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.classifiers import calibration, grouped_by_bytes, labelled_sample, probability, score_documents, unseen_margins

MOST_LABELLED = 4000
LANDMARKS = 200
COMMON_WORDS = 1000
OPENING = 5
LEAST_TEXTS = 5
INSERTED = b"xehn"
GROUP_BYTES = 1 << 19
GAP_WEIGHT = 0.5
# Letters count from the lower-case alphabet, digits are one symbol, other scripts share four. The rest, signs too, is only a gap.
SYMBOLS = np.array([
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if 48 <= b <= 57 else 28 + (b >> 4) % 4 if 128 <= b < 192 else 0
    for b in range(256)
], np.int32)
# Places of the second and third letter after the first: at most four on.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
TRIPLES = 1 << 15


NO_LETTERS = bytes(b for b in range(128) if not SYMBOLS[b] and not bytes([b]).isspace())
WIDE_BLANKS = re.compile(rb"\xc2\xa0|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe3\x80\x80")
# Latin signs, accents of their own, punctuation and symbols, byte order and variation marks, pictures.
WIDE_SIGNS = re.compile(rb"\xc2[\x80-\xbf]|\xcc[\x80-\xbf]|\xcd[\x80-\xaf]|\xe2[\x80-\xaf][\x80-\xbf]|\xef\xb8[\x80-\x8f]|\xef\xbb\xbf|\xf0\x9f[\x80-\xbf]{2}")
LETTER = rb"(?:[^\s\x80-\xff]|[\xc0-\xff][\x80-\xbf]+)"
SPELLED_OUT = re.compile(rb"(?<!\S)" + LETTER + rb"(?:\s+" + LETTER + rb")+(?!\S)")
# Length and distance of the pieces in which a long run of single letters is judged, as it may hold several words.
PIECES = [(6, 1), (12, 3)]


def joined(run: re.Match) -> bytes:
    """The word that single letters spell, and its pieces if it is long."""
    word = b"".join(run[0].split())
    return b" ".join([word, *(word[i : i + size] for size, step in PIECES if len(word) > size for i in range(0, len(word) - size + step, step))])


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without signs; a text without letters is a lone full stop."""
    if not text.isascii():
        text = WIDE_SIGNS.sub(b"", WIDE_BLANKS.sub(b" ", text))
    return SPELLED_OUT.sub(joined, text.lower().translate(None, NO_LETTERS)).split() or [b"."]


def subsequences(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(first letter's place, number of the three letters, weight) of the subsequences within words, for each pair of steps."""
    symbols = SYMBOLS[data]
    blank = np.flatnonzero(data == 32)
    word_end = np.repeat(blank, np.diff(blank, prepend=-1))
    out = []
    for second, third in STEPS:
        start = np.arange(len(word_end) - third)
        a, b, c = symbols[start], symbols[start + second], symbols[start + third]
        inside = np.flatnonzero((start + third < word_end[start]) & (a > 0) & (b > 0) & (c > 0))
        out.append((inside, (a[inside] << 10) + (b[inside] << 5) + c[inside], GAP_WEIGHT ** (third - 2)))
    return out


def word_margins(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word (ending in a blank) the sum of ``table`` over its subsequences, relative to the length of its own vector."""
    values, squares = np.zeros(len(data)), np.zeros(len(data))
    for places, triples, weight in subsequences(data):
        values[places] += weight * table[triples]
        squares[places] += weight * weight
    starts = np.concatenate([[0], np.flatnonzero(data == 32)[:-1] + 1])
    return np.add.reduceat(values, starts) / np.sqrt(np.add.reduceat(squares, starts) + 1)


def vectors(words: list[bytes]) -> np.ndarray:
    """One row per word: weights of its subsequences, scaled as in ``word_margins``."""
    out = np.zeros((len(words), TRIPLES), np.float32)
    squares = np.ones(len(words))
    for i, word in enumerate(words):
        for _, triples, weight in subsequences(np.frombuffer(word + b" ", np.uint8)):
            np.add.at(out[i], triples, weight)
            squares[i] += weight * weight * len(triples)
    return out / np.sqrt(squares)[:, None]


@dataclass
class ToxicityModel:
    """Words are judged by a weight for each subsequence: the support vector machine over all landmarks, multiplied out."""

    table: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def most_toxic(self, texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Margin and spelling of the most toxic word of each text; one without words counts as a lone full stop."""
        lines = [words_of(text) for text in texts]
        words = [word for line in lines for word in line]
        margins = word_margins(np.frombuffer(b" ".join(words) + b" ", np.uint8), self.table)
        starts = np.cumsum([0, *map(len, lines)])
        best = [a + int(margins[a:b].argmax()) for a, b in zip(starts, starts[1:])]
        return margins[best], [words[i] for i in best]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margins = grouped_by_bytes(texts, GROUP_BYTES, lambda group: self.most_toxic(group)[0])
        return probability(margins, self.slope, self.offset)


def fit_word_svm(z: np.ndarray, signs: np.ndarray, cost: float = 5.0, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """Hinge-loss weights by dual coordinate descent; both kinds of words weigh the same."""
    weights, duals, lengths = np.zeros(z.shape[1]), np.zeros(len(z)), (z**2).sum(axis=1) + 1e-9
    upper = cost * len(z) / (2 * np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum()))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(z)):
            new = min(max(duals[i] - (signs[i] * (z[i] @ weights) - 1) / lengths[i], 0.0), upper[i])
            if new != duals[i]:
                weights += (new - duals[i]) * signs[i] * z[i]
                duals[i] = new
    return weights


def fit_table(toxic: list[bytes], clean: list[bytes], landmarks: int, seed: int = 0) -> np.ndarray:
    """Weights of subsequences from a support vector machine on Nyström features of the words."""
    rng = np.random.default_rng(seed)
    some = lambda words, count: [words[i] for i in rng.permutation(len(words))[:count]]
    # Of the clean words the last are those that were mistaken for toxic ones, and matter most.
    marks = vectors(some(toxic, landmarks // 2) + some(clean[:-landmarks], landmarks // 4) + some(clean[-landmarks:], landmarks // 4))
    roots, axes = np.linalg.eigh(marks @ marks.T + 1e-6 * np.eye(len(marks)))
    kept = roots > 1e-4 * roots[-1]
    to_features = axes[:, kept] / np.sqrt(roots[kept])
    words = toxic + clean
    similar = np.concatenate([vectors(words[i : i + 256]) @ marks.T for i in range(0, len(words), 256)])
    features = np.column_stack([similar @ to_features, np.ones(len(words))])
    weights = fit_word_svm(features, np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0))
    return marks.T @ (to_features @ weights[:-1])


def inserted(word: bytes, rng: np.random.Generator) -> bytes:
    """The word with a letter put in at a random place."""
    at = int(rng.integers(1, max(2, len(word))))
    return word[:at] + INSERTED[int(rng.integers(len(INSERTED)))].to_bytes() + word[at:]


class LabelledWords:
    """The distinct words of labelled texts, so that each is judged once for all texts."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        numbers: dict[bytes, int] = {}
        self.lines = [sorted({numbers.setdefault(w, len(numbers)) for w in words_of(text)}) for text in texts]
        self.words, self.labels = list(numbers), labels
        self.flat, self.starts = np.concatenate(self.lines), np.cumsum([0, *map(len, self.lines[:-1])])

    def first_guess(self) -> tuple[list[bytes], list[bytes]]:
        """Words whose first letters several toxic texts and hardly any others have; and the commonest words of the others."""
        openings = [word[:OPENING] for word in self.words]
        found = [Counter(), Counter()]
        for line, label in zip(self.lines, self.labels):
            found[label].update({openings[i] for i in line if len(openings[i]) > 3})
        telling = lambda i: found[1][openings[i]] - 10 * found[0][openings[i]]
        scores = {i: telling(i) for line, label in zip(self.lines, self.labels) if label for i in line}
        most = max(scores.values())
        enough = min(most, max(LEAST_TEXTS, most / 10))
        common = Counter(i for line, label in zip(self.lines, self.labels) if not label for i in line)
        return [self.words[i] for i, score in scores.items() if score >= enough], [self.words[i] for i, _ in common.most_common(COMMON_WORDS)]

    def most_toxic(self, table: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Margin and spelling of the most toxic word of each text."""
        run = lambda group: word_margins(np.frombuffer(b" ".join(group) + b" ", np.uint8), table)
        margins = grouped_by_bytes(self.words, GROUP_BYTES, run)[self.flat]
        best = np.maximum.reduceat(margins, self.starts)
        places = np.flatnonzero(margins == np.repeat(best, np.diff(self.starts, append=len(margins))))
        return best, [self.words[self.flat[i]] for i in places[np.searchsorted(places, self.starts)]]


def fit_words(texts: list[bytes], labels: np.ndarray, landmarks: int, rounds: int = 5) -> ToxicityModel:
    """Only whole texts are labelled, so the words to learn from are chosen anew in each round.

    These are the most toxic word of each toxic text, if it stands out from those of the
    other texts, and of each other text, which is a mistake to be mended. Toxic words are
    also learnt with a letter put in. The round that tells the texts apart best counts.
    """
    known, rng = LabelledWords(texts, labels), np.random.default_rng(1)
    guessed, clean = known.first_guess()
    toxic, best, best_gap = sorted(guessed), None, -np.inf
    for _ in range(rounds):
        table = fit_table(toxic + [inserted(w, rng) for w in toxic], clean, landmarks)
        margins, words = known.most_toxic(table)
        low, usual = np.quantile(margins[labels == 1], 0.05), np.quantile(margins[labels == 0], 0.995)
        gap = (low - usual) / (margins.std() + 1e-9)
        if gap > best_gap:
            best, best_gap = table, gap
        toxic = sorted({*guessed, *(w for w, label, margin in zip(words, labels, margins) if label and margin > usual)})
        worst = list(dict.fromkeys(words[i] for i in np.argsort(margins) if not labels[i]))[-COMMON_WORDS // 2 :]
        clean = [w for w in clean if w not in set(worst)] + worst
    return ToxicityModel(best)


def fit_toxicity(texts: list[bytes], labels: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """The model of all texts, calibrated on margins by models of the other texts.

    Without texts of both labels there is nothing to tell apart: every score is then the
    share of label 1, or one half without any text.
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(TRIPLES), 0.0, float(np.log(share / (1 - share))))
    model = fit_words(texts, labels, landmarks)
    pick = lambda where: [t for t, w in zip(texts, where) if w]
    unseen = unseen_margins(lambda learn, judge: fit_words(pick(learn), labels[learn], landmarks).most_toxic(pick(judge))[0], labels)
    model.slope, model.offset = calibration(model.most_toxic(texts)[0] if unseen is None else unseen, labels)
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, use: Column | None = None, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents (columns ``doc_id`` and ``toxic`` of ``labels``)."""
    return fit_toxicity(*labelled_sample(docs, labels, "toxic", most, use))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out quarter."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = lambda column: F.crc32(column.cast("string")) % 4 == 2
    scored = score_documents(docs, fit_toxicity_model(docs, labels, ~held_out(labels["doc_id"])))
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
