"""Phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabulon.llm.frames import stored

LEAST_COUNT = 10
LONGEST = 3
KEPT_SHARE = 50
RANKED = 1 << 14
TILE = 1 << 10
DENSE_SHARE = 16
HELD_WORDS = 1 << 21
MOST_BITS = 1 << 27
BREAK = 0
# No word holds a sign that ends a piece of text, so all these signs become full stops, as words of their own.
STOP = b"."
STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", STOP * 9)


def words_of(text: bytes) -> list[bytes]:
    """The words, with A-Z in lower case, and ``STOP`` between pieces."""
    return text.lower().translate(STOPS).replace(STOP, b" . ").split()


class Codes(dict):
    """64-bit codes of the words of one language, each worked out once."""

    def __init__(self, lang: bytes, seed: int):
        super().__init__({STOP: BREAK})
        self._start, self._seed = lang + b" ", seed

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxh3_64_intdigest(self._start + word, self._seed) or 1
        return code


def turned(codes: np.ndarray, by: int) -> np.ndarray:
    return codes << np.uint64(by) | codes >> np.uint64(64 - by) if by else codes


def joint_code(columns: list[np.ndarray]) -> np.ndarray:
    """One code for the phrases whose words' codes are in ``columns``. Different phrases seldom share one."""
    return reduce(np.bitwise_xor, [turned(c, 21 * k % 64) for k, c in enumerate(columns)])


def joint_column(names: list[str]) -> Column:
    """``joint_code`` as a column."""
    by = lambda k: 21 * k % 64
    turn = lambda c, k: F.shiftleft(c, by(k)).bitwiseOR(F.shiftrightunsigned(c, 64 - by(k))) if by(k) else F.col(c)
    return reduce(lambda a, b: a.bitwiseXOR(b), [turn(c, k) for k, c in enumerate(names)])


@dataclass
class Frequent:
    """Phrases of one length that are frequent: a bit for the code of each, and the most frequent ones by rank.

    The bits tell which longer phrases can be frequent. Their number is bounded, so in a very
    large corpus some rare phrases pass too; they are dropped once counted.
    """

    bits: np.ndarray
    ranked: list[np.ndarray]  # codes of the words, the most frequent phrase first

    def __post_init__(self):
        codes = joint_code(self.ranked)
        self._order = np.argsort(codes, kind="stable")
        self._sorted = codes[self._order]

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = codes.view(np.int64) & (8 * len(self.bits) - 1)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).view(bool)

    def ranks(self, columns: list[np.ndarray]) -> np.ndarray:
        """Rank of each phrase, or -1."""
        if not len(self._sorted):
            return np.full(len(columns[0]), -1)
        codes = joint_code(columns)
        rank = self._order[np.minimum(np.searchsorted(self._sorted, codes), len(self._sorted) - 1)]
        same = np.logical_and.reduce([known[rank] == own for known, own in zip(self.ranked, columns)])
        return np.where(same, rank, -1)


def tile_counts(first: np.ndarray, second: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of ranks and how often each occurs.

    Pairs are dealt to square tiles of neighbouring ranks. A tile with many pairs is counted
    at their direct addresses, one with few by sorting.
    """
    tiles_beside = int(max(first.max(initial=0), second.max(initial=0))) // tile + 1
    tile_of, address = first // tile * tiles_beside + second // tile, first % tile * tile + second % tile
    tile_of = tile_of.astype(np.min_scalar_type(tiles_beside**2))  # short numbers are sorted faster
    order = np.argsort(tile_of, kind="stable")
    tiles, starts = np.unique(tile_of[order], return_index=True)
    found = []
    for t, own in zip(tiles, np.split(address[order], starts[1:])):
        if len(own) * DENSE_SHARE >= tile * tile:
            dense = np.bincount(own, minlength=tile * tile)
            cells = np.flatnonzero(dense)
            times = dense[cells]
        else:
            cells, times = np.unique(own, return_counts=True)
        t = int(t)
        found.append((t // tiles_beside * tile + cells // tile, t % tiles_beside * tile + cells % tile, times))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))


def sorted_counts(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Different rows of ``columns`` and how often each occurs, by sorting."""
    order = np.argsort(joint_code(columns))
    columns = [c[order] for c in columns]
    new = np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]) if len(order) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.diff(np.append(starts, len(order)))


def phrase_counts(codes: np.ndarray, known: Frequent, words: Frequent) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Phrases one word longer than those of ``known``, if both their beginning and their end are frequent, with counts."""
    length = len(known.ranked)
    starts = len(codes) - length + 1
    windows = [codes[k : k + max(starts, 0)] for k in range(length)]
    frequent = known.has(joint_code(windows)) & np.logical_and.reduce([w != BREAK for w in windows])
    at = np.flatnonzero(frequent[:-1] & frequent[1:])
    columns = [codes[at + k] for k in range(length + 1)]
    first, second = known.ranks(columns[:-1]), words.ranks(columns[-1:])
    ranked = (first >= 0) & (second >= 0)
    i, j, times = tile_counts(first[ranked], second[ranked])
    yield [c[i] for c in known.ranked] + [words.ranked[0][j]], times
    yield sorted_counts([c[~ranked] for c in columns])


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """``lang``, ``word``, its code ``w1`` and the number ``n`` of its occurrences (``texts``: lang and text, as bytes)."""

    def rows(lang: bytes, counts: Counter) -> pa.RecordBatch:
        codes = Codes(lang, seed)
        del counts[STOP]
        numbers = np.fromiter((codes[w] for w in counts), np.uint64, len(counts)).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.binary()), pa.array(list(counts), pa.binary()), pa.array(numbers), pa.array(list(counts.values()), pa.int64())],
            ["lang", "word", "w1", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = held.setdefault(lang, Counter())
                counts.update(words_of(text))
                if len(counts) > HELD_WORDS // 4:
                    yield rows(lang, held.pop(lang))
        for lang, counts in held.items():
            yield rows(lang, counts)

    return texts.mapInArrow(tally, "lang binary, word binary, w1 long, n long").groupBy("lang", "word", "w1").agg(F.sum("n").alias("n"))


def frequent_phrases(counts: DataFrame, names: list[str], ranked: int) -> Frequent:
    """What tasks need to know of the frequent phrases in ``counts``; its size is bounded."""
    bits = min(max(1 << (16 * counts.count()).bit_length(), 1 << 15), MOST_BITS)
    bit = joint_column(names).bitwiseAND(F.lit(bits - 1)) + 1
    parts = counts.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * 4096
        bitmap[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    top = counts.orderBy(F.desc("n"), *names).limit(ranked).select(names).toArrow()
    return Frequent(bitmap, [top.column(c).to_numpy().view(np.uint64) for c in names])


def count_phrases(texts: DataFrame, known: Frequent, words: Frequent, seed: int) -> DataFrame:
    """``w1``, ``w2``, ... (codes of the words) and ``n`` of all phrases one word longer than ``known``."""
    names = [f"w{k + 1}" for k in range(len(known.ranked) + 1)]
    shared = texts.sparkSession.sparkContext.broadcast((known.bits, known.ranked, words.bits, words.ranked))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = Frequent(*shared.value[:2]), Frequent(*shared.value[2:])
        coded: dict[bytes, Codes] = {}
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            for columns, times in phrase_counts(np.concatenate([*held, [np.uint64(BREAK)]]), known, words):
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns] + [pa.array(times.astype(np.int64))], [*names, "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                codes, found = coded.setdefault(lang, Codes(lang, seed)), words_of(text)
                found.append(STOP)
                held.append(np.fromiter(map(codes.__getitem__, found), np.uint64, len(found)))
                size += len(found)
                if len(codes) > HELD_WORDS // 4:
                    del coded[lang]
                if size > HELD_WORDS:
                    yield from counted()
                    held, size = [], 0
        yield from counted()

    return texts.mapInArrow(tally, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(names).agg(F.sum("n").alias("n"))


def find_collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, kept_share: int = KEPT_SHARE, ranked: int = RANKED,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Every phrase of 2 to ``longest`` words with ``least`` occurrences or more: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``n`` all words of the language. Cut after its first words, the phrase
    has parts that occur ``l`` and ``r`` times, and the score is a million times ``a * a / (l * r)``, rounded
    down: high if the parts seldom occur apart. The cut with the lowest score counts, of equal ones the first.
    Phrases are left out if one longer phrase around them makes up ``kept_share`` percent of their occurrences.

    Phrases lie between punctuation signs and line breaks. Null texts are empty, null languages
    are ``und``. Repeated rows count each time; an empty table gives no phrases.
    """
    texts = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit("und")).cast("binary").alias("lang"), docs[text_col].cast("string").cast("binary").alias("text")
    ).where("text is not null")
    for seed in count():
        vocabulary = stored(count_words(texts, seed), "words")
        if vocabulary.groupBy("w1").count().where("count > 1").isEmpty():  # else two words share a code
            break
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = vocabulary.where(F.col("n") >= least)
    words = known = frequent_phrases(frequent, ["w1"], ranked)
    tables = [frequent.select("w1", "n")]
    for length in range(2, longest + 1):
        names = [f"w{k + 1}" for k in range(length)]
        tables.append(stored(count_phrases(texts, known, words, seed).where(F.col("n") >= least), "phrases"))
        if length < longest:
            known = frequent_phrases(tables[-1], names, ranked)

    found = None
    for length in range(2, longest + 1):
        names = [f"w{k + 1}" for k in range(length)]
        scored = tables[length - 1].withColumnRenamed("n", "a")
        for cut in range(1, length):
            part = lambda start, end, name: tables[end - start - 1].select(
                *[F.col(f"w{k - start + 1}").alias(f"w{k + 1}") for k in range(start, end)], F.col("n").alias(name))
            scored = scored.join(part(0, cut, f"l{cut}"), names[:cut]).join(part(cut, length, f"r{cut}"), names[cut:])
        cuts = [F.struct(
            F.expr(f"(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l{cut} as decimal(18,0)) * cast(r{cut} as decimal(18,0)))").alias("score"),
            F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")) for cut in range(1, length)]
        scored = scored.select(*names, "a", F.array_min(F.array(*cuts)).alias("best"))
        around = None
        for longer in range(length + 1, longest + 1):
            for start in range(longer - length + 1):
                inner = tables[longer - 1].select(*[F.col(f"w{start + k + 1}").alias(f"w{k + 1}") for k in range(length)], F.col("n").alias("around"))
                around = inner if around is None else around.union(inner)
        if around is not None:
            most = around.groupBy(names).agg(F.max("around").alias("around"))
            scored = scored.join(most, names, "left").where(~F.coalesce(100 * F.col("around") >= kept_share * F.col("a"), F.lit(False)))
        for k, name in enumerate(names):
            word = frequent.select(F.col("w1").alias(name), F.col("word").cast("string").alias(f"word{k}"), *(["lang"] if k == 0 else []))
            scored = scored.join(word, name)
        phrases = scored.select("lang", F.concat_ws(" ", *[f"word{k}" for k in range(length)]).alias("phrase"), "a", "best.l", "best.r", "best.score")
        found = phrases if found is None else found.union(phrases)
    return found.join(totals, "lang").select(F.col("lang").cast("string").alias("lang"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The 2,000 strongest phrases of each language, ranked from 1."""
    found = find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
