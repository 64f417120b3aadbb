"""Find documents that repeat passages of benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.frames import id_and_text, schema_with_id, stored
from tabulon.llm.phrase_search import PhraseSearch

# Digits, letters and everything beyond ASCII belong to words; A-Z become lower case; all else separates.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(0x80)
) + bytes(range(0x80, 0x100))
BLOCK_BYTES = 4 << 20


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class ItemWindows:
    """The windows of some benchmark items. The search tables are built where and when they are first used."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.items, self.window = items, window

    def __getstate__(self):
        return {"items": self.items, "window": self.window}

    @cached_property
    def owners(self) -> dict[bytes, set[str | None]]:
        """Items by window. A space on either side keeps windows from matching parts of words."""
        found = defaultdict(set)
        for item, text in self.items:
            words = words_of(text)
            for start in range(max(1, len(words) - self.window + 1) if words else 0):
                found[b" %b " % b" ".join(words[start : start + self.window])].add(item)
        return found

    @cached_property
    def search(self) -> PhraseSearch:
        return PhraseSearch(self.owners)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in blocks of about ``most`` bytes, so that none is too large to send to every executor."""
    block, held = [], 0
    for row in benchmark.select(benchmark[id_col].cast("string"), benchmark[text_col].cast("binary")).toLocalIterator():
        if row[1]:
            block.append((row[0], bytes(row[1])))
            held += len(row[1])
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str | Column = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``id``, ``n_words``, ``n_hit`` (words inside a passage shared with an item) and ``items`` (their ids, sorted) of each document.

    A shared passage is ``window`` successive words of an item, or the whole of a shorter
    item. Documents are neither shuffled nor joined: each block of the benchmark is sent to
    all executors, which search whole texts for it. Benchmarks beyond ``block_bytes`` take
    a pass over the documents for each block.

    Null and empty texts have no words and no hits. Items without words are ignored; an
    item without an id marks words but is not listed. Repeated rows are judged each on its
    own, and an empty table on either side gives no hits.
    """
    rows = id_and_text(docs, id_col, text_col).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
        "spans": F.array().cast("array<array<long>>"), "items": F.array().cast("array<string>"),
    })
    schema = schema_with_id(rows.schema[0].dataType, "text binary, n_words long, n_hit long, spans array<array<long>>, items array<string>")
    types = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())]

    def searched(rows: DataFrame, block: list[tuple[str | None, bytes]]) -> DataFrame:
        shipped = rows.sparkSession.sparkContext.broadcast(ItemWindows(block, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = shipped.value
            for batch in batches:
                out = []
                for text, spans, items in zip(batch.column("text"), batch.column("spans").to_pylist(), batch.column("items").to_pylist()):
                    words = words_of(text.as_py())
                    line = b" %b " % b" ".join(words)
                    found, seen = [tuple(s) for s in spans], set()
                    for start, phrase in windows.search.find(line):
                        found.append((start, start + len(phrase)))
                        seen.add(phrase)
                    found = merged(found)
                    known = set(items).union(*(windows.owners[phrase] for phrase in seen)) - {None}
                    n_hit = sum(line.count(b" ", start, end) - 1 for start, end in found)
                    out.append((len(words), n_hit, found, sorted(known)))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 4, types)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), *columns], schema.names)

        return rows.mapInArrow(search, schema)

    blocks = item_blocks(benchmark, item_id_col, item_text_col, block_bytes)
    rows = searched(rows, next(blocks, []))
    for block in blocks:
        rows = searched(stored(rows, "searched"), block)
    return rows.select("id", "n_words", "n_hit", "items")


def contaminated(found: DataFrame, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies in a shared passage."""
    return (found["n_hit"] > 0) & (found["n_hit"] * one_in >= found["n_words"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated(found).alias("contaminated"),
    )
