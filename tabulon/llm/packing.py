"""Pack tokenized documents into training sequences of equal length with little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.cutting_stock import Plan, plan_bins
from tabulon.llm.encoding import load_encoder, read_tokenizer
from tabulon.llm.frames import schema_with_id, stored

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, size int, task int, place long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, unit: int, keep_ids: bool,
                  id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens. ``place`` numbers those of equal ``size`` (in units, rounded up) within a task."""
    shipped = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = load_encoder(*shipped.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            owners, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    size = -(-len(piece) // unit)
                    owners.append(row)
                    out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(np.int32) if keep_ids else None, size, task, places[size]))
                    places[size] += 1
            if out:
                types = [pa.int64()] * 4 + [pa.list_(pa.int32()), pa.int32(), pa.int32(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], ["id", *names])

    return rows.mapInArrow(cut, schema_with_id(rows.schema[0].dataType, PIECES))


def slots_of(plan: Plan) -> Iterator[tuple[int, int, int, int, int]]:
    """(size, first rank, last rank, sequence of the first rank, slot): the ranks of one slot lie in successive sequences."""
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for sizes, number in plan:
        for slot, size in enumerate(sizes):
            yield size, used[size], used[size] + number - 1, sequence, slot
            used[size] += number
        sequence += number


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, unit: int = 8, keep_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it was cut, and where it lies in which sequence.

    A document is its token ids followed by ``end_id``. What exceeds ``capacity`` is cut
    off in full sequences; the rests share sequences by a cutting-stock plan over the
    histogram of their lengths, rounded up to ``unit`` tokens. ``start``, ``length`` and
    ``doc_tokens`` describe the piece, ``ids_crc32`` checks its ids, ``sequence_id`` (from
    0, without gaps) and ``offset`` place it. ``keep_ids`` adds the ids themselves.

    A null or empty text is a document of only ``end_id``; repeated rows are packed each
    on its own; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity, unit, keep_ids, id_col, text_col), "pieces")

    # The rank of a piece among all of its size: pieces in earlier tasks, plus its place in its own.
    by_task = pieces.groupBy("size", "task").count()
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("size", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["size", "task"]).withColumn("rank", F.col("first") + F.col("place"))

    # At most capacity / unit sizes, so the histogram, the plan and its slots are small however large the input.
    histogram = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        list(slots_of(plan_bins(histogram, capacity // unit))),
        "slot_size int, from_rank long, to_rank long, from_sequence long, slot int",
    )
    placed = ranked.join(
        F.broadcast(slots), (F.col("size") == F.col("slot_size")) & F.col("rank").between(F.col("from_rank"), F.col("to_rank"))
    ).withColumn("sequence_id", F.col("from_sequence") + F.col("rank") - F.col("from_rank"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), *["ids"] * keep_ids,
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens of the 50k byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
