"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.encoding import Encoder, load_encoder, read_tokenizer
from tabulon.llm.frames import schema_with_id

BATCH_BYTES = 1 << 20


def balanced_batches(texts: list[str | None], encoder: Encoder, most: int) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of at most about ``most`` UTF-8 bytes: (number of the text, piece of it). Long texts are spread over several batches."""
    owners: list[int] = []
    pieces: list[str] = []
    held = 0
    for i, text in enumerate(texts):
        for piece in encoder.pieces(text or "", most):
            size = len(piece) if piece.isascii() else len(piece.encode("utf-8", "surrogatepass"))
            if held and held + size > most:
                yield owners, pieces
                owners, pieces, held = [], [], 0
            owners.append(i)
            pieces.append(piece)
            held += size
    if pieces:
        yield owners, pieces


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each row.

    Only lengths leave the Python workers, never ids. A null text counts as empty: no
    bytes and no tokens. Repeated rows are counted each on its own; an empty table
    gives an empty result. ``tokenizer`` is the path of a ``.json`` or ``.model`` file.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(*shipped.value)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for owners, pieces in balanced_batches(batch.column(1).to_pylist(), encoder, batch_bytes):
                np.add.at(counts, owners, [len(ids) for ids in encoder.encode_batch(pieces)])
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts)], ["id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(lengths, schema_with_id(rows.schema[0].dataType, "n_bytes long, n_tokens long"))
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents exceed a context of 1,024 tokens of the 50k byte-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
