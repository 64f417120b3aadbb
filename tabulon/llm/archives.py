"""Write tables of web pages as WARC archives and read such archives as tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import warc
from tabulon.llm.frames import scratch_path

RECORD_PREFIX = "urn:page:"
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 1 << 14, 1 << 15
RECORD_SCHEMA = (
    "record_id string, target_uri string, date string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0,
) -> None:
    """Write each page as a WARC record to Zstandard archives in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the one with the
    smallest id keeps the payload and the others refer to it. Record ids are the page ids
    behind ``urn:page:``. Null payloads are empty, null urls are left out, and pages without
    an id keep their payload. Copies of a whole row are written once each. A table without
    rows gives no archives.

    Spark's text writer makes the files: they can lie in any store that Spark reaches, and
    a task that is repeated leaves no half-written archive. Each record is a line that ends
    in an empty frame, which readers of the format pass over.
    """
    rows = pages.select(
        pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"),
        F.coalesce(pages[payload_col].cast("string").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    first = rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("digest").agg(F.min("id").alias("first_id"))
    joined = rows.join(first, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", F.when(F.col("id") != F.col("first_id"), F.col("first_id").cast("string")).alias("first_id")
    )

    def record(page_id: str | None, url: str | None, payload: bytes, first_id: str | None) -> bytes:
        return warc.to_bytes(warc.Record(
            RECORD_PREFIX + (page_id or ""), url, date, len(payload), warc.payload_digest(payload), payload,
            RECORD_PREFIX + first_id if first_id is not None else None,
        ))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        sample = [record(*(c[i].as_py() for c in first.columns))[:SAMPLE_BYTES] for i in range(min(SAMPLE_RECORDS, first.num_rows))]
        dictionary = warc.train_dictionary(sample, DICTIONARY_BYTES)
        if dictionary:
            yield pa.RecordBatch.from_arrays([pa.array([warc.dictionary_frame(dictionary)], pa.binary())], ["frame"])
        compress = warc.compressor(dictionary).compress
        for batch in chain([first], batches):
            packed = [compress(record(*(v.as_py() for v in row))) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["frame"])

    lines = joined.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    lines.write.option("lineSep", warc.EMPTY_FRAME).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; revisits have no payload of their own.

    Each archive is decoded by one task, record by record. A record whose headers, lengths
    or digest contradict each other fails the job. ``payloads=False`` leaves payloads null
    once they are validated.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for frame in chain(warc.read_frames(archive.as_buffer()), [None]):
                    if frame is not None:
                        record = warc.from_bytes(frame)
                        record.payload = record.payload if payloads else None
                        rows.append([getattr(record, name) for name in names])
                        held += len(record.payload or b"") + 300
                    if rows and (frame is None or held > 8 << 20):
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report from the archives which hold their payload and which refer to an equal page."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda name: F.substring_index(F.col(name), ":", -1).cast("long")
    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
