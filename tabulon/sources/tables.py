"""Reading the raw tables.

Tables are Parquet files or folders named ``<name>.parquet`` inside a data folder
that the caller passes in. Reads keep Spark's column pruning and filter pushdown:
callers select and filter on the returned DataFrame and Catalyst pushes both into
the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import ROW_KEY, row_key
from tabulon.session import is_file


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_path(data_dir: str, name: str) -> str:
    """Path of the CSV export of table ``name``: a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.csv"


def read_table(spark: SparkSession, data_dir: str, name: str, with_row_key: bool = False) -> DataFrame:
    """Read one table; optionally add ``_row_key``, a stable per-row identity for keyed draws."""
    df = spark.read.parquet(table_path(data_dir, name))
    if with_row_key:
        df = df.withColumn(ROW_KEY, row_key(f"{name}.parquet"))
    return df


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Changes whenever a file of the table is added, removed or rewritten; keys what is derived from it.

    Spark lists the files, so a table of very many is no burden on the driver; none is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def read_stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open ``path`` as a stream of arriving Parquet files with a declared schema.

    ``path`` is normally a landing folder that new files arrive in. A single file
    is streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
