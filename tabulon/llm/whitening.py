"""Whiten embeddings: uncorrelated leading components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.eigen import leading_eigenvectors
from tabulon.llm.frames import schema_with_id

COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
LARGEST_ENTRY = float(1 << 31)
ADDING_TASKS = 16
LEAST_SHARE = 1e-12
MOMENTS = "size int, n long, whole boolean, sums binary, products binary"


@dataclass
class Moments:
    """Count, sums and centred products of rows of equal length. Whole numbers keep exact sums."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        sums = values.sum(axis=0)
        centred = centred_on(values, len(values), sums)
        return cls(len(values), sums, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        # Both sides are centred on their own means; the last term brings them to the common one.
        apart = self.sums / self.n - other.sums / other.n
        return Moments(self.n + other.n, self.sums + other.sums,
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / (self.n + other.n)))

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.n


def centred_on(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``values - sums / n``; for whole numbers the large common part is taken off before any rounding."""
    if values.dtype.kind != "i":
        return values - sums / n
    whole, rest = np.divmod(sums, n)
    return (values - whole) - rest / n


def usable_rows(ids: pa.Array, column: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, ids and vectors of the rows without null, non-finite or out-of-range entries, length by length."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    for size in np.unique(lengths[lengths > 0]):
        own = pa.array(lengths == size)
        values = column.filter(own).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        good = (np.abs(values) < LARGEST_ENTRY).all(axis=1)  # false for NaN, which nulls become
        if good.any():
            yield int(size), ids.filter(own).filter(pa.array(good)), values[good]


def on_grid(values: np.ndarray) -> np.ndarray:
    return np.floor(values * STEPS).astype(np.int64) + OFFSET


def moments_row(size: int, m: Moments) -> pa.RecordBatch:
    whole = m.sums.dtype.kind == "i"
    return pa.RecordBatch.from_arrays(
        [pa.array([size], pa.int32()), pa.array([m.n]), pa.array([whole]), pa.array([m.sums.tobytes()]), pa.array([m.products.tobytes()])],
        ["size", "n", "whole", "sums", "products"])


def moments_of(rows: DataFrame, values_of: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, Moments]:
    """Moments of ``values_of(length, vectors)`` over all usable rows (columns ``id`` and ``vector``), for each length.

    Each task sends one matrix per length. A few tasks add those up, then one adds theirs, so
    the Spark driver receives one matrix per length at any size of the table.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Moments] = {}
        for batch in batches:
            for size, _, vectors in usable_rows(batch.column(0), batch.column(1)):
                part = Moments.of(values_of(size, vectors))
                found[size] = found[size] + part if size in found else part
        yield from (moments_row(size, m) for size, m in found.items())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Moments] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums = np.frombuffer(row["sums"], np.int64 if row["whole"] else np.float64)
            part = Moments(row["n"], sums, np.frombuffer(row["products"]).reshape(len(sums), len(sums)))
            found[row["size"]] = found[row["size"]] + part if row["size"] in found else part
        yield from (moments_row(size, m) for size, m in found.items())

    parts = rows.mapInArrow(measure, MOMENTS)
    total = parts.repartition(ADDING_TASKS).mapInArrow(add, MOMENTS).repartition(1).mapInArrow(add, MOMENTS).collect()
    return {r["size"]: Moments(r["n"], s := np.frombuffer(r["sums"], np.int64 if r["whole"] else np.float64),
                               np.frombuffer(r["products"]).reshape(len(s), len(s))) for r in total}


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str | Column = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Leading whitened components of each vector, one row per vector and component.

    Entries are first rounded down to 64ths and shifted to whole numbers, so counts and sums
    are exact and do not depend on the order of rows. Columns: ``id``; ``component``, from 1 by falling
    variance; ``n``, the vectors fitted; ``deviation``, the exact sum of ``(n * x - sum of x)^2``
    over the vector's whole numbers, null beyond 64 bits; ``whitened``; ``explained``, the
    component's share of all variance; ``identity_error``, the largest difference between
    the covariance of all whitened values and the identity.

    Null and empty vectors and those with a null, non-finite or huge entry (2^31 or more) take no part.
    Vectors of another length are a space of their own. Components without variance are left out, so
    a single vector, or equal ones, give no rows. Repeated rows count each time.
    """
    key = vectors[id_col] if isinstance(id_col, str) else id_col
    rows = vectors.select(key.alias("id"), vectors[vector_col].alias("vector"))
    shared = vectors.sparkSession.sparkContext.broadcast
    fitted = moments_of(rows, lambda size, values: on_grid(values))
    spaces = {}
    for size, m in fitted.items():
        variances, axes = leading_eigenvectors(m.covariance, components)
        real = variances > max(np.trace(m.covariance), 0) * LEAST_SHARE
        spaces[size] = (m.n, m.sums, axes[:, real] / np.sqrt(variances[real]), variances[real] / max(np.trace(m.covariance), np.finfo(float).tiny))
    sent = shared(spaces)

    def project(size: int, values: np.ndarray) -> np.ndarray:
        n, sums, turned, _ = sent.value[size]
        return centred_on(on_grid(values), n, sums) @ turned

    errors = {size: float(np.abs(m.covariance - np.eye(len(m.sums))).max(initial=0.0)) for size, m in moments_of(rows, project).items()}
    columns = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, values in usable_rows(batch.column(0), batch.column(1)):
                n, sums, turned, explained = sent.value[size]
                count = turned.shape[1]
                whole, rest = np.divmod(sums, n)
                apart = (on_grid(values) - whole) * n - rest
                # Sums of 64 bits are exact unless the true value is larger, which the rounded one tells.
                deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) > 9.2e18)
                each = pa.array(np.repeat(np.arange(len(values)), count))
                total = len(values) * count
                yield pa.RecordBatch.from_arrays(
                    [ids.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))), pa.array(np.full(total, n)), deviation.take(each),
                     pa.array(project(size, values).ravel()), pa.array(np.tile(explained, len(values))), pa.array(np.full(total, errors[size]))], columns)

    return rows.mapInArrow(spread, schema_with_id(
        rows.schema[0].dataType, "component int, n long, deviation long, whitened double, explained double, identity_error double"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
