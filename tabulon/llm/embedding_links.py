"""Near-duplicate embeddings by tiled comparison along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.frames import stored

TILE_VECTORS = 2048
BLOCK_ROWS = 256
FIRST_AXES = 8


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def rows_of(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size).astype(np.float64)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length (``size``) the axes of the unit vectors, the one with the largest share first.

    Each task sums products over its own rows, so what is merged and sent to the Spark
    driver depends on the length of the vectors only.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("size").to_numpy()
            for size in np.unique(lengths):
                units = unit_rows(rows_of(batch.column("vector").filter(pa.array(lengths == size)), size))
                sums[size] = sums.get(size, 0) + units.T @ units
        for size, total in sums.items():
            rows = np.arange(size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size * size, size, np.int32)), pa.array(np.repeat(rows, size)), pa.array(np.tile(rows, size)), pa.array(total.ravel())],
                ["size", "i", "j", "product"])

    summed = vectors.select("size", "vector").mapInArrow(products, "size int, i int, j int, product double").groupBy("size", "i", "j").agg(F.sum("product").alias("product"))
    table = summed.orderBy("size", "i", "j").toPandas()
    return {
        int(size): np.linalg.eigh(part["product"].to_numpy().reshape(size, size))[1][:, ::-1] for size, part in table.groupby("size")
    }


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of ``a``, j of ``b``) with a cosine of at least ``least``.

    Products are summed over the leading axes first. What the other axes can still add is at
    most the product of the lengths left, so most pairs are settled after a few axes.
    """
    units_a, units_b = unit_rows(a), unit_rows(b)
    turned_a, turned_b = units_a @ axes, units_b @ axes
    rest = lambda turned: np.sqrt(np.maximum(np.cumsum(turned[:, ::-1] ** 2, axis=1)[:, ::-1], 0))
    rest_a, rest_b = (np.column_stack([rest(t), np.zeros(len(t))]) for t in (turned_a, turned_b))
    out = []
    for start in range(0, len(a), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        done = min(FIRST_AXES, axes.shape[1])
        sums = turned_a[block, :done] @ turned_b[:, :done].T
        i, j = np.nonzero(sums + np.outer(rest_a[block, done], rest_b[:, done]) >= least - 1e-9)
        sums, i = sums[i, j], i + start
        while done < axes.shape[1] and len(i):
            until = min(2 * done, axes.shape[1])
            sums = sums + np.einsum("ij,ij->i", turned_a[i, done:until], turned_b[j, done:until])
            done = until
            open_ = sums + rest_a[i, done] * rest_b[j, done] >= least - 1e-9
            i, j, sums = i[open_], j[open_], sums[open_]
        exact = np.einsum("ij,ij->i", units_a[i], units_b[j]) >= least
        out.append((i[exact], j[exact]))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def smallest_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the smallest row that links lead to."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            return root


def link_embeddings(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` (smallest id reachable over links) of each row.

    Two vectors of equal length and label are linked if their cosine, in double precision,
    is at least ``least``. Null, empty and zero vectors, vectors with a null or non-finite
    component, and rows without a label have no links; their component is their own id.

    Equal vectors are compared once. Linked vectors differ by a bounded amount on the first
    principal axis, so each slab of that axis meets only itself and the next. Slabs are cut
    into tiles of about ``tile_vectors``, and each pair of tiles is a group of its own: none
    grows with the table. Tasks return one row per vector, not one per link.
    """
    values = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].alias("id"), vectors[label_col].cast("string").alias("label"), values.alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd & F.exists("vector", lambda x: x != 0)
    node = F.when(usable, F.unhex(F.md5(F.concat_ws(":", "label", F.col("vector").cast("string")))))
    keyed = rows.withColumn("node", node)
    distinct = stored(
        keyed.where("node is not null").groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")), "vectors")
    axes = distinct.sparkSession.sparkContext.broadcast(principal_axes(distinct))
    width = float(np.sqrt(max(2 - 2 * least, 1e-6))) + 1e-6

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, slab = batch.column("size").to_numpy(), np.zeros(batch.num_rows, np.int32)
            for size in np.unique(lengths):
                own = lengths == size
                slab[own] = np.floor(unit_rows(rows_of(batch.column("vector").filter(pa.array(own)), size)) @ axes.value[size][:, 0] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slab)], [*batch.schema.names, "slab"])

    columns = ["node", "copies", "label", "vector", "size"]
    placed = distinct.select(columns).mapInArrow(slabs, "node binary, copies long, label string, vector array<double>, size int, slab int")
    tiles = placed.groupBy("label", "size", "slab").agg(F.ceil(F.count("*") / tile_vectors).cast("int").alias("tiles"))
    near = lambda by, name: tiles.select("label", "size", (F.col("slab") - by).alias("slab"), F.col("tiles").alias(name))
    placed = placed.join(near(0, "own"), ["label", "size", "slab"]).join(near(1, "above"), ["label", "size", "slab"], "left").join(
        near(-1, "below"), ["label", "size", "slab"], "left").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("own")).cast("int"))
    # Where a tile goes: (slab, tile) of both partners, the lower one first, and whether it is the second of them.
    meeting = lambda slab_a, tile_a, slab_b, tile_b, second: F.struct(
        slab_a.alias("slab_a"), tile_a.alias("tile_a"), slab_b.alias("slab_b"), tile_b.alias("tile_b"), second.alias("second"))
    slab, tile = F.col("slab"), F.col("tile")
    others = lambda name, make: F.when(F.col(name) > 0, F.transform(F.sequence(F.lit(0), F.col(name) - 1), make)).otherwise(F.array())
    meetings = placed.withColumn("meeting", F.explode(F.concat(
        others("own", lambda o: meeting(slab, F.least(tile, o), slab, F.greatest(tile, o), tile > o)),
        others("above", lambda o: meeting(slab, tile, slab + 1, o, F.lit(False))),
        others("below", lambda o: meeting(slab - 1, o, slab, tile, F.lit(True))),
    ))).select(*columns, "meeting.*")

    def compare(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        second = table.column("second").to_numpy()
        data, copies, nodes = rows_of(table.column("vector"), size), table.column("copies").to_numpy(), table.column("node").to_pylist()
        alone = table.column("slab_a")[0] == table.column("slab_b")[0] and table.column("tile_a")[0] == table.column("tile_b")[0]
        first, other = (np.arange(len(nodes)),) * 2 if alone else (np.flatnonzero(~second), np.flatnonzero(second))
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(first) and len(other):
            i, j = linked_pairs(data[first], data[other], axes.value[size], least)
            i, j = first[i], other[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if not alone:
                np.add.at(links, j, copies[i])
            root = smallest_linked(len(nodes), i, j)
        return pa.table({"node": pa.array(nodes, pa.binary()), "links": links, "root": pa.array([nodes[r] for r in root], pa.binary())})

    by_tiles = stored(
        meetings.groupBy("label", "size", "slab_a", "tile_a", "slab_b", "tile_b").applyInArrow(compare, "node binary, links long, root binary"), "links")
    links = by_tiles.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(by_tiles.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = stored(distinct.select("node", "first_id", "copies").join(links, "node").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "known")
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = known.join(smallest, "component").select("node", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return keyed.select("id", "node").join(by_node, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of each component is kept."""
    found = link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
