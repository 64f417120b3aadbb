"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.frames import stored

TREES = 5
LEAF_ROWS = 1024
SAMPLE_ROWS = 1 << 16
SAMPLE_PER_LEAF = 8
TILE_ROWS = 2048
TRIAL_QUERIES = 256
RECALL = 0.95
ROUNDING = 1e-9


@dataclass
class Forest:
    """Trees that halve the space again and again.

    All nodes of a level look along the same random direction; each has a threshold of its
    own. Node 1 is the root and the children of node i are 2i and 2i + 1.
    """

    directions: np.ndarray  # trees x levels x dimensions, orthogonal within a tree as far as possible
    thresholds: np.ndarray  # trees x nodes

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, levels: int) -> Forest:
        """Thresholds are medians of the sample, so the leaves hold about equally many rows."""
        size, random = sample.shape[1], np.random.default_rng(0)
        directions, thresholds = np.zeros((trees, levels, size)), np.zeros((trees, 1 << levels))
        units = unit_rows(sample)
        for t in range(trees):
            for start in range(0, levels, size):
                part = directions[t, start : start + size]
                part[:] = np.linalg.qr(random.normal(size=(size, len(part))))[0].T
            node = np.ones(len(units), np.int64)
            for level in range(levels):
                along = units @ directions[t, level]
                order = np.lexsort([along, node])
                inner, starts, counts = np.unique(node[order], return_index=True, return_counts=True)
                thresholds[t, inner] = (along[order[starts + (counts - 1) // 2]] + along[order[starts + counts // 2]]) / 2
                node = 2 * node + (along > thresholds[t, node])
        return cls(directions, thresholds)

    @cached_property
    def _as_lists(self) -> list[list[float]]:
        return self.thresholds.tolist()

    @property
    def leaves(self) -> int:
        return self.thresholds.shape[1]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered from 0."""
        units, leaves = unit_rows(vectors), []
        for directions, thresholds in zip(self.directions, self.thresholds):
            node = np.ones(len(units), np.int64)
            for along in directions @ units.T:
                node = 2 * node + (along > thresholds[node])
            leaves.append(node - self.leaves)
        return np.column_stack(leaves)

    def visits(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every (tree, leaf), the most promising first.

        One queue holds the open branches of all trees, ordered by the squared distances from the
        vector to the boundaries crossed on the way.
        """
        along, thresholds = (self.directions @ unit_rows(vector[None])[0]).tolist(), self._as_lists
        queue = [(0.0, tree, 1) for tree in range(len(self.directions))]
        while queue:
            crossed, tree, node = heapq.heappop(queue)
            for position in along[tree][node.bit_length() - 1 :]:
                beyond = position - thresholds[tree][node]
                heapq.heappush(queue, (crossed + beyond * beyond, tree, 2 * node + (beyond <= 0)))
                node = 2 * node + (beyond > 0)
            yield tree, node - len(thresholds[tree])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny)


def padded(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of a matrix; what shorter ones lack is zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(pc.list_value_length(column))
    values = np.zeros((len(column), size))
    values[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return values


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the ``k`` largest inner products of each query, ties to smaller ids; never a row of the query's own id."""
    products = queries @ rows.T
    products[query_ids[:, None] == row_ids] = -np.inf
    if len(rows) > k:
        # The matrix product may round equal vectors differently, so what lies within rounding of the last place stays in.
        reach = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
        last = np.partition(products, len(rows) - k, axis=1)[:, len(rows) - k]
        i, j = np.nonzero((products >= (last - reach)[:, None]) & (products > -np.inf))
    else:
        i, j = np.nonzero(products > -np.inf)
    scores = np.einsum("ij,ij->i", queries[i], rows[j])
    order = np.lexsort([row_ids[j], -scores, i])
    i, j, scores = i[order], j[order], scores[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return i[place < k], j[place < k], scores[place < k]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` without null, zero and non-finite vectors."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & ~odd)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query (columns query_id, id, score, ...), with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_visit(forest: Forest, queries: pa.Table, rows: DataFrame, size: int, k: int, recall: float) -> int:
    """How many leaves a search has to visit to find ``recall`` of the true neighbours, measured on ``queries``.

    Their neighbours are found by comparing them with all rows, in one pass.
    """
    ids, vectors = queries.column("id").to_numpy(), padded(queries.column("vector"), size)
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                i, j, scores = nearest_rows(shared.value[1], shared.value[0], padded(part.column(1), size), part.column(0).to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(i), *part.take(pa.array(j)).columns, pa.array(scores)], ["query_id", "id", "vector", "score"])

    schema = f"query_id long, id long, vector {rows.schema['vector'].dataType.simpleString()}, score double"
    true = best_of(rows.mapInArrow(compare, schema), k).toArrow()  # at most k rows for each trial query
    if not true.num_rows:
        return 1
    leaves, owners = forest.leaf_of(padded(true.column("vector"), size)), true.column("query_id").to_numpy()
    found_at = []
    for i in np.unique(owners):
        missing: dict[tuple[int, int], list[int]] = {}
        for row, own in enumerate(leaves[owners == i]):
            for leaf in enumerate(own.tolist()):
                missing.setdefault(leaf, []).append(row)
        seen: set[int] = set()
        for visit, leaf in enumerate(forest.visits(vectors[i]), 1):
            new = set(missing.get(leaf, ())) - seen
            found_at += [visit] * len(new)
            seen |= new
            if len(seen) == (owners == i).sum():
                break
    return int(np.quantile(found_at, recall, method="higher"))


def find_nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding",
    trees: int = TREES, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS, tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query: ``query_id``, ``rank``, ``id``, ``score``.

    The forest's thresholds come from about ``sample_rows`` vectors; every row is then put in a leaf of each
    tree. A search visits the leaves in the order of one queue for all trees, and its rows are ranked by
    their exact products. How many leaves it visits is measured: enough to find ``recall`` of the true
    neighbours of 256 queries. Data with clear neighbourhoods needs few, evenly spread data many.

    A query never finds its own id. Ties go to the smaller id. Fewer candidates than ``k`` are all returned.
    Null, zero and non-finite vectors and null ids take no part. Of vectors of unequal length, what the shorter
    ones lack counts as zero. Rows of a crowded leaf are dealt to several tasks of ``tile_rows`` each.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    spark = rows.sparkSession
    table = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("size")).first()
    size = max(table["size"] or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    mixed = F.xxhash64("id", "vector")
    share = min(1.0, sample_rows / max(table["rows"], 1))
    sample = padded(rows.where(F.pmod(mixed, F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample_rows).select("vector").toArrow().column(0), size)
    leaves = min(table["rows"] / leaf_rows, len(sample) / SAMPLE_PER_LEAF)
    forest = Forest.fit(sample, trees, max(int(np.ceil(np.log2(max(leaves, 1)))), 0))
    trial = asked.orderBy(mixed, "id").limit(TRIAL_QUERIES).toArrow()
    visited = leaves_to_visit(forest, trial, rows, size, k, recall)
    shared = spark.sparkContext.broadcast(forest)
    vector_type = rows.schema["vector"].dataType.simpleString()
    placed_schema = f"tree int, leaf int, id long, vector {vector_type}"

    def placed(ids: pa.Array, column: pa.Array, owners: np.ndarray, tree: np.ndarray, leaf: np.ndarray) -> pa.RecordBatch:
        at = pa.array(owners)
        return pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(leaf.astype(np.int32)), ids.take(at), column.take(at)], ["tree", "leaf", "id", "vector"])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(padded(batch.column(1), size))
            for tree in range(leaf.shape[1]):
                yield placed(*batch.columns, np.arange(len(leaf)), np.full(len(leaf), tree), leaf[:, tree])

    held = rows.mapInArrow(plant, placed_schema)
    # One row per leaf of the forest, whose size the sample bounds.
    crowds = {(r["tree"], r["leaf"]): r["count"] for r in held.groupBy("tree", "leaf").count().collect()}
    enough = spark.sparkContext.broadcast(crowds)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                owners, places, early = [], [], []
                for i, vector in enumerate(padded(part.column(1), size)):
                    met = [0] * trees
                    for visit, (tree, leaf) in enumerate(shared.value.visits(vector), 1):
                        crowd = enough.value.get((tree, leaf), 0)
                        if crowd:
                            owners.append(i)
                            places.append((tree, leaf))
                            early.append(visit <= trees)
                            met[tree] += crowd
                        if visit >= visited and max(met) > k:
                            break
                if owners:
                    yield placed(*part.columns, np.array(owners), *np.array(places).T).append_column("early", pa.array(early))

    visits = stored(asked.mapInArrow(search, f"{placed_schema}, early boolean"), "visits")

    def compare(leaf: pa.Table) -> pa.Table:
        asks = leaf.column("asks")
        a, b = leaf.filter(asks), leaf.filter(pc.invert(asks))
        query_ids, row_ids = a.column("id").to_numpy(), b.column("id").to_numpy()
        if not len(query_ids) or not len(row_ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        i, j, scores = nearest_rows(padded(a.column("vector"), size), query_ids, padded(b.column("vector"), size), row_ids, k)
        good = scores >= pc.fill_null(a.column("least"), -np.inf).to_numpy()[i]
        return pa.table({"query_id": query_ids[i[good]], "id": row_ids[j[good]], "score": scores[good]})

    def searched(visits: DataFrame) -> DataFrame:
        """What the visits (with ``least``, the score from which on rows matter) find: query_id, id and score."""
        sizes = held.groupBy("tree", "leaf").agg(F.count("*").alias("rows")).join(
            visits.groupBy("tree", "leaf").agg(F.count("*").alias("visits")), ["tree", "leaf"])
        tiles = F.broadcast(sizes.select("tree", "leaf", *[F.ceil(F.col(c) / tile_rows).cast("int").alias(f"{c}_tiles") for c in ("rows", "visits")]))

        def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
            """Each row in one tile of its own side, against every tile of the other side."""
            return side.join(tiles, ["tree", "leaf"]).select(
                "tree", "leaf", F.pmod(F.xxhash64("id", "vector"), F.col(own)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector", "least", F.lit(asks).alias("asks"))

        rows_in_leaves = dealt(held.withColumn("least", F.lit(None).cast("double")), "rows_tiles", "visits_tiles", False)
        met = rows_in_leaves.unionByName(dealt(visits, "visits_tiles", "rows_tiles", True))
        found = met.groupBy("tree", "leaf", "rows_tiles", "visits_tiles").applyInArrow(compare, "query_id long, id long, score double")
        return found.groupBy("query_id", "id").agg(F.max("score").alias("score"))

    # The first leaves usually hold good rows. The last of a query's k best so far bounds what the other leaves need to send.
    first = stored(searched(visits.where("early").withColumn("least", F.lit(None).cast("double"))), "first")
    bounds = best_of(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = searched(visits.where("not early").join(bounds, "id", "left"))
    found = first.unionByName(others).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return best_of(found, k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = find_nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
