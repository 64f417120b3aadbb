"""Near-duplicate documents by one-permutation MinHash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.frames import id_and_text, schema_with_id, stored
from tabulon.llm.shingles import Shingler, mix

# At a similarity of 0.85, five values agree with probability 0.44: all 25 bands differ once in two million pairs.
# At 0.8 it is once in twenty thousand.
BANDS, ROWS = 25, 5
TILE_DOCS, TILE_BYTES = 1024, 16 << 20
MARKS = 1 << 13
# Of a bitmap for hashed ids: places for each id, so that one in sixteen others passes, and the most it may have (64 MB).
ID_PLACES, MOST_PLACES = 16, 1 << 29


class OnePermutation:
    """Signatures from a single hash per shingle: the range is cut into bins, and each keeps its smallest hash.

    An empty bin borrows from the first filled one in an order of its own, the same for
    all documents, so that signatures agree as often as the sets are similar.
    """

    def __init__(self, bands: int = BANDS, rows: int = ROWS):
        self.bands, self.rows, self.bins = bands, rows, bands * rows

    @cached_property
    def lenders(self) -> np.ndarray:
        rng = np.random.default_rng(11)
        return np.array([rng.permutation(self.bins) for _ in range(self.bins)])

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """``hashes``: sorted, distinct, at least one."""
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        filled, values = np.zeros(self.bins, bool), np.zeros(self.bins, np.uint64)
        filled[bins[first]], values[bins[first]] = True, hashes[first]
        empty = np.flatnonzero(~filled)
        order = self.lenders[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
        return values

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in signature.reshape(self.bands, self.rows).T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
        return keys.view(np.int64)


def set_key(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def marked(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with one of ``MARKS`` places set for each shingle."""
    places = np.zeros(MARKS, bool)
    places[hashes & np.uint64(MARKS - 1)] = True
    return np.packbits(places).view(np.uint64)


def sign_documents(rows: DataFrame, words: int) -> DataFrame:
    """Size, key and band keys of the shingle set of each row; no key without shingles."""
    names = ["id", "n_shingles", "n_bytes", "set_key", "bands"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, minhash = Shingler(words), OnePermutation()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            out = [
                (len(s), len(t or b""), set_key(s), minhash.band_keys(minhash.signature(s))) if len(s) else (0, len(t or b""), None, None)
                for t, s in zip(texts, shingler.sets(texts))
            ]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names)

    return rows.mapInArrow(sign, schema_with_id(rows.schema["id"].dataType, "n_shingles long, n_bytes long, set_key binary, bands array<long>"))


def link_within(texts: list[bytes], keys: list[bytes], sides: list[int], words: int, percent: int) -> list[bytes]:
    """For each document the smallest key among those it is linked with, directly or through others.

    Signatures order the pairs, most similar first; sets are compared in full, but only where
    that can still join two components. With two ``sides``, pairs within one are left to
    other calls.
    """
    minhash = OnePermutation()
    sets = list(Shingler(words).sets(texts))
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([minhash.signature(s) for s in sets])
    side = np.array(sides)
    marks = np.array([marked(s) for s in sets])
    unmarked = sizes - np.bitwise_count(marks).sum(axis=1, dtype=np.int64)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    found: list[np.ndarray] = []
    for i in range(len(sets) - 1):
        near = (np.minimum(sizes[i], sizes[i + 1 :]) * 100 >= percent * np.maximum(sizes[i], sizes[i + 1 :]))
        if len(set(sides)) > 1:
            near &= side[i + 1 :] != side[i]
        others = np.flatnonzero(near) + i + 1
        agree = (signatures[others] == signatures[i]).mean(axis=1)
        # A set shares at most its shingles without a mark of their own and one for each mark in common: an exact bound.
        shared = np.minimum(unmarked[i], unmarked[others]) + np.bitwise_count(marks[others] & marks[i]).sum(axis=1, dtype=np.int64)
        keep = 100 * shared >= percent * (sizes[i] + sizes[others] - shared)
        found.append(np.column_stack([agree[keep], np.full(keep.sum(), i), others[keep]]))
    pairs = np.concatenate(found) if found else np.zeros((0, 3))
    for _, i, j in pairs[np.argsort(-pairs[:, 0], kind="stable")]:
        a, b = find(i := int(i)), find(j := int(j))
        if a != b:
            both = np.concatenate([sets[i], sets[j]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                root[a] = b
    smallest: dict[int, bytes] = {}
    for i, key in enumerate(keys):
        smallest[r] = min(key, smallest.get(r := find(i), key))
    return [smallest[find(i)] for i in range(len(keys))]


def texts_by_set(table: pa.Table, words: int) -> dict[bytes, tuple[bytes, int]]:
    """Text and tile of each set in ``table``. An id may stand for several texts; only the one that has the set counts."""
    held = {}
    for key, tile, text in zip(*(table.column(c).to_pylist() for c in ("set_key", "tile", "text"))):
        if key not in held and set_key(next(Shingler(words).sets([text]))) == key:
            held[key] = (text, tile)
    return held


def likely_needed(rows: DataFrame, members: DataFrame) -> DataFrame:
    """All ``rows`` whose ``id`` is a ``first_id`` of ``members``, and few others.

    Most documents resemble no other one. A bitmap of hashed ids, which every task gets, drops
    them before a join has to shuffle their texts.
    """
    places = min(MOST_PLACES, ID_PLACES * max(1, members.count()))
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(places))
    bitmaps = members.select(place("first_id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bit = F.bitmap_bit_position(place("id"))
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("bucket", F.bitmap_bucket_number(place("id"))).join(F.broadcast(bitmaps), "bucket")
    return held.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def tiles_of(which: Column, tile_docs: int, tile_bytes: int) -> Column:
    """Aggregate: the number of tiles that the members for which ``which`` holds fill."""
    size = F.when(which, F.col("n_bytes"))
    return F.greatest(F.ceil(F.count(size) / tile_docs), F.ceil(F.coalesce(F.sum(size), F.lit(0)) / tile_bytes)).cast("int")


def tiled(members: DataFrame, tile_docs: int, tile_bytes: int) -> DataFrame:
    """Adds how many ``tiles`` the group of each member is cut into, and its own ``tile``."""
    tiles = members.groupBy("group").agg(tiles_of(F.lit(True), tile_docs, tile_bytes).alias("tiles"))
    return members.join(tiles, "group").withColumn("tile", F.pmod(F.xxhash64("set_key"), F.col("tiles")).cast("int"))


def settle_around_hubs(
    rows: DataFrame, large: DataFrame, words: int, percent: int, tile_docs: int, tile_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round over groups of many tiles: links found, meetings still due, and the members that did not join their hub.

    Each tile is compared within itself and with the hub of its group, so this work grows
    with the members and not with their pairs. Members that hang together with the hub are
    not compared with each other again. They meet the others only where that can matter:
    Jaccard distance is a metric, so two linked sets are about equally far from the hub.
    """
    hubs = large.groupBy("group").agg(F.max_by("set_key", F.struct("reach", "set_key")).alias("hub"))
    own = F.when(F.col("set_key") == F.col("hub"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array("tile"))
    placed = large.join(hubs, "group").select("group", "hub", "set_key", "first_id", F.explode(own).alias("tile"))
    texts = rows.join(placed, rows["id"].eqNullSafe(placed["first_id"])).select("group", "hub", "tile", "set_key", "text")

    def measure(table: pa.Table) -> pa.Table:
        group, hub = table.column("group")[0].as_py(), table.column("hub")[0].as_py()
        held = texts_by_set(table, words)
        keys, members = list(held), [text for text, _ in held.values()]
        roots = link_within(members, keys, [0] * len(keys), words, percent)
        center = next(Shingler(words).sets([held[hub][0]]))
        common = [(len(s), len(np.intersect1d(s, center, assume_unique=True))) for s in Shingler(words).sets(members)]
        return pa.table({
            "group": pa.array([group] * len(keys), pa.binary()), "a": pa.array(keys, pa.binary()), "b": pa.array(roots, pa.binary()),
            "is_hub": [key == hub for key in keys], "joined": [root == roots[keys.index(hub)] for root in roots],
            "distance": [1 - both / (size + len(center) - both) for size, both in common]})

    measured = stored(
        texts.groupBy("group", "tile").applyInArrow(measure, "group binary, a binary, b binary, is_hub boolean, joined boolean, distance double"), "measured")
    apart = 1 - percent / 100 + 1e-9
    spread = measured.groupBy("group").agg(
        F.min(F.when(~F.col("joined"), F.col("distance"))).alias("nearest_other"), F.max(F.when(F.col("joined"), F.col("distance"))).alias("farthest_joined"),
        (F.count_if(~F.col("joined")) <= 0.75 * F.count("*")).alias("shrinks"))
    judged = stored(
        measured.where("not is_hub").select("group", F.col("a").alias("set_key"), "joined", "distance").join(spread, "group")
        .join(large.select("set_key", "first_id", "n_bytes", "reach"), "set_key"), "judged")

    due = judged.where(F.when(F.col("joined"), F.col("distance") + apart >= F.col("nearest_other")).otherwise(F.col("distance") - apart <= F.col("farthest_joined")))
    counts = due.groupBy("group").agg(
        tiles_of(F.col("joined"), tile_docs, tile_bytes).alias("joined_tiles"), tiles_of(~F.col("joined"), tile_docs, tile_bytes).alias("other_tiles"))
    own, partners = (F.when(F.col("joined"), F.col(x)).otherwise(F.col(y)) for x, y in (("joined_tiles", "other_tiles"), ("other_tiles", "joined_tiles")))
    due = due.join(counts.where("joined_tiles > 0 and other_tiles > 0"), "group").withColumn("own", F.pmod(F.xxhash64("set_key"), own).cast("int")).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partners - 1)))
    low, high = (F.when(F.col("joined"), F.col(x)).otherwise(F.col(y)) for x, y in (("own", "partner"), ("partner", "own")))
    meetings = due.select("set_key", "first_id", "group", F.col("joined").cast("int").alias("tile"), low.alias("low"), high.alias("high"))
    others = judged.where("not joined").select("set_key", "first_id", "n_bytes", "group", "reach", "shrinks")
    return measured.select("a", "b").where("a != b"), meetings, others


def find_near_duplicates(
    docs: DataFrame, percent: int = 85, words: int = 5, id_col: str = "doc_id", text_col: str = "text",
    tile_docs: int = TILE_DOCS, tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) of each row.

    Two documents are linked if the sets of their runs of ``words`` words have a Jaccard
    similarity of at least ``percent`` / 100. A text of fewer words is one run; a null text
    or one without words has an empty set and is linked with nothing, so its component is
    its own id. Rows with equal sets, repeated rows too, are always in one component.

    1. Equal sets are reduced to one representative.
    2. Representatives that share a band of their signatures meet in a bucket. Each is tied
       to the smallest of its bucket, a star instead of all pairs; what hangs together after
       that is a group of candidates.
    3. Groups of more than one tile are compared with a hub, and what does not join it with the
       next one, as long as at least a quarter joins (see ``settle_around_hubs``).
    4. Within what is left of a group, full sets are compared. Where that is still more than a
       tile, each pair of tiles is a task of its own, so no task holds a whole group and no
       link is lost.
    """
    rows = id_and_text(docs, id_col, text_col)
    signed = stored(sign_documents(rows, words), "signed")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands"))
    sets = stored(sets, "sets")

    banded = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).where("hub != last")
    star = banded.join(hubs.select("band", "hub"), "band").where("set_key != hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    groups = stored(connected_components(star), "groups")

    members = groups.join(sets.drop("bands"), groups["node"] == sets["set_key"]).select("set_key", "first_id", "n_bytes", F.col("component").alias("group"))
    members = stored(tiled(members, tile_docs, tile_bytes), "members")
    rows = likely_needed(rows, members)
    rest, around_hubs, due = members.where("tiles = 1"), [], []
    large = members.where("tiles > 1")
    if not large.isEmpty():
        # The set that most others are tied to is the likeliest centre of its group.
        reach = star.groupBy(F.col("b").alias("set_key")).agg(F.count("*").alias("reach"))
        large = stored(large.join(reach, "set_key", "left").fillna(0, ["reach"]), "large")
    while not large.isEmpty():
        found, meetings, others = settle_around_hubs(rows, large, words, percent, tile_docs, tile_bytes)
        around_hubs.append(found)
        due.append(meetings)
        others = stored(tiled(others, tile_docs, tile_bytes), "others")
        rest = rest.unionByName(others.where("tiles = 1 or not shrinks").select(rest.columns))
        large = others.where("tiles > 1 and shrinks").drop("shrinks")

    # A tile meets itself and every other tile of its group once.
    meetings = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "set_key", "first_id", "group", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), F.lit(0).alias("round"))
    for i, more in enumerate(due, 1):
        meetings = meetings.unionByName(more.withColumn("round", F.lit(i)))
    texts = rows.join(meetings, rows["id"].eqNullSafe(meetings["first_id"])).select("round", "group", "low", "high", "tile", "set_key", "text")

    def link(table: pa.Table) -> pa.Table:
        held = texts_by_set(table, words)
        keys = list(held)
        roots = link_within([t for t, _ in held.values()], keys, [s for _, s in held.values()], words, percent)
        return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array(roots, pa.binary())})

    links = texts.groupBy("round", "group", "low", "high").applyInArrow(link, "a binary, b binary").where("a != b")
    for found in around_hubs:
        links = links.union(found)
    linked = connected_components(stored(links, "links"))
    component = F.coalesce("component", "set_key")
    first = sets.join(linked, sets["set_key"] == linked["node"], "left").select("set_key", "first_id", component.alias("component"))
    first = stored(first, "first")
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = first.join(smallest, "component").select("set_key", "component_id")
    return signed.join(by_set, "set_key", "left").select(
        "id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of each document, of which the smallest id is kept."""
    found = find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
