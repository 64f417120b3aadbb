from __future__ import annotations

import numpy as np
import pytest

from tabulon.llm.nearest import Forest, find_nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_nearest(queries: list[tuple], rows: list[tuple], k: int) -> dict:
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i, vector in queries:
        scores = (data * np.array(vector, float)).sum(axis=1)
        order = [j for j in np.lexsort([ids, -scores]) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found(table) -> dict:
    out = {}
    for r in sorted(table.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_queue_visits_every_leaf_once_nearest_first():
    rng = np.random.default_rng(5)
    data = rng.normal(size=(900, 6))
    forest = Forest.fit(data, trees=3, levels=8)
    visits = list(forest.visits(data[0]))
    assert len(visits) == len(set(visits)) == 3 * 256
    assert {*enumerate(forest.leaf_of(data[:1])[0].tolist())} == {*visits[:3]}


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_recall_against_all_rows(spark, spread):
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(30, 24))
    rows = [(i, (centers[i % 30] + rng.normal(size=24) * spread).astype(np.float32).tolist()) for i in range(6000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    queries = [r for r in rows if r[0] % 20 == 0]
    got = found(find_nearest(table.where("vec_id % 20 = 0"), table, leaf_rows=64, tile_rows=100))
    true = plain_nearest(queries, rows, 20)
    assert set(got) == set(true) and all(len(g) == 20 for g in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in true[q]}) / 20 for q in true]) >= 0.9


def test_copies_odd_rows_and_few_candidates(spark):
    same, other = [1.0, 2.0, 0.5], [0.5, -3.0, 1.0]
    rows = [(i, same) for i in range(300)] + [(i, other) for i in range(300, 310)] + [(400, [9.0, 0.0, 0.0])]
    odd = [(500, None), (501, []), (502, [0.0] * 3), (503, [1.0, None, 1.0]), (504, [float("nan")] * 3), (None, same)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = found(find_nearest(table, table, k=4, recall=1.0, leaf_rows=8, tile_rows=50))
    assert got == plain_nearest(rows, rows, 4)
    few = table.where("vec_id in (1, 300, 400, 501)")
    assert found(find_nearest(few, few)) == plain_nearest(few := [rows[1], rows[300], rows[310]], few, 20)
    assert find_nearest(table.limit(0), table).count() == 0 == find_nearest(table, table.limit(0)).count()
