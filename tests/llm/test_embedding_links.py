from __future__ import annotations

import numpy as np
import pytest

from tabulon.llm.embedding_links import link_embeddings, linked_pairs


def test_pairs_equal_all_cosines():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(300, 20)) * 2.0 ** -np.arange(20), rng.normal(size=(400, 20)) * 2.0 ** -np.arange(20)
    cosines = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    axes = np.linalg.eigh(a.T @ a)[1][:, ::-1]
    assert {*zip(*linked_pairs(a, b, axes, 0.9))} == {*zip(*np.nonzero(cosines >= 0.9))}


@pytest.mark.parametrize("tile_vectors", [2048, 12])
def test_links_equal_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(12, 16))
    data = [(centers[k % 12] + rng.normal(size=16) * 0.12).astype(np.float32).tolist() for k in range(150)]
    data += [data[0], data[0], [2 * x for x in data[0]], data[7]]
    rows = [(i, v, i % 2) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, data[0], None), (301, data[0][:8], 0), (302, data[0][:8], 0)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, label int, n_links double")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in link_embeddings(table, tile_vectors=tile_vectors).collect()}

    def cosine(a, b):
        x, y = np.array(a), np.array(b)
        return x @ y / np.sqrt((x @ x) * (y @ y))

    good = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = {r[0]: {s[0] for s in good if s[0] != r[0] and s[2] == r[2] and len(s[1]) == len(r[1]) and cosine(r[1], s[1]) >= 0.93} for r in good}
    root = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, others in links.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    assert got == {r[0]: (len(links.get(r[0], ())), root[r[0]]) for r in rows}


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
