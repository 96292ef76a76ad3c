"""Similar vectors against all pairs, and the cover tree's own promises."""

from __future__ import annotations

import numpy as np
import pytest

from logloom.llm import vector_dedup
from logloom.llm.vector_dedup import CoverTree, dual_traversal, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int, key string"


def clustered(seed: int, n: int, dims: int = 16) -> np.ndarray:
    """Points alone, tight groups, and chains whose ends are far apart."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, dims))
    points[n // 2 : 3 * n // 4] = points[0] + 0.1 * rng.normal(size=(3 * n // 4 - n // 2, dims))
    for i in range(3 * n // 4, n):
        points[i] = points[i - 1] + 0.28 * rng.normal(size=dims)
    return points[rng.permutation(n)].astype(np.float32)


def expected_groups(rows, cosine=0.93):
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows if label is not None and v is not None
              and None not in v and np.isfinite(v).all() and np.any(v)]
    lowest, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    pairs = [(a, b) for a, v, x in usable for b, w, y in usable
             if a != b and x == y and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= cosine]
    for a, _ in pairs:
        links[a] += 1
    while any(lowest[a] != lowest[b] for a, b in pairs):
        for a, b in pairs:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (links[i], lowest[i], lowest[i] == i) for i in lowest}


def test_tree_radii_halve_and_traversal_counts_every_pair():
    points = clustered(1, 700).astype(float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    one, other = CoverTree(points[:400]), CoverTree(points[300:])
    for level, (first, end, radius) in enumerate(one.levels):
        assert (radius <= 2 / 2**level + 1e-7).all() and (end > first).all()
        assert level == 0 or set(one.levels[level - 1][0]) <= set(first)
    copies = np.arange(400) % 3 + 1
    links, lowest = dual_traversal(one, other, copies, 0.93)
    near = one.points @ other.points.T >= 0.93
    assert (links == near @ copies).all() and near.sum() > 5000
    assert all(lowest[a] == lowest[400 + b] for a, b in zip(*np.nonzero(near)))


@pytest.mark.parametrize("tile, centres", [(4096, 2048), (40, 2048), (40, 3)])
def test_groups_match_all_pairs(spark, monkeypatch, tile, centres):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    monkeypatch.setattr(vector_dedup, "CENTRES", centres)
    points = clustered(2, 400)
    rows = [(i * 7 % 401, points[i].tolist(), i % 5 // 4, 0, "x") for i in range(400)]
    rows += [(500 + i, points[0].tolist(), 0, 0, "x") for i in range(9)] + [(600, (points[0] * 3).tolist(), 0, 0, "x")]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected_groups(rows) and len(got) == len(rows)


def test_odd_vectors_and_empty_tables(spark):
    v = [1.0, 2.0]
    rows = [(1, v, 1), (2, v, None), (3, None, 1), (4, [0.0, 0.0], 1), (5, [1.0, None], 1), (6, [float("nan"), 1.0], 1),
            (7, [float("inf"), 1.0], 1), (8, v, 1), (9, v, 2), (None, v, 1), (10, [1e-30, 2e-30], 1), (11, [1e30, 2e30], 1)]
    rows = [(*r, 0, None) for r in rows]
    got = {tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked = {1, 8, 10, 11}
    assert got == {(i, 3 * (i in linked), 1 if i in linked else i, i not in linked - {1}) for i in range(1, 12)} | {(None, 0, None, True)}
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
