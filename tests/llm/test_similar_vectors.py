"""Vector groups against all pairs worked out in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.similar_vectors import similar_vector_groups


def brute_force(rows, threshold):
    good = {}
    for ident, vector in rows:
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            good[ident] = np.array(vector, np.float64)
    links = {ident: set() for ident, _ in rows}
    for a, x in good.items():
        for b, y in good.items():
            if a < b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a].add(b)
                links[b].add(a)
    out = {}
    for ident in links:
        seen, todo = {ident}, [ident]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[ident] = (len(links[ident]), min(seen), min(seen) == ident)
    return out


@pytest.mark.parametrize("tile", [8192, 40])
def test_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr("strata.llm.similar_vectors.TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(k * 5, [float(x) for x in np.float32(centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.1, 0.25, 0.4]))]) for k in range(150)]
    rows += [(10_000 + k, rows[3][1]) for k in range(4)]
    rows += [(20_000, None), (20_001, []), (20_002, [0.0] * 16), (20_003, [None] * 16), (20_004, [float("nan")] * 16), (20_005, [float("inf")] + [0.0] * 15)]
    rows += [(20_006, [1.0]), (20_007, [2.0]), (20_008, [-1.0]), (20_009, [-0.0, 1.0]), (20_010, [0.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vector_groups(frame).collect()}
    assert got == brute_force(rows, 0.95)


def test_empty_table(spark):
    assert similar_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
