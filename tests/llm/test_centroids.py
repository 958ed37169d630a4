"""Clusters of vectors against the same rounds in plain Python numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from strata.llm.centroids import cluster_vectors


def plain_clusters(vectors, clusters, rounds):
    """One row per vector by following the definition step by step."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, d, c in found)


def test_equals_plain_rounds(spark):
    rng = random.Random(5)
    rows = [(k, [rng.gauss(0, 0.2) for _ in range(64)]) for k in range(300)]
    rows += [(300 + k, rows[7][1]) for k in range(150)]  # copies of one vector
    rows += [(500, None), (501, []), (502, [0.1] * 63), (503, [0.1] * 63 + [None]), (504, [0.1] * 63 + [math.nan]), (505, [math.inf] * 64), (506, [0.0] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS cluster", "1 AS id").repartition(5)
    for rounds in (0, 3, 10):
        assert sorted(map(tuple, cluster_vectors(frame, rounds=rounds).collect())) == plain_clusters(rows, 8, rounds)


def test_few_vectors_ties_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    same = [(k, [0.25] * 64) for k in range(20)]
    got = cluster_vectors(spark.createDataFrame(same, schema)).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in got} == {(0, 0, 0)} and len(got) == 20
    two = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(two, schema)).collect())) == plain_clusters(two, 8, 10)
    empty = cluster_vectors(spark.createDataFrame([(1, None)], schema))
    assert empty.count() == 0 and empty.columns[:2] == ["vec_id", "cluster"]


def test_components_beyond_exact_distances_are_an_error(spark):
    frame = spark.createDataFrame([(k, [1e30] * 64) for k in range(3)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="component exceeds"):
        cluster_vectors(frame)
