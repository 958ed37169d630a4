"""Clustering of vectors around centroids in exact whole numbers.

Vectors are cut into blocks of a few dimensions, and each chunk of the table
keeps a dictionary of the distinct subvectors of every block, with one code
per vector and block.  Nothing is lost by that.  In each round the distances
between the subvectors and the centroids are computed once per dictionary
entry; a vector's distance is the sum of those that its codes name.

Dictionaries belong to their chunk, so they are bounded, none is sent around,
and a chunk can be read again when an executor is lost.  A round shuffles one
row per centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

BLOCK_DIMENSIONS = 8

# Whole-number components stay below this, so that a squared distance fits a 64-bit number.
LARGEST_COMPONENT = 1 << 27

_CODED = "ids array<long>, codes array<binary>, entries array<binary>"


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids.

    A component x counts as the whole number floor(scale * x).  The first
    centroids are the vectors whose ids, written behind the seed and a colon,
    have the smallest SHA-256 hashes.  Each round assigns all vectors, ties to
    the smaller centroid number, and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.

    Vectors that are null, have another number of dimensions, or hold null or
    non-finite components are left out.  Rows that repeat an id count as
    vectors of their own.  With fewer vectors than centroids each starts one;
    without any the result is empty.  A component beyond ``LARGEST_COMPONENT``
    raises an error, as distances would no longer be exact.

    Returns one row per vector: the id column, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all), and ``centroid_sha256`` (of the components of the
    cluster's centroid, joined by commas).
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType
    # The size check stands alone: a vector of another length is never looked into.
    finite = F.forall(F.col("_v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast("array<double>").alias("_v"))
    rows = rows.where(F.when(F.size("_v") == dimensions, finite).otherwise(False))

    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(by_hash.asc_nulls_last(), "_v").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {kind.simpleString()}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _whole(np.array([r["_v"] for r in first]), scale)

    coded = staged(_dictionary_coded(rows, dimensions, scale), "vector-codes")
    for _ in range(rounds):
        moved = _means(coded, centroids)
        if np.array_equal(moved, centroids):
            break  # all further rounds would give the same
        centroids = moved

    assigned = staged(_assigned(coded, centroids), "assigned-vectors")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(k, total, sum(sums.values()), hashes[k]) for k, total in sums.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    out = assigned.join(F.broadcast(about), "cluster")
    return out.select(F.col("id").cast(kind).alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _whole(components: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(components * scale)
    if scaled.size and np.abs(scaled).max() > LARGEST_COMPONENT:
        raise ValueError(f"a vector component exceeds {LARGEST_COMPONENT / scale}")
    return scaled.astype(np.int64)


def _dictionary_coded(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """One row per chunk of vectors: their ids, and per block the codes and the distinct subvectors."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _whole(batch.column("_v").flatten().to_numpy(), scale).reshape(-1, dimensions)
            codes, entries = [], []
            for a in range(0, dimensions, BLOCK_DIMENSIONS):
                block = np.ascontiguousarray(values[:, a : a + BLOCK_DIMENSIONS])
                as_bytes = block.view(np.dtype((np.void, 8 * block.shape[1]))).ravel()
                _, where, code = np.unique(as_bytes, return_index=True, return_inverse=True)
                codes.append(code.astype(np.int32).tobytes())
                entries.append(block[where].tobytes())
            columns = [pa.array([batch.column("_id").to_pylist()], pa.list_(pa.int64())), *(pa.array([x], pa.list_(pa.binary())) for x in (codes, entries))]
            yield pa.record_batch(columns, names=["ids", "codes", "entries"])

    return rows.mapInArrow(encode, _CODED)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    """The ids, codes and flat dictionaries of each chunk."""
    for batch in batches:
        for k in range(batch.num_rows):
            codes = [np.frombuffer(c, np.int32) for c in batch.column("codes")[k].as_py()]
            yield batch.column("ids")[k].values, codes, [np.frombuffer(e, np.int64) for e in batch.column("entries")[k].as_py()]


def _nearest(codes: list[np.ndarray], entries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a chunk, and its squared distance."""
    distances = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for k, (code, flat) in enumerate(zip(codes, entries, strict=True)):
        part = centroids[:, k * BLOCK_DIMENSIONS : (k + 1) * BLOCK_DIMENSIONS]
        subvectors = flat.reshape(-1, part.shape[1])
        to_centroids = np.stack([np.square(subvectors - c).sum(axis=1) for c in part], axis=1)
        distances += to_centroids[code]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _means(coded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one more round."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, codes, entries in _chunks(batches):
            cluster, _ = _nearest(codes, entries, centroids)
            counts += np.bincount(cluster, minlength=k)
            for b, (code, flat) in enumerate(zip(codes, entries, strict=True)):
                place = slice(b * BLOCK_DIMENSIONS, (b + 1) * BLOCK_DIMENSIONS)
                subvectors = flat.reshape(len(flat) // totals[:, place].shape[1], -1)
                uses = np.bincount(cluster * len(subvectors) + code, minlength=k * len(subvectors))
                totals[:, place] += uses.reshape(k, -1) @ subvectors
        columns = [pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["cluster", "n", "totals"])

    sums = coded.mapInArrow(add_up, "cluster int, n long, totals array<long>").where("n > 0")
    sums = sums.select("cluster", "n", F.posexplode("totals").alias("d", "total")).groupBy("cluster", "d")
    moved = centroids.copy()
    # One row per centroid and dimension.  Sums over all vectors may exceed a 64-bit number.
    for r in sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        moved[r["cluster"], r["d"]] = int(r["total"]) // r["n"]
    return moved


def _assigned(coded: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, entries in _chunks(batches):
            cluster, distance = _nearest(codes, entries, centroids)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return coded.mapInArrow(assign, "id long, cluster int, distance long")
