"""Near-duplicate vectors by products of quantised tiles.

Vectors are scaled to length one and rounded to 8-bit codes.  A product of two
tiles of codes gives every cosine up to an error that the rounding errors of
the two vectors bound, so only pairs that may reach the threshold are worked
out in double precision.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.staging import staged
from strata.llm.text_arrays import sorted_runs

TILE = 8192
STRIP = 512

# Products of 8-bit codes add up exactly in single precision over so many dimensions.
EXACT_DIMENSIONS = 1024


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine in double precision is ``threshold`` or more, over all pairs.

    A vector that is null, empty, zero, or holds a null or non-finite value is
    linked with nothing, as are vectors of different lengths.  Returns one row
    per vector: the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (true for that smallest id).
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(usable, F.col("vector")).alias("vector"))
    # Zeros of either sign are the same number.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    classes = staged(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "vectors")

    tiles = max(1, -(-classes.count() // TILE))
    placed = classes.withColumns({"size": F.size("vector"), "part": F.pmod(F.xxhash64("class_id"), F.lit(tiles)).cast("int")})
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    placed = placed.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other")
    placed = placed.repartition(max(1, tiles * (tiles + 1) // 2), "size", "i", "j").sortWithinPartitions("size", "i", "j")
    found = staged(placed.mapInArrow(_tile_links(threshold), "class_id long, joined long, links long"), "vector-links")

    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("joined IS NOT NULL"), "class_id", "joined").withColumnRenamed("id", "class_id")
    named = classes.join(counts, "class_id", "left").join(components, "class_id", "left")
    named = named.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
    )
    out = rows.join(named, "vector", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _tile_links(threshold: float):
    """Per tile pair: how many vectors each one is linked with, and links that join all that are linked."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_runs(batches, ("size", "i", "j")):
            ids, part, copies = (tile.column(c).to_numpy() for c in ("class_id", "part", "copies"))
            vectors = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares finite
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            step = np.abs(vectors).max(axis=1, keepdims=True) / 127
            codes = np.rint(vectors / step)
            error = np.linalg.norm(vectors - codes * step, axis=1)
            scaled = codes.astype(np.float32), step[:, 0], error * (1 + error) + 1e-6
            i, j = tile.column("i")[0].as_py(), tile.column("j")[0].as_py()
            left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)

            linked = np.zeros(len(ids), np.int64)
            label = np.arange(len(ids))
            joins: list[tuple[int, int]] = []
            for at in range(0, len(left), STRIP):
                rows = left[at : at + STRIP]
                a, b = _possible_pairs(rows, right, *scaled, threshold)
                if i == j:
                    a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
                near = np.concatenate([np.einsum("ij,ij->i", vectors[a[k : k + 65536]], vectors[b[k : k + 65536]]) >= threshold for k in range(0, len(a), 65536)] or [np.zeros(0, bool)])
                a, b = a[near], b[near]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                for one, others in _grouped(a, b):
                    apart, first = np.unique(label[others], return_index=True)
                    new = apart != label[one]
                    if new.any():
                        joins += [(one, k) for k in others[first[new]]]
                        label[np.isin(label, apart)] = label[one]
            some = np.flatnonzero(linked)
            one, other = np.array(joins, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([ids[some], ids[one]])),
                    pa.array([*[None] * len(some), *ids[other].tolist()], pa.int64()),
                    pa.array(np.concatenate([linked[some], np.zeros(len(one), np.int64)])),
                ],
                names=["class_id", "joined", "links"],
            )

    return links


def _possible_pairs(rows: np.ndarray, right: np.ndarray, codes: np.ndarray, step: np.ndarray, slack: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose cosine may reach the threshold, by the product of their codes and both rounding errors."""
    product = np.zeros((len(rows), len(right)))
    for k in range(0, codes.shape[1], EXACT_DIMENSIONS):
        product += codes[rows, k : k + EXACT_DIMENSIONS] @ codes[right, k : k + EXACT_DIMENSIONS].T
    product *= step[rows][:, None]
    product *= step[right]
    product += slack[right]
    a, b = np.nonzero(product >= (threshold - slack[rows])[:, None])
    return rows[a], right[b]


def _grouped(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value of the sorted ``a`` with its values of ``b``."""
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    cuts = np.flatnonzero(np.diff(a)) + 1
    for part, others in zip(np.split(a, cuts), np.split(b, cuts), strict=True):
        if len(part):
            yield part[0], others
