"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``id``, ``component_id``) per linked id, the component named by its smallest id.

    Alternates two steps until nothing changes: every id points its larger
    neighbours at its smallest one, then its smaller neighbours too.  The
    number of rounds grows with the logarithm of the component size, and no
    neighbourhood is gathered in one place: minima are aggregated partially
    and joined back.  Ids without a link, and links of an id with itself or
    with null, give no row.
    """
    x, y = F.col(a).cast("long"), F.col(b).cast("long")
    edges = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"), (x != y).alias("ok"))
    edges = staged(edges.where("ok").select("u", "v").distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u != v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    ends = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return ends.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
