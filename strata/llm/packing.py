"""Packing documents into training sequences of a fixed length.

Best-fit decreasing with conflicts: bins are kept in the order of their free
room, and a document goes to the fullest bin that still holds it and does not
conflict.  Each bin carries bitmaps of the duplicate clusters and of the
sources it holds; where a bin conflicts, the search goes on with the next
larger room until a compatible bin is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

# Documents that are packed together.  Groups are dealt by a hash of the id,
# so their size does not depend on sources or clusters.
GROUP_DOCUMENTS = 10_000


def pack_documents(lengths: DataFrame, capacity: int = 4096, per_source: int = 4) -> DataFrame:
    """Place documents in bins of ``capacity`` tokens.

    Takes ``doc_id``, ``n_tokens``, ``source`` and ``cluster``.  A bin holds no
    two documents of one duplicate cluster and at most ``per_source`` of one
    source; a null cluster or source conflicts with nothing.  A longer
    document is cut into full bins and a rest.  Documents without tokens
    (null, 0 or less) get no place.  Equal rows are placed one by one.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (in the
    document), ``n_tokens``, ``bin_id``, ``bin_start`` (in the bin).
    """
    rows = lengths.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"), F.col("source").cast("string"), F.col("cluster").cast("long"))
    rows = staged(rows.where("n_tokens > 0"), "lengths")
    groups = max(1, -(-rows.count() // GROUP_DOCUMENTS))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "doc_id"], ascending=[False, True], kind="stable")
        placed = best_fit(list(group[["doc_id", "n_tokens", "source", "cluster"]].itertuples(index=False, name=None)), capacity, per_source)
        out = pd.DataFrame(placed, columns=["doc_id", "piece", "start", "n_tokens", "bin_id", "bin_start"])
        out["bin_id"] += int(group["group"].iloc[0]) << 32
        return out

    return rows.groupBy("group").applyInPandas(pack, "doc_id long, piece int, start long, n_tokens long, bin_id long, bin_start long")


def best_fit(documents: list[tuple], capacity: int, per_source: int) -> list[tuple]:
    """Place (id, tokens, source, cluster) rows, longest first, as (id, piece, start, tokens, bin, place in bin)."""
    # Only what occurs often enough to conflict needs a bit.
    clusters, sources = (Counter(d[k] for d in documents if not pd.isna(d[k])) for k in (3, 2))
    cluster_bits = {c: 1 << k for k, c in enumerate(c for c, n in clusters.items() if n > 1)}
    source_bits = {s: 1 << k for k, s in enumerate(s for s, n in sources.items() if n > per_source)}
    held: list[list[int]] = []  # per bin: its clusters, then sources held at least once, twice, ...
    rooms: list[tuple[int, int]] = []  # free room and number of each bin with any, in order
    out: list[tuple] = []
    for ident, tokens, source, cluster in documents:
        cluster_bit, source_bit = cluster_bits.get(cluster, 0), source_bits.get(source, 0)
        for start in range(0, tokens, capacity):
            size = min(capacity, tokens - start)
            at = bisect_left(rooms, (size, -1))
            while at < len(rooms):
                bitmaps = held[rooms[at][1]]
                if not bitmaps[0] & cluster_bit and not bitmaps[-1] & source_bit:
                    break
                at += 1
            if at < len(rooms):
                room, number = rooms.pop(at)
            else:
                room, number = capacity, len(held)
                held.append([0] * (per_source + 1))
            bitmaps = held[number]
            bitmaps[0] |= cluster_bit
            for level in range(1, per_source + 1):
                if not bitmaps[level] & source_bit:
                    bitmaps[level] |= source_bit
                    break
            out.append((ident, start // capacity, start, size, number, capacity - room))
            if room > size:
                insort(rooms, (room - size, number))
    return out
