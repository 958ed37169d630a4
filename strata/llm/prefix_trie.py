"""The trie of conversation prefixes: how many conversations share each beginning.

Two conversations that begin with the same turns need the shared part only
once, in training as in caches.  Each distinct sequence of first turns is a
node, named by a 128-bit digest of its turns.

Conversations are dealt to shards by a hash, long ones in segments, so that
no shard grows with a prefix that many share.  A shard's node table gives each
distinct digest a slot by a minimal perfect hash; the digest stored in the
slot verifies each look-up.  Sums over subtrees are taken in flat arrays by
slot: what a node adds is scattered to its slot in one shard, that of its
smallest conversation, and then handed from slot to parent slot, the deepest
first.  All shards' sums for a digest add up to the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.text_arrays import mixed

# Turns of one shard, about, and turns of a conversation that stay in one shard.
SHARD_TURNS = 200_000
SEGMENT_TURNS = 1024

# Ids hashed as one piece of text.
PIECE_IDS = 50_000

NODE = ["d1", "d2"]


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at the root.

    Turns are ordered by ``turn_col``, null first; equal ones stand in a fixed
    order that their content decides.  A null role or text is an empty one,
    and turns without a conversation id are left out.  ``conversations`` may
    name further ids, of conversations without turns.  Without any
    conversation the result is empty.

    Returns, all long but the last: the id column, the smallest of the
    conversations that begin with the sequence; ``depth``, its number of
    turns; ``parent_<id column>``, that of the sequence without its last turn
    (null at the root); ``n_convs``, the conversations; ``n_children``, the
    sequences that are one turn longer; ``n_leaves``, those in its subtree that
    no turn follows; ``saved_tokens``, the UTF-8 bytes of last texts in its
    subtree times the conversations beyond the first that share them; and
    ``ends_sha256``, the SHA-256 of the ids of the conversations that end
    here, ascending and joined by commas.
    """
    spark = turns.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = [F.coalesce(F.col(role_col), F.lit("")), text]
    light = turns.select(
        F.col(id_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), *content).alias("h1"),
        F.xxhash64(F.lit(2), *content).alias("h2"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    prefixes = staged(_prefixes(light.where("conv IS NOT NULL")), "prefixes")
    ends = prefixes.groupBy("conv").agg(F.max(F.struct("depth", *NODE)).alias("end")).select("end.d1", "end.d2", "conv")
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        turnless = ids.join(ends.select("conv"), "conv", "left_anti")
        ends = ends.unionByName(turnless.select(F.lit(0).cast("long").alias("d1"), F.lit(0).cast("long").alias("d2"), "conv"))
    ends = staged(ends, "conversation-ends")
    n_all, first = ends.agg(F.count("*"), F.min("conv")).first()

    nodes = staged(_nodes(prefixes), "nodes")
    totals = staged(_subtree_totals(prefixes, nodes, segment_turns), "subtree-totals")
    whole = nodes.agg(F.sum("saved"), F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)), F.count_if(F.col("depth") == 1)).first()
    # The root stands above all shards: its subtree is everything.
    root = [(0, 0, 0, None, None, first, n_all, whole[2], whole[1] or 1, whole[0] or 0)] if n_all else []
    fields = "d1 long, d2 long, depth long, p1 long, p2 long, conv long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    root = spark.createDataFrame(root, fields)

    # Everything known of a node comes together by its digest, without a join.
    known = nodes.select(*NODE, "depth", "p1", "p2", "conv", "n_convs", "n_children", F.lit(None).cast("long").alias("n_leaves"), F.lit(None).cast("long").alias("saved_tokens")).unionByName(root)
    known = known.unionByName(totals, allowMissingColumns=True).unionByName(_hashed_ends(ends), allowMissingColumns=True)
    known = known.groupBy(*NODE).agg(*(F.max(c).alias(c) for c in known.columns if c not in NODE))
    known = staged(known, "known-nodes")
    parents = known.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv").alias("parent"))
    parent = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("parent")).cast("long")
    # Children of the root need no look-up, and would all meet at one row.
    key = F.when(F.col("depth") > 1, F.col("p1"))
    joined = known.withColumn("p1", key).join(parents, ["p1", "p2"], "left")
    return joined.select(
        F.col("conv").alias(id_col),
        "depth",
        parent.alias(f"parent_{id_col}"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _prefixes(light: DataFrame) -> DataFrame:
    """For each turn: its place ``depth`` in the conversation (from 1), and the digests of the turns up to it and before it.

    A digest is the exclusive or of hashes of each turn with its place, so
    parts of a long conversation can be digested by different tasks and put
    together afterwards.
    """
    in_order = ["conv", "turn", "h1", "h2"]
    rows = staged(light.repartitionByRange(*in_order).withColumn("part", F.spark_partition_id()), "turns")
    within = Window.partitionBy("conv", "part").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(within).cast("long")
    hashes = {f"g{k}": F.xxhash64(F.lit(k), "depth", "h1", "h2") for k in (1, 2)}

    # Only conversations that lie across a border between ranges are in several parts: at most one for each border.
    split = rows.groupBy("conv", "part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier)).where("before IS NOT NULL")
    split = staged(split.select("conv", "part", "before"), "split-conversations")
    pieces = rows.join(F.broadcast(split.select("conv").distinct()), "conv", "left_semi").withColumn("place", place)
    pieces = pieces.join(F.broadcast(split), ["conv", "part"], "left").withColumn("depth", F.col("place") + F.coalesce("before", F.lit(0))).withColumns(hashes)
    pieces = pieces.groupBy("conv", "part").agg(F.max("before").alias("before"), F.bit_xor("g1").alias("x1"), F.bit_xor("g2").alias("x2"))
    carried = pieces.withColumns({"x1": F.bit_xor("x1").over(earlier), "x2": F.bit_xor("x2").over(earlier)}).where("before IS NOT NULL")

    placed = rows.withColumn("place", place).join(F.broadcast(staged(carried, "carried-digests")), ["conv", "part"], "left")
    placed = placed.withColumn("depth", F.col("place") + F.coalesce("before", F.lit(0))).withColumns(hashes)
    up_to = within.rowsBetween(Window.unboundedPreceding, 0)
    digests = {f"d{k}": F.bit_xor(f"g{k}").over(up_to).bitwiseXOR(F.coalesce(f"x{k}", F.lit(0).cast("long"))) for k in (1, 2)}
    placed = placed.withColumns(digests)
    return placed.select("conv", "depth", *NODE, F.col("d1").bitwiseXOR(F.col("g1")).alias("p1"), F.col("d2").bitwiseXOR(F.col("g2")).alias("p2"), "n_bytes")


def _nodes(prefixes: DataFrame) -> DataFrame:
    """The distinct prefixes, with what each adds to the sums over the subtrees that it is in."""
    same = [F.min(c).alias(c) for c in ("depth", "p1", "p2", "conv")]
    unlike = (F.min("depth") != F.max("depth")) | (F.min("n_bytes") != F.max("n_bytes")) | (F.min("p1") != F.max("p1"))
    saved = F.when(unlike, F.raise_error(F.lit("two prefixes have the same digest")).cast("long")).otherwise((F.count("*") - 1) * F.min("n_bytes"))
    nodes = prefixes.groupBy(*NODE).agg(*same, F.count("*").alias("n_convs"), saved.alias("saved"))
    # Children count at their parent; rows of a node and of its children come together by digest.
    children = nodes.where("depth > 1").groupBy("p1", "p2").agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    both = nodes.withColumn("n_children", F.lit(0).cast("long")).unionByName(children, allowMissingColumns=True)
    return both.groupBy(*NODE).agg(*(F.max(c).alias(c) for c in both.columns if c not in NODE))


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame, segment_turns: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node's subtree."""
    spark = prefixes.sparkSession
    shards = max(-(-prefixes.count() // SHARD_TURNS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    segment = F.floor((F.col("depth") - 1) / segment_turns)
    shard = F.pmod(F.xxhash64("conv", "segment"), F.lit(shards)).alias("shard")
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")

    own = nodes.withColumns({"segment": segment, "leaves": leaf})
    # A segment's last node also stands for what its conversation adds in later segments.
    later = Window.partitionBy("conv").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    sums = own.groupBy("conv", "segment").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    last = prefixes.where(F.col("depth") % segment_turns == 0).withColumn("segment", segment)
    sums = last.select("conv", "segment", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")).unionByName(sums.where("segment > 0"))
    sums = sums.groupBy("conv", "segment").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    sums = sums.withColumns({"leaves": F.sum("leaves").over(later), "saved": F.sum("saved").over(later)}).where("leaves IS NOT NULL")
    handed_on = last.select("conv", "segment", *NODE).join(sums, ["conv", "segment"])

    links = prefixes.withColumn("segment", segment).select(shard, *NODE, "p1", "p2", "depth")
    added = own.select(shard, *NODE, "leaves", "saved").unionByName(handed_on.select(shard, *NODE, "leaves", "saved"))
    rows = links.unionByName(added, allowMissingColumns=True)
    sums = rows.groupBy("shard").applyInArrow(lambda shard: _shard_totals(shard, segment_turns), "d1 long, d2 long, n_leaves long, saved_tokens long")
    return sums.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each has one of the slots from 0 to their number.

    Digests alone at their place in a bit array get their slots there; the
    others go on to the next, smaller array.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.first, self.second = np.empty_like(first), np.empty_like(second)
        used = 0
        while len(first):
            place = self._places(first, second, len(self._levels), 2 * len(first))
            alone = np.bincount(place, minlength=2 * len(first)) == 1
            slots = used + np.cumsum(alone) - 1
            self._levels.append((alone, slots))
            settled = alone[place]
            self.first[slots[place[settled]]], self.second[slots[place[settled]]] = first[settled], second[settled]
            first, second = first[~settled], second[~settled]
            used += int(settled.sum())

    @staticmethod
    def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(first + np.uint64(level)) ^ mixed(second + np.uint64(3 * level + 1))) % np.uint64(size)

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for one that the table doesn't hold."""
        found, left = np.full(len(first), -1), np.arange(len(first))
        for level, (alone, slots) in enumerate(self._levels):
            place = self._places(first[left], second[left], level, len(alone))
            here = alone[place]
            slot, asked = slots[place[here]], left[here]
            found[asked] = np.where((self.first[slot] == first[asked]) & (self.second[slot] == second[asked]), slot, -1)
            left = left[~here]
        return found


def _shard_totals(rows: pa.Table, segment_turns: int) -> pa.Table:
    """Sums over the subtrees of a shard's nodes, as far as the shard knows of them."""
    column = lambda name: rows.column(name).combine_chunks()
    digest = [column(c).to_numpy().view(np.uint64) for c in NODE]
    link = column("depth").is_valid().to_numpy(zero_copy_only=False)
    links = [d[link] for d in digest]

    order = np.lexsort(links)
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(links[0][order]) != 0) | (np.diff(links[1][order]) != 0)
    distinct = order[fresh]
    table = SlotTable(links[0][distinct], links[1][distinct])

    slot = table.slots(links[0][distinct], links[1][distinct])
    depth, parent = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
    depth[slot] = column("depth").drop_null().to_numpy()[distinct]
    parent[slot] = table.slots(*(column(c).drop_null().to_numpy().view(np.uint64)[distinct] for c in ("p1", "p2")))
    parent[(depth - 1) % segment_turns == 0] = -1  # the segment before is summed up elsewhere

    totals = {}
    by_depth = np.argsort(-depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    added = table.slots(*(d[~link] for d in digest))
    for name in ("leaves", "saved"):
        total = totals[name] = np.zeros(len(slot), np.int64)
        np.add.at(total, added, column(name).drop_null().to_numpy())
        for level in levels:
            inner = level[parent[level] >= 0]
            np.add.at(total, parent[inner], total[inner])
    return pa.table({"d1": table.first.view(np.int64), "d2": table.second.view(np.int64), "n_leaves": totals["leaves"], "saved_tokens": totals["saved"]})


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids that end at each node.

    Ids are first written out side by side by many tasks, so that the one that
    hashes a node where very many end reads few rows, one after the other.
    """

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PIECE_IDS):
                part = batch.slice(at, PIECE_IDS)
                d1, d2, conv = (part.column(c).to_numpy() for c in ("d1", "d2", "conv"))
                starts = np.concatenate([[0], np.flatnonzero((np.diff(d1) != 0) | (np.diff(d2) != 0)) + 1]) if len(conv) else np.zeros(0, int)
                written = conv.astype(str).tolist()
                texts = [",".join(written[a:b]) for a, b in zip(starts, [*starts[1:], len(conv)], strict=True)]
                yield pa.record_batch([pa.array(d1[starts]), pa.array(d2[starts]), pa.array(conv[starts]), pa.array(texts, pa.string())], names=["d1", "d2", "conv", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for d1, d2, ids in zip(*(batch.column(c).to_pylist() for c in ("d1", "d2", "ids")), strict=True):
                if (d1, d2) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (d1, d2), hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    in_order = [*NODE, "conv"]
    pieces = ends.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(write_out, "d1 long, d2 long, conv long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*in_order).mapInArrow(digest, "d1 long, d2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["d1", "d2", "ends_sha256"])
