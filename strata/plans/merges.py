"""Keeping Gold marts current by merging one batch at a time.

Everything is stored in buckets of mart keys (order days, or hashes of an id),
and a merge reads and writes only the buckets that its batches touch, now or
when they were merged before.  Under ``<root>/merge/<mart>/`` lie

* ``contributions/bucket=<b>/`` - what each batch adds, one set of files per
  merge.  Rows carry the ``entry`` they belong to; a batch merged again gets a
  new entry, and rows of its old one no longer count;
* ``orders/bucket=<b>/`` - numbers of the orders, for marts that count them in
  bitmaps;
* ``mart/bucket=<b>/slot=<0|1>/`` - two copies of each bucket of the mart.  A
  merge writes the copy that readers do not see;
* ``merges/`` - one row per merge, written last: the entries of its batches and
  the copies that are current from then on.

A batch that is new to a customer or product mart is added to the rows of its
buckets.  For a batch that is merged again, and in the daily sales mart, the
keys it touches are recomputed from the contributions of all batches.

A merge that stops at any step leaves readers the mart as it was, and later
merges ignore what it wrote.  Only one writer may merge at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import conform, merges
from strata.plans.silver import FACT
from strata.session import path_exists, small_table
from strata.sources.lake import Lake

log = logging.getLogger(__name__)

# A bucket without rows has no current copy: its slot is null.
MERGES_SCHEMA = "version bigint, entries map<string,string>, touched map<string,array<string>>, slots map<string,int>"
ORDERS_SCHEMA = "order_id string, number bigint, bucket string"


@dataclass(frozen=True)
class Contribution:
    """What one batch adds to a mart, as stored: its entry and the buckets that hold it.

    ``known`` are the entries among which orders held by several batches were looked for.
    """

    batch: str
    entry: str
    buckets: list[str]
    known: frozenset[str]


class MartMerger:
    """Incremental upkeep of one mart under a lake root."""

    def __init__(self, lake: Lake, spec: merges.MergeSpec):
        self.lake, self.spec, self.spark = lake, spec, lake.spark
        self.base = f"{lake.root}/merge/{spec.mart}"
        lines = merges.countable(self.spark.createDataFrame([], conform.FACT_SCHEMA), spec)
        empty = merges.contribution(lines.withColumn("number", F.lit(None).cast("bigint")), spec)
        if spec.orders == "id":
            empty = merges.with_sharing_batches(empty, spec)
        self.contribution_schema = empty.withColumn("entry", F.lit("")).schema
        self.mart_schema = merges.recompute(empty, spec).schema
        self._read_state()

    def _read_state(self) -> None:
        self.version = 0
        self.entries: dict[str, str] = {}
        self.touched: dict[str, list[str]] = {}
        self.slots: dict[str, int | None] = {}
        if path_exists(self.spark, f"{self.base}/merges"):
            # One row per merge.
            for row in self.spark.read.schema(MERGES_SCHEMA).parquet(f"{self.base}/merges").orderBy("version").collect():
                self._take_in(*row)

    def _take_in(self, version: int, entries: dict[str, str], touched: dict[str, list[str]], slots: dict[str, int | None]) -> None:
        self.version = version
        self.entries |= entries
        self.touched |= touched
        self.slots |= slots

    # -- stored buckets ----------------------------------------------------------
    def _read_buckets(self, kind: str, schema, buckets: Iterable[str]) -> DataFrame:
        """The given buckets of one of the stored tables; no other folder is listed or read."""
        base = f"{self.base}/{kind}"
        paths = [path for b in sorted(buckets) if path_exists(self.spark, path := f"{base}/bucket={b}")]
        if not paths:
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths)

    def _append(self, kind: str, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("bucket").parquet(f"{self.base}/{kind}")

    def _read_current(self, buckets: Iterable[str]) -> DataFrame:
        """Current stored mart rows of the given buckets, with their bucket."""
        base = f"{self.base}/mart"
        paths = [f"{base}/bucket={b}/slot={slot}" for b in sorted(buckets) if (slot := self.slots.get(b)) is not None]
        if not paths:
            return small_table(self.spark, [], self.mart_schema)
        return self.spark.read.schema(self.mart_schema).option("basePath", base).parquet(*paths).select(*self.mart_schema.names)

    def read_mart(self) -> DataFrame:
        """The mart as the last merge left it."""
        return merges.present(self._read_current(self.slots), self.spec)

    # -- merging ---------------------------------------------------------------
    def merge_batch(self, batch: str, fact_batch: DataFrame | None = None) -> set[str]:
        """Merge one Silver batch (read from the lake unless given); the buckets it touched."""
        return self.merge_batches([batch], fact_batch)

    def merge_batches(self, batches: Sequence[str], fact: DataFrame | None = None) -> set[str]:
        """Merge several Silver batches in one pass; the buckets they touched.

        Each batch's contribution replaces its earlier one; only the mart keys
        the batches touch, before or now, are recomputed.  The fact rows are
        read from the lake unless given (rows of other batches are ignored).
        """
        return self.take_in(self.prepare(batches, fact))

    def prepare(self, batches: Sequence[str], fact: DataFrame | None = None) -> list[Contribution]:
        """Store what each batch adds, in one pass over the fact; the mart stays as it is until it takes them in."""
        spec, keys, batches = self.spec, list(self.spec.keys), sorted(set(batches))
        if fact is None and len(batches) == 1:
            fact = self.lake.silver(FACT).read_partition(batches[0], conform.FACT_SCHEMA)
        elif fact is None:
            fact = self.lake.silver(FACT).read(conform.FACT_SCHEMA)
        lines = merges.countable(fact.where(F.col("batch_date").isin(*batches)), spec)
        if spec.orders == "bitmap":
            lines = self._numbered(lines)

        merge = uuid.uuid4().hex
        new = merges.contribution(lines, spec).withColumn("entry", F.concat(F.lit(f"{merge}/"), "batch_date"))
        if spec.orders == "id":
            new = self._with_sharing_batches(new, merge)
        else:
            new = new.hint("rebalance", "bucket")
        written = Observation()
        places = F.collect_set(F.struct("batch_date", "bucket")).alias("places")
        # Sorted by entry, a merge reads little more than its own rows.
        self._append("contributions", new.sortWithinPartitions("bucket", "entry", *keys).observe(written, places))
        buckets: dict[str, list[str]] = {b: [] for b in batches}
        for batch, bucket in written.get["places"]:
            buckets[batch].append(bucket)
        known = frozenset([*self.entries.values(), *(f"{merge}/{b}" for b in batches)])
        return [Contribution(b, f"{merge}/{b}", buckets[b], known) for b in batches]

    def _with_sharing_batches(self, new: DataFrame, merge: str) -> DataFrame:
        """New contributions with the other batches, merged before or new as well, that hold the same orders."""
        if not self.entries:
            return merges.with_sharing_batches(new, self.spec)
        stored = self._read_buckets("contributions", self.contribution_schema, {b for touched in self.touched.values() for b in touched})
        live = stored.where(F.col("entry").isin(*self.entries.values())).select(*new.columns)
        both = merges.with_sharing_batches(merges.in_order_pieces(new.unionByName(live)), self.spec)
        return both.where(F.col("entry").startswith(f"{merge}/"))

    def take_in(self, contributions: Sequence[Contribution]) -> set[str]:
        """Upsert the mart keys of prepared batches; the buckets touched."""
        spec, keys, batches = self.spec, list(self.spec.keys), [c.batch for c in contributions]
        entries = {c.batch: c.entry for c in contributions}
        touched_by = {c.batch: c.buckets for c in contributions}
        replaced = [self.entries[b] for b in batches if b in self.entries]
        touched = {bucket for b in batches for bucket in (*touched_by[b], *self.touched.get(b, ()))}

        slots: dict[str, int | None] = {}
        if touched and self._is_addition(contributions):
            new = self._read_buckets("contributions", self.contribution_schema, touched).where(F.col("entry").isin(*entries.values()))
            merged = merges.add(self._read_current(touched), new, spec, list(self.entries))
            slots = self._write_hidden_copies(merged, touched)
        elif touched:
            stored = self._read_buckets("contributions", self.contribution_schema, touched)
            affected = stored.where(F.col("entry").isin(*entries.values(), *replaced)).select(*keys).distinct()
            live = stored.where(F.col("entry").isin(*(self.entries | entries).values()))
            recomputed = merges.recompute(live.join(affected, keys, "left_semi"), spec)
            merged = merges.upsert(self._read_current(touched), recomputed, affected, keys)
            slots = self._write_hidden_copies(merged.hint("rebalance", "bucket"), touched)
        self._log(self.version + 1, entries, touched_by, slots)
        log.info("merged batch_date(s) %s into %s: %d buckets replaced", ", ".join(batches), spec.mart, len(slots))
        return touched

    def _is_addition(self, contributions: Sequence[Contribution]) -> bool:
        """Whether these are one new batch, of which it is known what orders the merged ones hold."""
        if self.spec.orders == "bitmap" or len(contributions) != 1:
            return False
        (new,) = contributions
        return new.batch not in self.entries and new.known.issuperset(self.entries.values())

    def _numbered(self, lines: DataFrame) -> DataFrame:
        """The lines with the numbers of their orders, after numbering new ones."""
        buckets = {r[0] for r in lines.select("bucket").distinct().collect()}  # a batch's order days
        known = self._read_buckets("orders", ORDERS_SCHEMA, buckets)
        self._append("orders", merges.number_new_orders(lines, known))
        return lines.join(self._read_buckets("orders", ORDERS_SCHEMA, buckets), ["bucket", "order_id"], "left")

    def _write_hidden_copies(self, merged: DataFrame, touched: set[str]) -> dict[str, int | None]:
        """Write the touched buckets beside their current copies; where each now lies."""
        hidden = {b: 0 if self.slots.get(b) == 1 else 1 for b in touched}
        written = Observation()
        rows = merged.withColumn("slot", F.col("bucket").isin(*[b for b in touched if hidden[b] == 1]).cast("int"))
        (
            rows.observe(written, F.collect_set("bucket").alias("buckets"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "slot")
            .parquet(f"{self.base}/mart")
        )
        filled = set(written.get["buckets"])
        return {b: hidden[b] if b in filled else None for b in touched}

    def _log(self, *merge) -> None:
        small_table(self.spark, [merge], MERGES_SCHEMA).write.mode("append").parquet(f"{self.base}/merges")
        self._take_in(*merge)


def merge_all(spark: SparkSession, lake: Lake, spec: merges.MergeSpec, batches: Sequence[str]) -> DataFrame:
    """Merge the given Silver batches one at a time in ascending order; the mart afterwards.

    What they add is stored in one pass before the first merge.
    """
    merger = MartMerger(lake, spec)
    for contribution in merger.prepare(batches) if batches else ():
        merger.take_in([contribution])
    return merger.read_mart()
