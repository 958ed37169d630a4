"""Incremental upkeep of the Gold marts: per-batch contributions and key upserts.

A batch's *contribution* to a mart holds what that batch adds to each mart
key.  Money and units are kept as partial sums, so recombined sums are exact.
Recomputing a key from all its contributions gives exactly the full-rebuild
value.

Distinct orders must count once although several batches hold them:

* The daily sales mart has few keys with many orders each.  Orders get numbers
  and a contribution keeps bitmaps of them, 4 KB for up to 32,768 orders.
* The customer mart has many keys with few orders each, so its contribution
  keeps one row per key and order id, and says which other batches hold that
  order.  An order counts unless one of those is merged already, so a new batch
  is added to the mart without looking at earlier contributions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import parts_again, parts_total, summed_parts
from strata.operators.marts import CUSTOMER_KEYS, DAILY_SALES_KEYS, PRODUCT_KEYS, completed


@dataclass(frozen=True)
class MergeSpec:
    """How one mart is kept current from per-batch contributions.

    ``orders`` says how distinct orders are kept: as a "bitmap", by "id" or not
    at all.  Keys lie in buckets by the value of ``bucket_key``, or by its hash
    when ``hash_buckets`` is given.
    """

    mart: str
    keys: tuple[str, ...]
    orders: str | None
    bucket_key: str
    hash_buckets: int | None = None

    def bucket(self) -> Column:
        if self.hash_buckets is None:
            return F.col(self.bucket_key)
        return F.format_string("h%05d", F.pmod(F.xxhash64(self.bucket_key), F.lit(self.hash_buckets)))


DAILY_SALES = MergeSpec("daily_sales_summary", DAILY_SALES_KEYS, "bitmap", "order_date")
CUSTOMER_VALUE = MergeSpec("customer_lifetime_value", CUSTOMER_KEYS, "id", "customer_id", hash_buckets=4)
PRODUCT_REVENUE = MergeSpec("top_products", PRODUCT_KEYS, None, "product_id", hash_buckets=4)

SPECS = {s.mart: s for s in (DAILY_SALES, CUSTOMER_VALUE, PRODUCT_REVENUE)}

# Orders of one bucket are numbered in this many independent ranges, so that no
# task numbers all orders of a busy day.  A range starts at a multiple of the
# orders in a bitmap.
NUMBER_RANGES = 8
RANGE_SIZE = 1 << 40

# Contributions with order ids are laid out in this many pieces per bucket.
ORDER_PIECES = 32


def countable(fact: DataFrame, spec: MergeSpec) -> DataFrame:
    """The lines that count for the mart, with the bucket of their key."""
    return completed(fact).dropna(how="any", subset=list(spec.keys)).withColumn("bucket", spec.bucket())


def number_new_orders(lines: DataFrame, numbered: DataFrame) -> DataFrame:
    """Numbers for the orders of ``lines`` that ``numbered`` lacks in their bucket.

    Both have ``bucket`` and ``order_id``; ``numbered`` and the result also
    ``number``, which is unique within a bucket.
    """
    number_range = F.pmod(F.xxhash64("order_id"), F.lit(NUMBER_RANGES))
    new = lines.select("bucket", "order_id").dropna().distinct().join(numbered, ["bucket", "order_id"], "left_anti")
    new = new.withColumn("range", number_range)
    used = numbered.groupBy("bucket", number_range.alias("range")).agg(F.max("number").alias("used"))
    position = F.row_number().over(Window.partitionBy("bucket", "range").orderBy("order_id"))
    start = F.coalesce("used", F.col("range") * F.lit(RANGE_SIZE))
    return new.withColumn("position", position).join(used, ["bucket", "range"], "left").select("bucket", "order_id", (start + F.col("position")).alias("number"))


def contribution(lines: DataFrame, spec: MergeSpec) -> DataFrame:
    """What each batch of countable lines adds to the mart, per batch, key and order id or bitmap.

    For a mart with bitmaps the lines carry the ``number`` of their order.
    """
    grain = ["batch_date", "bucket", *spec.keys]
    orders = []
    if spec.orders == "id":
        # Laid out by order, the lines are moved once for this and for finding orders in several batches.
        lines = in_order_pieces(lines)
        grain += ["order_id", "piece"]
    elif spec.orders == "bitmap":
        lines = lines.withColumn("bitmap", F.bitmap_bucket_number("number"))
        grain.append("bitmap")
        orders = [F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("orders")]
    day = F.to_date("order_date")
    return lines.groupBy(*grain).agg(
        summed_parts("line_total").alias("revenue"),
        summed_parts("quantity").alias("units"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        *orders,
    )


def in_order_pieces(rows: DataFrame) -> DataFrame:
    """Rows laid out by bucket and order id, with the number of their piece."""
    return rows.withColumn("piece", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_PIECES))).repartition("bucket", "piece")


def with_sharing_batches(contributions: DataFrame, spec: MergeSpec) -> DataFrame:
    """Contributions with order ids, with the other batches that hold the same order for the same key."""
    same = Window.partitionBy("bucket", "piece", *spec.keys, "order_id")
    return contributions.withColumn("shared_with", F.array_remove(F.collect_set("batch_date").over(same), F.col("batch_date")))


def _totals(spec: MergeSpec) -> list[Column]:
    """What a stored mart keeps of each key besides its orders, in a form that can be added to."""
    revenue = parts_again("revenue").alias("revenue")
    if spec.mart == CUSTOMER_VALUE.mart:
        return [revenue, F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
    return [revenue, parts_again("units").alias("units")]


def recompute(contributions: DataFrame, spec: MergeSpec) -> DataFrame:
    """Stored mart rows for every key present in ``contributions`` (all batches of those keys)."""
    if spec.orders == "bitmap":
        revenue, units = parts_again("revenue"), parts_again("units")
        bitmaps = contributions.groupBy("bucket", *spec.keys, "bitmap").agg(
            revenue.alias("revenue"), units.alias("units"), F.bitmap_count(F.bitmap_or_agg("orders")).alias("orders")
        )
        return bitmaps.groupBy("bucket", *spec.keys).agg(
            parts_total(revenue).alias("total_revenue"),
            F.sum("orders").alias("total_orders"),
            parts_total(units, round_to=None).alias("total_units"),
        )
    orders = [F.count_distinct("order_id").alias("orders")] if spec.orders == "id" else []
    return contributions.groupBy("bucket", *spec.keys).agg(*_totals(spec), *orders)


def add(current: DataFrame, new: DataFrame, spec: MergeSpec, merged: Sequence[str]) -> DataFrame:
    """Stored mart rows after adding the contribution of one more batch to those of the ``merged`` batches.

    Not for marts with bitmaps.  The result is laid out by bucket.
    """
    orders = []
    if spec.orders == "id":
        counted = F.arrays_overlap("shared_with", F.array(*map(F.lit, merged)).cast("array<string>"))
        new = new.withColumn("orders", (F.col("order_id").isNotNull() & ~counted).cast("bigint"))
        orders = [F.sum("orders").alias("orders")]
    both = current.unionByName(new.select(*current.columns)).repartition("bucket", spec.bucket_key)
    return both.groupBy("bucket", *spec.keys).agg(*_totals(spec), *orders)


def present(stored: DataFrame, spec: MergeSpec) -> DataFrame:
    """The mart's own columns, from its stored rows."""
    if spec.orders == "bitmap":
        return stored.drop("bucket")
    revenue = parts_total(F.col("revenue"))
    if spec.mart == CUSTOMER_VALUE.mart:
        days = [F.col(f"{end}_day").cast("string").alias(f"{end}_order_date") for end in ("first", "last")]
        return stored.select(*spec.keys, revenue.alias("lifetime_revenue"), F.col("orders").alias("total_orders"), *days)
    return stored.select(*spec.keys, revenue.alias("total_revenue"), parts_total(F.col("units"), round_to=None).alias("total_units_sold"))


def upsert(current: DataFrame, recomputed: DataFrame, affected_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the rows of ``affected_keys`` in ``current`` by ``recomputed``.

    No key is null.  An affected key with no recomputed row (its every
    contribution was withdrawn) disappears from the mart.
    """
    return current.join(affected_keys, list(keys), "left_anti").unionByName(recomputed)
