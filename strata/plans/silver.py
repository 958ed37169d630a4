"""Silver: build the fact and the two dimensions per batch from Bronze.

All pending batches are built in one set of jobs.  First one aggregation over
the order lines decides, per batch, whether the build fails (an unparseable
timestamp on a line that passed the filters) and whether any line survives.
Failed batches are left out and replace nothing; the fact is written before
the dimensions; every other batch replaces its three partitions, by empty ones
where nothing is left.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import lenient_double
from strata.functions.timestamps import timestamp_is_bad
from strata.operators import conform
from strata.concurrency import run_concurrently
from strata.rules import DEFAULT_RULES, SilverRules
from strata.session import setting
from strata.sources.lake import Lake

log = logging.getLogger(__name__)

# A batch with more order or customer lines than this is stored in several files, each written by its own task.
LINES_PER_FILE = 500_000

FACT = "fact_orders"
DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"


@dataclass(frozen=True, order=True)
class BatchOutcome:
    batch_date: str
    failed: bool
    rows_in: int
    rows_kept_by_filters: int


def batch_outcomes(orders: DataFrame, rules: SilverRules = DEFAULT_RULES) -> list[BatchOutcome]:
    """Per batch: build failure, lines in and lines passing the filters (one row per batch)."""
    o = rules.orders
    passes = F.lit(True)
    for c in o.drop_null_columns:
        passes = passes & F.col(c).isNotNull()
    passes = F.coalesce(passes & (lenient_double("quantity") >= F.lit(float(o.min_quantity))), F.lit(False))
    agg = orders.groupBy("batch_date").agg(
        F.max(passes & timestamp_is_bad("order_ts", o.timestamp_format)).alias("failed"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(passes).alias("kept"),
    )
    return sorted(
        BatchOutcome(r["batch_date"], bool(r["failed"]), r["rows_in"], r["kept"]) for r in agg.collect()
    )


def pieces_by_lines(lines: Mapping[str, int]) -> Callable[[str], Column]:
    """Into how many pieces each batch is cut, by its number of lines, as an expression on a batch column."""
    cut = {batch: -(-n // LINES_PER_FILE) for batch, n in lines.items() if n > LINES_PER_FILE}
    if not cut:
        return lambda batch: F.lit(1)
    known = F.create_map(*[F.lit(v) for pair in cut.items() for v in pair])
    return lambda batch: F.coalesce(F.try_element_at(known, F.col(batch)), F.lit(1))


def rows_stay_in_pieces(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins started inside the block accept rows laid out by batch and piece, and do not spread them by every join key."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def build_silver(
    spark: SparkSession,
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    batches: Sequence[str] | None = None,
) -> list[BatchOutcome]:
    """Build and write Silver for ``batches`` (all batches of ``orders`` when None).

    Inputs are token-read drops in raw layout (``batch_date``, ``source_file``,
    ``line_no``).  Returns the outcome of every considered batch.
    """
    if batches is not None:
        keep = F.col("batch_date").isin(*batches)
        orders, customers, products = orders.where(keep), customers.where(keep), products.where(keep)
    outcomes = batch_outcomes(orders, rules)
    ok = [o.batch_date for o in outcomes if not o.failed]
    for o in outcomes:
        if o.failed:
            log.error("silver batch_date=%s failed: unparseable order_ts on a kept line; nothing replaced", o.batch_date)
    if not ok:
        return outcomes
    only_ok = F.col("batch_date").isin(*ok)
    customers = customers.where(only_ok)
    lines = {r["batch_date"]: r["count"] for r in customers.groupBy("batch_date").count().collect()}  # one row per batch day
    pieces = pieces_by_lines({o.batch_date: max(o.rows_kept_by_filters, lines.get(o.batch_date, 0)) for o in outcomes})
    clean = conform.clean_orders(orders.where(only_ok), rules.orders, strict=True, pieces=pieces)
    # The fact and the dimension tables both need the dimensions, so each is cleaned once and kept on the executors' disks.
    dim_c = conform.known_first(conform.clean_customers(customers, rules.customers, pieces), conform.DIM_CUSTOMER_COLUMNS)
    dim_p = conform.known_first(conform.clean_products(products.where(only_ok), rules.products), conform.DIM_PRODUCT_COLUMNS)
    dim_c, dim_p = dim_c.persist(StorageLevel.DISK_ONLY), dim_p.persist(StorageLevel.DISK_ONLY)
    try:
        fact = conform.conform_fact(clean, dim_c, dim_p, pieces=pieces)
        # The fact goes first: a failure while writing it leaves every table as it was.
        with rows_stay_in_pieces(spark):
            lake.silver(FACT).replace_partitions(fact, ok, rebalance=False)
        run_concurrently(
            [
                lambda: lake.silver(DIM_CUSTOMERS).replace_partitions(dim_c, ok, rebalance=False),
                lambda: lake.silver(DIM_PRODUCTS).replace_partitions(dim_p, ok),
            ]
        )
    finally:
        dim_c.unpersist()
        dim_p.unpersist()
    if not log.isEnabledFor(logging.INFO):
        return outcomes
    kept = {r["batch_date"]: r["rows"] for r in lake.silver(FACT).row_counts(ok).collect()}
    for o in outcomes:
        if not o.failed:
            rows = kept.get(o.batch_date, 0)
            log.info("silver batch_date=%s orders in=%d kept=%d dropped=%d", o.batch_date, o.rows_in, rows, o.rows_in - rows)
    return outcomes


def read_fact(lake: Lake) -> DataFrame:
    """The whole Silver fact history, columns aligned by name, fixed types."""
    return lake.silver(FACT).read_history(conform.FACT_SCHEMA).select(*conform.FACT_COLUMNS)


def read_fact_with_added_columns(lake: Lake) -> DataFrame:
    """The whole Silver fact history with the columns that upstream added, null in batches without them."""
    return conform.known_first(lake.silver(FACT).read(), conform.FACT_COLUMNS)


def read_fact_partition(lake: Lake, batch: str) -> DataFrame:
    """One batch of the Silver fact; raises when the batch has no partition."""
    return lake.silver(FACT).read_partition(batch, conform.FACT_SCHEMA).select(*conform.FACT_COLUMNS)


def read_dim_customers(lake: Lake) -> DataFrame:
    return lake.silver(DIM_CUSTOMERS).read(conform.DIM_CUSTOMER_SCHEMA).select(*conform.DIM_CUSTOMER_COLUMNS)


def read_dim_products(lake: Lake) -> DataFrame:
    return lake.silver(DIM_PRODUCTS).read(conform.DIM_PRODUCT_SCHEMA).select(*conform.DIM_PRODUCT_COLUMNS)
