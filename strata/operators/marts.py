"""Gold marts: completed revenue, orders and units over the whole Silver history.

Each mart keeps only COMPLETED lines, leaves out rows with a null group key,
sums money as fixed-scale decimals (so the total does not depend on how rows
are partitioned) and counts distinct order ids.  An order re-sent in two
batches adds to both sums but counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum

COMPLETED = "COMPLETED"

DAILY_SALES_KEYS: tuple[str, ...] = ("order_date", "category")
CUSTOMER_KEYS: tuple[str, ...] = ("customer_id", "customer_name", "city")
PRODUCT_KEYS: tuple[str, ...] = ("product_id", "product_name", "category")

# Precision of the hash sketches used for estimated distinct counts; 2^16
# registers keep the relative error far below 5% and small sets exact.
SKETCH_LG_K = 16


def completed(fact: DataFrame, status_col: str = "status") -> DataFrame:
    """Only completed order lines."""
    return fact.where(F.col(status_col) == F.lit(COMPLETED))


def grouped(fact: DataFrame, keys: Sequence[str]):
    """Completed lines grouped on ``keys``, rows with any null key left out."""
    return completed(fact).dropna(how="any", subset=list(keys)).groupBy(*keys)


def units_sum(col: str = "quantity") -> Column:
    """Exact sum of quantities as a double, 0 when there are none."""
    return exact_sum(col, round_to=None)


def distinct_orders(approximate: bool, col: str = "order_id") -> Column:
    """Distinct order ids, exactly or estimated from a mergeable hash sketch."""
    if approximate:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))
    return F.count_distinct(col)


def daily_sales_summary(fact: DataFrame, approximate: bool = False, sort: bool = True) -> DataFrame:
    """Completed revenue, distinct orders and units per order day and category, sorted by both."""
    orders_name = "approx_orders" if approximate else "total_orders"
    out = grouped(fact, DAILY_SALES_KEYS).agg(
        exact_sum("line_total").alias("total_revenue"),
        distinct_orders(approximate).alias(orders_name),
        units_sum().alias("total_units"),
    )
    return out.orderBy(*DAILY_SALES_KEYS) if sort else out


def daily_sales_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows in which two daily sales marts differ, with the totals of both sides."""
    names = {"total_revenue": "revenue", "total_orders": "orders", "total_units": "units"}

    def side(mart: DataFrame, suffix: str) -> DataFrame:
        return mart.select(*DAILY_SALES_KEYS, *[F.col(c).alias(f"{n}_{suffix}") for c, n in names.items()], F.lit(True).alias(f"in_{suffix}"))

    both = side(before, "before").join(side(after, "after"), list(DAILY_SALES_KEYS), "full")
    equal = F.lit(True)
    for n in names.values():
        equal = equal & F.col(f"{n}_before").eqNullSafe(F.col(f"{n}_after"))
    change = F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed").when(~equal, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *DAILY_SALES_KEYS, "change", *[f"{n}_{suffix}" for n in names.values() for suffix in ("before", "after")]
    )


def customer_lifetime_value(fact: DataFrame, approximate: bool = False, sort: bool = True) -> DataFrame:
    """Completed lifetime revenue, distinct orders, first and last order day per customer identity.

    Dates are compared as ``date`` values so the aggregate keeps a fixed-width
    buffer and runs as a hash aggregate; they are returned as ``yyyy-MM-dd`` text.
    """
    orders_name = "approx_orders" if approximate else "total_orders"
    day = F.to_date("order_date")
    out = grouped(fact, CUSTOMER_KEYS).agg(
        exact_sum("line_total").alias("lifetime_revenue"),
        distinct_orders(approximate).alias(orders_name),
        F.min(day).cast("string").alias("first_order_date"),
        F.max(day).cast("string").alias("last_order_date"),
    )
    return out.orderBy(F.desc("lifetime_revenue"), *CUSTOMER_KEYS) if sort else out


def top_products(fact: DataFrame, sort: bool = True) -> DataFrame:
    """Completed revenue and units per product identity, every product, highest revenue first."""
    out = grouped(fact, PRODUCT_KEYS).agg(
        exact_sum("line_total").alias("total_revenue"), units_sum().alias("total_units_sold")
    )
    return out.orderBy(F.desc("total_revenue"), *PRODUCT_KEYS) if sort else out


def channel_sales(fact: DataFrame) -> DataFrame:
    """Completed lines and revenue per order day and channel."""
    return grouped(fact, ("order_date", "channel")).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("line_total").alias("revenue")
    )


def distinct_customers_per_day(fact: DataFrame) -> DataFrame:
    """Estimated distinct buying customers and exact completed lines per order day.

    The sketch aggregates partially on each task, so only one small sketch per
    task and day crosses the shuffle however many lines a day holds.
    """
    return completed(fact).dropna(how="any", subset=["order_date", "customer_id"]).groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K)).alias("approx_customers"),
        F.count(F.lit(1)).alias("completed_lines"),
    )


MART_BUILDERS = {
    "daily_sales_summary": daily_sales_summary,
    "customer_lifetime_value": customer_lifetime_value,
    "top_products": top_products,
}

MART_KEYS: dict[str, tuple[str, ...]] = {
    "daily_sales_summary": DAILY_SALES_KEYS,
    "customer_lifetime_value": CUSTOMER_KEYS,
    "top_products": PRODUCT_KEYS,
}
