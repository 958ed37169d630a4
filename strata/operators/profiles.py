"""Profiles and audits of raw drops and Silver tables.

Wide-to-long reshaping always happens after aggregation, on at most one row
per batch and column, never on the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum
from strata.functions.numbers import lenient_double
from strata.functions.timestamps import DEFAULT_FORMAT, timestamp_is_bad
from strata.operators.marts import COMPLETED

BATCH = "batch_date"


def unpivot_struct_rows(df: DataFrame, id_cols: Sequence[str], rows: Sequence[Column]) -> DataFrame:
    """Turn each input row into ``len(rows)`` rows, one per struct in ``rows``."""
    return df.select(*id_cols, F.inline(F.array(*rows)))


def column_null_profile(df: DataFrame, table_name: str, columns: Sequence[str], batch_col: str = BATCH) -> DataFrame:
    """Per batch and column: records and nulls (one aggregation, then reshaped)."""
    agg = df.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("_records"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("_records").alias("records"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    return unpivot_struct_rows(agg, [batch_col], rows).select(
        F.lit(table_name).alias("table_name"), batch_col, "column_name", "records", "nulls"
    )


def duplicate_key_profile(df: DataFrame, table_name: str, key: str, batch_col: str = BATCH) -> DataFrame:
    """Per batch: records, surplus key values and exact repeats of whole records.

    Computed as a chain of aggregations (identical records, then keys, then
    batches), each combining partially before its shuffle, so neither a hot
    key nor a record repeated many times lands on a single task unreduced.
    """
    records = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = records.groupBy(batch_col, key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
    return keys.groupBy(batch_col).agg(
        F.sum("_n").alias("records"),
        (F.sum("_n") - F.count(F.lit(1))).alias("surplus"),
        (F.sum("_n") - F.sum("_distinct")).alias("exact_repeats"),
    ).select(F.lit(table_name).alias("table_name"), batch_col, "records", "surplus", "exact_repeats")


def populated_columns(null_profile: DataFrame) -> DataFrame:
    """Whether each column holds any non-null value in each batch."""
    return null_profile.select(
        "table_name", BATCH, "column_name", (F.col("nulls") < F.col("records")).alias("populated")
    )


def batch_outcome(
    orders: DataFrame, required: Sequence[str], min_quantity: float, batch_col: str = BATCH, ts_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Per batch of raw order lines: whether its Silver build fails on a timestamp.

    A line counts only if it passes the required-column and quantity filters;
    one aggregation over the batch column, combining partially per task.
    """
    passes = F.lit(True)
    for c in required:
        passes = passes & F.col(c).isNotNull()
    passes = passes & (lenient_double("quantity") >= F.lit(float(min_quantity)))
    bad = F.coalesce(passes, F.lit(False)) & timestamp_is_bad("order_ts", ts_format)
    return orders.groupBy(batch_col).agg(F.max(bad).alias("failed"))


def status_mix(fact: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Fact lines and revenue per batch and status bucket."""
    return fact.groupBy(batch_col, "status").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("line_total").alias("revenue")
    )


def completed_revenue() -> Column:
    """Exact revenue of the completed lines in a group."""
    return exact_sum(F.when(F.col("status") == F.lit(COMPLETED), F.col("line_total")))


def lateness(orders: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Lines and completed revenue per batch and days between order day and batch day."""
    days = F.datediff(F.to_date(batch_col), F.to_date("order_date")).cast("int")
    return (
        orders.withColumn("days_late", days)
        .groupBy(batch_col, "days_late")
        .agg(F.count(F.lit(1)).alias("lines"), completed_revenue().alias("completed_revenue"))
    )


def unmatched(fact_flags: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Fact rows per batch that found no customer or no product, with their completed revenue."""
    no_cust = ~F.col("_customer_matched")
    no_prod = ~F.col("_product_matched")
    completed = F.col("status") == F.lit(COMPLETED)
    agg = fact_flags.groupBy(batch_col).agg(
        F.count_if(no_cust).alias("_c_rows"),
        exact_sum(F.when(no_cust & completed, F.col("line_total"))).alias("_c_rev"),
        F.count_if(no_prod).alias("_p_rows"),
        exact_sum(F.when(no_prod & completed, F.col("line_total"))).alias("_p_rev"),
    )
    rows = [
        F.struct(F.lit("customer").alias("missing"), F.col("_c_rows").alias("rows"), F.col("_c_rev").alias("completed_revenue")),
        F.struct(F.lit("product").alias("missing"), F.col("_p_rows").alias("rows"), F.col("_p_rev").alias("completed_revenue")),
    ]
    return unpivot_struct_rows(agg, [batch_col], rows).where(F.col("rows") > 0)


def resent_orders(fact: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Order ids present in two or more batches of the fact (each batch holds an id once)."""
    day = F.to_date(batch_col)
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.min(day).cast("string").alias("first_batch"),
            F.max(day).cast("string").alias("last_batch"),
            F.count_if(F.col("status") == F.lit(COMPLETED)).alias("completed_lines"),
            completed_revenue().alias("completed_revenue"),
        )
        .where(F.col("batches") >= 2)
    )


def attribute_changes(dim_customers: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Customers whose (name, city) pair differs between batches."""
    day = F.to_date(batch_col)
    pairs = (
        dim_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name", "city")
        .agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    )
    return (
        pairs.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min("_first").cast("string").alias("first_batch"),
            F.max("_last").cast("string").alias("last_batch"),
        )
        .where(F.col("variants") >= 2)
    )


def price_deviation(fact: DataFrame, dim_products: DataFrame, batch_col: str = BATCH, tolerance: float = 0.005):
    """Charged price against the same batch's catalogue price, per batch and product."""
    cat = dim_products.select(
        F.col(batch_col).alias("_b"), F.col("product_id").alias("_p"), F.col("unit_price").alias("_list_price")
    )
    joined = fact.join(
        cat, (fact[batch_col] == cat["_b"]) & fact["product_id"].eqNullSafe(cat["_p"]), "inner"
    ).where(F.col("unit_price").isNotNull() & F.col("_list_price").isNotNull())
    ratio = F.try_divide(F.col("unit_price"), F.col("_list_price"))
    return (
        joined.withColumn("_ratio", ratio)
        .groupBy(batch_col, "product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_ratio") < F.lit(1 - tolerance)).alias("discounted"),
            F.count_if(F.col("_ratio") > F.lit(1 + tolerance)).alias("above_list"),
            F.min("_ratio").alias("min_ratio"),
            F.max("_ratio").alias("max_ratio"),
        )
    )


def stale_batches(counts: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Compare when each batch of a table was last ingested with when its newest file arrived.

    ``counts`` holds the ``records`` of every ``table_name`` and ``batch_date``.
    A batch that was never ingested has no rows in Bronze, so none are stale.
    """
    at = F.col("logged_at")
    logged = landing_log.groupBy("table_name", "batch_date").agg(
        F.max(F.when(F.col("event") == "ingested", at)).alias("ingested_at"),
        F.max(F.when(F.col("event") == "delivered", at)).alias("newest_drop"),
    )
    rows = F.when(F.col("ingested_at").isNotNull(), F.col("records")).otherwise(0)
    return counts.join(logged, ["table_name", "batch_date"], "left").select(
        "table_name",
        "batch_date",
        rows.alias("bronze_rows"),
        "ingested_at",
        "newest_drop",
        F.when(F.col("newest_drop") > F.col("ingested_at"), rows).otherwise(0).alias("stale_rows"),
    )
