"""Further sources cleaned by configuration, and sales after customer returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, parts_again, parts_total, summed_parts
from strata.functions.numbers import lenient_double
from strata.functions.timestamps import try_parse_timestamp_ntz
from strata.operators.cleaning import BATCH, bad_timestamp_batches, drop_missing, keep_first
from strata.operators.marts import completed
from strata.rules import SourceRules


def failed_batches(drop: DataFrame, rules: SourceRules) -> DataFrame:
    """Batches with an unparseable timestamp in a complete record, one row each."""
    return bad_timestamp_batches(drop_missing(drop, rules.drop_null_columns), rules.timestamp_column, ts_format=rules.timestamp_format)


def clean_source(drop: DataFrame, rules: SourceRules) -> DataFrame:
    """First complete record per batch and key, without batches that hold an unparseable timestamp."""
    complete = drop_missing(drop, rules.drop_null_columns)
    # Bounded by the number of batches.
    kept = keep_first(complete.join(F.broadcast(failed_batches(drop, rules)), BATCH, "left_anti"), rules.dedupe_on)
    parsed = try_parse_timestamp_ntz(rules.timestamp_column, rules.timestamp_format)
    return kept.withColumn(rules.timestamp_column, parsed)


def current_orders(fact: DataFrame) -> DataFrame:
    """One row per order over all batches: that of the last batch which holds it."""
    last = F.max_by(F.struct(*fact.columns), BATCH).alias("_last")
    return fact.groupBy("order_id").agg(last).select("_last.*")


def net_sales(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Completed revenue per order day and category before and after refunds.

    Each order counts as it stands in its last batch, and each return as it was
    first reported.  Refunds count for the order's day, whenever they were paid.
    """
    first_report = returns.groupBy("return_id").agg(F.min_by(F.struct("order_id", "refund_amount"), BATCH).alias("_first"))
    refunded = (
        first_report.groupBy(F.col("_first.order_id").alias("order_id"))
        .agg(summed_parts(lenient_double(F.col("_first.refund_amount"))).alias("_refunds"))
        .withColumn("_returned", F.lit(True))
    )
    orders = completed(current_orders(fact)).dropna(subset=["order_date", "category"])
    sales = (
        orders.select("order_id", "order_date", "category", "line_total")
        .join(refunded, "order_id", "left")
        .groupBy("order_date", "category")
        .agg(
            exact_sum("line_total").alias("gross_revenue"),
            parts_total(parts_again("_refunds")).alias("refunds"),
            F.count("_returned").alias("returned_orders"),
        )
    )
    net = F.round(F.col("gross_revenue") - F.col("refunds"), 4).alias("net_revenue")
    return sales.select("order_date", "category", "gross_revenue", "refunds", net, "returned_orders")
