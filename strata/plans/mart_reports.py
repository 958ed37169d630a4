"""Gold marts computed over the Silver fact of every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import marts
from strata.plans.silver_views import silver_views
from strata.rules import DEFAULT_RULES, OrderRules, SilverRules

# Rules under trial: a line also needs a product and at least two units.
STRICTER_RULES = SilverRules(orders=OrderRules(drop_null_columns=("order_id", "customer_id", "product_id"), min_quantity=2.0))

# Each mart joins only the dimension whose attributes it groups on.


def _product_fact(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    return silver_views(spark, drops_dir, rules).fact_with(customers=False)


def _customer_fact(spark: SparkSession, drops_dir: str) -> DataFrame:
    return silver_views(spark, drops_dir).fact_with(products=False)


def daily_sales_summary(spark: SparkSession, drops_dir: str) -> DataFrame:
    return marts.daily_sales_summary(_product_fact(spark, drops_dir))


def rule_change_diff(spark: SparkSession, drops_dir: str, rules: SilverRules = STRICTER_RULES) -> DataFrame:
    """What changed cleaning rules would do to the daily sales mart; nothing is written.

    A batch that fails under one set of rules only counts on the other side alone.
    """
    before, after = (marts.daily_sales_summary(_product_fact(spark, drops_dir, r), sort=False) for r in (DEFAULT_RULES, rules))
    return marts.daily_sales_changes(before, after)


def customer_lifetime_value(spark: SparkSession, drops_dir: str) -> DataFrame:
    return marts.customer_lifetime_value(_customer_fact(spark, drops_dir))


def top_products(spark: SparkSession, drops_dir: str) -> DataFrame:
    return marts.top_products(_product_fact(spark, drops_dir))


def approx_daily_distinct_orders(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Daily sales summary with the distinct order count estimated from sketches."""
    return marts.daily_sales_summary(_product_fact(spark, drops_dir), approximate=True)


def approx_customer_order_counts(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Customer lifetime value with the distinct order count estimated from sketches."""
    return marts.customer_lifetime_value(_customer_fact(spark, drops_dir), approximate=True)


def approx_distinct_customers_per_day(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order day (customer ids come from the orders)."""
    return marts.distinct_customers_per_day(silver_views(spark, drops_dir).fact_with(customers=False, products=False))
