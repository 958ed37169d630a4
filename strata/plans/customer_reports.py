"""Reports that follow customers and channels over every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import customers, marts
from strata.plans.silver_views import silver_views


def dim_customer_history(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Names and cities of customers with the days between which they held."""
    return customers.customer_periods(silver_views(spark, drops_dir).customers)


def sales_by_home_city(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Completed sales per month and the customer's city on the order day."""
    views = silver_views(spark, drops_dir)
    fact = views.fact_with(customers=False, products=False)
    return customers.sales_by_home_city(fact, customers.customer_periods(views.customers))


def customer_cohort_retention(spark: SparkSession, drops_dir: str) -> DataFrame:
    """How many customers of each first month buy again later, and for how much."""
    return customers.cohort_retention(silver_views(spark, drops_dir).fact_with(customers=False, products=False))


def channel_sales_mix(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Completed lines and revenue per order day and sales channel.

    Batches from before the channel column have null channels, which are left out.
    """
    return marts.channel_sales(silver_views(spark, drops_dir).fact_with(customers=False, products=False))


def product_affinity(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, over every batch."""
    return customers.product_affinity(silver_views(spark, drops_dir).fact_with(customers=False, products=False))


def rolling_active_customers(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Distinct buyers per category over each day, week and four weeks, for trend charts."""
    return customers.rolling_active_customers(silver_views(spark, drops_dir).fact_with(customers=False))
