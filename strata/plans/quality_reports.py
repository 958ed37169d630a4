"""Data-quality checks of the Silver layer, reported for every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans.silver_views import silver_views


def _bare_fact(spark: SparkSession, drops_dir: str) -> DataFrame:
    """The fact's own columns; the checks use no dimension attribute, so no lookup is joined."""
    return silver_views(spark, drops_dir).fact_with(customers=False, products=False)


def check_not_null_fact(spark: SparkSession, drops_dir: str) -> DataFrame:
    return quality.check_not_null(_bare_fact(spark, drops_dir)).select(
        "batch_date", "null_order_id", "null_customer_id", "null_product_id", "first_failing", "passed"
    )


def check_unique_fact_orders(spark: SparkSession, drops_dir: str) -> DataFrame:
    return quality.check_unique(_bare_fact(spark, drops_dir), "order_id")


def check_positive_quantity(spark: SparkSession, drops_dir: str) -> DataFrame:
    return quality.check_positive(_bare_fact(spark, drops_dir), "quantity")


def check_unique_dim_customers(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Surplus customer ids in the customer dimension of every batch that has a fact."""
    views = silver_views(spark, drops_dir)
    dims = views.customers.join(F.broadcast(views.batches), "batch_date", "left_semi")
    return quality.check_unique(dims, "customer_id")


def quality_gate_report(spark: SparkSession, drops_dir: str) -> DataFrame:
    views = silver_views(spark, drops_dir)
    return quality.gate_report(views.fact_with(customers=False, products=False), views.customers, views.successful_batches)


def quality_gate_verdict(spark: SparkSession, drops_dir: str) -> DataFrame:
    return quality.gate_verdict(quality_gate_report(spark, drops_dir))
