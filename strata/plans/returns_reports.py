"""Customer returns: their Silver table, and sales after refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import returns
from strata.plans import bronze
from strata.plans.lake_reports import new_lake
from strata.plans.silver_views import silver_views
from strata.rules import RETURNS, SourceRules
from strata.sources import drops
from strata.sources.lake import Lake


def build_source(spark: SparkSession, lake: Lake, drop: DataFrame, rules: SourceRules) -> DataFrame:
    """Land a source in Bronze and build its Silver table, which is returned.

    A batch with an unparseable timestamp replaces nothing in Silver; one
    without a complete record gets an empty partition.
    """
    landed = bronze.land_table(spark, drop, lake, rules.table)
    stored = drops.read_tokens(bronze.read_bronze(lake, rules.table, landed.landed_batches))
    silver = lake.silver(rules.table)
    # One row per failing batch day.
    failed = {r[0] for r in returns.failed_batches(stored, rules).collect()}
    built = returns.clean_source(stored, rules)
    silver.replace_partitions(built, [b for b in landed.landed_batches if b not in failed])
    return silver.read() if silver.exists() else silver.read(built.schema)


def returns_source_build(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Customer returns of every batch, landed and built in a new lake."""
    built = build_source(spark, new_lake(spark), drops.read_drop(spark, drops_dir, drops.RETURN_DROPS), RETURNS)
    return built.select("batch_date", *drops.RETURN_DROPS.data_columns, *drops.FILE_ORDER)


def net_sales_after_returns(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Completed revenue per order day and category after refunds."""
    returned = returns.clean_source(drops.read_drop(spark, drops_dir, drops.RETURN_DROPS), RETURNS)
    return returns.net_sales(silver_views(spark, drops_dir).fact_with(customers=False), returned)
