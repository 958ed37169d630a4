"""Profiles of the raw drops and audits of the Silver layer, for every batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import accounting, profiles
from strata.plans.silver_views import silver_views
from strata.rules import DEFAULT_RULES, SilverRules
from strata.sources import drops


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_null_profile(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Records and nulls per raw table, batch and data column, after token reading."""
    return _union(
        [
            profiles.column_null_profile(drops.read_drop(spark, drops_dir, spec), spec.stored_name, spec.data_columns)
            for spec in drops.DROPS.values()
        ]
    )


def schema_drift_report(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Whether each data column holds any value, per raw table and batch."""
    return profiles.populated_columns(raw_null_profile(spark, drops_dir))


def raw_duplicate_keys(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Surplus key values and exact repeats per raw table and batch (keys compared as stored text)."""
    return _union(
        [
            profiles.duplicate_key_profile(drops.read_raw(spark, drops_dir, spec), spec.stored_name, spec.key)
            for spec in drops.DROPS.values()
        ]
    )


def null_token_normalize(spark: SparkSession, drops_dir: str) -> DataFrame:
    """One row per raw field: table, position, column and the field after token reading."""
    frames = []
    for spec in drops.DROPS.values():
        df = drops.read_drop(spark, drops_dir, spec)
        fields = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.data_columns]
        )
        frames.append(
            df.select(
                F.lit(spec.stored_name).alias("table_name"), "batch_date", "source_file", "line_no", F.inline(fields)
            )
        )
    return _union(frames)


def silver_batch_outcome(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Per batch: whether its Silver build fails on an unparseable timestamp of a kept line."""
    return profiles.batch_outcome(
        drops.read_orders(spark, drops_dir), rules.orders.drop_null_columns, rules.orders.min_quantity
    )


def status_mix_per_batch(spark: SparkSession, drops_dir: str) -> DataFrame:
    return profiles.status_mix(silver_views(spark, drops_dir).fact_with(customers=False, products=False))


def late_order_report(spark: SparkSession, drops_dir: str) -> DataFrame:
    return profiles.lateness(silver_views(spark, drops_dir).orders)


def unmatched_fact_rows(spark: SparkSession, drops_dir: str) -> DataFrame:
    return profiles.unmatched(silver_views(spark, drops_dir).fact_with_match_flags)


def resent_order_audit(spark: SparkSession, drops_dir: str) -> DataFrame:
    return profiles.resent_orders(silver_views(spark, drops_dir).fact_with(customers=False, products=False))


def customer_attribute_changes(spark: SparkSession, drops_dir: str) -> DataFrame:
    return profiles.attribute_changes(silver_views(spark, drops_dir).customers)


def price_deviation_report(spark: SparkSession, drops_dir: str) -> DataFrame:
    views = silver_views(spark, drops_dir)
    return profiles.price_deviation(views.fact_with(customers=False, products=False), views.products)


def order_cleaning_accounting(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    return accounting.cleaning_accounting(drops.read_raw(spark, drops_dir, drops.ORDER_DROPS), rules.orders)


def rejected_order_lines(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Every raw order line removed by cleaning, with the first rule that removed it (not written)."""
    return accounting.rejected_rows(drops.read_raw(spark, drops_dir, drops.ORDER_DROPS), rules.orders).select(
        "batch_date",
        "source_file",
        "line_no",
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_ts",
        "status",
        "channel",
        "reason",
    )


def bronze_reingest_audit(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Rows per raw table and batch that were ingested before the batch's newest file arrived."""
    log = spark.read.parquet(f"{drops_dir.rstrip('/')}/landing_log.parquet")
    counts = [
        drops.read_raw(spark, drops_dir, spec)
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("table_name", F.lit(spec.short_name))
        for spec in (*drops.DROPS.values(), drops.RETURN_DROPS)
    ]
    return profiles.stale_batches(_union(counts), log)
