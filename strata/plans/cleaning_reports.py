"""Plans that show each Silver cleaning step on its own, over every batch.

Each function takes a Spark session and the folder holding the raw drop
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import strip_unicode
from strata.functions.timestamps import parse_timestamp_ntz, try_parse_timestamp_ntz
from strata.operators import cleaning, conform
from strata.plans.silver_views import silver_views
from strata.rules import DEFAULT_RULES, SilverRules
from strata.sources import drops

RAW_ORDER_COLUMNS: tuple[str, ...] = drops.ORDER_DROPS.data_columns + drops.POSITION_COLUMNS

# A fixed ingestion instant, so that repeated runs of a report are comparable.
DEFAULT_INGESTED_AT = "2026-01-01T00:00:00+00:00"


def stamp_lineage(df: DataFrame, ingested_at: str, batch_col: str = "batch_date", file_col: str = "source_file"):
    """Add ``_source_file``, ``_batch_date`` and one ``_ingested_at`` instant to every row."""
    return df.withColumns(
        {
            "_source_file": F.col(file_col),
            "_batch_date": F.col(batch_col),
            "_ingested_at": F.lit(ingested_at),
        }
    )


def lineage_stamp(spark: SparkSession, drops_dir: str, ingested_at: str = DEFAULT_INGESTED_AT) -> DataFrame:
    """Every raw order record, unchanged, with its lineage stamped."""
    return stamp_lineage(drops.read_raw(spark, drops_dir, drops.ORDER_DROPS), ingested_at)


def drop_missing_order_keys(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Raw order lines (tokens read) that have every required key."""
    return cleaning.drop_missing(drops.read_orders(spark, drops_dir), rules.orders.drop_null_columns).select(
        *RAW_ORDER_COLUMNS
    )


def coerce_min_quantity(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Raw order lines whose quantity parses as a number of at least the minimum."""
    df = cleaning.coerce_min_quantity(drops.read_orders(spark, drops_dir), rules.orders.min_quantity)
    return df.select(
        "order_id",
        "customer_id",
        "product_id",
        "unit_price",
        "order_ts",
        "status",
        "channel",
        "quantity",
        "batch_date",
        "source_file",
        "line_no",
    )


def bucket_order_status(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Every order line with its status bucket."""
    df = drops.read_orders(spark, drops_dir)
    return df.select(
        "batch_date",
        "source_file",
        "line_no",
        "order_id",
        "status",
        cleaning.bucket_values("status", rules.orders.valid_status_values, rules.orders.unknown_status).alias(
            "status_clean"
        ),
    )


def normalize_customer_text(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Every customer record with normalized email and city."""
    df = drops.read_customers(spark, drops_dir)
    return df.select(
        "batch_date",
        "source_file",
        "line_no",
        "customer_id",
        cleaning.normalized_email("email").alias("email_clean"),
        cleaning.normalized_city("city", rules.customers.missing_city).alias("city_clean"),
    )


def strip_product_names(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Every catalogue record with its name stripped of surrounding Unicode whitespace."""
    df = drops.read_products(spark, drops_dir)
    return df.select("batch_date", "source_file", "line_no", "product_id", strip_unicode("product_name").alias("name_clean"))


def parse_order_timestamps(spark: SparkSession, drops_dir: str, strict: bool = False) -> DataFrame:
    """Order lines with parsed timestamps and order dates.

    Lines whose timestamp text does not parse are left out, or, in strict
    mode, make the plan raise when it runs.
    """
    df = drops.read_orders(spark, drops_dir)
    if strict:
        parsed = df.withColumn("order_ts_parsed", parse_timestamp_ntz("order_ts", strict=True))
    else:
        parsed = df.withColumn("order_ts_parsed", try_parse_timestamp_ntz("order_ts")).where(
            F.col("order_ts").isNull() | F.col("order_ts_parsed").isNotNull()
        )
    return parsed.select(
        "batch_date",
        "source_file",
        "line_no",
        "order_id",
        "order_ts_parsed",
        F.to_date("order_ts_parsed").cast("string").alias("order_date"),
    )


def clean_orders(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Clean order lines of every batch whose build succeeds."""
    return silver_views(spark, drops_dir, rules).orders.select(*conform.CLEAN_ORDER_COLUMNS)


def line_totals(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Each clean order line's quantity, charged price and line total."""
    return clean_orders(spark, drops_dir).select("batch_date", "order_id", "quantity", "unit_price", "line_total")


def clean_customers(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """The customer dimension of every batch."""
    return silver_views(spark, drops_dir, rules).customers.select(*conform.DIM_CUSTOMER_COLUMNS)


def clean_products(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """The product dimension of every batch."""
    return silver_views(spark, drops_dir, rules).products.select(*conform.DIM_PRODUCT_COLUMNS)


def fact_orders(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """The conformed Silver fact of every batch whose build succeeds."""
    return silver_views(spark, drops_dir, rules).fact


def keep_first_orders(spark: SparkSession, drops_dir: str) -> DataFrame:
    """First raw order line per batch and order id in file order, raw text."""
    df = drops.read_raw(spark, drops_dir, drops.ORDER_DROPS)
    return cleaning.keep_first(df, ["order_id"]).select(*RAW_ORDER_COLUMNS)


def keep_first_customers(spark: SparkSession, drops_dir: str) -> DataFrame:
    """First raw customer record per batch and customer id in file order, raw text."""
    df = drops.read_raw(spark, drops_dir, drops.CUSTOMER_DROPS)
    return cleaning.keep_first(df, ["customer_id"]).select(
        "batch_date", "customer_id", "customer_name", "email", "city", "signup_date", "source_file", "line_no"
    )


def keep_first_products(spark: SparkSession, drops_dir: str) -> DataFrame:
    """First raw catalogue record per batch and product id in file order, raw text."""
    df = drops.read_raw(spark, drops_dir, drops.PRODUCT_DROPS)
    return cleaning.keep_first(df, ["product_id"]).select(
        "batch_date", "product_id", "product_name", "category", "unit_price", "source_file", "line_no"
    )


