"""Lake jobs run end to end over a folder of raw drop tables.

Each function writes a fresh lake in a new folder under the session's shared
checkpoint folder and returns what the job reports or what it wrote, read
back from the lake.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import accounting, marts
from strata.operators import merges as merge_ops
from strata.plans import batch_runs, bronze, current_orders, gold, silver
from strata.plans import merges as merge_jobs
from strata.plans.cleaning_reports import DEFAULT_INGESTED_AT
from strata.plans.silver_views import fact_orders_view
from strata.rules import DEFAULT_RULES, RAW_TABLES, CustomerRules, OrderRules, ProductRules, SilverRules
from strata.session import new_run_dir
from strata.sources import drops
from strata.sources.lake import Lake, read_csv_export

MART_SCHEMAS = {
    "daily_sales_summary": "order_date string, category string, total_revenue double, total_orders bigint, "
    "total_units double",
    "customer_lifetime_value": "customer_id string, customer_name string, city string, lifetime_revenue double, "
    "total_orders bigint, first_order_date string, last_order_date string",
    "top_products": "product_id string, product_name string, category string, total_revenue double, "
    "total_units_sold double",
}


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_run_dir(spark, "lake"))


def _land_one(spark: SparkSession, drops_dir: str, short: str) -> DataFrame:
    lake = new_lake(spark)
    bronze.land_drops(spark, drops_dir, lake, tables=[short], ingested_at=DEFAULT_INGESTED_AT)
    return bronze.read_bronze_table(lake, short)


def land_order_drops(spark: SparkSession, drops_dir: str) -> DataFrame:
    return _land_one(spark, drops_dir, "orders")


def land_customer_drops(spark: SparkSession, drops_dir: str) -> DataFrame:
    return _land_one(spark, drops_dir, "customers")


def land_product_drops(spark: SparkSession, drops_dir: str) -> DataFrame:
    return _land_one(spark, drops_dir, "products")


def land_batch(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Land all three tables for every batch; rows landed per table and batch.

    A batch missing from a table is a failed ingest of that table: it is
    logged and has no row here.
    """
    lake = new_lake(spark)
    batches = batch_runs.all_batch_dates(spark, drops_dir)
    bronze.land_drops(spark, drops_dir, lake, batches, RAW_TABLES, DEFAULT_INGESTED_AT, fail_on_missing=False)
    return batch_runs.layer_row_counts(lake, with_silver=False).select(
        F.regexp_replace("table_name", "^bronze_", "").alias("table_name"),
        "batch_date",
        F.col("rows").alias("rows_landed"),
    )


def _silver_lake(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES) -> Lake:
    return _silver_lake_with_outcomes(spark, drops_dir, rules)[0]


def _silver_lake_with_outcomes(spark: SparkSession, drops_dir: str, rules: SilverRules = DEFAULT_RULES):
    lake = new_lake(spark)
    bronze.land_drops(spark, drops_dir, lake, None, RAW_TABLES, DEFAULT_INGESTED_AT, fail_on_missing=False)
    outcomes = batch_runs.build_silver_from_bronze(spark, lake, None, rules)
    return lake, outcomes


def _merged(spark: SparkSession, drops_dir: str, spec: merge_ops.MergeSpec) -> DataFrame:
    lake, outcomes = _silver_lake_with_outcomes(spark, drops_dir)
    return merge_jobs.merge_all(spark, lake, spec, [o.batch_date for o in outcomes if not o.failed])


def daily_sales_merge(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Build Silver, then merge every successful batch into the daily sales mart in date order."""
    return _merged(spark, drops_dir, merge_ops.DAILY_SALES)


def customer_value_merge(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Build Silver, then merge every successful batch into the customer value mart in date order."""
    return _merged(spark, drops_dir, merge_ops.CUSTOMER_VALUE)


def product_revenue_merge(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Build Silver, then merge every successful batch into the product revenue mart in date order."""
    return _merged(spark, drops_dir, merge_ops.PRODUCT_REVENUE)


def orders_current(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Build Silver, then merge every successful batch into the table of current orders in date order."""
    lake, outcomes = _silver_lake_with_outcomes(spark, drops_dir)
    return current_orders.merge_all(lake, [o.batch_date for o in outcomes if not o.failed]).read()


def silver_batch_build(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Land and build Silver for every batch; the fact read back from the lake."""
    return silver.read_fact(_silver_lake(spark, drops_dir))


def silver_replay_with_rules(
    spark: SparkSession,
    drops_dir: str,
    required_columns: tuple[str, ...] = ("order_id", "customer_id"),
    allowed_statuses: tuple[str, ...] = ("COMPLETED", "CANCELLED"),
    min_quantity: float = 1.0,
    customer_key: tuple[str, ...] = ("customer_id",),
    product_key: tuple[str, ...] = ("product_id",),
) -> DataFrame:
    """Build Silver, then replay every batch from Bronze under the given rules.

    Bronze is read, never rewritten; every Silver partition is replaced.
    """
    lake = _silver_lake(spark, drops_dir)
    rules = SilverRules(
        orders=OrderRules(drop_null_columns=required_columns, valid_status_values=allowed_statuses, min_quantity=min_quantity),
        customers=CustomerRules(dedupe_on=customer_key),
        products=ProductRules(dedupe_on=product_key),
    )
    batch_runs.build_silver_from_bronze(spark, lake, None, rules)
    return silver.read_fact(lake)


def gold_refresh(spark: SparkSession, drops_dir: str) -> DataFrame:
    lake = _silver_lake(spark, drops_dir)
    counts = gold.refresh_gold(lake, trigger_batch=max(batch_runs.all_batch_dates(spark, drops_dir)))
    return batch_runs.mart_summary(spark, counts).drop("through_batch")


def gold_replay_old_batch(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Refresh Gold with the earliest batch as trigger: the marts still cover all history."""
    lake = _silver_lake(spark, drops_dir)
    counts = gold.refresh_gold(lake, trigger_batch=min(batch_runs.all_batch_dates(spark, drops_dir)))
    return batch_runs.mart_summary(spark, counts).drop("through_batch")


def gated_daily_run(spark: SparkSession, drops_dir: str, batch: str | None = None) -> DataFrame:
    """The gated job for one date (default: the last batch of the order drops)."""
    if batch is None:
        batch = drops.read_raw(spark, drops_dir, drops.ORDER_DROPS).agg(F.max("batch_date")).first()[0]
    result = batch_runs.run_gated_batch(spark, drops_dir, new_lake(spark), batch, ingested_at=DEFAULT_INGESTED_AT)
    return spark.createDataFrame(
        [(result.batch_date, result.silver_ok, result.gate_passed, result.gold_refreshed, result.fact_rows)],
        "batch_date string, silver_ok boolean, gate_passed boolean, gold_refreshed boolean, fact_rows bigint",
    )


def gated_backfill(spark: SparkSession, drops_dir: str, dates_together: int = 8) -> DataFrame:
    """Run the gated job for every batch date; the Gold marts as they finally stand."""
    counts, last = batch_runs.run_backfill(spark, drops_dir, new_lake(spark), dates_together=dates_together)
    return batch_runs.mart_summary(spark, counts, last)


def batch_rerun_replace(spark: SparkSession, drops_dir: str, batch: str | None = None) -> DataFrame:
    """Land and build every batch, then land and build one date again; rows per layer table and batch."""
    lake = _silver_lake(spark, drops_dir)
    if batch is None:
        batch = min(batch_runs.all_batch_dates(spark, drops_dir))
    bronze.land_drops(spark, drops_dir, lake, [batch], RAW_TABLES, DEFAULT_INGESTED_AT)
    batch_runs.build_silver_from_bronze(spark, lake, [batch])
    return batch_runs.layer_row_counts(lake)


def partition_read(spark: SparkSession, drops_dir: str, batch: str | None = None) -> DataFrame:
    """Read one Silver fact partition by date (default: the last batch); raises when it is absent."""
    lake = _silver_lake(spark, drops_dir)
    if batch is None:
        batch = max(batch_runs.all_batch_dates(spark, drops_dir))
    return silver.read_fact_partition(lake, batch)


def _text(col: str, dtype: str):
    if dtype == "double":
        return F.format_string("%.4f", F.col(col))
    return F.col(col).cast("string")


def mart_csv_export(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Export each mart as CSV, read it back typed, and show keys and values as text."""
    lake = new_lake(spark)
    # Every mart reads the whole fact, which is not stored here: it is computed once and kept on the executors' disks.
    fact = fact_orders_view(spark, drops_dir).persist(StorageLevel.DISK_ONLY)
    try:
        gold.publish(lake, fact)
    finally:
        fact.unpersist()
    frames = []
    for name in marts.MART_BUILDERS:
        back = read_csv_export(spark, lake.gold_path(name, "csv"), MART_SCHEMAS[name])
        keys = marts.MART_KEYS[name]
        types = dict(back.dtypes)
        values = [c for c in back.columns if c not in keys]
        frames.append(
            back.select(
                F.lit(name).alias("mart_name"),
                F.concat_ws("|", *[F.coalesce(_text(k, types[k]), F.lit("")) for k in keys]).alias("key_text"),
                F.concat_ws("|", *[F.coalesce(_text(v, types[v]), F.lit("")) for v in values]).alias("value_text"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def rejected_order_rows(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Write every removed raw order line to the quarantine, partitioned by batch; read it back."""
    lake = new_lake(spark)
    rejected = accounting.rejected_rows(drops.read_raw(spark, drops_dir, drops.ORDER_DROPS), DEFAULT_RULES.orders)
    table = lake.quarantine("orders")
    table.replace_partitions(rejected)
    return table.read().select(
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

