"""Continuous Bronze landing and Silver cleaning of order drops.

The source is a folder that receives order-drop files (Parquet, raw layout:
data columns, ``batch_date``, ``source_file``, ``line_no``).  Every job keeps
its progress in a checkpoint folder, so it can stop and restart at any point.

* :func:`start_landing` appends stamped records to the Bronze order table
  through Spark's file sink, whose commit log makes each record land exactly
  once however often the query restarts.
* :class:`CleanOrdersSink` stores the valid lines of each micro-batch in a
  folder of its own and never touches those of earlier ones.  Reading keeps
  the first line per batch and order id by file position, whatever order the
  lines arrived in.  A micro-batch replayed after a stop rewrites only its own
  folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import cleaning, conform
from strata.rules import DEFAULT_RULES, OrderRules
from strata.session import path_exists
from strata.sources import drops
from strata.sources.lake import Lake, Table

log = logging.getLogger(__name__)

ORDER_DROP_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity string, unit_price string, "
    "order_ts string, status string, channel string, batch_date string, source_file string, line_no bigint"
)
STORED_CLEAN_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity double, unit_price double, "
    "order_ts timestamp_ntz, status string, channel string, source_file string, line_no bigint, "
    "order_date string, line_total double, batch_date string"
)
FAILED_SCHEMA = "failed boolean, batch_date string"


def read_order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def utc_instant() -> F.Column:
    """The micro-batch's own timestamp as ISO-8601 UTC text."""
    tz = F.current_timezone()
    return F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )


def start_landing(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land arriving order drops into the Bronze order table, exactly once."""
    stream = drops.read_tokens(read_order_stream(spark, source_dir, max_files_per_trigger))
    data = [c for c in drops.ORDER_DROPS.data_columns]
    stamped = stream.select(
        *data,
        "line_no",
        F.col("source_file").alias("_source_file"),
        utc_instant().alias("_ingested_at"),
        F.col("batch_date").alias("_batch_date"),
    )
    writer = (
        stamped.writeStream.format("parquet")
        .partitionBy("_batch_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(lake.bronze("orders").path)


def read_landed_orders(lake: Lake) -> DataFrame:
    """The stream-landed Bronze order table (only records the sink committed)."""
    schema = (
        "order_id string, customer_id string, product_id string, quantity string, unit_price string, "
        "order_ts string, status string, channel string, line_no bigint, _source_file string, "
        "_ingested_at string, _batch_date string"
    )
    df = lake.spark.read.schema(schema).parquet(lake.bronze("orders").path)
    return df.select(
        *drops.ORDER_DROPS.data_columns, "line_no", "_source_file", "_batch_date", "_ingested_at"
    )


def candidate_lines(raw: DataFrame, rules: OrderRules = DEFAULT_RULES.orders) -> tuple[DataFrame, DataFrame]:
    """Filtered, typed order lines of a micro-batch, and the batches they make fail."""
    filtered = conform.filter_orders(drops.read_tokens(raw), rules)
    failed = cleaning.bad_timestamp_batches(filtered, ts_format=rules.timestamp_format)
    lines = cleaning.derive_order_columns(
        cleaning.bucket_status(filtered, rules.valid_status_values, other=rules.unknown_status),
        strict=False,
        ts_format=rules.timestamp_format,
    )
    return lines, failed


class CleanOrdersSink:
    """``foreachBatch`` sink keeping the Silver clean-order table current.

    State lives in three lake tables: ``stream_clean_orders`` (lines with their
    file position, one folder per micro-batch), ``stream_delivered_batches``
    (the batch days of each micro-batch) and ``stream_failed_batches`` (batches
    whose build fails).  Folders are named by micro-batch number, so
    a table belongs to one streaming checkpoint.  ``on_batches_changed`` is
    called with the batch dates each micro-batch touched, once it is stored.
    """

    def __init__(
        self,
        lake: Lake,
        rules: OrderRules = DEFAULT_RULES.orders,
        on_batches_changed: Callable[[list[str]], None] | None = None,
    ):
        self.lake, self.rules, self.spark = lake, rules, lake.spark
        self.table = Table(self.spark, f"{lake.root}/silver/stream_clean_orders", "batch_date")
        self.failed = Table(self.spark, f"{lake.root}/silver/stream_failed_batches", "batch_date")
        self.delivered_path = f"{lake.root}/silver/stream_delivered_batches"
        self.on_batches_changed = on_batches_changed

    def delivered_batches(self) -> set[str]:
        """Batch days of all micro-batches, those without a valid line included."""
        if not path_exists(self.spark, self.delivered_path):
            return set()
        days = self.spark.read.schema("batch_date string").parquet(self.delivered_path)
        return {r["batch_date"] for r in days.distinct().collect()}

    def failed_batches(self) -> set[str]:
        if not self.failed.exists():
            return set()
        return {r["batch_date"] for r in self.failed.read(FAILED_SCHEMA).where("failed").collect()}

    def stored(self) -> DataFrame:
        """Valid lines of all micro-batches, repeated order ids included."""
        if not self.table.exists():
            return self.spark.createDataFrame([], STORED_CLEAN_SCHEMA)
        stored = self.table.read(STORED_CLEAN_SCHEMA)
        return stored.select(*[c for c in stored.columns if c != "micro_batch"])

    def __call__(self, micro_batch: DataFrame, epoch_id: int) -> None:
        micro_batch = micro_batch.persist()
        try:
            touched = self._store(micro_batch, epoch_id)
        finally:
            micro_batch.unpersist()
        if self.on_batches_changed is not None:
            self.on_batches_changed(touched)

    def _store(self, micro_batch: DataFrame, epoch_id: int) -> list[str]:
        """Store a micro-batch and return its batch days (at most a few)."""
        lines, failed_now = candidate_lines(micro_batch, self.rules)
        newly_failed = sorted(r[0] for r in failed_now.collect())
        if newly_failed:
            self.failed.replace_partitions(
                self.spark.createDataFrame([(True, b) for b in newly_failed], FAILED_SCHEMA)
            )
            for b in newly_failed:
                log.error("stream: batch_date=%s fails Silver (unparseable order_ts); its lines are withdrawn", b)
        delivered = micro_batch.select("batch_date").distinct().coalesce(1)
        delivered.write.mode("overwrite").parquet(f"{self.delivered_path}/micro_batch={epoch_id}")
        first = cleaning.keep_first(lines, self.rules.dedupe_on).hint("rebalance", "batch_date")
        (
            first.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("batch_date")
            .parquet(f"{self.table.path}/micro_batch={epoch_id}")
        )
        return sorted(r[0] for r in self.spark.read.schema("batch_date string").parquet(f"{self.delivered_path}/micro_batch={epoch_id}").collect())

    def clean_orders(self) -> DataFrame:
        """The current clean-order lines, without failed batches, in clean-order layout."""
        failed = self.failed_batches()
        df = self.stored()
        if failed:
            df = df.where(~F.col("batch_date").isin(*sorted(failed)))
        return cleaning.keep_first(df, self.rules.dedupe_on).select(*conform.CLEAN_ORDER_COLUMNS)


def start_cleaning(
    spark: SparkSession,
    source_dir: str,
    sink: CleanOrdersSink,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run :class:`CleanOrdersSink` over an order-drop stream."""
    writer = (
        read_order_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


__all__: Sequence[str] = (
    "CleanOrdersSink",
    "read_landed_orders",
    "run_to_end",
    "start_cleaning",
    "start_landing",
)
