"""Raw drop tables as they land from the order system.

Each raw table carries where every record sat: ``batch_date`` (drop day),
``source_file`` (file within that day's folder) and ``line_no`` (physical line
of the record's first line; the header is line 1).  All data values are the
text of their CSV field.  File order within a batch is ascending
``(source_file, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.concurrency import run_concurrently
from strata.functions.tokens import null_if_token
from strata.session import small_table

POSITION_COLUMNS: tuple[str, ...] = ("batch_date", "source_file", "line_no")
FILE_ORDER: tuple[str, ...] = ("source_file", "line_no")


@dataclass(frozen=True)
class DropSpec:
    """One raw drop table: its stored name, short name and key."""

    stored_name: str
    short_name: str
    key: str
    data_columns: tuple[str, ...]


ORDER_DROPS = DropSpec(
    "order_drops",
    "orders",
    "order_id",
    ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "status", "channel"),
)
CUSTOMER_DROPS = DropSpec(
    "customer_drops", "customers", "customer_id", ("customer_id", "customer_name", "email", "city", "signup_date")
)
PRODUCT_DROPS = DropSpec("product_drops", "products", "product_id", ("product_id", "product_name", "category", "unit_price"))

RETURN_DROPS = DropSpec(
    "return_drops",
    "returns",
    "return_id",
    ("return_id", "order_id", "quantity", "refund_amount", "returned_at", "reason", "carrier"),
)

DROPS: dict[str, DropSpec] = {s.stored_name: s for s in (ORDER_DROPS, CUSTOMER_DROPS, PRODUCT_DROPS)}
BY_SHORT_NAME: dict[str, DropSpec] = {s.short_name: s for s in (ORDER_DROPS, CUSTOMER_DROPS, PRODUCT_DROPS)}


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a drop other than its position columns, in stored order."""
    return [c for c in df.columns if c not in POSITION_COLUMNS]


def read_raw(spark: SparkSession, drops_dir: str, spec: DropSpec) -> DataFrame:
    """Read a stored raw drop table exactly as stored (text, tokens not yet read)."""
    return spark.read.parquet(f"{drops_dir.rstrip('/')}/{spec.stored_name}.parquet")


def read_tokens(df: DataFrame) -> DataFrame:
    """Apply CSV missing-value token reading to every data column of a drop."""
    return df.select(
        *[null_if_token(c).alias(c) if c not in POSITION_COLUMNS else F.col(c) for c in df.columns]
    )


def read_drop(spark: SparkSession, drops_dir: str, spec: DropSpec) -> DataFrame:
    """Read a raw drop table with missing-value tokens turned into nulls."""
    return read_tokens(read_raw(spark, drops_dir, spec))


class StoredDrops:
    """Raw drops stored as one Parquet table each in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def batches(self, table: str) -> set[str]:
        """The batch dates that have records of a table (one row per day)."""
        return {r[0] for r in read_raw(self.spark, self.folder, BY_SHORT_NAME[table]).select("batch_date").distinct().collect()}

    def read(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """A table's records, of the given batches only, with missing-value tokens turned into nulls."""
        drop = read_drop(self.spark, self.folder, BY_SHORT_NAME[table])
        return drop if batches is None else drop.where(F.col("batch_date").isin(*batches))


class DropsByDay:
    """Raw drops copied into one folder per table and batch date.

    A stored drop table holds all dates, so reading one date of it reads the
    whole table.  A job that takes many dates one by one copies the table once
    and then reads each date's own records.
    """

    def __init__(self, source: StoredDrops, folder: str, batches: Sequence[str]):
        self.spark, self.folder = source.spark, folder
        self._columns: dict[str, StructType] = {}
        self._batches: dict[str, set[str]] = {}

        def copy(table: str) -> None:
            drop = source.read(table, batches)
            self._columns[table] = drop.schema
            written = Observation()
            rows = drop.hint("rebalance", "batch_date").observe(written, F.collect_set("batch_date").alias("batches"))
            rows.write.partitionBy("batch_date").parquet(f"{folder}/{table}")
            self._batches[table] = set(written.get["batches"])

        run_concurrently([lambda t=t: copy(t) for t in BY_SHORT_NAME])

    def batches(self, table: str) -> set[str]:
        """The copied batch dates that have records of a table."""
        return self._batches[table]

    def read(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """A table's records, of the given batches only, with missing-value tokens turned into nulls."""
        schema, base = self._columns[table], f"{self.folder}/{table}"
        days = sorted(self._batches[table] if batches is None else self._batches[table].intersection(batches))
        if not days:
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/batch_date={d}" for d in days]).select(*schema.names)


def read_orders(spark: SparkSession, drops_dir: str) -> DataFrame:
    return read_drop(spark, drops_dir, ORDER_DROPS)


def read_customers(spark: SparkSession, drops_dir: str) -> DataFrame:
    return read_drop(spark, drops_dir, CUSTOMER_DROPS)


def read_products(spark: SparkSession, drops_dir: str) -> DataFrame:
    return read_drop(spark, drops_dir, PRODUCT_DROPS)
