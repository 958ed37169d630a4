"""A layered lake of Parquet tables under one root folder.

Layout (the root may be any Hadoop-compatible URI)::

    <root>/bronze/<table>/_batch_date=<yyyy-MM-dd>/part-*.parquet
    <root>/silver/<table>/batch_date=<yyyy-MM-dd>/part-*.parquet
    <root>/gold/slot=<0|1>/<mart>/parquet/   and   .../csv/
    <root>/quarantine/<table>/batch_date=<yyyy-MM-dd>/

Batch partitions are replaced with Spark's dynamic partition overwrite: the
new files are written to a staging folder and swapped in only when the whole
job commits, so a job that fails part-way leaves every old partition as it
was.  A batch whose new content is empty is replaced by an empty partition
that still carries the schema.  Tables are always read with an explicit
schema, so partition values stay text and columns absent from older
partitions read as null.

Gold is written as a whole new version beside the current one, and a version
number recorded last makes it current.  A refresh that stops half-way leaves
readers the old marts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.concurrency import run_concurrently
from strata.session import path_exists, small_table

log = logging.getLogger(__name__)


class PartitionNotFoundError(FileNotFoundError):
    """A batch partition that was asked for does not exist."""


class EmptyHistoryError(FileNotFoundError):
    """A table was read as a whole but no partition holds data."""


def _schema(schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def with_partition_column(schema: StructType | str, partition_col: str) -> StructType:
    """``schema`` with ``partition_col`` as a string field (added last if absent)."""
    s = _schema(schema)
    fields = [f for f in s.fields if f.name != partition_col]
    return StructType([*fields, StructField(partition_col, StringType(), True)])


@dataclass(frozen=True)
class Table:
    """One batch-partitioned table of the lake."""

    spark: SparkSession
    path: str
    partition_col: str

    def partition_path(self, batch: str) -> str:
        return f"{self.path}/{self.partition_col}={batch}"

    # -- writing ---------------------------------------------------------------
    def replace_partitions(self, df: DataFrame, batches: Iterable[str] = (), rebalance: bool = True) -> None:
        """Replace the partitions of every batch present in ``df``, leaving all others.

        ``batches`` are those that ``df`` is the whole new content of.  One of
        them without a row is replaced by an empty partition with the table's
        schema, so its old rows go too.  Which ones had rows is noted while
        they are written.

        With ``rebalance`` the rows are first redistributed by batch with
        Spark's rebalance hint: adaptive execution then sizes the output
        files and splits a batch that holds much of the data, instead of every
        upstream shuffle task writing a small file into every batch.  Inputs
        already laid out by batch (raw drop files) are written without it.
        """
        if rebalance:
            df = df.hint("rebalance", self.partition_col)
        written = Observation()
        if batches:
            df = df.observe(written, F.collect_set(self.partition_col).alias("batches"))
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col)
            .option("compression", "zstd")
            .parquet(self.path)
        )
        data_schema = StructType([f for f in df.schema.fields if f.name != self.partition_col])
        for batch in sorted(set(batches) - set(written.get["batches"])) if batches else ():
            small_table(self.spark, [], data_schema).write.mode("overwrite").parquet(self.partition_path(batch))

    # -- reading ---------------------------------------------------------------
    def exists(self) -> bool:
        """Whether any partition has been written."""
        if not path_exists(self.spark, self.path):
            return False
        try:
            _ = self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return False
        return True

    def discovered_schema(self, batches: Sequence[str] | None = None) -> StructType:
        """The union of the columns of all partitions (or of those of ``batches``), with the partition column as text."""
        paths = [self.path] if batches is None else [self.partition_path(b) for b in batches]
        inferred = self.spark.read.option("mergeSchema", "true").option("basePath", self.path).parquet(*paths).schema
        return with_partition_column(inferred, self.partition_col)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """All partitions as one table, aligned by column name."""
        s = with_partition_column(schema, self.partition_col) if schema is not None else self.discovered_schema()
        return self.spark.read.schema(s).parquet(self.path)

    def read_history(self, schema: StructType | str | None = None) -> DataFrame:
        """All partitions, which may all be empty; raises when there is none."""
        try:
            return self.read(schema)
        except AnalysisException as e:
            raise EmptyHistoryError(f"no partition in {self.path}") from e

    def read_partition(self, batch: str, schema: StructType | str | None = None) -> DataFrame:
        """One batch partition; raises when the partition does not exist (an empty one reads as empty)."""
        s = with_partition_column(schema, self.partition_col) if schema is not None else None
        reader = self.spark.read.option("basePath", self.path)
        try:
            if s is None:
                s = with_partition_column(reader.parquet(self.partition_path(batch)).schema, self.partition_col)
            return reader.schema(s).parquet(self.partition_path(batch))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                raise PartitionNotFoundError(f"table {self.path} has no partition for batch {batch}") from e
            raise

    def read_partitions(self, batches: Sequence[str], schema: StructType | str) -> DataFrame:
        """The given batch partitions, which must exist; no other folder is listed."""
        reader = self.spark.read.schema(with_partition_column(schema, self.partition_col)).option("basePath", self.path)
        return reader.parquet(*[self.partition_path(b) for b in batches])

    def row_counts(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Rows per batch partition, of all or of the given ones (partitions without rows are left out)."""
        only_batch = StructType([StructField(self.partition_col, StringType())])
        df = self.read(only_batch) if batches is None else self.read_partitions(batches, only_batch)
        return df.groupBy(self.partition_col).agg(F.count(F.lit(1)).alias("rows"))


class Lake:
    """The Bronze, Silver, Gold and quarantine areas under one root."""

    BRONZE_PARTITION = "_batch_date"
    SILVER_PARTITION = "batch_date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def bronze(self, table: str) -> Table:
        return Table(self.spark, f"{self.root}/bronze/{table}", self.BRONZE_PARTITION)

    def silver(self, table: str) -> Table:
        return Table(self.spark, f"{self.root}/silver/{table}", self.SILVER_PARTITION)

    def quarantine(self, table: str) -> Table:
        return Table(self.spark, f"{self.root}/quarantine/{table}", self.SILVER_PARTITION)

    def state_path(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    # -- Gold ------------------------------------------------------------------
    def gold_version(self) -> int:
        """Number of the version that readers see, 0 when nothing was published."""
        if not path_exists(self.spark, self.state_path("gold_versions")):
            return 0
        versions = self.spark.read.schema("version bigint").parquet(self.state_path("gold_versions"))
        return versions.agg(F.max("version")).first()[0] or 0

    def _version_path(self, version: int, mart: str, fmt: str) -> str:
        return f"{self.root}/gold/slot={version % 2}/{mart}/{fmt}"

    def gold_path(self, mart: str, fmt: str = "parquet") -> str:
        """Where the current version of a mart lies."""
        return self._version_path(self.gold_version(), mart, fmt)

    def publish_marts(self, marts: Mapping[str, tuple[DataFrame, Sequence]]) -> dict[str, int]:
        """Write all marts, each given with its order, and make them current together.

        Each mart is stored as Parquet and as headered CSV in its order.  The
        CSV is written from the Parquet copy, so both hold the same values and
        the mart is computed once.  The files of the current version are not
        touched; those of the version before it are replaced.  Returns rows per
        mart, counted while they are written.
        """
        version = self.gold_version() + 1

        def write(mart: str, df: DataFrame, order_by: Sequence) -> int:
            path = self._version_path(version, mart, "parquet")
            written = Observation()
            df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
            export_csv(self.spark.read.schema(df.schema).parquet(path).orderBy(*order_by), self._version_path(version, mart, "csv"))
            return written.get["rows"]

        rows = run_concurrently([lambda m=mart, given=given: write(m, *given) for mart, given in marts.items()])
        published = small_table(self.spark, [(version,)], "version bigint")
        published.write.mode("append").parquet(self.state_path("gold_versions"))
        return dict(zip(marts, rows, strict=True))

    def read_mart(self, mart: str) -> DataFrame:
        return self.spark.read.parquet(self.gold_path(mart))


# CSV options that keep every value as it is: quoting of delimiters, quotes and
# line breaks; no whitespace trimming; empty strings quoted and nulls left empty.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}

# A quoted empty field is read as this marker and turned back into '' for
# text columns, so that empty strings and nulls stay distinct.
QUOTED_EMPTY = "\u0000"

CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": QUOTED_EMPTY,
    "nullValue": "",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV files in the DataFrame's order.

    Sorting splits the rows into ranges, one file each, so files taken by name
    continue each other.  A small mart is a single file.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an exported CSV back with the mart's column types."""
    s = _schema(schema)
    df = spark.read.schema(s).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in s.fields
        ]
    )
