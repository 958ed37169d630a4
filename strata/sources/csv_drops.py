"""Reading raw CSV drops: headered files, one folder per batch day.

Layout: ``<root>/<yyyy-MM-dd>/<file>.csv`` (a ``batch_date=`` prefix on the
day folder is also accepted).  Fields are kept as text; quoted commas,
doubled quotes and line breaks inside quoted fields are parsed; column names
come from each file's header, and files with different columns are aligned by
name (a column absent from a file is null).  A malformed file
fails the read rather than yielding shifted or partial rows.

Each record gets its position: ``source_file`` (file name), ``batch_date``
(the day folder) and ``line_no``, the physical line on which the record
starts (the header is line 1), counting line breaks inside quoted fields.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.tokens import null_if_token

DAY_IN_PATH = r"(?:^|/)(?:batch_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000never-null\u0000",
    "emptyValue": "",
}


class MissingDropFileError(FileNotFoundError):
    """No CSV file was found where a drop was expected."""


def list_csv_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of all CSV files below ``root`` (a distributed listing; contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path")
    )
    return sorted(r[0] for r in files.collect())


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files that share each header line, by column names; one job for all files."""
    lines = spark.read.text(list(paths)).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("path").agg(F.min_by("value", "at").alias("header"))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for r in first.orderBy("path").collect():
        groups[tuple(next(csv.reader([r["header"]])))].append(r["path"])
    return groups


def _read_group(spark: SparkSession, columns: Sequence[str], paths: list[str]) -> DataFrame:
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)
    newlines = reduce(
        lambda a, b: a + b,
        [F.coalesce(F.length(c) - F.length(F.regexp_replace(c, "\n", "")), F.lit(0)) for c in columns],
        F.lit(0),
    )
    return df.select(
        *columns,
        F.regexp_extract(F.col("_metadata.file_path"), DAY_IN_PATH, 1).alias("batch_date"),
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("_seq"),
        (newlines + 1).alias("_lines"),
    )


def read_csv_files(spark: SparkSession, paths: Sequence[str], tokens_to_null: bool = True) -> DataFrame:
    """The records of CSV files with their positions and (optionally) missing-value tokens read.

    There is one scan for each distinct header, however many files and days
    there are.  A multi-line CSV file is read whole by one task, so record
    order within a file is the order of ``_seq``; the line number is a running
    sum per file.
    """
    frames = [_read_group(spark, columns, group) for columns, group in files_by_header(spark, paths).items()]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    per_file = Window.partitionBy("batch_date", "source_file").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.withColumn("line_no", (F.lit(2) + F.coalesce(F.sum("_lines").over(per_file), F.lit(0))).cast("long"))
    data = [c for c in df.columns if c not in ("batch_date", "source_file", "_seq", "_lines", "line_no")]
    read = [null_if_token(c).alias(c) if tokens_to_null else F.col(c) for c in data]
    return df.select(*read, "batch_date", "source_file", "line_no")


def read_csv_drop(spark: SparkSession, root: str, tokens_to_null: bool = True) -> DataFrame:
    """All CSV files of one raw table below ``root``."""
    files = list_csv_files(spark, root)
    if not files:
        raise MissingDropFileError(f"no CSV files below {root}")
    return read_csv_files(spark, files, tokens_to_null)


class CsvDrops:
    """Raw drops as CSV files: one folder per batch day, in it the files of each table, named after it.

    The folder is listed once; ``orders.csv`` and ``orders_012.csv`` both hold
    orders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files: dict[str, dict[str, list[str]]] = defaultdict(lambda: defaultdict(list))
        for path in list_csv_files(spark, root):
            day, name = re.search(DAY_IN_PATH, path), path.rsplit("/", 1)[1]
            if day:
                self._files[re.split(r"[_.]", name)[0]][day[1]].append(path)

    def batches(self, table: str) -> set[str]:
        """The batch dates that have a file of a table."""
        return set(self._files[table])

    def read(self, table: str, batches: Sequence[str] | None = None) -> DataFrame:
        """A table's records, of the given batches only; other days' files are not opened."""
        days = sorted(self._files[table]) if batches is None else batches
        files = [path for day in days for path in self._files[table].get(day, ())]
        if not files:
            raise MissingDropFileError(f"no {table} file for batch(es) {', '.join(days)}")
        return read_csv_files(self.spark, files)
