"""Bronze: land raw drops as batch-partitioned Parquet with lineage.

Landing is one narrow job per table: scan, read missing-value tokens, stamp
lineage, write.  No shuffle is involved, so it scales with the input files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import ensure_columns
from strata.concurrency import run_concurrently
from strata.rules import RAW_TABLES
from strata.session import setting
from strata.sources import drops
from strata.sources.csv_drops import CsvDrops
from strata.sources.lake import Lake

log = logging.getLogger(__name__)

# Batches that one landing task writes side by side; with more, Spark sorts the rest.
OPEN_FILES = 200

LINEAGE_COLUMNS: tuple[str, ...] = ("_source_file", "_batch_date", "_ingested_at")


class MissingDropError(FileNotFoundError):
    """A configured raw table has no drop for a batch."""


def utc_now_iso() -> str:
    """One ingestion instant, taken once per run, as ISO-8601 UTC text."""
    return dt.datetime.now(dt.timezone.utc).isoformat()


def bronze_columns(data_columns: Sequence[str]) -> list[str]:
    return [*data_columns, "line_no", *LINEAGE_COLUMNS]


def to_bronze(drop: DataFrame, ingested_at: str) -> DataFrame:
    """A token-read drop with its lineage columns, in Bronze column order."""
    data = drops.data_columns(drop)
    stamped = drop.withColumns(
        {
            "_source_file": F.col("source_file"),
            "_batch_date": F.col("batch_date"),
            "_ingested_at": F.lit(ingested_at),
        }
    )
    return stamped.select(*bronze_columns(data))


@dataclass(frozen=True)
class LandingResult:
    table: str
    landed_batches: list[str]
    missing_batches: list[str]


def land_table(
    spark: SparkSession,
    drop: DataFrame,
    lake: Lake,
    table: str,
    batches: Sequence[str] | None = None,
    ingested_at: str | None = None,
    fail_on_missing: bool = True,
    present: Iterable[str] | None = None,
) -> LandingResult:
    """Land the given batches (all present ones when None) of a token-read drop.

    ``present`` names the batches that were delivered, where that is known;
    otherwise it is found from the records.

    A requested batch without any record in the drop is a missing drop file:
    it raises :class:`MissingDropError` (or, with ``fail_on_missing=False``, is
    reported and skipped) and its Bronze partition is left as it was.
    """
    ingested_at = ingested_at or utc_now_iso()
    if batches is not None:
        drop = drop.where(F.col("batch_date").isin(*batches))
    if present is None:  # one row per batch day
        present = {r[0] for r in drop.select("batch_date").distinct().collect()}
    present = sorted(present if batches is None else set(present) & set(batches))
    wanted = list(batches) if batches is not None else present
    missing = [b for b in wanted if b not in set(present)]
    if missing and fail_on_missing:
        raise MissingDropError(f"no {table} drop for batch(es) {', '.join(missing)}")
    for b in missing:
        log.error("ingest failed: no %s drop for batch_date=%s", table, b)
    # Drop files are laid out by day already: the landing stays a narrow, shuffle-free job.
    lake.bronze(table).replace_partitions(to_bronze(drop, ingested_at), present, rebalance=False)
    # Counting reads the files again, so it is done only for a log that shows it.
    counts = lake.bronze(table).row_counts(present).collect() if present and log.isEnabledFor(logging.INFO) else ()
    for r in sorted(counts):
        log.info("bronze table=%s batch_date=%s rows=%d", table, r["_batch_date"], r["rows"])
    return LandingResult(table, present, missing)


def land_drops(
    spark: SparkSession,
    source: str | drops.StoredDrops | drops.DropsByDay | CsvDrops,
    lake: Lake,
    batches: Sequence[str] | None = None,
    tables: Sequence[str] = RAW_TABLES,
    ingested_at: str | None = None,
    fail_on_missing: bool = True,
) -> list[LandingResult]:
    """Land every configured raw table from a folder of stored drop tables, or from CSV files.

    The tables are independent, so their landing jobs are submitted together
    and share the cluster; any failure is raised once all have finished.  A
    task keeps the files of its batches open together instead of sorting its
    records by batch, which would hold a whole input split in memory.
    """
    ingested_at = ingested_at or utc_now_iso()
    source = drops.StoredDrops(spark, source) if isinstance(source, str) else source

    def one(short: str) -> LandingResult:
        return land_table(spark, source.read(short, batches), lake, short, batches, ingested_at, fail_on_missing, source.batches(short))

    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        return run_concurrently([lambda s=s: one(s) for s in tables])


def read_bronze(lake: Lake, table: str, batches: Sequence[str] | None = None) -> DataFrame:
    """A Bronze table in the layout of a raw drop (batch_date, source_file, line_no).

    Columns that upstream added follow the known ones; a column absent from a
    partition reads as null.  With ``batches`` only their partitions are read,
    for columns as well as for rows.
    """
    stored = lake.bronze(table)
    df = stored.read(stored.discovered_schema(batches))
    if batches is not None:
        df = df.where(F.col("_batch_date").isin(*batches))
    known = drops.BY_SHORT_NAME[table].data_columns if table in drops.BY_SHORT_NAME else ()
    df = ensure_columns(df, known)
    return df.select(
        *known,
        *[c for c in df.columns if c not in (*known, *LINEAGE_COLUMNS, "line_no")],
        F.col("_batch_date").alias("batch_date"),
        F.col("_source_file").alias("source_file"),
        "line_no",
    )


def read_bronze_table(lake: Lake, table: str) -> DataFrame:
    """A Bronze table as written, in Bronze column order."""
    df = lake.bronze(table).read()
    data = [c for c in df.columns if c not in (*LINEAGE_COLUMNS, "line_no")]
    return df.select(*bronze_columns(data))
