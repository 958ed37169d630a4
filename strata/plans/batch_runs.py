"""End-to-end runs: one gated batch date, a resumable backfill, reruns.

The gated run for a date lands its drops, builds its Silver partitions,
gates them and refreshes Gold only when the gate passes.  Silver is written
before the gate, so a batch that failed its gate still enters Gold at the
next passing run, which reads all Silver history.

A backfill does the same for all pending dates in ascending order.  Dates are
recorded as completed in a durable state table once they are, so a restarted
backfill skips them and redoes only those that were interrupted; every write
it redoes replaces whole partitions, so nothing is duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.concurrency import run_concurrently
from strata.operators import conform, marts
from strata.operators.quality import DataQualityError
from strata.plans import bronze, gold, silver
from strata.plans.gate import passing_batches, run_gate
from strata.rules import DEFAULT_RULES, RAW_TABLES, SilverRules
from strata.session import new_run_dir, small_table
from strata.sources import drops
from strata.sources.csv_drops import CsvDrops
from strata.sources.lake import Lake, Table

log = logging.getLogger(__name__)

BACKFILL_STATE = "backfill_completed"
STATE_SCHEMA = "silver_ok boolean, gate_passed boolean"


@dataclass(frozen=True)
class DailyRunResult:
    batch_date: str
    silver_ok: bool
    gate_passed: bool | None
    gold_refreshed: bool
    fact_rows: int


def build_silver_from_bronze(
    spark: SparkSession, lake: Lake, batches: Sequence[str] | None, rules: SilverRules = DEFAULT_RULES
) -> list[silver.BatchOutcome]:
    orders, customers, products = run_concurrently([lambda t=t: drops.read_tokens(bronze.read_bronze(lake, t, batches)) for t in RAW_TABLES])
    return silver.build_silver(spark, lake, orders, customers, products, rules, batches)


def run_gated_batch(
    spark: SparkSession,
    source: str | drops.StoredDrops | CsvDrops,
    lake: Lake,
    batch: str,
    rules: SilverRules = DEFAULT_RULES,
    ingested_at: str | None = None,
) -> DailyRunResult:
    """Bronze, Silver, gate and (if it passes) Gold for one batch date."""
    bronze.land_drops(spark, source, lake, [batch], RAW_TABLES, ingested_at)
    (outcome,) = build_silver_from_bronze(spark, lake, [batch], rules) or [None]
    if outcome is None or outcome.failed:
        return DailyRunResult(batch, False, None, False, 0)
    fact_rows = silver.read_fact_partition(lake, batch).count()
    try:
        run_gate(lake, batch)
    except DataQualityError as e:
        log.error("gate failed for batch_date=%s, Gold left unchanged: %s", batch, e)
        return DailyRunResult(batch, True, False, False, fact_rows)
    gold.refresh_gold(lake, trigger_batch=batch)
    return DailyRunResult(batch, True, True, True, fact_rows)


def completed_dates(lake: Lake) -> dict[str, tuple[bool, bool]]:
    """Dates recorded as completed by earlier backfill runs, with their outcome."""
    table = Table(lake.spark, lake.state_path(BACKFILL_STATE), "batch_date")
    if not table.exists():
        return {}
    return {r["batch_date"]: (r["silver_ok"], r["gate_passed"]) for r in table.read(STATE_SCHEMA).collect()}


def _record_completed(lake: Lake, results: dict[str, tuple[bool, bool]]) -> None:
    rows = [(ok, passed, d) for d, (ok, passed) in results.items()]
    df = small_table(lake.spark, rows, STATE_SCHEMA + ", batch_date string")
    Table(lake.spark, lake.state_path(BACKFILL_STATE), "batch_date").replace_partitions(df, rebalance=False)


def _empty_marts(lake: Lake) -> dict[str, int]:
    empty_fact = small_table(lake.spark, [], conform.FACT_SCHEMA)
    gold.publish(lake, empty_fact)
    return {name: 0 for name in marts.MART_BUILDERS}


def all_batch_dates(spark: SparkSession, source: str | drops.StoredDrops | CsvDrops) -> list[str]:
    """Every batch date of any configured drop (one row per day)."""
    source = drops.StoredDrops(spark, source) if isinstance(source, str) else source
    return sorted(set().union(*(source.batches(t) for t in RAW_TABLES)))


def _build_and_gate(
    spark: SparkSession, source: drops.StoredDrops | drops.DropsByDay | CsvDrops, lake: Lake, batches: Sequence[str], rules: SilverRules
) -> dict[str, tuple[bool, bool]]:
    """Bronze, Silver and the gate for each date: whether its Silver succeeded and its gate passed."""
    bronze.land_drops(spark, source, lake, batches, RAW_TABLES)
    built = [o.batch_date for o in build_silver_from_bronze(spark, lake, batches, rules) if not o.failed]
    passed = passing_batches(lake, built) if built else set()
    return {b: (b in built, b in passed) for b in batches}


def run_backfill(
    spark: SparkSession,
    source: str | drops.StoredDrops | CsvDrops,
    lake: Lake,
    rules: SilverRules = DEFAULT_RULES,
    dates_together: int = 1,
    after_date: Callable[[str], None] | None = None,
) -> tuple[dict[str, int], str | None]:
    """Run the gated job for every pending batch date in ascending order.

    ``source`` is a folder of stored drop tables, or CSV files.  A date for
    which a table was not delivered fails and adds nothing.  Each date is
    landed, built and gated for itself and refreshes Gold from the batches up
    to it if it passes.  A long backfill goes faster with several
    ``dates_together``: one job per layer writes their partitions and decides
    for each date whether it succeeds, and Gold is refreshed once for them, as
    the last that passes would leave it.

    Returns rows per mart and the last date whose Silver succeeded and whose
    gate passed (None when none did).  ``after_date`` is called with each
    completed date.
    """
    source = drops.StoredDrops(spark, source) if isinstance(source, str) else source
    delivered = {t: source.batches(t) for t in RAW_TABLES}
    done = completed_dates(lake)

    pending = [d for d in sorted(set().union(*delivered.values())) if d not in done]
    if isinstance(source, drops.StoredDrops) and len(pending) > 1:
        source = drops.DropsByDay(source, new_run_dir(spark, "drops-by-day"), pending)
    for start in range(0, len(pending), dates_together):
        dates = pending[start : start + dates_together]
        missing = {d: lacking for d in dates if (lacking := [t for t in RAW_TABLES if d not in delivered[t]])}
        for date, lacking in missing.items():
            log.error("batch_date=%s failed: no %s drop", date, ", ".join(lacking))
        whole = [d for d in dates if d not in missing]
        results = dict.fromkeys(missing, (False, False)) | (_build_and_gate(spark, source, lake, whole, rules) if whole else {})
        passed = [d for d, (_, p) in results.items() if p]
        if passed:
            gold.refresh_gold(lake, trigger_batch=passed[-1], through_batch=passed[-1])
        _record_completed(lake, results)
        done.update(results)
        for date in dates if after_date is not None else ():
            after_date(date)
    passed = [d for d, (_, p) in done.items() if p]
    if not passed:
        return _empty_marts(lake), None
    return {name: lake.read_mart(name).count() for name in marts.MART_BUILDERS}, max(passed)


def mart_summary(spark: SparkSession, counts: dict[str, int], through: str | None = None) -> DataFrame:
    """One row per mart: its name, row count and (optionally) the last batch it covers."""
    rows = [(name, int(n), through) for name, n in counts.items()]
    return spark.createDataFrame(rows, "mart_name string, rows bigint, through_batch string")


def layer_row_counts(lake: Lake, bronze_tables: Sequence[str] = RAW_TABLES, with_silver: bool = True) -> DataFrame:
    """Rows per batch of the Bronze tables and (optionally) the three Silver tables."""
    frames = [
        lake.bronze(t)
        .row_counts()
        .select(F.lit(f"bronze_{t}").alias("table_name"), F.col("_batch_date").alias("batch_date"), "rows")
        for t in bronze_tables
    ]
    if with_silver:
        frames += [
            lake.silver(t).row_counts().select(F.lit(t).alias("table_name"), "batch_date", "rows")
            for t in (silver.FACT, silver.DIM_CUSTOMERS, silver.DIM_PRODUCTS)
        ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
