"""Jobs that follow the streaming Silver clean-order table batch by batch.

Both are driven by :class:`strata.streaming.orders.CleanOrdersSink`: after a
micro-batch rewrote some batch partitions, they rebuild those batches' fact
rows (joined to the same batch's dimensions, read as tables) and

* :class:`DailySalesFollower` re-merges the batches a micro-batch changed
  into the daily sales mart, replacing their earlier contributions, so only
  the mart keys they touch are recomputed;
* :class:`GateFollower` runs the quality gate once per batch, when the batch
  is complete: a later batch date has appeared, or the stream has ended.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import conform, merges, quality
from strata.plans.merges import MartMerger
from strata.sources.lake import Table
from strata.streaming.orders import CleanOrdersSink

log = logging.getLogger(__name__)

VERDICT_SCHEMA = "failed_checks int, passed boolean, batch_date string"


def batches_fact(sink: CleanOrdersSink, customers: DataFrame, products: DataFrame, batches: list[str]) -> DataFrame:
    """The Silver fact of several batches at once."""
    keep = F.col("batch_date").isin(*batches)
    return conform.conform_fact(sink.clean_orders().where(keep), customers.where(keep), products.where(keep))


class DailySalesFollower:
    def __init__(self, sink: CleanOrdersSink, customers: DataFrame, products: DataFrame):
        self.sink, self.customers, self.products = sink, customers, products
        self.merger = MartMerger(sink.lake, merges.DAILY_SALES)

    def __call__(self, batches: list[str]) -> None:
        """Re-merge every batch the micro-batch touched, in one pass."""
        if batches:
            self.merger.merge_batches(batches, batches_fact(self.sink, self.customers, self.products, batches))

    def mart(self) -> DataFrame:
        return self.merger.read_mart()


class GateFollower:
    def __init__(self, sink: CleanOrdersSink, customers: DataFrame, products: DataFrame):
        self.sink, self.customers, self.products = sink, customers, products
        self.verdicts = Table(sink.spark, f"{sink.lake.root}/silver/stream_gate_verdicts", "batch_date")

    def _seen(self) -> set[str]:
        """Batches the stream has delivered so far, from durable state (survives restarts)."""
        return self.sink.delivered_batches()

    def _gated_batches(self) -> set[str]:
        if not self.verdicts.exists():
            return set()
        return {r["batch_date"] for r in self.verdicts.read(VERDICT_SCHEMA).select("batch_date").collect()}

    def _gate_batches(self, batches: list[str]) -> None:
        """Gate every given batch in one aggregation and record one verdict per batch."""
        failed = self.sink.failed_batches()
        for b in batches:
            if b in failed:
                log.info("stream gate: batch_date=%s failed Silver; no verdict", b)
        todo = [b for b in batches if b not in failed]
        if not todo:
            return
        fact = batches_fact(self.sink, self.customers, self.products, todo)
        dims = self.customers.where(F.col("batch_date").isin(*todo))
        verdicts = quality.gate_verdict(quality.gate_report(fact, dims, self.sink.spark.createDataFrame([(b,) for b in todo], "batch_date string")))
        # One row per complete batch; a handful per micro-batch.
        rows = [(r["failed_checks"], r["passed"], r["batch_date"]) for r in verdicts.collect()]
        for failed_checks, passed, b in rows:
            if not passed:
                log.error("stream gate: batch_date=%s failed %d check(s)", b, failed_checks)
        if rows:
            self.verdicts.replace_partitions(self.sink.spark.createDataFrame(rows, VERDICT_SCHEMA))

    def __call__(self, batches: list[str]) -> None:
        seen = self._seen() | set(batches)
        latest = max(seen)
        done = self._gated_batches()
        complete = sorted(b for b in seen if b < latest and b not in done)
        if complete:
            self._gate_batches(complete)

    def finish(self) -> None:
        """The stream has ended: every batch seen is complete."""
        done = self._gated_batches()
        self._gate_batches(sorted(b for b in self._seen() if b not in done))

    def verdict_table(self) -> DataFrame:
        return self.verdicts.read(VERDICT_SCHEMA).select("batch_date", "failed_checks", "passed")
