"""Continuous cleaning over files that arrive out of order, across restarts."""

from __future__ import annotations

import pytest

from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.streaming import orders as stream_orders

from test_cleaning_rules import ORDER_COLS, order


def deliver(spark, landing, rows, name):
    """Add one file to the landing folder (``name`` only labels the delivery)."""
    spark.createDataFrame(rows, ORDER_COLS).coalesce(1).write.mode("append").parquet(landing)


def test_earlier_line_arriving_late_wins_and_late_bad_timestamp_withdraws_batch(spark):
    run = new_run_dir(spark, "stream-test")
    lake, landing, checkpoint = Lake(spark, f"{run}/lake"), f"{run}/landing", f"{run}/checkpoint"
    sink = stream_orders.CleanOrdersSink(lake)

    # Made-up drops: O1 appears twice in one batch; the later line (line 9) arrives first.
    deliver(spark, landing, [order("O1", "5", line=9), order("O2", "1", line=3)], "part1")
    deliver(spark, landing, [order("O9", "1", batch="2026-08-02", ts="2026-08-02 08:00:00", line=2)], "part2")
    stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, sink, checkpoint))
    first = {r.order_id: r.quantity for r in sink.clean_orders().collect()}
    assert first == {"O1": 5.0, "O2": 1.0, "O9": 1.0}

    # After a restart: the earlier-positioned O1 line, a later O2 duplicate, and a bad timestamp for 2026-08-02.
    deliver(spark, landing, [order("O1", "2", line=4), order("O2", "7", line=8)], "part3")
    deliver(spark, landing, [order("O8", "1", batch="2026-08-02", ts="not a time", line=5)], "part4")
    stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, sink, checkpoint))
    final = {(r.batch_date, r.order_id): r.quantity for r in sink.clean_orders().collect()}
    assert final == {("2026-08-01", "O1"): 2.0, ("2026-08-01", "O2"): 1.0}
    assert sink.failed_batches() == {"2026-08-02"}

    # A restart with nothing new changes nothing.
    stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, sink, checkpoint))
    assert {(r.batch_date, r.order_id): r.quantity for r in sink.clean_orders().collect()} == final


def test_a_stop_while_a_micro_batch_is_stored_loses_no_earlier_line(spark):
    run = new_run_dir(spark, "stream-test")
    lake, landing, checkpoint = Lake(spark, f"{run}/lake"), f"{run}/landing", f"{run}/checkpoint"
    deliver(spark, landing, [order("O1", "1", line=2), order("O2", "2", line=3)], "part1")
    sink = stream_orders.CleanOrdersSink(lake)
    stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, sink, checkpoint))

    class StopsMidWrite(stream_orders.CleanOrdersSink):
        def _store(self, micro_batch, epoch_id):
            # A part of the micro-batch reaches its folder, then the job dies.
            super()._store(micro_batch.where("line_no = 4"), epoch_id)
            raise RuntimeError("stopped")

    deliver(spark, landing, [order("O3", "3", line=4), order("O4", "4", line=5), order("O2", "9", line=6)], "part2")
    with pytest.raises(Exception, match="stopped"):
        stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, StopsMidWrite(lake), checkpoint))
    assert {"O1", "O2"} <= {r.order_id for r in sink.clean_orders().collect()}
    stream_orders.run_to_end(stream_orders.start_cleaning(spark, landing, sink, checkpoint))
    assert sorted((r.order_id, r.quantity) for r in sink.clean_orders().collect()) == [
        ("O1", 1.0),
        ("O2", 2.0),
        ("O3", 3.0),
        ("O4", 4.0),
    ]
