"""Merged marts: only touched buckets are read and written, and re-sent orders count once."""

from __future__ import annotations

from pathlib import Path

import pytest
from small_drops import customer, frames, order, product

from strata.operators import merges
from strata.plans import silver
from strata.plans.merges import MartMerger, merge_all
from strata.session import new_run_dir
from strata.sources.lake import Lake

ONE, TWO, THREE = "2026-05-01", "2026-05-02", "2026-05-03"


@pytest.fixture
def lake(spark):
    lake = Lake(spark, new_run_dir(spark, "merges"))
    orders = [order("a", ONE), order("b", ONE), order("a", TWO, ts=f"{ONE} 11:00:00"), order("c", TWO), order("d", THREE)]
    days = (ONE, TWO, THREE)
    silver.build_silver(spark, lake, *frames(spark, orders, [customer("C1", d) for d in days], [product("P1", d) for d in days]))
    return lake


def rows(merger):
    return sorted(tuple(r) for r in merger.read_mart().collect())


def test_an_order_sent_again_counts_once(lake):
    merger = MartMerger(lake, merges.DAILY_SALES)
    for day in (THREE, ONE, TWO, ONE):
        merger.merge_batch(day)
    assert rows(merger) == [(ONE, "Home", 6.0, 2, 3.0), (TWO, "Home", 2.0, 1, 1.0), (THREE, "Home", 2.0, 1, 1.0)]
    assert rows(MartMerger(lake, merges.DAILY_SALES)) == rows(merger)


def test_many_batches_are_read_once_and_merged_one_at_a_time(spark, lake, monkeypatch):
    read, silver_table = [], Lake.silver
    monkeypatch.setattr(Lake, "silver", lambda self, table: read.append(table) or silver_table(self, table))
    mart = merge_all(spark, lake, merges.DAILY_SALES, [THREE, ONE, TWO])
    assert read == [silver.FACT]
    assert MartMerger(lake, merges.DAILY_SALES).version == 3
    assert sorted(map(tuple, mart.collect())) == [(ONE, "Home", 6.0, 2, 3.0), (TWO, "Home", 2.0, 1, 1.0), (THREE, "Home", 2.0, 1, 1.0)]


def test_a_merge_leaves_other_days_alone(lake):
    merger = MartMerger(lake, merges.DAILY_SALES)
    merger.merge_batches([ONE, TWO, THREE])
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(merger.base.removeprefix("file:")).rglob("part-*.parquet") if "bucket=" in str(f)}
    before = files()
    assert merger.merge_batch(ONE) == {ONE}
    changed = {f for f, t in files().items() if before.get(f) != t}
    assert changed and all(f"bucket={ONE}" in f for f in changed)
    inputs = merger._read_buckets("contributions", merger.contribution_schema, [ONE]).inputFiles()
    assert inputs and all(f"bucket={ONE}" in f for f in inputs)


def test_numbers_of_orders_are_unique_and_stay(spark):
    lines = spark.createDataFrame([("x", str(i % 500)) for i in range(1000)] + [("y", "1"), ("y", None)], "bucket string, order_id string")
    known = merges.number_new_orders(lines.where("order_id < '3'"), spark.createDataFrame([], "bucket string, order_id string, number bigint"))
    both = known.unionByName(merges.number_new_orders(lines, known)).collect()
    assert len(both) == 501 == len({(r.bucket, r.number) for r in both}) == len({(r.bucket, r.order_id) for r in both})


def test_a_merge_stopped_before_its_log_changes_nothing(lake, monkeypatch):
    merger = MartMerger(lake, merges.DAILY_SALES)
    merger.merge_batch(ONE)
    before = rows(merger)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MartMerger, "_log", stop)
        merger.merge_batch(TWO)
    again = MartMerger(lake, merges.DAILY_SALES)
    assert rows(again) == before
    again.merge_batch(THREE)
    assert rows(again) == [*before, (THREE, "Home", 2.0, 1, 1.0)]
    again.merge_batch(TWO)
    assert rows(again)[0] == (ONE, "Home", 6.0, 2, 3.0)


@pytest.mark.parametrize("days", [(ONE, TWO, THREE), (THREE, ONE, TWO)])
@pytest.mark.parametrize("together", [True, False])
def test_new_batches_are_added_without_earlier_contributions(lake, monkeypatch, days, together):
    merger = MartMerger(lake, merges.CUSTOMER_VALUE)

    def stop(*args):
        raise AssertionError("earlier batches were read again")

    with monkeypatch.context() as patch:
        patch.setattr(merges, "recompute", stop)
        prepared = {c.batch: c for c in merger.prepare([ONE, TWO, THREE])} if together else {}
        for day in days:
            merger.take_in([prepared[day] if together else merger.prepare([day])[0]])
    # Order a came on two days and counts once.
    expected = [("C1", "Ann", "Pune", 10.0, 4, ONE, THREE)]
    assert rows(merger) == expected
    merger.merge_batch(TWO)
    assert rows(merger) == expected == rows(MartMerger(lake, merges.CUSTOMER_VALUE))


def test_a_batch_prepared_before_others_were_merged_counts_shared_orders_once(lake):
    merger = MartMerger(lake, merges.CUSTOMER_VALUE)
    early = merger.prepare([TWO])
    merger.merge_batch(ONE)
    merger.take_in(early)
    assert rows(merger) == [("C1", "Ann", "Pune", 8.0, 3, ONE, TWO)]


def test_new_batches_are_added_to_product_revenue(lake, monkeypatch):
    merger = MartMerger(lake, merges.PRODUCT_REVENUE)

    def stop(*args):
        raise AssertionError("earlier batches were read again")

    monkeypatch.setattr(merges, "recompute", stop)
    for day in (TWO, ONE, THREE):
        merger.merge_batch(day)
    assert rows(merger) == [("P1", "Lamp", "Home", 10.0, 5.0)]
