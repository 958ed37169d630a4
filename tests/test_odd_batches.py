"""Batches that are empty, all cancelled, merged again, or hold extreme values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.timestamps import try_parse_timestamp_ntz
from strata.operators import conform, marts, merges
from strata.plans.merges import MartMerger
from strata.plans.silver import DIM_CUSTOMERS, FACT
from strata.sources.lake import Lake
from strata.session import new_run_dir


def fact_rows(spark, rows):
    """Fact rows from (batch, order, product, status, quantity, total); other columns follow from them."""
    given = spark.createDataFrame(rows, "batch_date string, order_id string, product_id string, status string, quantity double, line_total double")
    given = given.withColumns({"customer_id": F.concat(F.lit("C"), "order_id"), "customer_name": F.lit("N"), "city": F.lit("X"), "product_name": F.lit("P"), "category": F.lit("K")})
    given = given.withColumn("order_date", F.col("batch_date"))
    columns = [F.col(f.name).cast(f.dataType) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fact_schema(spark)]
    return given.select(*columns)


def fact_schema(spark):
    return spark.createDataFrame([], conform.FACT_SCHEMA).schema


@pytest.mark.parametrize("spec", merges.SPECS.values(), ids=merges.SPECS)
def test_merges_equal_a_rebuild(spark, spec):
    lake = Lake(spark, new_run_dir(spark, "odd"))
    merger = MartMerger(lake, spec)
    first = [("2026-05-01", "1", "A", "COMPLETED", 1.0, 5.0), ("2026-05-01", "2", "B", "COMPLETED", 2.0, 7.5)]
    cancelled = [("2026-05-02", "3", "A", "CANCELLED", 1.0, 9.0)]
    again = [("2026-05-01", "1", "A", "COMPLETED", 1.0, 6.0)]
    merger.merge_batch("2026-05-01", fact_rows(spark, first))
    merger.merge_batch("2026-05-02", fact_rows(spark, cancelled))
    merger.merge_batch("2026-05-03", fact_rows(spark, []))
    merger.merge_batch("2026-05-01", fact_rows(spark, again))
    expected = marts.MART_BUILDERS[spec.mart](fact_rows(spark, again + cancelled))
    got = merger.read_mart()
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_a_stopped_merge_is_completed_by_the_next(spark, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "odd"))
    spec = merges.PRODUCT_REVENUE
    merger = MartMerger(lake, spec)
    merger.merge_batch("2026-05-01", fact_rows(spark, [("2026-05-01", "1", "A", "COMPLETED", 1.0, 5.0), ("2026-05-01", "2", "B", "COMPLETED", 2.0, 7.5)]))
    changed = fact_rows(spark, [("2026-05-01", "1", "A", "COMPLETED", 1.0, 6.0)])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merges, "upsert", stop)
        merger.merge_batch("2026-05-01", changed)
    restarted = MartMerger(lake, spec)
    assert restarted.read_mart().count() == 2
    restarted.merge_batch("2026-05-01", changed)
    assert [(r.product_id, r.total_revenue) for r in restarted.read_mart().collect()] == [("A", 6.0)]


def test_large_amounts_leave_others_as_they_are(spark):
    rows = [("2026-05-01", "1", "A", "COMPLETED", 1e29, 1e30), ("2026-05-01", "2", "B", "COMPLETED", 2.0, 0.1), ("2026-05-01", "3", "B", "COMPLETED", 2.0, 0.2)]
    rows += [("2026-05-01", "4", "C", "COMPLETED", 1.0, float("inf")), ("2026-05-01", "5", "D", "COMPLETED", 1.0, 3e17)]
    got = {r.product_id: r.total_revenue for r in marts.top_products(fact_rows(spark, rows)).collect()}
    assert got == {"A": 1e30, "B": 0.3, "C": float("inf"), "D": 3e17}


def test_timestamps_are_matched_to_the_last_character(spark):
    texts = ["2026-05-01 10:59:59", "2026-05-01 10:59:60", "2026-05-01 10:60:00", "2026-05-01 10:59:59\n", "2026-02-30 00:00:00"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(try_parse_timestamp_ntz("t").isNotNull().alias("ok"))
    assert [r.ok for r in frame.collect()] == [True, False, False, False, False]
