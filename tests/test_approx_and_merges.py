"""Estimated counts stay within their bound; incremental merges equal full rebuilds."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import marts, merges
from strata.plans import batch_runs, bronze
from strata.plans.merges import MartMerger
from strata.plans.silver_views import fact_orders_view
from strata.session import new_run_dir
from strata.sources.lake import Lake


def _within_bound(exact: int, estimate: int) -> bool:
    if exact < 100:
        return exact == estimate
    return abs(estimate - exact) <= 0.05 * exact


def test_sketch_estimates_exact_when_small_and_close_when_large(spark):
    df = spark.range(0, 400_000).select((F.col("id") % 50).alias("g"), F.col("id").cast("string").alias("v"))
    df = df.where(F.col("id") < (F.col("g") + 1) * 8000)
    got = df.groupBy("g").agg(
        F.count_distinct("v").alias("exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg("v", marts.SKETCH_LG_K)).alias("est"),
    )
    small = spark.range(0, 3000).select((F.col("id") % 60).alias("g"), (F.col("id") % 97).cast("string").alias("v"))
    got_small = small.groupBy("g").agg(
        F.count_distinct("v").alias("exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg("v", marts.SKETCH_LG_K)).alias("est"),
    )
    for r in got.collect() + got_small.collect():
        assert _within_bound(r.exact, r.est), r


def test_approx_marts_match_exact_marts_within_bound(spark, medium_dir):
    fact = fact_orders_view(spark, medium_dir)
    exact = {(r.order_date, r.category): r for r in marts.daily_sales_summary(fact).collect()}
    approx = {(r.order_date, r.category): r for r in marts.daily_sales_summary(fact, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.total_revenue == e.total_revenue and a.total_units == e.total_units
        assert _within_bound(e.total_orders, a.approx_orders)


def test_merging_batches_one_at_a_time_equals_full_rebuild(spark, small_dir):
    lake = Lake(spark, new_run_dir(spark, "merge"))
    bronze.land_drops(spark, small_dir, lake, None, fail_on_missing=False)
    outcomes = batch_runs.build_silver_from_bronze(spark, lake, None)
    ok = [o.batch_date for o in outcomes if not o.failed][:12]
    fact = fact_orders_view(spark, small_dir).where(F.col("batch_date").isin(*ok))
    for spec, builder in [
        (merges.DAILY_SALES, marts.daily_sales_summary),
        (merges.CUSTOMER_VALUE, marts.customer_lifetime_value),
        (merges.PRODUCT_REVENUE, marts.top_products),
    ]:
        merger = MartMerger(lake, spec)
        for b in ok:
            merger.merge_batch(b)
        merger.merge_batch(ok[3])  # a re-merge replaces, it does not add
        got = sorted(tuple(r) for r in merger.read_mart().select(*builder(fact).columns).collect())
        want = sorted(tuple(r) for r in builder(fact).collect())
        assert got == want, spec.mart
