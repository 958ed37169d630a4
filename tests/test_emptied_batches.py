"""Batches that lose all their rows: what the gate reports of them, and what stays in the lake."""

from __future__ import annotations

from small_drops import POSITION, RETURNS, customer, frames, order, product, returned, store

from strata.plans import quality_reports, silver
from strata.plans.returns_reports import build_source
from strata.rules import RETURNS as RETURN_RULES
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.streaming.orders import CleanOrdersSink, run_to_end, start_cleaning
from strata.streaming.silver_followers import GateFollower
from strata.operators import conform

ONE, TWO, THREE = "2026-05-01", "2026-05-02", "2026-05-03"


def drops_with_a_batch_of_rejects():
    orders = [order("O1", ONE), order("O2", ONE, product=None), order("O3", TWO, quantity="-1.0"), order("O4", TWO, quantity="-1.0"), order("O5", THREE, ts="soon")]
    return orders, [customer("C1", d) for d in (ONE, TWO, THREE)], [product("P1", d) for d in (ONE, TWO, THREE)]


def test_a_batch_without_a_valid_line_is_reported(spark, tmp_path):
    drops_dir = store(spark, tmp_path, *drops_with_a_batch_of_rejects())
    report = {(r.batch_date, r.table_name, r.check_name): (r.violations, r.passed) for r in quality_reports.quality_gate_report(spark, drops_dir).collect()}
    checks = [("fact_orders", "not_null"), ("fact_orders", "unique"), ("fact_orders", "positive"), ("dim_customers", "unique")]
    assert report == {(d, *c): (0, True) for d in (ONE, TWO) for c in checks} | {(ONE, "fact_orders", "not_null"): (1, False)}
    verdicts = {tuple(r) for r in quality_reports.quality_gate_verdict(spark, drops_dir).collect()}
    assert verdicts == {(ONE, 1, False), (TWO, 0, True)}


def test_the_stream_gives_a_verdict_on_it_too(spark, tmp_path):
    orders, customers, products = frames(spark, *drops_with_a_batch_of_rejects())
    orders.write.parquet(f"{tmp_path}/arrived")
    sink = CleanOrdersSink(Lake(spark, f"{tmp_path}/lake"))
    follower = sink.on_batches_changed = GateFollower(sink, conform.clean_customers(customers), conform.clean_products(products))
    run_to_end(start_cleaning(spark, f"{tmp_path}/arrived", sink, f"{tmp_path}/checkpoint"))
    follower.finish()
    assert {tuple(r) for r in follower.verdict_table().collect()} == {(ONE, 1, False), (TWO, 0, True)}


def test_a_rebuild_replaces_all_three_tables(spark):
    lake = Lake(spark, new_run_dir(spark, "emptied"))
    first = frames(spark, [order("O1", ONE), order("O2", TWO)], [customer("C1", ONE), customer("C1", TWO)], [product("P1", ONE), product("P1", TWO)])
    silver.build_silver(spark, lake, *first)
    # The first day comes again without customers and products, the second with a timestamp that fails it.
    silver.build_silver(spark, lake, *frames(spark, [order("O1", ONE), order("O2", TWO, ts="soon")]))
    fact = {(r.batch_date, r.order_id, r.city) for r in silver.read_fact(lake).collect()}
    assert fact == {(ONE, "O1", None), (TWO, "O2", "Pune")}
    for dimension in (silver.read_dim_customers(lake), silver.read_dim_products(lake)):
        assert [r.batch_date for r in dimension.collect()] == [TWO]


def test_returns_without_a_complete_record_leave_nothing(spark):
    lake = Lake(spark, new_run_dir(spark, "emptied"))
    drop = lambda rows: spark.createDataFrame(rows, RETURNS + POSITION)
    built = build_source(spark, lake, drop([returned(None, "O1", ONE)]), RETURN_RULES)
    assert built.count() == 0 and "returned_at" in built.columns
    build_source(spark, lake, drop([returned("R1", "O1", ONE), returned("R2", "O2", TWO), returned("R3", "O3", THREE)]), RETURN_RULES)
    again = build_source(spark, lake, drop([returned(None, "O1", ONE), returned("R2", "O2", TWO, at="soon"), returned("R4", "O3", THREE)]), RETURN_RULES)
    assert sorted((r.batch_date, r.return_id) for r in again.collect()) == [(TWO, "R2"), (THREE, "R4")]
