"""How the Silver build moves rows: each dimension is cleaned once, and each piece of a batch is written by one task."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from small_drops import customer, frames, order, product

from strata.operators import conform
from strata.operators.cleaning import keep_first
from strata.plans import silver
from strata.session import new_run_dir
from strata.sources.lake import Lake

ONE, TWO = "2026-05-01", "2026-05-02"


def test_large_batches_are_stored_in_pieces_without_losing_a_match(spark, monkeypatch):
    monkeypatch.setattr(silver, "LINES_PER_FILE", 10)
    orders = [order(f"O{i}", ONE, customer=f"C{i % 20}", line=i + 2) for i in range(40)] + [order("O1", TWO, customer="C1"), order("O2", TWO, customer="C9")]
    customers = [customer(f"C{i % 20}", ONE, name=f"N{i}", line=i + 2) for i in range(25)] + [customer("C1", TWO, name="M"), customer(None, TWO)]
    lake = Lake(spark, new_run_dir(spark, "pieces"))
    silver.build_silver(spark, lake, *frames(spark, orders, customers, [product("P1", ONE), product("P1", TWO)]))
    names = {(r.batch_date, r.order_id): r.customer_name for r in silver.read_fact(lake).collect()}
    assert names == {(ONE, f"O{i}"): f"N{i % 20}" for i in range(40)} | {(TWO, "O1"): "M", (TWO, "O2"): None}
    assert silver.read_dim_customers(lake).groupBy("batch_date").count().orderBy("batch_date").collect() == [(ONE, 20), (TWO, 2)]
    files = lambda day: len(list(Path(f"{lake.root.removeprefix('file:')}/silver/fact_orders/batch_date={day}").glob("*.parquet")))
    assert 1 <= files(ONE) <= 4 and files(TWO) == 1


def test_the_customer_lookup_leaves_rows_ready_to_be_stored(spark):
    orders, customers, products = frames(spark, [order("O1", ONE)], [customer("C1", ONE)], [product("P1", ONE)])
    pieces = silver.pieces_by_lines({ONE: 1})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = conform.conform_fact(conform.clean_orders(orders, strict=True), conform.clean_customers(customers, pieces=pieces), None, pieces=pieces)
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Orders move for their first lines and for the lookup, customers likewise; the join itself moves nothing.
    assert plan.count("Exchange ") == 4, plan
    assert fact.select(F.col("customer_name")).first()[0] == "Ann"


def test_orders_are_moved_once_for_cleaning_and_both_lookups(spark):
    orders, customers, products = frames(spark, [order("O1", ONE)], [customer("C1", ONE)], [product("P1", ONE)])
    pieces = silver.pieces_by_lines({ONE: 1})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = conform.clean_orders(orders, strict=True, pieces=pieces)
        fact = conform.conform_fact(clean, customers, products, pieces=pieces)
        with silver.rows_stay_in_pieces(spark):
            plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One for the orders and one for each dimension.
    assert plan.count("Exchange ") == 3, plan
    assert conform.PIECE not in fact.columns
    assert fact.select("customer_name", "order_date", "line_total").first() == ("Ann", ONE, 2.0)


def test_the_first_lines_are_found_without_sorting_before_the_shuffle(spark):
    orders, _, _ = frames(spark, [order("O1", ONE), order("O1", ONE, line=3)], [customer("C1", ONE)], [product("P1", ONE)])
    first = keep_first(orders, ["order_id"])
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Sort " not in plan.split("Exchange ", 1)[1], plan
    assert first.count() == 1
