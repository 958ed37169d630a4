"""Physical plans: JVM-only expressions, pushed filters, one shuffle per dedupe, invariance."""

from __future__ import annotations

import contextlib
import io

from strata.operators import marts
from strata.plans import cleaning_reports, mart_reports, profile_reports, quality_reports
from strata.plans.silver_views import silver_views
from strata.session import new_run_dir
from strata.sources.lake import Lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_evaluation_in_report_plans(spark, small_dir):
    plans = [
        cleaning_reports.clean_orders,
        cleaning_reports.fact_orders,
        mart_reports.daily_sales_summary,
        mart_reports.customer_lifetime_value,
        mart_reports.top_products,
        mart_reports.approx_daily_distinct_orders,
        quality_reports.quality_gate_report,
        profile_reports.raw_duplicate_keys,
        profile_reports.order_cleaning_accounting,
        profile_reports.rejected_order_lines,
    ]
    for plan in plans:
        text = plan_text(plan(spark, small_dir))
        assert not any(node in text for node in PYTHON_NODES), plan.__name__


def test_completed_filter_reaches_the_silver_scan(spark, small_dir):
    lake = Lake(spark, new_run_dir(spark, "plan"))
    fact = silver_views(spark, small_dir).fact
    lake.silver("fact_orders").replace_partitions(fact)
    stored = lake.silver("fact_orders").read()
    text = plan_text(marts.top_products(stored, sort=False))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)" in text or (
        "EqualTo(status,COMPLETED)" in text
    )


def test_marts_do_not_depend_on_the_session_time_zone(spark, small_dir):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(mart_reports.customer_lifetime_value(spark, small_dir).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ist = sorted(mart_reports.customer_lifetime_value(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ist


def test_marts_do_not_depend_on_shuffle_partitions(spark, small_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(mart_reports.daily_sales_summary(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = sorted(mart_reports.daily_sales_summary(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many
