"""Spark plans against the reference SQL, row by row, on the small and odd tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from strata.plans import cleaning_reports, customer_reports, mart_reports, profile_reports, quality_reports, returns_reports
from strata.plans.reference_sql import reference_sql
from strata.rules import DEFAULT_RULES

PLANS = {
    "clean_orders": cleaning_reports.clean_orders,
    "clean_customers": cleaning_reports.clean_customers,
    "clean_products": cleaning_reports.clean_products,
    "fact_orders": cleaning_reports.fact_orders,
    "daily_sales_summary": mart_reports.daily_sales_summary,
    "customer_lifetime_value": mart_reports.customer_lifetime_value,
    "top_products": mart_reports.top_products,
    "check_not_null_fact": quality_reports.check_not_null_fact,
    "check_unique_fact_orders": quality_reports.check_unique_fact_orders,
    "check_positive_quantity": quality_reports.check_positive_quantity,
    "check_unique_dim_customers": quality_reports.check_unique_dim_customers,
    "quality_gate_report": quality_reports.quality_gate_report,
    "quality_gate_verdict": quality_reports.quality_gate_verdict,
    "raw_null_profile": profile_reports.raw_null_profile,
    "schema_drift_report": profile_reports.schema_drift_report,
    "raw_duplicate_keys": profile_reports.raw_duplicate_keys,
    "silver_batch_outcome": profile_reports.silver_batch_outcome,
    "status_mix_per_batch": profile_reports.status_mix_per_batch,
    "late_order_report": profile_reports.late_order_report,
    "unmatched_fact_rows": profile_reports.unmatched_fact_rows,
    "resent_order_audit": profile_reports.resent_order_audit,
    "customer_attribute_changes": profile_reports.customer_attribute_changes,
    "price_deviation_report": profile_reports.price_deviation_report,
    "order_cleaning_accounting": profile_reports.order_cleaning_accounting,
    "dim_customer_history": customer_reports.dim_customer_history,
    "sales_by_home_city": customer_reports.sales_by_home_city,
    "customer_cohort_retention": customer_reports.customer_cohort_retention,
    "channel_sales_mix": customer_reports.channel_sales_mix,
    "product_affinity": customer_reports.product_affinity,
    "rolling_active_customers": customer_reports.rolling_active_customers,
    "bronze_reingest_audit": profile_reports.bronze_reingest_audit,
    "returns_source_build": returns_reports.returns_source_build,
    "net_sales_after_returns": returns_reports.net_sales_after_returns,
    "rejected_order_lines": profile_reports.rejected_order_lines,
}


def test_replay_under_changed_rules_matches_sql_with_the_same_rules(spark, data_root):
    from strata.plans import lake_reports

    drops_dir = str(data_root / "sf0.001")
    replayed = lake_reports.silver_replay_with_rules(
        spark, drops_dir, allowed_statuses=("COMPLETED",), min_quantity=2.0
    )
    sql = reference_sql("fact_orders")
    assert sql.count("WHERE quantity >= 1") == 1 and sql.count("IN ('COMPLETED', 'CANCELLED')") == 1
    sql = sql.replace("WHERE quantity >= 1", "WHERE quantity >= 2").replace(
        "IN ('COMPLETED', 'CANCELLED')", "IN ('COMPLETED')"
    )
    assert assert_same_rows(replayed, drops_dir, sql) > 0


def test_unchanged_rules_change_nothing(spark, small_dir):
    assert mart_reports.rule_change_diff(spark, small_dir, DEFAULT_RULES).isEmpty()
