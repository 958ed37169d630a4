"""Customer periods, home cities and cohorts on small hand-made tables."""

from __future__ import annotations

import pytest

from strata.operators.customers import cohort_retention, customer_periods, sales_by_home_city


@pytest.fixture()
def periods(spark):
    rows = [
        ("2026-05-01", "C1", "Ann", "Pune"),
        ("2026-05-02", "C1", "Ann", "Pune"),
        ("2026-05-09", "C1", "Ann", "Delhi"),
        ("2026-06-01", "C1", "Ann", "Pune"),
        ("2026-05-02", "C2", None, "Goa"),
        ("2026-05-03", "C2", None, "Goa"),
        ("2026-05-02", None, "Nobody", "Goa"),
    ]
    return customer_periods(spark.createDataFrame(rows, "batch_date string, customer_id string, customer_name string, city string"))


def sales(spark, rows):
    return spark.createDataFrame(
        [("COMPLETED", *row) for row in rows],
        "status string, customer_id string, order_id string, order_date string, line_total double",
    )


def test_a_pair_that_comes_back_starts_a_new_period(periods):
    assert sorted(tuple(row) for row in periods.collect()) == [
        ("C1", "Ann", "Delhi", "2026-05-09", "2026-06-01"),
        ("C1", "Ann", "Pune", "2026-05-01", "2026-05-09"),
        ("C1", "Ann", "Pune", "2026-06-01", None),
        ("C2", None, "Goa", "2026-05-02", None),
    ]


def test_orders_count_for_the_city_of_their_day(spark, periods):
    fact = sales(
        spark,
        [
            ("C1", "O1", "2026-04-30", 1.0),
            ("C1", "O2", "2026-05-08", 2.0),
            ("C1", "O3", "2026-05-09", 4.0),
            ("C1", "O3", "2026-05-31", 4.5),
            ("C1", "O4", "2026-06-01", None),
            ("C2", "O5", "2026-05-08", 8.0),
            ("C3", "O6", "2026-05-08", 16.0),
            ("C1", "O7", None, 32.0),
        ],
    )
    assert sorted(tuple(row) for row in sales_by_home_city(fact, periods).collect()) == [
        ("2026-04", "Pune", 1.0, 1, 1),
        ("2026-05", "Delhi", 8.5, 1, 1),
        ("2026-05", "Goa", 8.0, 1, 1),
        ("2026-05", "Pune", 2.0, 1, 1),
        ("2026-06", "Pune", 0.0, 1, 1),
    ]


def test_cohorts_follow_the_first_month_over_a_year_end(spark):
    fact = sales(
        spark,
        [
            ("C1", "O1", "2025-11-30", 1.0),
            ("C1", "O2", "2026-01-01", 2.0),
            ("C1", "O3", "2026-01-31", 4.0),
            ("C2", "O4", "2025-11-01", 8.0),
            ("C3", "O5", "2026-01-15", 16.0),
        ],
    )
    assert sorted(tuple(row) for row in cohort_retention(fact).collect()) == [
        ("2025-11", 0, 2, 2, 9.0),
        ("2025-11", 2, 2, 1, 6.0),
        ("2026-01", 0, 1, 1, 16.0),
    ]
