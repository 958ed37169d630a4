"""Cleaning, conforming and mart rules on small frames built in the tests."""

from __future__ import annotations

import pytest

from strata.functions.numbers import lenient_double
from strata.functions.text import strip_unicode
from strata.functions.timestamps import parse_timestamp_ntz
from strata.functions.tokens import null_if_token
from strata.operators import cleaning, conform, marts
from strata.rules import OrderRules, SilverRules

ORDER_COLS = "order_id string, customer_id string, product_id string, quantity string, unit_price string, " \
    "order_ts string, status string, channel string, batch_date string, source_file string, line_no bigint"
CUSTOMER_COLS = "customer_id string, customer_name string, email string, city string, signup_date string, " \
    "batch_date string, source_file string, line_no bigint"
PRODUCT_COLS = "product_id string, product_name string, category string, unit_price string, batch_date string, " \
    "source_file string, line_no bigint"
B = "2026-08-01"


def order(oid, qty="1.0", price="10.0", status="COMPLETED", cust="C1", prod="P1", ts="2026-08-01 10:00:00", line=2,
          batch=B, file="orders_000.csv"):
    return (oid, cust, prod, qty, price, ts, status, None, batch, file, line)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_COLS)


# -- the five behaviours of the original unit tests --------------------------

def test_negative_quantity_is_dropped(spark):
    df = conform.clean_orders(orders_df(spark, [order("O1", "2"), order("O2", "-1", line=3)]))
    assert [r.order_id for r in df.collect()] == ["O1"]


def test_line_total_is_quantity_times_charged_price(spark):
    (row,) = conform.clean_orders(orders_df(spark, [order("O1", "3", "10.0")])).collect()
    assert row.line_total == 30.0


def test_null_status_becomes_unknown(spark):
    (row,) = conform.clean_orders(orders_df(spark, [order("O1", status=None)])).collect()
    assert row.status == "UNKNOWN"


def test_customer_dedupe_and_lower_case_email(spark):
    rows = [("C1", "Ann", "ANN@X.COM", "Pune", "2025-01-01", B, "c.csv", 2)] * 2
    out = conform.clean_customers(spark.createDataFrame(rows, CUSTOMER_COLS)).collect()
    assert len(out) == 1 and out[0].email == "ann@x.com"


def test_missing_city_becomes_unknown(spark):
    rows = [("C1", "Ann", "a@x.com", None, "2025-01-01", B, "c.csv", 2)]
    (row,) = conform.clean_customers(spark.createDataFrame(rows, CUSTOMER_COLS)).collect()
    assert row.city == "UNKNOWN"


# -- edge cases -----------------------------------------------------------------

def test_first_record_in_file_order_wins_across_files_and_partitions(spark):
    rows = [
        ("C1", "Ann", "a@x.com", "Delhi", None, B, "customers_001.csv", 2),
        ("C1", "Ann", "a@x.com", "Pune", None, B, "customers_000.csv", 9),
        ("C1", "Ann", "a@x.com", "Agra", None, B, "customers_000.csv", 10),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_COLS).repartition(3)
    (row,) = conform.clean_customers(df).collect()
    assert row.city == "Pune"


def test_keep_first_groups_null_keys_together(spark):
    df = orders_df(spark, [order(None, line=5), order(None, line=3), order("O1", line=4)])
    out = cleaning.keep_first(df, ["order_id"]).collect()
    assert sorted((r.order_id or "", r.line_no) for r in out) == [("", 3), ("O1", 4)]


def test_filters_run_before_dedupe_so_first_valid_line_wins(spark):
    df = orders_df(spark, [order("O1", "-1", line=2), order("O1", "2", line=3)])
    (row,) = conform.clean_orders(df).collect()
    assert row.quantity == 2.0


@pytest.mark.parametrize(
    "text,expected",
    [("abc", None), ("NaN", None), ("1d", None), ("2f", None), ("0.5", 0.5), ("1.0", 1.0), ("1.5", 1.5),
     (" 2", 2.0), ("1e1", 10.0), ("Infinity", None), ("1e400", None), ("-1", -1.0), ("", None), (None, None)],
)
def test_lenient_double(spark, text, expected):
    (row,) = spark.createDataFrame([(text,)], "s string").select(lenient_double("s").alias("v")).collect()
    assert row.v == expected


def test_quantity_filter_keeps_only_numbers_at_least_one(spark):
    qs = ["abc", "NaN", "1d", "0.5", "1.0", "1.5"]
    df = orders_df(spark, [order(f"O{i}", q, line=i + 2) for i, q in enumerate(qs)])
    kept = sorted(r.quantity for r in conform.clean_orders(df).collect())
    assert kept == [1.0, 1.5]


def test_strip_removes_unicode_whitespace_and_fill_precedes_strip(spark):
    rows = [("C1", "Ann", "A@X.COM\t", "  ", None, B, "c.csv", 2), ("C2", "Bo", " b@x.com ", "Oslo　", None, B, "c.csv", 3)]
    out = {r.customer_id: r for r in conform.clean_customers(spark.createDataFrame(rows, CUSTOMER_COLS)).collect()}
    assert out["C1"].email == "a@x.com" and out["C1"].city == ""
    assert out["C2"].email == "b@x.com" and out["C2"].city == "Oslo"
    (r,) = spark.createDataFrame([(" x y ",)], "s string").select(strip_unicode("s").alias("t")).collect()
    assert r.t == "x y"


def test_bad_timestamp_fails_its_batch_only_when_kept(spark):
    rows = [
        order("O1", ts="junk", batch="2026-08-01"),
        order("O2", ts=None, batch="2026-08-01", line=3),
        order("O3", ts="pending", qty="-1", batch="2026-08-02"),
        order("O4", ts=None, batch="2026-08-02", line=3),
    ]
    out = conform.clean_orders(orders_df(spark, rows)).collect()
    assert [(r.order_id, r.order_date) for r in out] == [("O4", None)]
    strict = conform.clean_orders(orders_df(spark, rows[:1]), strict=True)
    with pytest.raises(Exception, match="unparseable"):
        strict.collect()


def test_strict_timestamp_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (r,) = df.select(parse_timestamp_ntz("s").cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.t == "2026-03-08 02:30:00"


def test_dimensions_never_join_another_batch(spark):
    orders = conform.clean_orders(orders_df(spark, [order("O1", batch="2026-08-02", ts="2026-08-02 01:00:00")]))
    customers = conform.clean_customers(spark.createDataFrame([("C1", "Ann", "a@x.com", "Pune", None, B, "c.csv", 2)], CUSTOMER_COLS))
    products = conform.clean_products(spark.createDataFrame([("P1", "Lamp", "Home", "1.0", B, "p.csv", 2)], PRODUCT_COLS))
    (row,) = conform.conform_fact(orders, customers, products).collect()
    assert row.customer_name is None and row.product_name is None


@pytest.mark.parametrize("token", ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"])
def test_null_tokens_read_as_null(spark, token):
    (r,) = spark.createDataFrame([(token,)], "s string").select(null_if_token("s").alias("v")).collect()
    assert r.v is None


@pytest.mark.parametrize("text", [" NA", "na", "N/A ", "\t", "none"])
def test_other_text_is_kept_exactly(spark, text):
    (r,) = spark.createDataFrame([(text,)], "s string").select(null_if_token("s").alias("v")).collect()
    assert r.v == text


def _fact(spark, rows):
    return spark.createDataFrame(rows, conform.FACT_SCHEMA)


def fact_row(oid, batch=B, status="COMPLETED", total=10.0, qty=1.0, cust="C1", name="Ann", city="Pune",
             prod="P1", pname="Lamp", cat="Home", day="2026-08-01"):
    return (batch, oid, cust, prod, qty, total / qty if total is not None else 1.0, None, status, None, day, total,
            name, city, pname, cat)


def test_marts_drop_null_keys_and_zero_fill_all_null_sums(spark):
    fact = _fact(spark, [
        fact_row("O1", prod="PX", pname=None, cat=None),          # unknown product
        fact_row("O2", cust="CX", name=None, city=None),          # unknown customer
        fact_row("O3", total=None, day="2026-08-02"),             # null price
    ])
    daily = {(r.order_date, r.category): r for r in marts.daily_sales_summary(fact).collect()}
    assert set(daily) == {("2026-08-01", "Home"), ("2026-08-02", "Home")}
    assert daily[("2026-08-02", "Home")].total_revenue == 0.0 and daily[("2026-08-02", "Home")].total_orders == 1
    clv = {r.customer_id for r in marts.customer_lifetime_value(fact).collect()}
    assert clv == {"C1"}
    assert {r.product_id for r in marts.top_products(fact).collect()} == {"P1"}


def test_resent_order_doubles_revenue_but_counts_once(spark):
    fact = _fact(spark, [fact_row("O1", batch="2026-08-01"), fact_row("O1", batch="2026-08-02")])
    (r,) = marts.daily_sales_summary(fact).collect()
    assert r.total_revenue == 20.0 and r.total_orders == 1


def test_city_change_splits_lifetime_value_rows(spark):
    fact = _fact(spark, [fact_row("O1", batch="2026-08-01", city="Pune"), fact_row("O2", batch="2026-08-02", city="Delhi")])
    assert marts.customer_lifetime_value(fact).count() == 2


def test_revenue_does_not_depend_on_partitioning(spark):
    rows = [fact_row(f"O{i}", total=0.1 * (i % 7) + 19.99 * (i % 3)) for i in range(2000)]
    one = marts.top_products(_fact(spark, rows).coalesce(1)).collect()
    many = marts.top_products(_fact(spark, rows).repartition(16)).collect()
    assert one == many


def test_mart_order(spark):
    fact = _fact(spark, [fact_row("O1", total=5.0, prod="P2"), fact_row("O2", total=9.0, prod="P1"),
                         fact_row("O3", total=5.0, prod="P0")])
    assert [r.product_id for r in marts.top_products(fact).collect()] == ["P1", "P0", "P2"]


def test_rules_from_mapping():
    rules = SilverRules.from_mapping({"orders": {"min_quantity": 2, "valid_status_values": ["COMPLETED"]}})
    assert rules.orders == OrderRules(min_quantity=2, valid_status_values=("COMPLETED",))
    assert rules.customers.dedupe_on == ("customer_id",)


def test_status_is_case_and_space_sensitive(spark):
    df = orders_df(spark, [order("O1", status="completed"), order("O2", status=" COMPLETED", line=3)])
    assert {r.status for r in conform.clean_orders(df).collect()} == {"UNKNOWN"}


def test_replayed_rules_change_the_fact(spark):
    df = orders_df(spark, [order("O1", "1"), order("O2", "2", line=3)])
    rules = OrderRules(min_quantity=2)
    assert [r.order_id for r in conform.clean_orders(df, rules).collect()] == ["O2"]


def test_timestamp_step_raises_in_strict_mode(spark, small_dir):
    from strata.plans import cleaning_reports

    lenient = cleaning_reports.parse_order_timestamps(spark, small_dir)
    assert lenient.count() > 0
    with pytest.raises(Exception, match="unparseable order_ts"):
        cleaning_reports.parse_order_timestamps(spark, small_dir, strict=True).collect()
