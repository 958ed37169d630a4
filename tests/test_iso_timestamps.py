"""Times in the forms of ISO 8601, read as the local time written."""

from __future__ import annotations

import datetime as dt

import pytest
from small_drops import customer, frames, order, product

from strata.functions.timestamps import ISO_8601, try_parse_timestamp_ntz
from strata.operators.customers import rolling_active_customers
from strata.plans import silver
from strata.rules import OrderRules, SilverRules
from strata.session import new_run_dir
from strata.sources.lake import Lake

AT = dt.datetime(2026, 5, 1, 23, 59, 59)
FORMS = {
    "2026-05-01 23:59:59": AT,
    "2026-05-01T23:59:59": AT,
    "2026-05-01T23:59:59Z": AT,
    "2026-05-01T23:59:59.250+02:00": AT.replace(microsecond=250_000),
    "2026-05-01T23:59:59.9999999-0530": AT.replace(microsecond=999_999),
    "2026-05-01 23:59:59.5+05": AT.replace(microsecond=500_000),
    "2026-05-01": None,
    "2026-02-30T10:00:00": None,
    "2026-05-01T24:10:00": None,
    "2026-05-01T23:59:59.": None,
    "2026-05-01T23:59:59+25:00": None,
    "2026-05-01T23:59:59 ": None,
    "soon": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_local_time_is_kept_whatever_the_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        given = spark.createDataFrame([(text,) for text in FORMS], "text string")
        got = {r.text: r.at for r in given.select("text", try_parse_timestamp_ntz("text", ISO_8601).alias("at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == FORMS


def test_a_batch_with_an_unparseable_time_replaces_nothing(spark):
    lake = Lake(spark, new_run_dir(spark, "iso"))
    rules = SilverRules(orders=OrderRules(timestamp_format=ISO_8601))
    day, tables = "2026-05-01", ([customer("C1", "2026-05-01")], [product("P1", "2026-05-01")])
    silver.build_silver(spark, lake, *frames(spark, [order("a", day, ts="2026-05-01T10:00:00.250+02:00")], *tables), rules)
    bad = [order("b", day, ts="2026-05-01T10:00:00"), order("c", day, ts="ten o'clock")]
    silver.build_silver(spark, lake, *frames(spark, bad, *tables), rules)
    assert [(r.order_id, r.order_date, r.order_ts.microsecond) for r in silver.read_fact(lake).collect()] == [("a", day, 250_000)]


def test_customers_count_once_per_window(spark):
    rows = [("COMPLETED", *r) for r in [("2026-05-01", "K", "A"), ("2026-05-01", "K", "A"), ("2026-05-03", "K", "A"), ("2026-05-08", "K", "B"), ("2026-05-10", "K", None), ("2026-05-31", "K", "B")]]
    rows.append(("CANCELLED", "2026-05-31", "K", "C"))
    got = rolling_active_customers(spark.createDataFrame(rows, "status string, order_date string, category string, customer_id string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("2026-05-01", "K", 1, 1, 1),
        ("2026-05-03", "K", 1, 1, 1),
        ("2026-05-08", "K", 1, 2, 2),
        ("2026-05-10", "K", 0, 1, 2),
        ("2026-05-31", "K", 1, 1, 1),
    ]
