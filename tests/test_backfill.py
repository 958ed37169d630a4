"""The gated job date by date, from CSV files and from stored tables."""

from __future__ import annotations

import pytest
from small_drops import customer, order, product, store

from strata.plans import batch_runs, silver
from strata.session import new_run_dir
from strata.sources import drops
from strata.sources.csv_drops import CsvDrops, MissingDropFileError
from strata.sources.lake import Lake

ONE, TWO, THREE, FOUR, FIVE = (f"2026-05-0{k}" for k in range(1, 6))


@pytest.fixture
def raw_zone(tmp_path):
    """CSV files of five days: the second lacks its catalogue, the third fails its gate, the fourth its build."""
    orders = "order_id,customer_id,product_id,quantity,unit_price,order_ts,status"
    files = {
        f"{ONE}/orders_001.csv": f"{orders}\nO1,C1,P1,1.0,2.50,{ONE} 10:00:00,COMPLETED\nO1,C1,P1,9,2.50,{ONE} 10:00:00,COMPLETED\n",
        f"{ONE}/orders_002.csv": f"status,order_ts,unit_price,quantity,product_id,customer_id,order_id,channel\nCOMPLETED,{ONE} 11:00:00,1.00,2,P1,C2,O2,web\n",
        f"{TWO}/orders_001.csv": f"{orders}\nO3,C1,P1,1,100,{TWO} 10:00:00,COMPLETED\n",
        f"{THREE}/orders_001.csv": f"{orders}\nO4,C1,,1,4.00,{THREE} 10:00:00,COMPLETED\n",
        f"{FOUR}/orders_001.csv": f"{orders}\nO5,C1,P1,1,8.00,soon,COMPLETED\n",
        f"{FIVE}/orders_001.csv": f"{orders}\nO6,C1,P1,1,16.00,{FIVE} 10:00:00,COMPLETED\n",
    }
    for day in (ONE, TWO, THREE, FOUR, FIVE):
        files[f"{day}/customers_001.csv"] = 'customer_name,customer_id,email,city,signup_date\n"Ann ""A"", née\nÉvora",C1,a@x.com,Pune,\nBo,C2,NA,,\n'
        if day != TWO:
            files[f"{day}/products.csv"] = "product_id,product_name,category,unit_price\nP1,Lamp,Home,2.00\n"
    for name, text in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
    return str(tmp_path / "raw")


def values(lake):
    return {(r.customer_id, r.customer_name, r.city): (r.lifetime_revenue, r.total_orders) for r in lake.read_mart("customer_lifetime_value").collect()}


NAME = 'Ann "A", née\nÉvora'


def test_csv_files_reach_the_marts_date_by_date(spark, raw_zone):
    lake, seen = Lake(spark, new_run_dir(spark, "backfill")), []

    def note(date):
        seen.append((date, values(lake)["C1", NAME, "Pune"][0]))

    counts, last = batch_runs.run_backfill(spark, CsvDrops(spark, raw_zone), lake, after_date=note)
    # Gold stays as it was on days that fail; the third day's order enters with the fifth's.
    assert seen == [(ONE, 2.5), (TWO, 2.5), (THREE, 2.5), (FOUR, 2.5), (FIVE, 22.5)]
    assert values(lake) == {("C1", NAME, "Pune"): (22.5, 3), ("C2", "Bo", "UNKNOWN"): (2.0, 1)}
    assert (counts["customer_lifetime_value"], last) == (2, FIVE)
    assert lake.bronze("orders").row_counts().where("_batch_date = '2026-05-02'").count() == 0


def test_positions_and_missing_files(spark, raw_zone):
    source = CsvDrops(spark, raw_zone)
    lines = sorted((r.customer_id, r.source_file, r.line_no, r.email) for r in source.read("customers", [ONE]).collect())
    assert lines == [("C1", "customers_001.csv", 2, "a@x.com"), ("C2", "customers_001.csv", 4, None)]
    assert source.batches("products") == {ONE, THREE, FOUR, FIVE}
    with pytest.raises(MissingDropFileError):
        source.read("products", [TWO])


def test_stored_drops_are_read_once_for_all_dates(spark, tmp_path, monkeypatch):
    days = [ONE, TWO, THREE]
    orders = [order(f"O{k}", day, product="P1" if day != TWO else None) for k, day in enumerate(days)]
    drops_dir = store(spark, tmp_path, orders, [customer("C1", d) for d in days], [product("P1", d) for d in days])
    read, stored = [], drops.StoredDrops.read
    monkeypatch.setattr(drops.StoredDrops, "read", lambda self, table, batches=None: read.append(table) or stored(self, table, batches))
    lake = Lake(spark, new_run_dir(spark, "backfill"))
    assert batch_runs.run_backfill(spark, drops_dir, lake, dates_together=2)[1] == THREE
    assert sorted(read) == ["customers", "orders", "products"]
    assert batch_runs.completed_dates(lake) == {ONE: (True, True), TWO: (True, False), THREE: (True, True)}


def test_a_stopped_backfill_ends_like_an_uninterrupted_one(spark, tmp_path):
    days = [ONE, TWO, THREE, FOUR]
    orders = [order(f"O{k}", day, price=str(k), product="P1" if day != FOUR else None) for k, day in enumerate(days)]
    drops_dir = store(spark, tmp_path, orders, [customer("C1", d) for d in days], [product("P1", d) for d in days])
    whole, stopped = (Lake(spark, new_run_dir(spark, "backfill")) for _ in range(2))
    expected = batch_runs.run_backfill(spark, drops_dir, whole)

    def stop(date):
        raise KeyboardInterrupt

    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            batch_runs.run_backfill(spark, drops_dir, stopped, after_date=stop)
    assert sorted(batch_runs.completed_dates(stopped)) == [ONE, TWO]
    assert batch_runs.run_backfill(spark, drops_dir, stopped) == expected and expected[1] == THREE
    assert values(stopped) == values(whole)
    assert sorted(silver.read_fact(stopped).collect()) == sorted(silver.read_fact(whole).collect())
