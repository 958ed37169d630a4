"""Lake jobs in temporary folders: reruns, empty reruns, missing inputs, failed batches, exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import accounting, conform
from strata.plans import batch_runs, bronze, silver
from strata.session import new_run_dir
from strata.sources import drops
from strata.sources.lake import Lake, PartitionNotFoundError, export_csv, read_csv_export

from test_cleaning_rules import CUSTOMER_COLS, ORDER_COLS, PRODUCT_COLS, order


def small_inputs(spark, order_rows):
    orders = spark.createDataFrame(order_rows, ORDER_COLS)
    batches = sorted({r[8] for r in order_rows})
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x.com", "Pune", None, b, "c.csv", 2) for b in batches], CUSTOMER_COLS
    )
    products = spark.createDataFrame([("P1", "Lamp", "Home", "10.0", b, "p.csv", 2) for b in batches], PRODUCT_COLS)
    return orders, customers, products


@pytest.fixture()
def lake(spark):
    return Lake(spark, new_run_dir(spark, "test-lake"))


def test_rerun_replaces_only_its_batch_and_empty_rerun_empties_it(spark, lake):
    rows = [order("O1", batch="2026-08-01", ts="2026-08-01 09:00:00"),
            order("O2", batch="2026-08-02", ts="2026-08-02 09:00:00")]
    o, c, p = small_inputs(spark, rows)
    silver.build_silver(spark, lake, o, c, p)
    silver.build_silver(spark, lake, o, c, p, batches=["2026-08-01"])
    counts = {r.batch_date: r.rows for r in lake.silver(silver.FACT).row_counts().collect()}
    assert counts == {"2026-08-01": 1, "2026-08-02": 1}
    emptied = o.withColumn("quantity", F.lit("-1"))
    silver.build_silver(spark, lake, emptied, c, p, batches=["2026-08-01"])
    assert silver.read_fact_partition(lake, "2026-08-01").count() == 0
    assert silver.read_fact_partition(lake, "2026-08-01").columns == list(conform.FACT_COLUMNS)
    assert silver.read_fact_partition(lake, "2026-08-02").count() == 1


def test_failed_batch_replaces_nothing(spark, lake):
    good = [order("O1", batch="2026-08-01")]
    o, c, p = small_inputs(spark, good)
    silver.build_silver(spark, lake, o, c, p)
    bad = [order("O9", batch="2026-08-01", ts="31/13/2026 25:70")]
    o2, c2, p2 = small_inputs(spark, bad)
    (outcome,) = silver.build_silver(spark, lake, o2, c2, p2)
    assert outcome.failed
    assert [r.order_id for r in silver.read_fact_partition(lake, "2026-08-01").collect()] == ["O1"]


def test_absent_partition_raises_naming_the_batch(spark, lake):
    o, c, p = small_inputs(spark, [order("O1")])
    silver.build_silver(spark, lake, o, c, p)
    with pytest.raises(PartitionNotFoundError, match="2026-09-09"):
        silver.read_fact_partition(lake, "2026-09-09")


def test_history_aligns_columns_by_name(spark, lake):
    o, c, p = small_inputs(spark, [order("O1", batch="2026-06-01", ts="2026-06-01 01:00:00"),
                                   order("O2", batch="2026-07-01", ts="2026-07-01 01:00:00")])
    fact = conform.conform_fact(conform.clean_orders(o), conform.clean_customers(c), conform.clean_products(p))
    lake.silver(silver.FACT).replace_partitions(fact.where("batch_date < '2026-07-01'").drop("channel"))
    lake.silver(silver.FACT).replace_partitions(fact.where("batch_date >= '2026-07-01'").withColumn("channel", F.lit("web")))
    got = {r.batch_date: r.channel for r in silver.read_fact(lake).collect()}
    assert got == {"2026-06-01": None, "2026-07-01": "web"}
    assert dict(silver.read_fact(lake).dtypes)["batch_date"] == "string"


def test_gated_run_leaves_gold_untouched_when_gate_fails(spark, lake, small_dir):
    first = batch_runs.run_gated_batch(spark, small_dir, lake, "2026-05-02")
    assert first.gold_refreshed
    before = lake.read_mart("daily_sales_summary").collect()
    failing = batch_runs.run_gated_batch(spark, small_dir, lake, "2026-06-10")
    assert failing.gate_passed is False
    assert lake.read_mart("daily_sales_summary").collect() == before
    bad = batch_runs.run_gated_batch(spark, small_dir, lake, "2026-05-26")
    assert not bad.silver_ok and bad.gate_passed is None and bad.fact_rows == 0


def test_missing_drop_fails_the_ingest(spark, lake, small_dir):
    with pytest.raises(bronze.MissingDropError):
        bronze.land_drops(spark, small_dir, lake, ["2031-01-01"])


def test_csv_export_round_trips_text_exactly(spark, lake):
    odd = [("  lead", 'say "hi", ok', "line\nbreak", "", None, 1.23456789e7)]
    df = spark.createDataFrame(odd, "a string, b string, c string, d string, e string, x double")
    path = new_run_dir(spark, "csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, "a string, b string, c string, d string, e string, x double").collect()
    assert [tuple(r) for r in back] == odd


def test_csv_files_of_a_large_mart_continue_each_other(spark, tmp_path):
    path = str(tmp_path / "csv")
    export_csv(spark.range(1000, numPartitions=4).repartitionByRange(4, "id").sortWithinPartitions("id"), path)
    files = sorted((tmp_path / "csv").glob("part-*.csv"))
    lines = [file.read_text().splitlines() for file in files]
    assert len(files) == 4 and all(part[0] == "id" for part in lines)
    assert [int(line) for part in lines for line in part[1:]] == list(range(1000))


def test_marts_stay_as_they_were_when_a_refresh_stops_while_writing(spark, lake):
    old, new = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2,)], "x int")
    lake.publish_marts({"a": (old, ["x"]), "b": (old, ["x"])})
    stopping = new.select(F.when(F.col("x") == 2, F.raise_error(F.lit("stopped"))).cast("int").alias("x"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            lake.publish_marts({"a": (new, ["x"]), "b": (stopping, ["x"])})
        assert [lake.read_mart(mart).first().x for mart in "ab"] == [1, 1]
    lake.publish_marts({"a": (new, ["x"]), "b": (new, ["x"])})
    assert [lake.read_mart(mart).first().x for mart in "ab"] == [2, 2]


def test_kept_and_rejected_lines_at_one_position_add_up(spark):
    rows = [("2026-08-01", "f", 1, "O1", "C1", "P1", q, "1.5", "2026-08-01 10:00:00", "COMPLETED", "web") for q in ("10", "2")]
    raw = spark.createDataFrame(
        rows,
        "batch_date string, source_file string, line_no bigint, order_id string, customer_id string, product_id string, "
        "quantity string, unit_price string, order_ts string, status string, channel string",
    )
    kept = [row.quantity for row in conform.clean_orders(raw).collect()]
    assert (kept, [row.quantity for row in accounting.rejected_rows(raw).collect()]) == ([2.0], ["10"])


def test_mart_csv_export_reads_back_equal_to_the_marts(spark, small_dir):
    from strata.operators import marts
    from strata.plans.lake_reports import mart_csv_export
    from strata.plans.silver_views import fact_orders_view

    def text(v):
        if v is None:
            return ""
        return f"{v:.4f}" if isinstance(v, float) else str(v)

    fact = fact_orders_view(spark, small_dir)
    expected = set()
    for name, builder in marts.MART_BUILDERS.items():
        keys = marts.MART_KEYS[name]
        for r in builder(fact).collect():
            d = r.asDict()
            values = [c for c in d if c not in keys]
            expected.add((name, "|".join(text(d[k]) for k in keys), "|".join(text(d[v]) for v in values)))
    got = {tuple(r) for r in mart_csv_export(spark, small_dir).collect()}
    assert got == expected


def _partition_files(root: str) -> dict[str, bytes]:
    import hashlib
    from pathlib import Path

    base = Path(root.replace("file:", ""))
    return {
        str(p.relative_to(base)): hashlib.sha256(p.read_bytes()).digest()
        for p in base.rglob("*.parquet")
    }


def test_rerun_leaves_other_batches_byte_for_byte_unchanged(spark, small_dir):
    lake = Lake(spark, new_run_dir(spark, "rerun"))
    bronze.land_drops(spark, small_dir, lake, None, fail_on_missing=False, ingested_at="2026-01-01T00:00:00+00:00")
    batch_runs.build_silver_from_bronze(spark, lake, None)
    before = {t: _partition_files(lake.silver(t).path) for t in (silver.FACT, silver.DIM_CUSTOMERS)}
    before["bronze"] = _partition_files(lake.bronze("orders").path)
    rerun = "2026-05-03"
    bronze.land_drops(spark, small_dir, lake, [rerun], ingested_at="2026-01-02T00:00:00+00:00")
    batch_runs.build_silver_from_bronze(spark, lake, [rerun])
    after = {t: _partition_files(lake.silver(t).path) for t in (silver.FACT, silver.DIM_CUSTOMERS)}
    after["bronze"] = _partition_files(lake.bronze("orders").path)
    for table in before:
        others_before = {k: v for k, v in before[table].items() if rerun not in k}
        others_after = {k: v for k, v in after[table].items() if rerun not in k}
        assert others_before == others_after, table
        assert any(rerun in k for k in after[table]), table
    assert lake.bronze("orders").read().where(F.col("_batch_date") == rerun).select("_ingested_at").distinct().collect()[0][0] == "2026-01-02T00:00:00+00:00"


def test_land_batch_reports_a_missing_drop_as_a_failed_ingest(spark):
    from strata.plans.lake_reports import land_batch

    folder = new_run_dir(spark, "drops")
    # Made-up drops: 2026-08-02 has orders and products but no customer drop.
    o, c, p = small_inputs(spark, [order("O1", batch="2026-08-01"), order("O2", batch="2026-08-02")])
    o.write.parquet(f"{folder}/order_drops.parquet")
    c.where(F.col("batch_date") == "2026-08-01").write.parquet(f"{folder}/customer_drops.parquet")
    p.write.parquet(f"{folder}/product_drops.parquet")
    got = {(r.table_name, r.batch_date): r.rows_landed for r in land_batch(spark, folder).collect()}
    assert got == {
        ("orders", "2026-08-01"): 1,
        ("orders", "2026-08-02"): 1,
        ("customers", "2026-08-01"): 1,
        ("products", "2026-08-01"): 1,
        ("products", "2026-08-02"): 1,
    }


def test_reading_a_failed_batch_raises_instead_of_returning_nothing(spark, small_dir):
    from strata.plans.lake_reports import partition_read
    from strata.plans.profile_reports import silver_batch_outcome

    failed = [r.batch_date for r in silver_batch_outcome(spark, small_dir).where("failed").collect()]
    assert failed
    with pytest.raises(PartitionNotFoundError, match=failed[0]):
        partition_read(spark, small_dir, failed[0]).collect()


def test_columns_that_upstream_adds_reach_silver(spark, lake):
    rows = [order("O1", batch="2026-08-01", ts="2026-08-01 09:00:00", line=2),
            order("O2", batch="2026-08-02", ts="2026-08-02 09:00:00", line=2),
            order("O2", batch="2026-08-02", ts="2026-08-02 09:00:00", line=3)]
    o, c, p = small_inputs(spark, rows)
    second = F.col("batch_date") == "2026-08-02"
    bronze.land_table(spark, o.where(~second), lake, "orders")
    # "city" is also an attribute of customers, whose value the fact keeps.
    added = o.where(second).withColumns({"note": F.concat(F.lit("n"), "line_no"), "city": F.lit("Goa")})
    bronze.land_table(spark, added, lake, "orders")
    bronze.land_table(spark, c.withColumn("tier", F.lit("gold")), lake, "customers")
    bronze.land_table(spark, p, lake, "products")
    batch_runs.build_silver_from_bronze(spark, lake, ["2026-08-01"])
    batch_runs.build_silver_from_bronze(spark, lake, ["2026-08-02"])
    fact = silver.read_fact_with_added_columns(lake)
    assert fact.columns == [*conform.FACT_COLUMNS, "note"]
    assert sorted((r.order_id, r.city, r.note) for r in fact.collect()) == [("O1", "Pune", None), ("O2", "Pune", "n2")]
    assert {r.tier for r in lake.silver(silver.DIM_CUSTOMERS).read().collect()} == {"gold"}
