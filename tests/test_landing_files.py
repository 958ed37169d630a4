"""Landing keeps the files of many batches open instead of sorting the records of an input split in memory."""

from __future__ import annotations

from small_drops import customer, order, product, store

from strata.plans import bronze
from strata.session import new_run_dir
from strata.sources.lake import Lake, Table

DAYS = ["2026-05-01", "2026-05-02", "2026-05-03"]
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_landing_does_not_sort_records_by_batch(spark, tmp_path, monkeypatch):
    during, replace = [], Table.replace_partitions
    monkeypatch.setattr(Table, "replace_partitions", lambda *args, **kw: during.append(int(spark.conf.get(OPEN_FILES))) or replace(*args, **kw))
    before = spark.conf.get(OPEN_FILES)
    folder = store(spark, tmp_path, *[[make(key, d) for d in reversed(DAYS)] for make, key in ((order, "O1"), (customer, "C1"), (product, "P1"))])
    lake = Lake(spark, new_run_dir(spark, "landing"))
    bronze.land_drops(spark, folder, lake)
    assert during == [bronze.OPEN_FILES] * 3 and bronze.OPEN_FILES > len(DAYS)
    assert spark.conf.get(OPEN_FILES) == before
    assert sorted(r["_batch_date"] for r in bronze.read_bronze_table(lake, "orders").collect()) == DAYS
