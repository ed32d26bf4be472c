"""Reading stored tables back."""

import datetime as dt

from hiringlake.sources.storage import Warehouse


def test_bronze_tables_share_one_read_of_the_ingest_log(spark, warehouse_root, monkeypatch):
    first, second = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    wh = Warehouse(spark, warehouse_root)
    for table in ("skills", "cities"):
        wh.write_bronze(table, spark.createDataFrame([(first, "1"), (second, "2")], "load_date date, id string"))
    counts = [(first, "skills", 0), (second, "skills", 1), (first, "cities", 1), (second, "cities", 1)]
    wh.replace_partitions(spark.createDataFrame(counts, "load_date date, table_name string, row_count bigint"), "load_date", "ingest_log")

    read = []
    monkeypatch.setattr(wh, "read_or_none", lambda *parts: read.append(parts) or Warehouse.read_or_none(wh, *parts))
    tables = wh.bronze_tables(["skills", "cities", "benefits"])
    assert read.count(("ingest_log",)) == 1
    assert [r.id for r in tables["skills"].collect()] == ["2"]
    assert sorted(r.id for r in tables["cities"].collect()) == ["1", "2"]
    assert tables["benefits"] is None
