"""Loading laws: counts add up, a clean load passes every check, a feed
load is not appended twice, and a missing column fails."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from stallcast.operators.sales import ordered_lines
from stallcast.plans import loading, quality
from stallcast.sources.tables import Tables, write_bucketed

from .conftest import data_dir


def test_market_tables_load(spark, tmp_path):
    out = str(tmp_path / "load")
    counts = loading.load_market_tables(spark, data_dir("sf0.01"), out).collect()
    assert len(counts) == 7
    for row in counts:
        assert row["rows_read"] == row["repeats"] + row["rejected"] + row["accepted"]
    audit = quality.integrity_audit(spark, f"{out}/accepted", str(tmp_path / "audit")).collect()
    assert audit == []


def test_bucketed_orders_are_joined_without_a_shuffle(spark, tmp_path):
    plain, out = str(tmp_path / "plain"), str(tmp_path / "it's bucketed")
    loading.load_market_tables(spark, data_dir("sf0.001"), plain)
    loading.load_market_tables(spark, data_dir("sf0.001"), out, bucketed=True)
    for table in spark.catalog.listTables():  # as in a new session; the files stay
        if table.name.startswith("bucketed_"):
            spark.sql(f"DROP TABLE {table.name}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {}
        for root in (plain, out):
            t = Tables(spark, f"{root}/accepted")
            lines = ordered_lines(t.order_line, t.order_header)
            exchanges = lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
            found[root] = exchanges, sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found[plain][0] == 2 and found[out][0] == 0
    assert found[plain][1] == found[out][1] != []
    with pytest.raises(FileExistsError):
        write_bucketed(t.order_line, f"{out}/accepted", "order_line", "order_id")


def test_feed_is_loaded_once(spark, tmp_path):
    out = str(tmp_path / "feed")
    first = loading.load_order_feed(spark, data_dir("sf0.001"), out)
    n_first = first.count()
    assert n_first > 0
    orders = spark.read.parquet(f"{out}/order_header").count()
    accepted = first.where("kind = 'header' AND outcome = 'accepted'").count()
    assert orders == accepted
    second = loading.load_order_feed(spark, data_dir("sf0.001"), out)
    assert second.count() == 0
    assert spark.read.parquet(f"{out}/order_header").count() == orders
    ids = spark.read.parquet(f"{out}/order_line").select("item_no")
    assert ids.distinct().count() == ids.count()


def test_interrupted_feed_load_counts_once(spark, tmp_path, monkeypatch):
    """A run that stops before its ledger entry is repeated as a whole."""
    out, wanted = str(tmp_path / "feed"), str(tmp_path / "wanted")
    loading.load_order_feed(spark, data_dir("sf0.001"), wanted)
    loading.load_order_feed(spark, data_dir("sf0.001"), out)
    os.rename(f"{out}/loaded_loads", f"{out}/_never_written")
    loading.load_order_feed(spark, data_dir("sf0.001"), out)
    for table in ("order_header", "order_line", "rejected"):
        assert loading.loaded(spark, out, table).count() == loading.loaded(spark, wanted, table).count()


def test_load_table_creates_then_appends(spark, tmp_path):
    from stallcast.sources.tables import load_table
    rows = spark.createDataFrame([(1, 7, 3, "2025-01-04")],
                                 "order_id int, customer_id int, market_id int, order_date string")
    path = str(tmp_path / "orders")
    first = load_table(spark, "order_header", rows, path)
    assert first.collect()[0]["status"] == "Pending"
    with pytest.raises(Exception):
        load_table(spark, "order_header", rows, path)
    load_table(spark, "order_header", rows.withColumn("status", F.lit(None).cast("string")), path,
               mode="append")
    statuses = sorted((r["status"] or "") for r in spark.read.parquet(path).collect())
    assert statuses == ["", "Pending"]
