"""Order synthesis laws and determinism; login email and next-market rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stallcast.operators import catalog
from stallcast.plans import synth

from .conftest import data_dir


def test_synthetic_orders_follow_their_laws(spark):
    root = data_dir("sf0.001")
    market = spark.read.parquet(f"{root}/market_day.parquet")
    orders = synth.synthesize_orders(spark, root, seed=5)
    per_market = {r["market_id"]: r["n"] for r in
                  orders.groupBy("market_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for m in market.collect():
        base = {8, 9, 10} if m["weather"] == "Sunny" else {2, 3, 4}
        allowed = {2 * b for b in base} if m["is_event"] else base
        assert per_market[m["market_id"]] in allowed
    assert orders.select("order_id").distinct().count() == orders.count()
    shoppers = {r[0] for r in spark.read.parquet(f"{root}/shopper.parquet").select("customer_id").collect()}
    assert {r[0] for r in orders.select("customer_id").distinct().collect()} <= shoppers

    items = synth.synthesize_order_items(spark, root, seed=5)
    assert items.where((F.col("qty") < 1) | (F.col("qty") > 5)).count() == 0
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    assert per_order.where((F.col("n") < 1) | (F.col("n") > 5)).count() == 0
    assert items.select("item_no").distinct().count() == items.count()


def test_synthesis_is_independent_of_partitioning(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = {tuple(r) for r in synth.synthesize_order_items(spark, root, seed=9).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = {tuple(r) for r in synth.synthesize_order_items(spark, root, seed=9).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    c = {tuple(r) for r in synth.synthesize_order_items(spark, root, seed=10).collect()}
    assert a != c


def test_login_emails_ignore_case_and_white_space(spark):
    # Made-up shoppers and sessions for the test.
    shopper = spark.createDataFrame(
        [(1, "Ann", "Ann@Example.com"), (2, "Bo", "bo@example.com"), (3, None, "ANN@example.com"),
         (4, "Cy", "cy@example.com ")], "customer_id long, name string, email string")
    sessions = spark.createDataFrame(
        [(10, "\tann@EXAMPLE.com \n"), (11, "　BO@example.com "), (12, "nobody@x"),
         (13, None), (14, "cy@example.com"), (15, "cy@example.com ")],
        "session_id long, login_email string")
    got = {r["session_id"]: (r["customer_id"], r["name"]) for r in
           catalog.match_login_emails(sessions, shopper).collect()}
    assert got == {10: (1, "Ann"), 11: (2, "Bo")}


def test_next_market_as_of(spark):
    market = spark.createDataFrame(
        [(5, dt.date(2025, 3, 1)), (3, dt.date(2025, 3, 1)), (7, dt.date(2025, 3, 8))],
        "market_id long, market_date date")
    requests = spark.createDataFrame(
        [(1, dt.date(2025, 2, 1)), (2, dt.date(2025, 3, 1)), (3, dt.date(2025, 3, 2)),
         (4, dt.date(2025, 3, 9))], "session_id long, day date")
    got = {r["session_id"]: r["market_id"] for r in catalog.next_market(requests, "day", market).collect()}
    assert got == {1: 3, 2: 3, 3: 7, 4: None}


def test_request_dates_are_utc_in_any_session_time_zone(spark):
    from stallcast.plans import catalog as jobs
    root = data_dir("sf0.001")
    utc = {tuple(r) for r in jobs.next_market_per_session(spark, root).collect()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = {tuple(r) for r in jobs.next_market_per_session(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_key_set_lookups(spark):
    # Made-up catalog for the test.
    product = spark.createDataFrame([(1, 1, "Rye", 2.5), (2, 1, "Apple", 1.0), (3, 2, "Jam", 6.0)],
                                    "product_id long, vendor_id long, name string, current_price double")
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "vendor_id long")
    rows = [tuple(r) for r in catalog.vendor_products(product, ids).collect()]
    assert sorted(rows) == [(1, 1, 2, "Apple", 1.0), (1, 2, 1, "Rye", 2.5)]
    prices = catalog.lookup_prices(product, spark.createDataFrame([(3,), (4,)], "product_id long"))
    assert [tuple(r) for r in prices.collect()] == [(3, 6.0)]


def test_restock_for_chosen_vendor_and_past_market(spark, tmp_path):
    from stallcast.plans import forecast
    root = data_dir("sf0.001")
    vendor = spark.read.parquet(f"{root}/product.parquet").select("vendor_id").limit(1)
    past = spark.read.parquet(f"{root}/market_day.parquet").where("market_date < '2025-01-01'") \
        .where("is_event IS NOT NULL").select("market_id").limit(1)
    got = forecast.restock_report(spark, root, out_dir=str(tmp_path / "r"), vendor_ids=vendor,
                                  market_ids=past)
    vid = vendor.first()[0]
    rows = got.collect()
    assert rows and {r["vendor_id"] for r in rows} == {vid}
    assert {r["market_id"] for r in rows} == {past.first()[0]}
    none = forecast.restock_report(spark, root, out_dir=str(tmp_path / "n"),
                                   market_ids=spark.createDataFrame([(-1,)], "market_id long"))
    assert none.count() == 0 and "flag_class" in none.columns
