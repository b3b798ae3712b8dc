"""Results that must hold on unusual input, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stallcast.functions.money import price_text_cents
from stallcast.operators import quality, sales, synth


def test_price_text_with_a_newline_is_no_price(spark):
    df = spark.createDataFrame([("4.25",), ("4.25\n",), ("\t4.25",)], "t string")
    assert [r[0] for r in df.select(price_text_cents(df.t)).collect()] == [425, None, None]


def test_order_lines_do_not_depend_on_existing_order_ids(spark):
    markets = spark.createDataFrame([(i, dt.date(2025, 6, i), "Sunny", False) for i in (1, 2, 3)],
                                    "market_id long, market_date date, weather string, is_event boolean")
    shoppers = spark.createDataFrame([(i,) for i in range(5)], "customer_id long")
    products = spark.createDataFrame([(i, f"Berry {i}", Decimal("1.50")) for i in range(7)],
                                     "product_id long, name string, current_price decimal(8,2)")

    def lines(mark: int) -> list[tuple]:
        orders = synth.synthesize_orders(markets, shoppers, 42, mark)
        items = synth.synthesize_order_items(orders, markets, products, 42, 0, mark)
        return sorted((r.order_id - mark, r.item_no, r.product_id, r.qty) for r in items.collect())

    assert lines(0) == lines(12345)


def test_rows_that_differ_in_the_place_of_a_null_count_twice(spark):
    attendance = spark.createDataFrame([(None, 5), (5, None)], "vendor_id long, market_id long")
    counts = quality.audit_details({"attendance": attendance}).select("row_hash").distinct().count()
    assert counts == 2


def test_reconciliation_keeps_sales_at_unknown_markets(spark):
    lines = spark.createDataFrame([(1, 1, 9, 2, Decimal("3.00"))],
                                  "product_id long, order_id long, market_id long, qty int, revenue decimal(10,2)")
    product = spark.createDataFrame([(1, 1, "a")], "product_id long, vendor_id long, name string")
    merchant = spark.createDataFrame([(1, "v")], "vendor_id long, name string")
    markets = spark.createDataFrame([(1, "Sunny")], "market_id long, weather string")
    result = sales.revenue_reconciliation(lines, product, merchant, markets).collect()
    assert len(result) == 4 and all(r.agrees for r in result)
