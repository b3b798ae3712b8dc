"""Report rules on small invented tables: ties, namesakes, statuses, NULL
weather, exact averages, duplicate lines."""

from __future__ import annotations

import datetime as dt
import decimal

from stallcast.operators import sales

D = decimal.Decimal


def _tables(spark):
    # Made-up shop for the test.
    merchant = spark.createDataFrame([(1, "North Farm"), (2, "North Farm"), (3, "Idle Stall")],
                                     "vendor_id long, name string")
    product = spark.createDataFrame(
        [(i, 1 if i % 2 else 2, f"P{i:02d}", D("1.00")) for i in range(1, 13)] + [(20, 9, "Orphan", D("1.00"))],
        "product_id long, vendor_id long, name string, current_price decimal(8,2)")
    market = spark.createDataFrame(
        [(1, dt.date(2025, 1, 4), "Downtown Plaza", "Sunny", False),
         (2, dt.date(2030, 1, 4), "Downtown Plaza", None, False)],
        "market_id long, market_date date, location string, weather string, is_event boolean")
    header = spark.createDataFrame(
        [(1, 1, 1, dt.date(2025, 1, 4), "Completed"), (2, 1, 2, dt.date(2030, 1, 1), "Pending"),
         (3, 1, 1, dt.date(2025, 1, 4), "Cancelled")],
        "order_id long, customer_id long, market_id long, order_date date, status string")
    lines = []
    item = 0
    for pid in range(1, 13):          # product i sells 13 - i units at market 1 ...
        item += 1
        lines.append((item, 1, pid, D("1.00"), 13 - pid))
    lines.append((100, 1, 11, D("1.00"), 1))   # ... P11 and P12 tie at 2 units for 11th/12th
    lines.append((100, 1, 11, D("1.00"), 1))   # exact repeat counts once
    lines.append((101, 2, 1, D("2.50"), 2))    # pending order at a future market, NULL weather
    lines.append((102, 1, 20, D("5.00"), 3))   # product with an unknown vendor
    lines.append((103, 9, 1, D("5.00"), 3))    # unknown order
    lines.append((104, 1, 1, D("5.00"), 0))    # qty 0
    line = spark.createDataFrame(lines, "item_no long, order_id long, product_id long, "
                                        "purchase_price decimal(8,2), qty int")
    return merchant, product, market, header, line


def test_report_rules(spark):
    merchant, product, market, header, line = _tables(spark)
    valid = sales.valid_lines(line, header, product)
    best = [tuple(r) for r in sales.best_sellers(valid, product, merchant).collect()]
    assert [b[1] for b in best] == [f"P{i:02d}" for i in range(1, 11)]
    assert best[0] == (1, "P01", "North Farm", 14, D("17.00"))
    ranked = [tuple(r) for r in sales.best_sellers_ranked(valid, product, merchant).collect()]
    assert [r[1] for r in ranked[9:]] == ["P10", "P11", "P12"]  # tie broken by name
    assert all(r[2] == "North Farm" for r in ranked)

    leaders = [tuple(r) for r in sales.vendor_leaderboard(valid, product, merchant).collect()]
    # Namesakes merge; the product of an unknown vendor drops out.
    assert leaders == [(1, "North Farm", 12, 81, D("84.00"))]

    weather = {r["weather"]: tuple(r) for r in sales.revenue_by_weather(valid, market).collect()}
    assert weather[None] == (None, 1, 2, D("5.00"), D("5.00"))
    # Weather keeps the unknown-vendor product's line: 78 + 1 + 3 units.
    assert weather["Sunny"][1:4] == (1, 82, D("94.00"))
    assert weather["Sunny"][4] == D("6.71")  # 94.00 over 14 lines = 6.714...

    recon = {r["source"]: r["agrees"] for r in
             sales.revenue_reconciliation(valid, product, merchant, market).collect()}
    assert recon == {"lines": True, "best_sellers_all": True, "weather": True, "vendors": True}


def test_reports_job_writes_each_report_as_a_table(spark, tmp_path):
    import os

    from stallcast.plans import reports

    from .conftest import data_dir
    out = str(tmp_path / "reports")
    long = reports.sales_reports(spark, data_dir("sf0.001"), out_dir=out)
    folders = sorted(f for f in os.listdir(os.path.join(out, "reports")) if f.startswith("report="))
    assert folders == ["report=best_sellers", "report=vendors", "report=weather"]
    best = spark.read.parquet(os.path.join(out, "reports", "report=best_sellers"))
    assert best.count() == long.where("report = 'best_sellers'").count() <= 10
    assert os.path.isdir(os.path.join(out, "snapshot", "lines"))
