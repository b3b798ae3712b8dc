"""Each integrity rule catches its planted violation, and clean tables pass."""

from __future__ import annotations

import datetime as dt
import decimal

from stallcast.operators import quality
from stallcast.sources.schemas import SCHEMAS

D = decimal.Decimal
DAY = dt.date(2025, 1, 4)


def _tables(spark, planted: bool):
    # Made-up rows for the test; with ``planted`` each rule is broken once.
    long = "x" * 101
    rows = {
        "shopper": [(1, "Ann", "ann@example.com"), (2, "Bo", "bo@example.com")]
        + ([(3, None, "c@example.com"), (4, long, "d@example.com"), (5, "E", "e" * 151),
            (6, "F", None), (7, "G", "ann@example.com"), (1, "Ann again", "a2@example.com")]
           if planted else []),
        "merchant": [(1, "North Farm", None)] + ([(2, None, ""), (3, long, "x"), (1, "Dup", None)]
                                                 if planted else []),
        "market_day": [(1, DAY, "Downtown Plaza", "Sunny", False)]
        + ([(2, None, "Riverside Park", None, None), (3, DAY, None, "Rainy", True),
            (4, DAY, "y" * 201, "w" * 51, False)] if planted else []),
        "product": [(1, 1, "Berry Box", D("4.00"))]
        + ([(2, 9, "Rye", D("0.00")), (3, None, None, None), (1, 1, "Dup", D("1.00"))] if planted else []),
        "attendance": [(1, 1)] + ([(1, 1), (None, 1), (8, 1), (1, 8)] if planted else []),
        "order_header": [(1, 1, 1, DAY, "Pending")]
        + ([(2, None, 1, DAY, "s" * 31), (3, 99, 77, None, None), (1, 2, 1, DAY, None)] if planted else []),
        "order_line": [(1, 1, 1, D("3.00"), 2)]
        + ([(2, 1, 1, D("3.00"), 0), (3, 9, 5, None, None), (1, 1, 1, D("3.00"), 3)] if planted else []),
    }
    return {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}


def test_every_rule_catches_its_violation(spark):
    counts = {(r["table_name"], r["rule"]): r["violations"]
              for r in quality.audit_counts(quality.audit_details(_tables(spark, True))).collect()}
    expected = [
        ("shopper", "name_not_null"), ("shopper", "name_too_long"), ("shopper", "email_too_long"),
        ("shopper", "email_not_null"), ("shopper", "duplicate_email"), ("shopper", "duplicate_customer_id"),
        ("merchant", "name_not_null"), ("merchant", "name_too_long"), ("merchant", "duplicate_vendor_id"),
        ("market_day", "market_date_not_null"), ("market_day", "location_not_null"),
        ("market_day", "location_too_long"), ("market_day", "weather_too_long"),
        ("product", "current_price_not_positive"), ("product", "vendor_id_not_null"),
        ("product", "name_not_null"), ("product", "current_price_not_null"),
        ("product", "duplicate_product_id"), ("product", "orphan_vendor_id"),
        ("attendance", "vendor_id_not_null"), ("attendance", "duplicate_vendor_id_market_id"),
        ("attendance", "orphan_vendor_id"), ("attendance", "orphan_market_id"),
        ("order_header", "customer_id_not_null"), ("order_header", "status_too_long"),
        ("order_header", "order_date_not_null"), ("order_header", "orphan_customer_id"),
        ("order_header", "orphan_market_id"), ("order_header", "duplicate_order_id"),
        ("order_line", "qty_not_positive"), ("order_line", "purchase_price_not_null"),
        ("order_line", "qty_not_null"), ("order_line", "orphan_order_id"),
        ("order_line", "orphan_product_id"), ("order_line", "duplicate_item_no_order_id"),
    ]
    missing = [k for k in expected if counts.get(k, 0) == 0]
    assert missing == []
    assert counts[("shopper", "duplicate_customer_id")] == 1   # one key value held twice


def test_clean_tables_pass(spark):
    assert quality.audit_details(_tables(spark, False)).count() == 0


def test_repeated_keys_are_found_with_and_without_a_broadcast(spark, monkeypatch):
    tables = _tables(spark, True)
    few = {name: rows.count() for name, key, rows in quality.repeated_key_rows(tables) if key != ("email",)}
    assert few == {"shopper": 2, "merchant": 2, "market_day": 0, "product": 2, "attendance": 2, "order_header": 2,
                   "order_line": 2}
    found = sorted(map(tuple, quality.duplicate_keys(tables).collect()))
    assert ("attendance", "vendor_id,market_id", "1:1", 2, 1) in found and len(found) == 7
    monkeypatch.setattr(quality, "fits_broadcast", lambda df: False)
    assert sorted(map(tuple, quality.duplicate_keys(tables).collect())) == found
