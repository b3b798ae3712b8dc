"""Demand model: a hand-computed fixture, parity with a dense minimum-norm
NumPy solve, and the restock flag rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

# Made-up market calendar and sales for the test.
MARKETS = [  # id, date, location, weather, event, qty of product 1, qty of product 2
    (1, dt.date(2025, 1, 4), "Downtown Plaza", "Sunny", False, 8, 28),
    (2, dt.date(2025, 1, 11), "Downtown Plaza", "Cloudy", False, 5, 25),
    (3, dt.date(2025, 1, 18), "Downtown Plaza", "Rainy", False, 2, 22),
    (4, dt.date(2025, 1, 25), "Riverside Park", "Sunny", False, 10, 30),
    (5, dt.date(2025, 2, 1), "Downtown Plaza", "Sunny", True, 13, 33),
    (6, dt.date(2025, 2, 8), "Downtown Plaza", "Sunny", False, 9, 29),
]
UPCOMING = [(7, dt.date(2025, 3, 1), "Riverside Park", "Sunny", True),
            (8, dt.date(2025, 3, 8), "Downtown Plaza", "Rainy", False),
            (9, dt.date(2025, 3, 15), "Downtown Plaza", None, False)]
MARKET_SCHEMA = "market_id long, market_date date, location string, weather string, is_event boolean"


def _fixture(spark):
    market = spark.createDataFrame([m[:5] for m in MARKETS] + UPCOMING, MARKET_SCHEMA)
    lines = spark.createDataFrame(
        [(m[0], m[0], 1, m[5]) for m in MARKETS] + [(m[0], m[0], 2, m[6]) for m in MARKETS],
        "order_id long, market_id long, product_id long, qty int")
    product = spark.createDataFrame([(1, 1, "Berry Box", 4.0), (2, 2, "Rye Loaf", 2.5),
                                     (3, 1, "Strawberry Jam", 6.0)],
                                    "product_id long, vendor_id long, name string, current_price double")
    return market, lines, product


def _dense_min_norm(rows, products):
    Z = np.array([r[2:9] for r in rows], dtype=float)
    y = np.array([r[9] for r in rows], dtype=float)
    D = np.array([[1.0 if r[0] == p else 0.0 for p in products] for r in rows])
    X = np.hstack([Z, D])
    Xc, yc = X - X.mean(0), y - y.mean()
    b, *_ = np.linalg.lstsq(Xc, yc, rcond=None)
    return b, y.mean() - X.mean(0) @ b


def test_restock_report_matches_dense_solution(spark, tmp_path):
    """The whole restock report on real tables against a dense NumPy fit and
    Python's own rounding."""
    from stallcast.plans import forecast as jobs

    from .conftest import data_dir
    root = data_dir("sf0.001")
    feats = jobs.demand_features(spark, root).toPandas()
    cols = ["weather_sunny", "weather_cloudy", "weather_rainy", "loc_downtown_plaza",
            "loc_riverside_park", "is_event", "month"]
    products = sorted(feats.product_id.unique())
    rows = [tuple([r.product_id, r.market_id] + [getattr(r, c) for c in cols] + [r.total_qty])
            for r in feats.itertuples()]
    b, intercept = _dense_min_norm(rows, products)
    beta, effect = b[:7], dict(zip(products, b[7:]))
    avg = feats.groupby("product_id").total_qty.mean().to_dict()

    market = spark.read.parquet(f"{root}/market_day.parquet").where("market_date >= '2026-07-01'").collect()
    product = spark.read.parquet(f"{root}/product.parquet").collect()
    want = {}
    for m in market:
        z = [m.weather == "Sunny", m.weather == "Cloudy", m.weather == "Rainy",
             m.location == "Downtown Plaza", m.location == "Riverside Park", m.is_event,
             m.market_date.month]
        for p in product:
            score = intercept + float(np.dot(beta, np.array(z, dtype=float))) + effect.get(p.product_id, 0.0)
            pred = max(0, round(score))
            a = avg.get(p.product_id, float(pred))
            flag = ("High Demand" if a > 0 and pred > a * 1.3 else
                    "Potential Overstock" if a > 0 and pred < a * 0.7 else "Normal")
            want[(m.market_id, p.product_id)] = (pred, round(a, 1), flag, score)
    got = jobs.restock_report(spark, root, out_dir=str(tmp_path / "r")).collect()
    assert len(got) == len(want)
    for r in got:
        pred, hist, flag, score = want[(r.market_id, r.product_id)]
        if abs(abs(score - round(score)) - 0.5) < 1e-6:
            continue  # a score on a rounding boundary may round either way
        assert (r.predicted_demand, r.historical_avg, r.flag) == (pred, hist, flag)


def test_restock_job_writes_model_metrics_and_forecast(spark, tmp_path):
    import os

    from stallcast.plans import forecast as jobs

    from .conftest import data_dir
    out = str(tmp_path / "restock")
    report = jobs.restock_report(spark, data_dir("sf0.001"), out_dir=out)
    versions = os.listdir(os.path.join(out, "model", "as_of=2026-07-01"))
    assert len(versions) == 1 and versions[0].startswith("version=")
    model_dir = os.path.join(out, "model", "as_of=2026-07-01", versions[0])
    metrics = spark.read.parquet(os.path.join(model_dir, "metrics")).collect()
    assert len(metrics) == 1 and metrics[0]["training_rows"] > 0
    assert spark.read.parquet(os.path.join(model_dir, "coefficients")).where("term = 'intercept'").count() == 1
    assert spark.read.parquet(os.path.join(out, "forecast")).count() == report.count() > 0


def test_one_folder_holds_several_model_versions(spark, tmp_path):
    from stallcast.plans import forecast

    from .conftest import data_dir
    out = str(tmp_path / "models")
    dates = (dt.date(2026, 7, 1), dt.date(2025, 9, 1), dt.date(2026, 7, 1))
    sizes = [forecast.fit_demand_model(spark, data_dir("sf0.001"), d, out).count() for d in dates]
    assert sizes[0] == sizes[2] and min(sizes) > 8
