"""Forecast jobs: training rows, the model, predictions and restock flags."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest
from ..operators import forecast as fc
from ..operators.sales import ordered_lines
from ..session import new_run_dir
from ..sources.tables import Tables, materialize, path_exists
from .common import FORECAST_AS_OF, data_version


def _history(t: Tables, as_of: dt.date) -> DataFrame:
    lines = ordered_lines(t.order_line, t.order_header)
    return fc.demand_history(lines, t.market_day, as_of, t.product)


def demand_history(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Units sold per product and past market, with the market's conditions."""
    return _history(Tables(spark, root), as_of)


def demand_features(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """The training rows encoded as numeric market features."""
    return fc.demand_features(_history(Tables(spark, root), as_of))


def product_average_demand(spark: SparkSession, root: str,
                           as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Mean units per market over the past markets where each product sold."""
    return fc.product_average_demand(_history(Tables(spark, root), as_of))


def train(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> fc.DemandModel:
    """Fit the model on the sales before ``as_of``."""
    return fc.fit_demand_model(fc.demand_features(_history(Tables(spark, root), as_of)), as_of=as_of)


def model_path(t: Tables, out_dir: str, as_of: dt.date) -> str:
    """The folder of a model: ``as_of=<date>/version=<state of its tables>``."""
    version = data_version(t.order_line, t.order_header, t.product, t.market_day)
    return os.path.join(out_dir, f"as_of={as_of}", f"version={version}")


def write_model(model: fc.DemandModel, path: str) -> None:
    """Write coefficients and metrics of one model version."""
    model.coefficients().write.parquet(os.path.join(path, "coefficients"))
    model.metrics().write.parquet(os.path.join(path, "metrics"))


def fit_demand_model(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Fit the demand model, write it keyed by data version and as-of date,
    and return its coefficients.  One folder holds any number of versions;
    one that it has already is returned as it is."""
    path = model_path(Tables(spark, root), out_dir or new_run_dir(spark, "demand-model"), as_of)
    if not path_exists(spark, os.path.join(path, "metrics", "_SUCCESS")):
        write_model(train(spark, root, as_of), path)
    return spark.read.parquet(os.path.join(path, "coefficients"))


def model_metrics(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Training size and in-sample R^2 of the demand model."""
    return train(spark, root, as_of).metrics()


def predict_demand(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Predicted units for every product at every upcoming market."""
    t = Tables(spark, root)
    model = train(spark, root, as_of)
    return (fc.predict_demand(model, t.product, fc.upcoming(t.market_day, as_of))
            .select("product_id", "market_id", "score", "predicted_demand"))


def _restock(spark: SparkSession, root: str, as_of: dt.date, markets_of) -> DataFrame:
    t = Tables(spark, root)
    model = train(spark, root, as_of)
    scored = fc.predict_demand(model, t.product, markets_of(t.market_day, as_of))
    return fc.restock_rows(fc.flag_demand(scored))


def restock_report(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                   out_dir: str | None = None, vendor_ids: DataFrame | None = None,
                   market_ids: DataFrame | None = None) -> DataFrame:
    """The restock forecast for every product at every upcoming market.

    ``vendor_ids`` (a DataFrame with ``vendor_id``) limits the products to
    those vendors; ``market_ids`` (with ``market_id``) scores exactly those
    markets instead of the upcoming ones, past markets included.  Unknown
    vendors or markets simply give no rows; an empty result keeps the full
    schema.  Fits the model once, writes it with its metrics, writes the
    forecast keyed by market and product, and returns it.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "restock")
    model = train(spark, root, as_of)
    write_model(model, model_path(t, os.path.join(out_dir, "model"), as_of))
    products = t.product if vendor_ids is None else \
        t.product.join(vendor_ids.select("vendor_id").distinct(), "vendor_id", "left_semi")
    markets = fc.upcoming(t.market_day, as_of) if market_ids is None else \
        t.market_day.join(market_ids.select("market_id").distinct(), "market_id", "left_semi")
    scored = fc.predict_demand(model, products, markets)
    report = fc.restock_rows(fc.flag_demand(scored))
    path = os.path.join(out_dir, "forecast")
    # Keyed by market and product: files are written in (market, product) order.
    (report.sortWithinPartitions("market_id", "product_id")
     .write.parquet(path))
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def restock_next_market(spark: SparkSession, root: str,
                        as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """The default restock view: every product at the next upcoming market."""
    return _restock(spark, root, as_of, fc.next_upcoming)


def restock_vendor_market(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """The restock view of every vendor at every market that it attends, past
    or future: conditions, prediction, average and flag of each product.

    Views at markets without an event flag cannot be scored; they are written
    to ``unscored_views`` and give no rows."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "restock-views")
    views = fc.vendor_market_views(t.attendance, t.merchant, t.market_day)
    views.where("is_event IS NULL").write.parquet(os.path.join(out_dir, "unscored_views"))
    model = train(spark, root, as_of)
    scored = fc.score_views(model, t.product, views.where("is_event IS NOT NULL"))
    return fc.flag_demand(scored).select(
        "vendor_id", "vendor", "market_id", "market_date", "location", "weather", "is_event",
        "product_id", "name", F.col("current_price").alias("price"), "predicted_demand",
        "historical_avg", "flag", "flag_class")


def restock_flag_counts(spark: SparkSession, root: str,
                        as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """How many products each upcoming market flags, per flag."""
    return fc.flag_counts(_restock(spark, root, as_of, fc.upcoming))


def forecast_accuracy(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """How far the forecast would have been off at every market before
    ``as_of``, had it been made on that day from earlier markets only.

    Writes forecast and units sold per market and product to
    ``past_forecasts``."""
    out_dir = out_dir or new_run_dir(spark, "forecast-accuracy")
    history = _history(Tables(spark, root), as_of)
    features = history.select("product_id", "market_id", "market_date",
                              *fc.DEFAULT_SPEC.expressions(), "total_qty")
    features = materialize(spark, features, os.path.join(out_dir, "training_rows"))
    sums = materialize(spark, backtest.sums_over_time(features), os.path.join(out_dir, "sums_over_time"))
    forecasts = backtest.past_forecasts(features, sums, backtest.models_over_time(sums))
    return backtest.forecast_accuracy(
        materialize(spark, forecasts, os.path.join(out_dir, "past_forecasts")))


__all__ = ["demand_history", "demand_features", "product_average_demand", "train",
           "fit_demand_model", "model_metrics", "predict_demand", "restock_report",
           "restock_next_market", "restock_vendor_market", "restock_flag_counts",
           "forecast_accuracy"]
