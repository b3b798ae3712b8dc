"""Jobs that test other demand models on held-out markets and forecast with them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..operators import demand_models as dm
from ..operators import forecast as fc
from ..operators.sales import ordered_lines
from ..session import new_run_dir
from ..sources.tables import Tables, materialize
from .common import FORECAST_AS_OF

# Markets from this date on test the models; those before it train them.
HELD_OUT_FROM = dt.date(2026, 1, 1)


def _sales(t: Tables, as_of: dt.date, held_out_from: dt.date, out_dir: str) -> DataFrame:
    """Units per product and past market with the model's features, the
    market's ``condition`` and whether it is ``held_out``; written once."""
    history = fc.demand_history(ordered_lines(t.order_line, t.order_header), t.market_day, as_of, t.product)
    rows = history.select("product_id", "market_id", (F.col("market_date") >= F.lit(held_out_from)).alias("held_out"),
                          dm.condition().alias("condition"), "total_qty", *fc.DEFAULT_SPEC.expressions())
    return materialize(t.spark, rows, os.path.join(out_dir, "sales_rows"))


def _product_sums(t: Tables, sales: DataFrame, out_dir: str) -> DataFrame:
    """Sums of the training rows per product, with its vendor."""
    sums = sales.where("NOT held_out").groupBy("product_id").agg(*fc.product_sums(fc.DEFAULT_SPEC))
    sums = sums.join(t.product.select("product_id", "vendor_id"), "product_id")
    return materialize(t.spark, sums, os.path.join(out_dir, "product_sums"))


def _upcoming(t: Tables, as_of: dt.date) -> DataFrame:
    """Upcoming markets that can be scored, with features and condition."""
    markets = fc.upcoming(t.market_day, as_of).where("is_event IS NOT NULL")
    return broadcast_if_small(markets.select("market_id", dm.condition().alias("condition"),
                                             *fc.DEFAULT_SPEC.expressions()))


def nonlinear_demand_forecast(spark: SparkSession, root: str, out_dir: str | None = None,
                              as_of: dt.date = FORECAST_AS_OF,
                              held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Units sold at held-out markets beside the forecasts of the linear model
    and of the response model, both trained on earlier markets.

    Writes the response model to ``model`` and its forecast for every product
    at every upcoming market to ``forecast``."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "response-model")
    sales = _sales(t, as_of, held_out_from, out_dir)
    linear = fc.model_from_sums(_product_sums(t, sales, out_dir), as_of=held_out_from)
    model = dm.fit_response_model(sales.where("NOT held_out"))
    for name in ("levels", "factors", "responses"):
        getattr(model, name).write.parquet(os.path.join(out_dir, "model", name))
    spark.createDataFrame([(model.default,)], "level double").write.parquet(os.path.join(out_dir, "model", "default"))
    grid = t.product.select("product_id").crossJoin(_upcoming(t, as_of).select("market_id", "condition"))
    model.score(grid).drop("condition").write.parquet(os.path.join(out_dir, "forecast"))
    held_out = sales.where("held_out").join(linear.effects.select("product_id", "alpha"), "product_id", "left")
    return model.score(held_out.withColumn("linear_forecast", dm.shared_score(linear))).select(
        "product_id", "market_id", F.col("total_qty").alias("units"), "linear_forecast", "forecast")


def vendor_demand_models(spark: SparkSession, root: str, out_dir: str | None = None,
                         as_of: dt.date = FORECAST_AS_OF, held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Per vendor with sales: how far the shared model and the vendor's own
    are off at held-out markets, and which is better.

    Writes every vendor's own model to ``vendor_models`` and the better
    model's forecast for each product at each upcoming market to ``forecast``."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "vendor-models")
    sales = _sales(t, as_of, held_out_from, out_dir)
    sums = _product_sums(t, sales, out_dir)
    own = materialize(spark, dm.vendor_models(sums), os.path.join(out_dir, "vendor_models"))
    if sums.isEmpty():
        effects, shared = sums.select("product_id", F.lit(None).cast("double").alias("alpha")), F.lit(None).cast("double")
    else:
        model = fc.model_from_sums(sums, as_of=held_out_from)
        effects, shared = model.effects.select("product_id", "alpha"), dm.shared_score(model)
    products = (t.product.select("product_id", "vendor_id").join(own, "vendor_id", "left")
                .join(sums.drop("vendor_id"), "product_id", "left").join(effects, "product_id", "left"))

    error = [F.avg(F.when(F.col("held_out"), F.abs(score - F.col("total_qty")))) for score in (shared, dm.own_score())]
    results = sales.join(products, "product_id").groupBy("vendor_id").agg(
        F.count_if(~F.col("held_out")).alias("training_rows"), F.count_if("held_out").alias("test_rows"),
        error[0].alias("shared_mae"), error[1].alias("own_mae"))
    results = results.withColumn("better", F.when(F.col("own_mae") < F.col("shared_mae"), "own").otherwise("shared"))
    results = materialize(spark, results, os.path.join(out_dir, "results"))
    grid = products.join(results.select("vendor_id", "better"), "vendor_id", "left").crossJoin(_upcoming(t, as_of))
    grid.select("vendor_id", "product_id", "market_id", F.when(F.col("better") == "own", dm.own_score())
                .otherwise(shared).alias("forecast")).write.parquet(os.path.join(out_dir, "forecast"))
    return results
