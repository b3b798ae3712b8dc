"""How good the demand forecast would have been at every past market.

For each market day the model may learn only from markets on earlier dates.
Refitting it for every date would read the history once per date.  Instead,
each product's sums are carried forward from one of its dates to the next,
and what a date changes in them is added up over all products.  These changes,
one row per market date, reach the driver, which solves one small system per
date.  The history itself is shuffled once, by product.
"""

from __future__ import annotations

import collections

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import spread
from .forecast import (DEFAULT_SPEC, FeatureSpec, market_coefficients, product_baseline,
                       product_moments, product_sums)

# Rows of sums, some 80 numbers each, that a task holds at once.
SUMS_PER_TASK = 1 << 17


def sums_over_time(features: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                   rows_per_task: int = SUMS_PER_TASK) -> DataFrame:
    """Rows (product_id, market_date, before, after): the product's sums over
    the dates before this one, and with it.  One row per product and date on
    which it sold.

    Nearly every training row has a date of its own, so summing before the
    shuffle would save nothing and hold the sums of a whole file."""
    features = spread(features, "product_id", features.count(), rows_per_task)
    daily = features.groupBy("product_id", "market_date").agg(*product_sums(spec))
    names = [c for c in daily.columns if c not in ("product_id", "market_date")]
    so_far = Window.partitionBy("product_id").orderBy("market_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = daily.select("*", *[F.sum(c).over(so_far).alias(f"_{c}") for c in names])
    return after.select("product_id", "market_date",
                        F.struct(*[(F.col(f"_{c}") - F.col(c)).alias(c) for c in names]).alias("before"),
                        F.struct(*[F.col(f"_{c}").alias(c) for c in names]).alias("after"))


def models_over_time(sums: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows (market_date, training_rows, intercept, beta): the model that the
    markets before each date give; the first date has none."""
    k = len(spec.columns())
    before = product_moments(k, lambda name: F.col(f"before.{name}"))
    after = product_moments(k, lambda name: F.col(f"after.{name}"))
    changes = sums.groupBy("market_date").agg(*[
        F.sum(after[m] - F.when(F.col("before.n") > 0, before[m]).otherwise(0)).alias(m) for m in after])
    total: dict[str, float] = collections.defaultdict(float)
    models = []
    for row in changes.orderBy("market_date").collect():
        if total["P"]:
            beta, intercept = market_coefficients(total, k)
            models.append((row["market_date"], int(total["N"]), intercept, beta.tolist()))
        for name in after:
            total[name] += row[name]
    return sums.sparkSession.createDataFrame(
        models, "market_date date, training_rows bigint, intercept double, beta array<double>")


def past_forecasts(features: DataFrame, sums: DataFrame, models: DataFrame,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every sale total with the forecast of its day: market_id, market_date,
    product_id, units, training_rows, forecast (NULL without earlier sales).

    A product that the day's model has never seen has the intercept as its
    baseline."""
    beta = [F.get("beta", F.lit(i)) for i in range(len(spec.columns()))]

    def before(name: str) -> Column:
        return F.col(f"before.{name}")

    baseline = F.when(before("n") > 0, product_baseline(beta, before)).otherwise(F.col("intercept"))
    score = baseline + sum((F.col(c) * b for c, b in zip(spec.columns(), beta)), F.lit(0.0))
    return (features.join(sums.drop("after"), ["product_id", "market_date"])
            .join(F.broadcast(models), "market_date", "left")
            .select("market_id", "market_date", "product_id", F.col("total_qty").alias("units"),
                    F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
                    F.when(F.col("beta").isNotNull(), F.greatest(score, F.lit(0.0))).alias("forecast")))


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Units sold, units forecast and mean absolute error per market."""
    return forecasts.groupBy("market_id", "market_date", "training_rows").agg(
        F.count("*").alias("products"), F.sum("units").alias("units"),
        F.sum("forecast").alias("predicted_units"),
        F.avg(F.abs(F.col("forecast") - F.col("units"))).alias("mae"),
    ).select("market_id", "market_date", "training_rows", "products", "units", "predicted_units", "mae")
