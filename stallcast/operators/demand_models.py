"""Other demand models to set beside the shared linear one.

*Vendor models* are the linear model fit on one vendor's products alone, for
all vendors at once: the sums of each vendor fill one row, and each row is solved
by itself on the executors.

The *response model* is multiplicative: units = level of the product x factor of
the market's conditions x response of the product to these conditions.  All three
are medians, so single bulk orders do not bend them; levels and factors are fit
in turn.  A product's response is drawn towards 1 by ``PRIOR_MARKETS``
imagined markets, so that only products with enough markets go their own way.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..session import new_run_dir, ship_package
from ..sources.tables import materialize
from .forecast import (DEFAULT_SPEC, DemandModel, FeatureSpec, market_coefficients, product_baseline,
                       product_moments)

ROUNDS = 3
PRIOR_MARKETS = 5


def condition() -> Column:
    """Weather and event flag of a market as one text."""
    return F.concat_ws("|", F.coalesce("weather", F.lit("")), F.col("is_event").cast("string"))


def linear_score(baseline: Column, beta: list[Column], spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Forecast units from the feature columns, never below 0."""
    return F.greatest(F.lit(0.0), baseline + sum((F.col(c) * b for c, b in zip(spec.columns(), beta)), F.lit(0.0)))


def shared_score(model: DemandModel) -> Column:
    """``linear_score`` of the shared model; rows carry its ``alpha``."""
    return linear_score(F.coalesce("alpha", F.lit(model.intercept)), [F.lit(float(b)) for b in model.beta])


def vendor_models(sums: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows (vendor_id, own_intercept, own_beta) from sums per product that
    carry their ``vendor_id``."""
    k = len(spec.columns())

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            models = [(int(row["vendor_id"]), *market_coefficients(row, k)) for row in batch.to_dict("records")]
            yield pd.DataFrame([(v, intercept, beta.tolist()) for v, beta, intercept in models],
                               columns=["vendor_id", "own_intercept", "own_beta"])

    ship_package(sums.sparkSession)
    moments = sums.groupBy("vendor_id").agg(*[F.sum(e).alias(m) for m, e in product_moments(k).items()])
    return moments.mapInPandas(solve, "vendor_id long, own_intercept double, own_beta array<double>")


def own_score(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """``linear_score`` of the vendor's own model; NULL without one.  Rows
    carry the model and the product's sums, if it has any."""
    beta = [F.get("own_beta", F.lit(i)) for i in range(len(spec.columns()))]
    baseline = F.when(F.col("n") > 0, product_baseline(beta)).otherwise(F.col("own_intercept"))
    return F.when(F.col("own_beta").isNotNull(), linear_score(baseline, beta, spec))


@dataclasses.dataclass(frozen=True)
class ResponseModel:
    """``levels``: product_id, level; ``factors``: condition, factor;
    ``responses``: product_id, condition, response; ``default`` is the level
    of a product without history."""

    levels: DataFrame
    factors: DataFrame
    responses: DataFrame
    default: float

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with product_id and condition) with their ``forecast``."""
        known = (rows.join(broadcast_if_small(self.factors), "condition", "left").join(self.levels, "product_id", "left")
                 .join(self.responses, ["product_id", "condition"], "left"))
        forecast = (F.coalesce("level", F.lit(self.default)) * F.coalesce("factor", F.lit(1.0))
                    * F.coalesce("response", F.lit(1.0)))
        return known.select(*rows.columns, forecast.alias("forecast"))


def fit_response_model(sales: DataFrame) -> ResponseModel:
    """Fit on rows (product_id, condition, total_qty), one per product and
    market."""
    spark = sales.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return materialize(spark, df, new_run_dir(spark, name))

    # Conditions are those of a fixed calendar, so their factors are few.
    factors = kept(sales.select("condition").distinct().withColumn("factor", F.lit(1.0)), "factors")
    for _ in range(ROUNDS):
        levels = kept(sales.join(broadcast_if_small(factors), "condition").groupBy("product_id").agg(
            F.median(F.col("total_qty") / F.col("factor")).alias("level")), "levels")
        factors = kept(sales.join(levels, "product_id").groupBy("condition").agg(
            F.percentile_approx(F.col("total_qty") / F.col("level"), 0.5).alias("factor")), "factors")
    ratio = F.col("total_qty") / (F.col("level") * F.col("factor"))
    own = (sales.join(levels, "product_id").join(broadcast_if_small(factors), "condition")
           .groupBy("product_id", "condition").agg(F.median(ratio).alias("ratio"), F.count("*").alias("markets")))
    responses = kept(own.select("product_id", "condition", (
        (F.col("ratio") * F.col("markets") + PRIOR_MARKETS) / (F.col("markets") + PRIOR_MARKETS)).alias("response")),
        "responses")
    default = levels.agg(F.percentile_approx("level", 0.5)).first()[0]
    return ResponseModel(levels, factors, responses, float(default))
