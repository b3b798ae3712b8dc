"""Report jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import with_position
from ..operators import sales
from ..session import new_run_dir
from ..sources.tables import Tables, materialize


def _lines(t: Tables) -> DataFrame:
    return sales.valid_lines(t.order_line, t.order_header, t.product)


def best_sellers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ten product-name and vendor-name groups by units sold."""
    t = Tables(spark, root)
    return sales.best_sellers(sales.ordered_lines(t.order_line, t.order_header), t.product, t.merchant, k)


def best_sellers_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Every product-name and vendor-name group, ranked by units sold."""
    t = Tables(spark, root)
    return sales.best_sellers_ranked(sales.ordered_lines(t.order_line, t.order_header), t.product, t.merchant)


def revenue_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue and mean line value per weather value."""
    t = Tables(spark, root)
    return sales.revenue_by_weather(_lines(t), t.market_day)


def vendor_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Merchant names ranked by revenue."""
    t = Tables(spark, root)
    return sales.vendor_leaderboard(sales.ordered_lines(t.order_line, t.order_header), t.product, t.merchant)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of each report against the valid lines."""
    t = Tables(spark, root)
    return sales.revenue_reconciliation(_lines(t), t.product, t.merchant, t.market_day)


def sales_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The reports job.

    Reads every input once: the valid lines (the fact side, deduplicated and
    joined to order headers) are written as one snapshot, and the small
    product, merchant and market dimensions are cached from the same file
    listing.  The three reports are computed from that snapshot and written
    in one job, partitioned by report so that each is its own table under
    ``out_dir/reports/report=<name>``; the stacked long table is returned.
    """
    return write_reports(Tables(spark, root), out_dir or new_run_dir(spark, "sales-reports"))


def write_reports(t: Tables, out_dir: str) -> DataFrame:
    """The three reports over the given tables, see ``sales_reports``."""
    spark = t.spark
    lines = materialize(spark, _lines(t), os.path.join(out_dir, "snapshot", "lines"))
    product = t.product.select("product_id", "vendor_id", "name").cache()
    merchant = t.merchant.select("vendor_id", "name").cache()
    market = t.market_day.select("market_id", "weather").cache()
    best = sales.best_sellers(lines, product, merchant)
    weather = with_position(sales.revenue_by_weather(lines, market),
                            [F.desc("revenue"), F.asc_nulls_last("weather")])
    vendors = sales.vendor_leaderboard(lines, product, merchant)
    long = sales.sales_reports_long(best, weather, vendors)
    path = os.path.join(out_dir, "reports")
    long.write.partitionBy("report").parquet(path)
    for frame in (product, merchant, market):
        frame.unpersist()
    return spark.read.schema(long.schema).parquet(path).select(*long.columns)
