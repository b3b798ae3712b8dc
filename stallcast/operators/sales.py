"""Sales reports: best sellers, revenue by weather and the vendor leaderboard.

All three read the same *valid lines*: distinct order lines with a positive
quantity whose order and product exist.  Revenue always uses the price paid
(``purchase_price``), never today's price.  Reports group by product and
vendor *names*, so namesakes merge; order status and dates are ignored.

Plan shape: the fact table is de-duplicated and joined to order headers
once, in one shuffle; every report then aggregates by product (or by order)
*before* joining the product and merchant dimensions, so the hot product of the
catalog is reduced by map-side partial aggregation instead of being shuffled row
by row.  Totals per product meet the catalog only there, which drops unknown
products; where lines must be valid one by one, the few unknown products are
found first and sent to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import with_position
from ..functions.joins import broadcast_if_small, dealt_by
from ..functions.money import average_half_away
from ..session import new_run_dir
from ..sources.tables import materialize


def ordered_lines(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """Distinct lines with qty > 0 and a known order; products are unchecked.

    Columns: order_id, market_id, product_id, qty, revenue (qty * price paid).
    """
    # One shuffle by order serves both the de-duplication and the join.
    lines, headers = dealt_by(
        "order_id", order_line.where(F.col("qty") > 0)
        .select("item_no", "order_id", "product_id", "purchase_price", "qty"),
        order_header.select("order_id", "market_id"), rows=order_line.count())
    return (lines.distinct().join(headers.distinct(), "order_id")
            .select("order_id", "market_id", "product_id", "qty",
                    (F.col("qty") * F.col("purchase_price")).alias("revenue")))


def valid_lines(order_line: DataFrame, order_header: DataFrame,
                product: DataFrame) -> DataFrame:
    """The ordered lines whose product is in the catalog."""
    spark = order_line.sparkSession
    unknown = (order_line.select("product_id").where("product_id IS NOT NULL").distinct()
               .join(product.select("product_id"), "product_id", "left_anti"))
    unknown = broadcast_if_small(materialize(spark, unknown, new_run_dir(spark, "unknown-products")))
    return (ordered_lines(order_line.where("product_id IS NOT NULL"), order_header)
            .join(unknown, "product_id", "left_anti")
            .select("order_id", "market_id", "product_id", "qty", "revenue"))


def product_totals(lines: DataFrame) -> DataFrame:
    """Units and revenue per product id (partial aggregation runs map-side)."""
    return (lines.groupBy("product_id")
            .agg(F.sum("qty").alias("units_sold"),
                 F.sum("revenue").alias("revenue")))


def _named(totals: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """Attach product name and vendor name (inner joins, as the catalog)."""
    return (totals.join(product.select("product_id", "vendor_id",
                                       F.col("name").alias("product")), "product_id")
            .join(merchant.select("vendor_id", F.col("name").alias("vendor")), "vendor_id"))


def best_seller_groups(lines: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """One row per (product name, vendor name) with units_sold and revenue."""
    return (_named(product_totals(lines), product, merchant)
            .groupBy("product", "vendor")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum("revenue").cast("decimal(29,2)").alias("revenue")))


def best_seller_order() -> list:
    """Units sold descending, then product and vendor in binary order."""
    return [F.desc("units_sold"), F.asc("product"), F.asc("vendor")]


def best_sellers(lines: DataFrame, product: DataFrame, merchant: DataFrame,
                 k: int = 10) -> DataFrame:
    """Top ``k`` product-name and vendor-name groups by units sold."""
    top = best_seller_groups(lines, product, merchant).orderBy(*best_seller_order()).limit(k)
    # At most k rows: a single-partition window is the right tool here.
    pos = F.row_number().over(Window.orderBy(*best_seller_order())).cast("int")
    return top.select(pos.alias("position"), "product", "vendor", "units_sold", "revenue")


def best_sellers_ranked(lines: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """Every group ranked by units sold; ties get distinct positions."""
    groups = best_seller_groups(lines, product, merchant)
    ranked = with_position(groups, best_seller_order())
    return ranked.select("position", "product", "vendor", "units_sold", "revenue")


def revenue_by_weather(lines: DataFrame, market_day: DataFrame) -> DataFrame:
    """Orders, units, revenue and mean line value per weather value as stored.

    Lines are first reduced to one row per order (an order belongs to one
    market), then joined to the market calendar.
    """
    per_order = (lines.groupBy("order_id", "market_id")
                 .agg(F.sum("qty").alias("units"), F.sum("revenue").alias("revenue"),
                      F.count(F.lit(1)).alias("lines")))
    markets = market_day.select("market_id", "weather").distinct()
    grouped = (per_order.join(markets, "market_id")
               .groupBy("weather")
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.sum("units").cast("bigint").alias("units"),
                    F.sum("revenue").cast("decimal(29,2)").alias("revenue"),
                    F.sum("lines").alias("lines")))
    out = grouped.withColumn("avg_line_value", average_half_away(F.col("revenue"), F.col("lines")))
    return (out.orderBy(F.desc("revenue"), F.asc_nulls_last("weather"))
            .select("weather", "orders", "units", "revenue", "avg_line_value"))


def vendor_leaderboard(lines: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """Per merchant name: distinct products sold, units and revenue."""
    grouped = (_named(product_totals(lines), product, merchant)
               .groupBy("vendor")
               .agg(F.count(F.lit(1)).alias("product_count"),
                    F.sum("units_sold").cast("bigint").alias("units_sold"),
                    F.sum("revenue").cast("decimal(29,2)").alias("revenue")))
    ranked = with_position(grouped, [F.desc("revenue"), F.asc("vendor")])
    return ranked.select("position", "vendor", "product_count", "units_sold", "revenue")


def sales_reports_long(best: DataFrame, weather: DataFrame, vendors: DataFrame) -> DataFrame:
    """The three reports stacked as one long table keyed by (report, position)."""
    null_str, null_long = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    null_money = F.lit(None).cast("decimal(29,2)")
    b = best.select(F.lit("best_sellers").alias("report"), "position",
                    F.col("product").alias("label"), "vendor", null_long.alias("orders"),
                    null_long.alias("product_count"), F.col("units_sold").alias("units"),
                    "revenue", null_money.alias("avg_line_value"))
    w = weather.select(F.lit("weather").alias("report"), "position",
                       F.col("weather").alias("label"), null_str.alias("vendor"), "orders",
                       null_long.alias("product_count"), "units", "revenue", "avg_line_value")
    v = vendors.select(F.lit("vendors").alias("report"), "position",
                       F.col("vendor").alias("label"), null_str.alias("vendor"),
                       null_long.alias("orders"), "product_count",
                       F.col("units_sold").alias("units"), "revenue",
                       null_money.alias("avg_line_value"))
    return b.unionByName(w).unionByName(v)


def revenue_reconciliation(lines: DataFrame, product: DataFrame, merchant: DataFrame,
                           market_day: DataFrame) -> DataFrame:
    """Units and revenue of the three reports against the lines themselves.

    ``lines`` totals valid lines whose product has a known vendor; each
    report's totals are summed over all of its groups (no top-k limit).
    """
    owned = (lines.join(product.select("product_id", "vendor_id"), "product_id")
             .join(merchant.select("vendor_id").distinct(), "vendor_id", "left_semi"))

    def total(df: DataFrame, units: str, source: str) -> DataFrame:
        return df.agg(F.lit(source).alias("source"),
                      F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"),
                      F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)").alias("revenue"))

    base = total(owned, "qty", "lines")
    best = total(best_seller_groups(lines, product, merchant), "units_sold", "best_sellers_all")
    weather_groups = (owned.groupBy("market_id").agg(F.sum("qty").alias("units"),
                                                     F.sum("revenue").alias("revenue"))
                      .join(market_day.select("market_id", "weather").distinct(), "market_id", "left")
                      .groupBy("weather").agg(F.sum("units").alias("units"),
                                              F.sum("revenue").alias("revenue")))
    weather = total(weather_groups, "units", "weather")
    vendors = total(_named(product_totals(lines), product, merchant)
                    .groupBy("vendor").agg(F.sum("units_sold").alias("units_sold"),
                                           F.sum("revenue").alias("revenue")),
                    "units_sold", "vendors")
    rows = base.unionByName(best).unionByName(weather).unionByName(vendors)
    # Four rows: compare each with the totals of the lines themselves.
    everything = Window.partitionBy(F.lit(1))
    is_lines = F.col("source") == "lines"
    ref_units = F.max(F.when(is_lines, F.col("units"))).over(everything)
    ref_revenue = F.max(F.when(is_lines, F.col("revenue"))).over(everything)
    return rows.select("source", "units", "revenue",
                       ((F.col("units") == ref_units) & (F.col("revenue") == ref_revenue))
                       .alias("agrees"))


# Reference SQL (DuckDB, tables registered as views under their own names),
# used by the tests to check the Spark plans above.

VALID_LINES_SQL = """
valid AS (
  SELECT l.order_id, h.market_id, l.product_id, l.qty, l.qty * l.purchase_price AS revenue
  FROM (SELECT DISTINCT item_no, order_id, product_id, purchase_price, qty
        FROM order_line WHERE qty > 0) l
  JOIN (SELECT DISTINCT order_id, market_id FROM order_header) h USING (order_id)
  WHERE l.product_id IN (SELECT product_id FROM product))"""

BEST_SELLER_GROUPS_SQL = """
groups AS (
  SELECT p.name AS product, m.name AS vendor, CAST(SUM(v.qty) AS BIGINT) AS units_sold,
         CAST(SUM(v.revenue) AS DECIMAL(29,2)) AS revenue
  FROM valid v JOIN product p USING (product_id) JOIN merchant m ON p.vendor_id = m.vendor_id
  GROUP BY 1, 2)"""

BEST_SELLERS_RANKED_SQL = f"""
WITH {VALID_LINES_SQL}, {BEST_SELLER_GROUPS_SQL}
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, product, vendor) AS INTEGER) AS position,
       product, vendor, units_sold, revenue
FROM groups"""

BEST_SELLERS_SQL = f"SELECT * FROM ({BEST_SELLERS_RANKED_SQL}) WHERE position <= 10"

REVENUE_BY_WEATHER_SQL = f"""
WITH {VALID_LINES_SQL},
w AS (
  SELECT m.weather, COUNT(DISTINCT v.order_id) AS orders, CAST(SUM(v.qty) AS BIGINT) AS units,
         CAST(SUM(v.revenue) AS DECIMAL(29,2)) AS revenue, COUNT(*) AS n,
         CAST(SUM(v.revenue) * 100 AS HUGEINT) AS cents
  FROM valid v JOIN market_day m USING (market_id)
  GROUP BY m.weather)
SELECT weather, orders, units, revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(29,0)) * 0.01
            AS DECIMAL(29,2)) AS avg_line_value
FROM w"""

VENDOR_LEADERBOARD_SQL = f"""
WITH {VALID_LINES_SQL},
g AS (
  SELECT m.name AS vendor, COUNT(DISTINCT v.product_id) AS product_count,
         CAST(SUM(v.qty) AS BIGINT) AS units_sold, CAST(SUM(v.revenue) AS DECIMAL(29,2)) AS revenue
  FROM valid v JOIN product p USING (product_id) JOIN merchant m ON p.vendor_id = m.vendor_id
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, vendor) AS INTEGER) AS position, *
FROM g"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {VALID_LINES_SQL},
owned AS (
  SELECT v.* FROM valid v JOIN product p USING (product_id)
  WHERE p.vendor_id IN (SELECT vendor_id FROM merchant)),
{BEST_SELLER_GROUPS_SQL},
totals AS (
  SELECT 'lines' AS source, SUM(qty) AS units, SUM(revenue) AS revenue FROM owned
  UNION ALL SELECT 'best_sellers_all', SUM(units_sold), SUM(revenue) FROM groups
  UNION ALL SELECT 'weather', SUM(qty), SUM(revenue)
            FROM owned LEFT JOIN market_day USING (market_id)
  UNION ALL SELECT 'vendors', SUM(units_sold), SUM(revenue) FROM groups)
SELECT source, CAST(COALESCE(units, 0) AS BIGINT) AS units,
       CAST(COALESCE(revenue, 0) AS DECIMAL(29,2)) AS revenue,
       COALESCE(units, 0) = (SELECT COALESCE(units, 0) FROM totals WHERE source = 'lines')
       AND COALESCE(revenue, 0) = (SELECT COALESCE(revenue, 0) FROM totals WHERE source = 'lines')
         AS agrees
FROM totals"""

SALES_REPORTS_SQL = f"""
WITH {VALID_LINES_SQL}, {BEST_SELLER_GROUPS_SQL},
best AS (
  SELECT 'best_sellers' AS report,
         CAST(row_number() OVER (ORDER BY units_sold DESC, product, vendor) AS INTEGER) AS position,
         product AS label, vendor, CAST(NULL AS BIGINT) AS orders, CAST(NULL AS BIGINT) AS product_count,
         units_sold AS units, revenue, CAST(NULL AS DECIMAL(29,2)) AS avg_line_value
  FROM groups),
weather AS (
  SELECT 'weather' AS report,
         CAST(row_number() OVER (ORDER BY revenue DESC, weather NULLS LAST) AS INTEGER) AS position,
         weather AS label, CAST(NULL AS VARCHAR) AS vendor, orders, CAST(NULL AS BIGINT),
         units, revenue, avg_line_value
  FROM ({REVENUE_BY_WEATHER_SQL.replace("WITH " + VALID_LINES_SQL + ",", "WITH")})),
vendors AS (
  SELECT 'vendors' AS report, position, vendor AS label, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
         product_count, units_sold, revenue, CAST(NULL AS DECIMAL(29,2))
  FROM ({VENDOR_LEADERBOARD_SQL.replace("WITH " + VALID_LINES_SQL + ",", "WITH")}))
SELECT * FROM best WHERE position <= 10
UNION ALL SELECT * FROM weather
UNION ALL SELECT * FROM vendors"""
