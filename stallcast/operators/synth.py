"""Seeded stand-in order history for every market day.

Per market: 8-10 orders when the weather is exactly ``Sunny``, else 2-4,
doubled at events; each order has a uniform shopper, 1-5 lines of uniformly
drawn products (with replacement) at current prices, and 1-3 units, plus 2
in June-August for products whose name contains ``Berry`` or ``Fruit``
(case-sensitive).

Every draw is an MD5 hash of (seed, market, order number, line number, purpose),
so the same seed gives the same rows under any partitioning.  Shoppers and
products are drawn by dense index: each table is numbered once with a
distributed position, and draws are equi-joined to that index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import with_position

# Orders per market (inclusive ranges) and the event multiplier.
SUNNY_ORDERS = (8, 10)
OTHER_ORDERS = (2, 4)
EVENT_FACTOR = 2
LINES_PER_ORDER = (1, 5)
UNITS_PER_LINE = (1, 3)
SUMMER_MONTHS = (6, 7, 8)
SUMMER_WORDS = ("Berry", "Fruit")
SUMMER_BOOST = 2
# Room for order and line numbers inside the generated ids.
ORDER_SLOTS = 32
LINE_SLOTS = 8


def draw(seed: int, lo: int | Column, hi: int | Column, *keys: Column | str) -> Column:
    """Uniform integer in [lo, hi] from a hash of the seed and the keys.

    The hash is the first 15 hex digits of the MD5 of ``seed:key:key...``, a
    value any engine can recompute, so draws can be checked independently.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string")
                                  for k in keys]
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("bigint")
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.pmod(h, (hi_c - lo_c + 1).cast("bigint"))).cast("bigint")


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """``_idx`` = 0..n-1 following ``key``, computed without a global window."""
    return with_position(df, [key], name="_idx", start=0, cast="bigint")


def synthesize_orders(market_day: DataFrame, shopper: DataFrame, seed: int,
                      order_high_water: int = 0) -> DataFrame:
    """Order headers for every market day."""
    sunny = F.col("weather") == "Sunny"
    base = F.when(sunny, draw(seed, SUNNY_ORDERS[0], SUNNY_ORDERS[1], "market_id", F.lit("orders")))\
        .otherwise(draw(seed, OTHER_ORDERS[0], OTHER_ORDERS[1], "market_id", F.lit("orders")))
    n = F.when(F.coalesce(F.col("is_event"), F.lit(False)), base * EVENT_FACTOR).otherwise(base)
    markets = market_day.select("market_id", "market_date", n.alias("_n"))
    first_market = markets.agg(F.min("market_id")).first()[0] or 0
    orders = markets.select("market_id", "market_date",
                            F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("order_no"))
    shoppers = dense_index(shopper.select("customer_id").distinct(), "customer_id")
    count = shoppers.count()
    orders = orders.withColumn("_idx", draw(seed, 0, count - 1, "market_id", "order_no",
                                            F.lit("customer")))
    order_id = (F.lit(order_high_water) + (F.col("market_id") - F.lit(first_market)) * ORDER_SLOTS
                + F.col("order_no")).cast("bigint")
    return (orders.join(shoppers, "_idx")
            .select(order_id.alias("order_id"), "customer_id", "market_id",
                    F.col("market_date").alias("order_date"), F.lit("Completed").alias("status")))


def synthesize_order_items(orders: DataFrame, market_day: DataFrame, product: DataFrame,
                           seed: int, item_high_water: int = 0,
                           order_high_water: int = 0) -> DataFrame:
    """Order lines for synthetic orders (with their market's date).

    Draws depend on an order's number above ``order_high_water``, the mark
    that the orders were made with, so existing orders do not change them."""
    number = (F.col("order_id") - F.lit(order_high_water)).cast("bigint")
    dated = orders.join(market_day.select("market_id", "market_date"), "market_id")
    lines = dated.select(
        "order_id", "market_date",
        F.explode(F.sequence(F.lit(1), draw(seed, LINES_PER_ORDER[0], LINES_PER_ORDER[1],
                                            number, F.lit("lines")).cast("int"))).alias("line_no"))
    products = dense_index(product.select("product_id", "name", "current_price"), "product_id")
    count = products.count()
    lines = lines.withColumn("_idx", draw(seed, 0, count - 1, number, "line_no",
                                          F.lit("product")))
    summer = F.month("market_date").isin(*SUMMER_MONTHS) & \
        (F.col("name").contains(SUMMER_WORDS[0]) | F.col("name").contains(SUMMER_WORDS[1]))
    qty = draw(seed, UNITS_PER_LINE[0], UNITS_PER_LINE[1], number, "line_no", F.lit("qty")) + \
        F.when(summer, SUMMER_BOOST).otherwise(0)
    first_order = orders.agg(F.min("order_id")).first()[0] or 0
    item_no = (F.lit(item_high_water) + (F.col("order_id") - F.lit(first_order)) * LINE_SLOTS
               + F.col("line_no")).cast("bigint")
    return (lines.join(products, "_idx")
            .select(item_no.alias("item_no"), "order_id", "product_id",
                    F.col("current_price").alias("purchase_price"), qty.cast("int").alias("qty")))


def history_summary(market_day: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, lines and units created per market day."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"),
                                              F.sum("qty").alias("_units"))
    per_market = (orders.join(per_order, "order_id", "left").groupBy("market_id")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
                       F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units")))
    return (market_day.select("market_id").distinct().join(per_market, "market_id", "left")
            .select("market_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


# Reference SQL (DuckDB) with seed 42 and no existing orders, used by the
# tests: the same MD5 draws, shoppers and products numbered by id.

def _h(*parts: str) -> str:
    text = " || ':' || ".join(["'42'"] + [f"CAST({p} AS VARCHAR)" if not p.startswith("'") else p
                                          for p in parts])
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


SYNTHESIZE_ORDERS_SQL = f"""
WITH n AS (
  SELECT market_id, market_date,
         (CASE WHEN weather = 'Sunny' THEN 8 + {_h('market_id', "'orders'")} % 3
               ELSE 2 + {_h('market_id', "'orders'")} % 3 END)
         * (CASE WHEN COALESCE(is_event, false) THEN 2 ELSE 1 END) AS n
  FROM market_day),
o AS (SELECT market_id, market_date, unnest(range(1, n + 1)) AS order_no FROM n),
s AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS idx
      FROM (SELECT DISTINCT customer_id FROM shopper)),
c AS (SELECT COUNT(*) AS n FROM s)
SELECT CAST(__ORDER_BASE__ + (o.market_id - (SELECT min(market_id) FROM market_day)) * 32
            + o.order_no AS BIGINT) AS order_id,
       s.customer_id, o.market_id, o.market_date AS order_date, 'Completed' AS status
FROM o JOIN s ON s.idx = {_h('o.market_id', 'o.order_no', "'customer'")} % (SELECT n FROM c)"""
_ORDERS_TEMPLATE = SYNTHESIZE_ORDERS_SQL
SYNTHESIZE_ORDERS_SQL = _ORDERS_TEMPLATE.replace("__ORDER_BASE__", "0")

SYNTHESIZE_ORDER_ITEMS_SQL = f"""
WITH orders AS (__ORDERS__),
l AS (
  SELECT o.order_id, m.market_date,
         unnest(range(1, 2 + {_h('o.order_id', "'lines'")} % 5)) AS line_no
  FROM orders o JOIN market_day m USING (market_id)),
p AS (SELECT product_id, name, current_price,
             row_number() OVER (ORDER BY product_id) - 1 AS idx FROM product),
c AS (SELECT COUNT(*) AS n FROM p)
SELECT CAST((l.order_id - (SELECT min(order_id) FROM orders)) * 8 + l.line_no AS BIGINT) AS item_no,
       l.order_id, p.product_id, p.current_price AS purchase_price,
       CAST(1 + {_h('l.order_id', 'l.line_no', "'qty'")} % 3
            + CASE WHEN month(l.market_date) IN (6, 7, 8)
                        AND (contains(p.name, 'Berry') OR contains(p.name, 'Fruit')) THEN 2 ELSE 0 END
            AS INTEGER) AS qty
FROM l JOIN p ON p.idx = {_h('l.order_id', 'l.line_no', "'product'")} % (SELECT n FROM c)"""
_ITEMS_TEMPLATE = SYNTHESIZE_ORDER_ITEMS_SQL
SYNTHESIZE_ORDER_ITEMS_SQL = _ITEMS_TEMPLATE.replace("__ORDERS__", SYNTHESIZE_ORDERS_SQL)

SYNTHESIZE_ORDER_HISTORY_SQL = f"""
WITH orders AS ({SYNTHESIZE_ORDERS_SQL}),
items AS ({SYNTHESIZE_ORDER_ITEMS_SQL}),
per_order AS (SELECT order_id, COUNT(*) AS lines, SUM(qty) AS units FROM items GROUP BY 1),
per_market AS (
  SELECT o.market_id, COUNT(*) AS orders, SUM(p.lines) AS lines, SUM(p.units) AS units
  FROM orders o LEFT JOIN per_order p USING (order_id) GROUP BY 1)
SELECT m.market_id, CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(lines, 0) AS BIGINT) AS lines, CAST(COALESCE(units, 0) AS BIGINT) AS units
FROM (SELECT DISTINCT market_id FROM market_day) m LEFT JOIN per_market USING (market_id)"""
