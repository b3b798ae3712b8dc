"""Catalog views and lookups: the browsable catalog, vendor directory,
market calendar, unsold products, the next market for a date, and login
email resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.joins import broadcast_if_small, splittable
from ..functions.text import strip_unicode


def product_catalog(product: DataFrame, merchant: DataFrame) -> DataFrame:
    """Every product whose vendor exists, with the vendor's name; by name."""
    vendors = merchant.select("vendor_id", F.col("name").alias("vendor"))
    out = (product.join(vendors, "vendor_id")
           .select("product_id", "name", "current_price", "vendor"))
    return out.orderBy("name", "product_id")


def vendor_directory(merchant: DataFrame) -> DataFrame:
    """Every merchant with its profile, by name then id."""
    return merchant.select("vendor_id", "name", "profile_info").orderBy("name", "vendor_id")


def _keys(ids: DataFrame, column: str) -> DataFrame:
    return ids.select(column).where(F.col(column).isNotNull()).distinct()


def lookup_vendors(merchant: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """All columns of the merchants whose ids appear in ``vendor_ids``."""
    return merchant.join(_keys(vendor_ids, "vendor_id"), "vendor_id", "left_semi")


def vendor_products(product: DataFrame, vendor_ids: DataFrame) -> DataFrame:
    """The catalogs of the given vendors, numbered by name then product id."""
    by_name = Window.partitionBy("vendor_id").orderBy("name", "product_id")
    return (product.join(_keys(vendor_ids, "vendor_id"), "vendor_id", "left_semi")
            .select("vendor_id", F.row_number().over(by_name).alias("position"),
                    "product_id", "name", "current_price"))


def lookup_markets(market_day: DataFrame, market_ids: DataFrame) -> DataFrame:
    """Conditions of the given markets, past or future."""
    return market_day.join(_keys(market_ids, "market_id"), "market_id", "left_semi")


def lookup_prices(product: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Current prices of the given products; unknown ids give no row."""
    return (product.join(_keys(product_ids, "product_id"), "product_id", "left_semi")
            .select("product_id", "current_price"))


def upcoming_markets(market_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Market days on or after ``as_of`` with a 1-based position in date order."""
    upcoming = market_day.where(F.col("market_date") >= F.lit(as_of))
    # The calendar is fixed and small, so one ordered window is enough.
    pos = F.row_number().over(Window.orderBy("market_date", "market_id")).cast("int")
    return upcoming.select(pos.alias("position"), "market_id", "market_date", "location",
                           "weather", "is_event").orderBy("position")


def unsold_products(product: DataFrame, merchant: DataFrame, order_line: DataFrame) -> DataFrame:
    """Products that no order line mentions, with their vendor's name if any.

    The sold ids are de-duplicated first (map-side), so the hot product of
    the fact table costs one row per partition, not one per line.
    """
    sold = order_line.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    vendors = merchant.select("vendor_id", F.col("name").alias("vendor"))
    return (product.join(sold, "product_id", "left_anti")
            .join(vendors, "vendor_id", "left")
            .select("product_id", "vendor_id", "vendor", "name", "current_price"))


def next_market_by_day(market_day: DataFrame) -> DataFrame:
    """For each calendar day from the first to the last market date: the
    earliest market on or after it (lowest id on a shared date).

    The market calendar is small and fixed; this expands it to one row per
    day so that the as-of lookup becomes an equi-join.
    Columns: day, market_id, market_date.
    """
    firsts = market_day.groupBy("market_date").agg(F.min("market_id").alias("market_id"))
    # Over distinct market dates only (a calendar), never over facts.
    prev = F.lag("market_date").over(Window.orderBy("market_date"))
    spans = firsts.withColumn("_from", F.coalesce(F.date_add(prev, 1), F.col("market_date")))
    return spans.select(F.explode(F.sequence("_from", "market_date")).alias("day"),
                        "market_id", "market_date")


def next_market(requests: DataFrame, date_col: str, market_day: DataFrame) -> DataFrame:
    """Left as-of join: attach to each request the earliest market with
    market_date >= the request's date (NULLs when there is none)."""
    days = broadcast_if_small(next_market_by_day(market_day))
    # Days before the first market all map to it: clamp them to its date.
    first = market_day.agg(F.min("market_date")).first()[0]
    keyed = requests.withColumn("_day", F.greatest(F.col(date_col),
                                                   F.lit(first).cast("date")))
    return (keyed.join(days, keyed["_day"] == days["day"], "left")
            .drop("_day", "day"))


def next_market_per_session(web_session: DataFrame, market_day: DataFrame) -> DataFrame:
    """The market each checkout request's order would be for."""
    requests = (web_session.where(F.col("checkout_at").isNotNull())
                .select("session_id", utc_date(F.col("checkout_at")).alias("request_date")))
    return next_market(requests, "request_date", market_day).select(
        "session_id", "request_date", "market_id", "market_date")


def scoring_grid(product: DataFrame, market_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Every product paired with every market on or after ``as_of``.

    The output *is* the product x market grid.  The upcoming markets are a
    slice of a fixed calendar, counted before they are broadcast, so the
    grid is built by streaming the product table past them.
    """
    upcoming = market_day.where(F.col("market_date") >= F.lit(as_of))
    markets = broadcast_if_small(upcoming)
    return product.crossJoin(markets).select(
        "product_id", "vendor_id", "name", "current_price", "market_id",
        "market_date", "weather", "is_event", "location")


def match_login_emails(web_session: DataFrame, shopper: DataFrame) -> DataFrame:
    """Resolve each typed login email to the shopper with the lowest id whose
    lower-cased stored email equals the trimmed, lower-cased input."""
    typed = (web_session.where(F.col("login_email").isNotNull())
             .select("session_id", F.lower(strip_unicode(F.col("login_email"))).alias("email")))
    registered = (shopper.where(F.col("email").isNotNull())
                  .groupBy(F.lower("email").alias("email"))
                  .agg(F.min(F.struct("customer_id", "name")).alias("_best")))
    return (typed.join(splittable(registered), "email")
            .select("session_id", "email", F.col("_best.customer_id").alias("customer_id"),
                    F.col("_best.name").alias("name")))


# Reference SQL (DuckDB), used by the tests to check the plans above.

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.name, p.current_price, m.name AS vendor
FROM product p JOIN merchant m ON p.vendor_id = m.vendor_id"""

VENDOR_DIRECTORY_SQL = "SELECT vendor_id, name, profile_info FROM merchant"

UPCOMING_MARKETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY market_date, market_id) AS INTEGER) AS position,
       market_id, market_date, location, weather, is_event
FROM market_day WHERE market_date >= DATE '2026-07-01'"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.vendor_id, m.name AS vendor, p.name, p.current_price
FROM product p LEFT JOIN merchant m ON p.vendor_id = m.vendor_id
WHERE NOT EXISTS (SELECT 1 FROM order_line l WHERE l.product_id = p.product_id)"""

NEXT_MARKET_PER_SESSION_SQL = """
WITH r AS (
  SELECT session_id, CAST(checkout_at AT TIME ZONE 'UTC' AS DATE) AS request_date
  FROM web_session WHERE checkout_at IS NOT NULL),
nm AS (
  SELECT r.session_id, r.request_date, min(m.market_date) AS market_date
  FROM r LEFT JOIN market_day m ON m.market_date >= r.request_date
  GROUP BY 1, 2)
SELECT nm.session_id, nm.request_date,
       (SELECT min(m2.market_id) FROM market_day m2 WHERE m2.market_date = nm.market_date)
         AS market_id,
       nm.market_date
FROM nm"""

SCORING_GRID_SQL = """
SELECT p.product_id, p.vendor_id, p.name, p.current_price, m.market_id, m.market_date,
       m.weather, m.is_event, m.location
FROM product p CROSS JOIN market_day m WHERE m.market_date >= DATE '2026-07-01'"""

MATCH_LOGIN_EMAILS_SQL = r"""
WITH typed AS (
  SELECT session_id,
         lower(regexp_replace(login_email,
               '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS email
  FROM web_session WHERE login_email IS NOT NULL),
reg AS (
  SELECT lower(email) AS email, min(customer_id) AS customer_id
  FROM shopper WHERE email IS NOT NULL GROUP BY 1)
SELECT t.session_id, t.email, r.customer_id, s.name
FROM typed t JOIN reg r USING (email) JOIN shopper s ON s.customer_id = r.customer_id"""

VENDOR_PRODUCTS_SQL = """
SELECT vendor_id, CAST(ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY name, product_id) AS INT)
       AS position, product_id, name, current_price
FROM product WHERE vendor_id IN (SELECT vendor_id FROM attendance)"""

LOOKUP_PRICES_SQL = """
SELECT product_id, current_price FROM product
WHERE product_id IN (SELECT product_id FROM cart_event)"""

LOOKUP_MARKETS_SQL = """
SELECT market_id, market_date, weather, is_event, location FROM market_day
WHERE market_id IN (SELECT market_id FROM order_header)"""

LOOKUP_VENDORS_SQL = """
SELECT vendor_id, name, profile_info FROM merchant
WHERE vendor_id IN (SELECT vendor_id FROM catalog_change)"""
