"""Catalog, calendar, cart and login jobs over a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import carts, catalog
from ..sources.tables import Tables
from .common import FORECAST_AS_OF


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product of a known vendor with the vendor's name, by name."""
    t = Tables(spark, root)
    return catalog.product_catalog(t.product, t.merchant)


def vendor_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every merchant with its profile, by name."""
    return catalog.vendor_directory(Tables(spark, root).merchant)


def upcoming_markets(spark: SparkSession, root: str,
                     as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Market days on or after ``as_of`` in date order."""
    return catalog.upcoming_markets(Tables(spark, root).market_day, as_of)


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that have never been sold: the ones a delete may remove."""
    t = Tables(spark, root)
    return catalog.unsold_products(t.product, t.merchant, t.order_line)


def next_market_per_session(spark: SparkSession, root: str) -> DataFrame:
    """The market each checkout request's order would be for."""
    t = Tables(spark, root)
    return catalog.next_market_per_session(t.web_session, t.market_day)


def scoring_grid(spark: SparkSession, root: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Every product paired with every upcoming market: the rows to score."""
    t = Tables(spark, root)
    return catalog.scoring_grid(t.product, t.market_day, as_of)


def match_login_emails(spark: SparkSession, root: str) -> DataFrame:
    """The shopper each typed login email resolves to."""
    t = Tables(spark, root)
    return catalog.match_login_emails(t.web_session, t.shopper)


def cart_state(spark: SparkSession, root: str) -> DataFrame:
    """Every session's current cart, folded from the cart event log."""
    return carts.cart_state(Tables(spark, root).cart_event)


def priced_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cart page: current lines of known products at current prices."""
    t = Tables(spark, root)
    return carts.priced_cart_lines(carts.cart_state(t.cart_event), t.product, t.merchant)


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and value of every non-empty cart."""
    t = Tables(spark, root)
    return carts.cart_totals(carts.cart_state(t.cart_event), t.product, t.merchant)


def vendor_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog of every vendor that attends a market, as its dashboard
    lists it."""
    t = Tables(spark, root)
    return catalog.vendor_products(t.product, t.attendance)


def lookup_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current price of every known product in the cart log."""
    t = Tables(spark, root)
    return catalog.lookup_prices(t.product, t.cart_event)


def lookup_markets(spark: SparkSession, root: str) -> DataFrame:
    """Date, place and conditions of every market day that has orders."""
    t = Tables(spark, root)
    return catalog.lookup_markets(t.market_day, t.order_header).select(
        "market_id", "market_date", "weather", "is_event", "location")


def lookup_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Name and profile of every vendor that asked for a catalog change."""
    t = Tables(spark, root)
    return catalog.lookup_vendors(t.merchant, t.catalog_change).select(
        "vendor_id", "name", "profile_info")
