"""Declared schemas of the shop's tables.

Money is ``decimal(8,2)``, keys are ``bigint`` and timestamps are UTC.  The
seven core tables carry the rules that the integrity checks enforce; the
other five are raw activity logs.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shopper": _schema(("customer_id", T.LongType()), ("name", T.StringType()),
                       ("email", T.StringType())),
    "merchant": _schema(("vendor_id", T.LongType()), ("name", T.StringType()),
                        ("profile_info", T.StringType())),
    "market_day": _schema(("market_id", T.LongType()), ("market_date", T.DateType()),
                          ("location", T.StringType()), ("weather", T.StringType()),
                          ("is_event", T.BooleanType())),
    "product": _schema(("product_id", T.LongType()), ("vendor_id", T.LongType()),
                       ("name", T.StringType()), ("current_price", MONEY)),
    "attendance": _schema(("vendor_id", T.LongType()), ("market_id", T.LongType())),
    "order_header": _schema(("order_id", T.LongType()), ("customer_id", T.LongType()),
                            ("market_id", T.LongType()), ("order_date", T.DateType()),
                            ("status", T.StringType())),
    "order_line": _schema(("item_no", T.LongType()), ("order_id", T.LongType()),
                          ("product_id", T.LongType()), ("purchase_price", MONEY),
                          ("qty", T.IntegerType())),
    "web_session": _schema(("session_id", T.LongType()), ("started_at", T.TimestampType()),
                           ("login_email", T.StringType()), ("customer_id", T.LongType()),
                           ("checkout_at", T.TimestampType())),
    "cart_event": _schema(("event_id", T.LongType()), ("ts", T.TimestampType()),
                          ("session_id", T.LongType()), ("op", T.StringType()),
                          ("product_id", T.LongType()), ("qty", T.IntegerType())),
    "catalog_change": _schema(("seq", T.LongType()), ("ts", T.TimestampType()),
                              ("op", T.StringType()), ("vendor_id", T.LongType()),
                              ("product_id", T.LongType()), ("name", T.StringType()),
                              ("price", T.StringType())),
    "order_feed": _schema(("load_id", T.LongType()), ("seq", T.LongType()),
                          ("kind", T.StringType()), ("customer_id", T.LongType()),
                          ("market_id", T.LongType()), ("order_date", T.DateType()),
                          ("status", T.StringType()), ("product_id", T.LongType()),
                          ("purchase_price", MONEY), ("qty", T.IntegerType())),
    "search_log": _schema(("search_id", T.LongType()), ("session_id", T.LongType()),
                          ("ts", T.TimestampType()), ("term", T.StringType())),
}

CORE_TABLES = ("shopper", "merchant", "market_day", "product", "attendance",
               "order_header", "order_line")

# Primary keys of the core tables; shopper email is a second unique key.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shopper": ("customer_id",),
    "merchant": ("vendor_id",),
    "market_day": ("market_id",),
    "product": ("product_id",),
    "attendance": ("vendor_id", "market_id"),
    "order_header": ("order_id",),
    "order_line": ("item_no", "order_id"),
}
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "shopper": (("customer_id",), ("email",)),
    "merchant": (("vendor_id",),),
    "market_day": (("market_id",),),
    "product": (("product_id",),),
    "attendance": (("vendor_id", "market_id"),),
    "order_header": (("order_id",),),
    "order_line": (("item_no", "order_id"),),
}

# Row rules of the core tables: columns that may not be NULL, maximum
# character lengths, and numeric columns that must be above zero.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "shopper": ("name", "email"),
    "merchant": ("name",),
    "market_day": ("market_date", "location"),
    "product": ("vendor_id", "name", "current_price"),
    "attendance": ("vendor_id", "market_id"),
    "order_header": ("customer_id", "market_id", "order_date"),
    "order_line": ("order_id", "product_id", "purchase_price", "qty"),
}
MAX_LENGTH: dict[str, tuple[tuple[str, int], ...]] = {
    "shopper": (("name", 100), ("email", 150)),
    "merchant": (("name", 100),),
    "market_day": (("location", 200), ("weather", 50)),
    "product": (("name", 100),),
    "attendance": (),
    "order_header": (("status", 30),),
    "order_line": (),
}
POSITIVE: dict[str, tuple[str, ...]] = {
    "shopper": (), "merchant": (), "market_day": (),
    "product": ("current_price",),
    "attendance": (),
    "order_header": (),
    "order_line": ("qty",),
}

# Foreign keys: (child table, column, parent table, parent key column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("product", "vendor_id", "merchant", "vendor_id"),
    ("attendance", "vendor_id", "merchant", "vendor_id"),
    ("attendance", "market_id", "market_day", "market_id"),
    ("order_header", "customer_id", "shopper", "customer_id"),
    ("order_header", "market_id", "market_day", "market_id"),
    ("order_line", "order_id", "order_header", "order_id"),
    ("order_line", "product_id", "product", "product_id"),
)

# Defaults filled only when a file omits the column entirely.
DEFAULTS: dict[str, dict[str, object]] = {
    "market_day": {"is_event": False},
    "order_header": {"status": "Pending"},
}

# Parents load before children so references can be checked.
LOAD_ORDER = ("merchant", "market_day", "shopper", "product", "attendance",
              "order_header", "order_line")
