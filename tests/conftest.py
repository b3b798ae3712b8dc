"""Shared fixtures: one local Spark session, and DuckDB over the same tables.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from stallcast.session import build_session

TABLES = ("shopper", "merchant", "market_day", "product", "attendance", "order_header",
          "order_line", "web_session", "cart_event", "catalog_change", "order_feed", "search_log")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stallcast-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="stallcast-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_dir("sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def split_floats(records) -> list[tuple[tuple, tuple]]:
    """Rows as (other values, float values), sorted by the other values, so
    floats computed by different algorithms can be compared with a tolerance."""
    out = []
    for r in records:
        values = tuple(r)
        floats = tuple(v for v in values if isinstance(v, float))
        rest = tuple(normalize(v) for v in values if not isinstance(v, float))
        out.append((rest, floats))
    return sorted(out, key=lambda p: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in p[0]))
