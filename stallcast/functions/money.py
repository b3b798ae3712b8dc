"""Money columns: parsing typed prices and exact decimal rounding.

All arithmetic stays in integers or decimals, never doubles, so results are
exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest price the catalog accepts, in cents (decimal(8,2) holds 999999.99).
MAX_PRICE_CENTS = 99_999_999

# A plain decimal: optional sign, digits, at most one decimal point.
_PLAIN_DECIMAL = r"^([+-]?)([0-9]*)(\.([0-9]*))?\z"


def price_text_cents(text: Column) -> Column:
    """Cents of a price typed as text, rounded half away from zero.

    Surrounding blanks are ignored.  Returns NULL when the text is not a
    plain decimal, and -1 for any negative value or a value too large for a
    price, so callers only need ``1 <= cents <= MAX_PRICE_CENTS``.
    """
    t = F.regexp_replace(text, r"^ +| +$", "")
    sign = F.regexp_extract(t, _PLAIN_DECIMAL, 1)
    whole = F.regexp_replace(F.regexp_extract(t, _PLAIN_DECIMAL, 2), "^0+", "")
    frac = F.regexp_extract(t, _PLAIN_DECIMAL, 4)
    matched = t.rlike(_PLAIN_DECIMAL) & (F.length(F.regexp_replace(t, r"[^0-9]", "")) > 0)
    frac3 = F.rpad(frac, 3, "0")
    cents = (F.when(whole == "", F.lit(0)).otherwise(whole.cast("bigint")) * 100
             + F.substring(frac3, 1, 2).cast("bigint")
             + F.when(F.substring(frac3, 3, 1) >= "5", 1).otherwise(0))
    return (F.when(~matched | text.isNull(), F.lit(None).cast("bigint"))
            .when((sign == "-") | (F.length(whole) > 8), F.lit(-1).cast("bigint"))
            .otherwise(cents))


def valid_price_cents(cents: Column) -> Column:
    return cents.isNotNull() & (cents >= 1) & (cents <= MAX_PRICE_CENTS)


def cents_to_money(cents: Column) -> Column:
    """bigint cents -> decimal(8,2)."""
    return (cents.cast("decimal(10,0)") / F.lit(100)).cast("decimal(8,2)")


def average_half_away(total: Column, count: Column) -> Column:
    """``total / count`` for a money total, rounded half away from zero to
    cents, computed exactly in integer cents."""
    cents = (total * 100).cast("decimal(38,0)")
    mag = F.abs(cents)
    n = count.cast("decimal(20,0)")
    r = F.pmod(mag, n)
    # (mag - r) is a multiple of n, so this decimal division is exact.
    q = ((mag - r) / n).cast("decimal(38,0)")
    rounded = q + F.when(r * 2 >= n, 1).otherwise(0)
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(29,0)") / F.lit(100)).cast("decimal(29,2)")
