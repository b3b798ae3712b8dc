"""Catalog changes and checkout requests replayed together in time order.

Entries take effect one at a time, but most do not depend on each other:
prices in force at a moment come from an as-of lookup, and a product can only
vanish through the first delete that names its owner.  Whether that delete
succeeds depends on earlier orders with the product, and these may depend on
deletes before them.  Such chains are settled in a few rounds over the carts
that hold a product with a delete request; everything else is decided at once.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.asof import carry_forward_max
from ..functions.money import cents_to_money

# Price lookups of one product run in one task per this many ticks, a day.
TICKS_PER_DAY = 2 * 86_400_000_000


def contested(deletes: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows (session_id, product_id, later): cart lines whose product has a
    delete request, and whether the checkout comes after it.  At equal times
    the delete comes first."""
    return (lines.join(deletes.select("product_id", "ts"), "product_id")
            .join(requests.select("session_id", "checkout_at"), "session_id")
            .select("session_id", "product_id", (F.col("checkout_at") >= F.col("ts")).alias("later")))


def deleted_products(deletes: DataFrame, links: DataFrame,
                     written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``deletes`` whose product no order keeps from deletion.

    A cart is refused if one of its products was deleted before; a delete
    fails if a cart that is not refused ordered its product before.  Each
    round settles what depends on entries settled by then, so the first
    result that repeats is the only consistent one."""
    deleted, before = deletes, None
    for number in itertools.count():
        refused = links.where("later").join(deleted, "product_id", "left_semi").select("session_id").distinct()
        kept = links.where("NOT later").join(refused, "session_id", "left_anti").select("product_id").distinct()
        deleted = written(deletes.join(kept, "product_id", "left_anti"), f"round-{number}")
        now = deleted.agg(F.count("*"), F.expr("bit_xor(xxhash64(product_id))")).first()
        if now == before:
            return deleted
        before = now


def lines_at_checkout(lines: DataFrame, requests: DataFrame, updates: DataFrame,
                      deleted: DataFrame) -> DataFrame:
    """Priced cart lines as the catalog was at their checkout: products deleted
    by then are unknown, and the last of ``updates`` (product_id, ts, seq,
    cents) by then sets the price."""
    def tick(ts: str) -> Column:
        return 2 * F.unix_micros(ts)

    prices = updates.groupBy("product_id", tick("ts").alias("tick")).agg(F.max_by("cents", "seq").alias("cents"))
    timed = lines.join(requests.select("session_id", (tick("checkout_at") + 1).alias("tick")), "session_id")
    both = timed.withColumn("set_at", F.lit(None).cast("bigint")).unionByName(
        prices.select("product_id", "tick", F.col("tick").alias("set_at")), allowMissingColumns=True)
    found = carry_forward_max(both, "product_id", "tick", "set_at", "since", TICKS_PER_DAY).where("set_at IS NULL")
    gone = deleted.select("product_id", tick("ts").alias("gone_at"))
    return (found.join(prices.select("product_id", F.col("tick").alias("since"), "cents"),
                       ["product_id", "since"], "left")
            .join(gone, "product_id", "left")
            .select("session_id", "product_id", "qty",
                    (F.col("_known_product") & (F.col("gone_at").isNull() | (F.col("gone_at") > F.col("tick"))))
                    .alias("_known_product"),
                    F.coalesce(cents_to_money(F.col("cents")), F.col("current_price")).alias("current_price")))
