"""Order simulation jobs: seeded stand-in order history for all market days."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import synth
from ..session import new_run_dir
from ..sources.tables import Tables, materialize
from .common import item_no_mark, order_id_mark

DEFAULT_SEED = 42


def synthesize_orders(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded order headers for every market day."""
    t = Tables(spark, root)
    return synth.synthesize_orders(t.market_day, t.shopper, seed)


def synthesize_order_items(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded order lines for the synthetic orders of the same seed."""
    t = Tables(spark, root)
    orders = synth.synthesize_orders(t.market_day, t.shopper, seed)
    return synth.synthesize_order_items(orders, t.market_day, t.product, seed)


def synthesize_order_history(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                             out_dir: str | None = None) -> DataFrame:
    """Generate and write synthetic order and line tables whose ids lie
    above the existing ones; return orders, lines and units per market."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "order-history")
    order_hwm, item_hwm = order_id_mark(t), item_no_mark(t)
    orders = materialize(spark, synth.synthesize_orders(t.market_day, t.shopper, seed, order_hwm),
                         os.path.join(out_dir, "order_header.parquet"))
    items = materialize(spark, synth.synthesize_order_items(orders, t.market_day, t.product,
                                                            seed, item_hwm, order_hwm),
                        os.path.join(out_dir, "order_line.parquet"))
    return synth.history_summary(t.market_day, orders, items)
