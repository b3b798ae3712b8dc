"""Carts kept current as cart events stream in.

Every batch is logged by session.  The carts of the sessions that it touches
are folded again from all their events, exactly as the batch job folds them: a
late event takes its place by position (ts, event_id), and a repeat counts
once.  A batch emits only the products that its events touch; a product that
left the cart is emitted with a NULL quantity.  No watermark or timeout drops
events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.carts import cart_state
from ..session import new_run_dir
from .sources import KeyedLog, batch_path, run_available, table_stream, write_once

# Sessions in a block of the log.
BLOCK = 1 << 20
LINE = ["session_id", "product_id"]


def changed_lines(log: KeyedLog, batch_id: int) -> DataFrame:
    """Lines that a logged batch touches, with their quantity after it: those
    of its own events, and the whole cart of a session that it clears."""
    events = log.of(log.keys(batch_id), batch_id)
    new = events.where(F.col("batch_id") == batch_id)
    cleared = new.where("op = 'clear'").select("session_id").distinct()
    touched = new.where("op <> 'clear'").select(LINE).unionByName(
        events.where("op = 'add'").join(cleared, "session_id", "left_semi").select(LINE))
    carts = cart_state(events).select(*LINE, "qty")
    return (touched.where("product_id IS NOT NULL").select(*LINE, F.lit(None).cast("bigint").alias("qty"))
            .unionByName(carts.withColumn("_cart", F.lit(True)), allowMissingColumns=True)
            .groupBy(LINE).agg(F.max("qty").alias("qty"), F.count_if(F.col("_cart").isNull()).alias("_touched"))
            .where("_touched > 0").drop("_touched"))


def start_cart_stream(spark: SparkSession, events_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None):
    """Start the stream; changed cart lines land under ``out_dir/cart_updates``."""
    log = KeyedLog(spark, os.path.join(out_dir, "log"), "cart_event", "session_id", BLOCK)
    updates = os.path.join(out_dir, "cart_updates")

    def fold(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        write_once(changed_lines(log, batch_id), batch_path(updates, batch_id))

    return (table_stream(spark, events_path, "cart_event", max_files_per_trigger)
            .writeStream.foreachBatch(fold)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def current_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest emitted quantity of every cart line that is still there."""
    updates = spark.read.parquet(os.path.join(out_dir, "cart_updates"))
    return (updates.groupBy("session_id", "product_id")
            .agg(F.max_by("qty", "batch_id").alias("qty")).where(F.col("qty").isNotNull()))


def cart_state_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                      events_path: str | None = None) -> DataFrame:
    """Run the cart stream over every event available now and return the
    current carts.  Restarting with the same ``out_dir`` resumes from its
    checkpoint."""
    out_dir = out_dir or new_run_dir(spark, "cart-stream")
    events_path = events_path or os.path.join(root, "cart_event.parquet")
    run_available(start_cart_stream(spark, events_path, out_dir))
    return current_carts(spark, out_dir)
