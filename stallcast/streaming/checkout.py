"""Checkout run continuously: checkout requests stream in as web sessions
land, each is decided against the cart events logged so far, and each
request's order is written once.

Requests already decided (by an earlier batch, or by a replay of this one)
are skipped, so a request never produces two orders.  Order ids come from
the session id above the order high-water mark, as in the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checkout as co
from ..plans.common import order_id_mark
from ..session import new_run_dir
from ..sources.tables import Tables
from .sources import (batch_ids, batch_path, fixed_base, run_available, table_stream,
                      write_once)

SESSION_FLOOR = 1


def start_checkout_stream(spark: SparkSession, root: str, sessions_path: str, events_path: str,
                          out_dir: str, max_files_per_trigger: int | None = None):
    t = Tables(spark, root)
    outcome_dir = os.path.join(out_dir, "outcomes")
    lines_dir = os.path.join(out_dir, "order_lines")
    hwm = fixed_base(spark, os.path.join(out_dir, "id_base"), lambda: order_id_mark(t))

    def decide_batch(batch: DataFrame, batch_id: int) -> None:
        requests = co.checkout_requests(batch.distinct())
        if batch_ids(spark, outcome_dir):
            done = (spark.read.parquet(outcome_dir).where(F.col("batch_id") < batch_id)
                    .select("session_id"))
            requests = requests.join(done, "session_id", "left_anti")
        events = spark.read.schema(t.cart_event.schema).parquet(events_path)
        carts = co.request_carts(requests, events)
        outcomes, priced = co.decide(requests, carts, t.shopper, t.product, t.market_day)
        write_once(outcomes, batch_path(outcome_dir, batch_id))
        written = spark.read.parquet(batch_path(outcome_dir, batch_id))
        write_once(co.order_lines(written, priced, hwm, SESSION_FLOOR),
                   batch_path(lines_dir, batch_id))

    stream = table_stream(spark, sessions_path, "web_session", max_files_per_trigger)
    return (stream.writeStream.foreachBatch(decide_batch)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def checkout_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                    sessions_path: str | None = None, events_path: str | None = None) -> DataFrame:
    """Decide every checkout request available now, as a stream; return one
    outcome row per request."""
    out_dir = out_dir or new_run_dir(spark, "checkout-stream")
    sessions_path = sessions_path or os.path.join(root, "web_session.parquet")
    events_path = events_path or os.path.join(root, "cart_event.parquet")
    run_available(start_checkout_stream(spark, root, sessions_path, events_path, out_dir))
    return spark.read.parquet(os.path.join(out_dir, "outcomes")).drop("batch_id")
