"""Bulk order feeds ingested continuously as files land.

A load's records may arrive in any order and across batches.  Every
micro-batch appends its records to a log, then re-links and re-validates
only the loads it touched, from all of their records so far, so a late
header re-links the lines after it.  Each batch writes, in its own folder,
the outcomes and order rows of the loads it re-decided; the current tables
take every load from the last batch that decided it, so nothing is ever
overwritten.  Order ids and item numbers come from registries that give
each header and line its id once, so replays and restarts never duplicate
an order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, high_water_mark
from ..operators import loading
from ..plans.common import item_no_mark, order_id_mark
from ..session import new_run_dir
from ..sources.tables import Tables
from .sources import batch_ids, batch_path, run_available, table_stream, write_once


def _registry(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    if not batch_ids(spark, folder):
        return spark.createDataFrame([], schema)
    return (spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
            .drop("batch_id"))


def start_feed_stream(spark: SparkSession, root: str, feed_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None):
    t = Tables(spark, root)
    log_dir = os.path.join(out_dir, "record_log")
    order_ids = os.path.join(out_dir, "order_ids")
    item_ids = os.path.join(out_dir, "item_ids")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.distinct(), batch_path(log_dir, batch_id))
        log = (spark.read.parquet(log_dir).where(F.col("batch_id") <= batch_id)
               .drop("batch_id").distinct())
        loads = batch.select("load_id").distinct()
        records = log.join(loads, "load_id", "left_semi")
        checked = loading.validate_feed(loading.link_feed(records), t.shopper, t.market_day,
                                        t.product)
        write_once(loading.feed_outcomes(checked), batch_path(os.path.join(out_dir, "outcomes"),
                                                              batch_id))
        checked = spark.read.parquet(batch_path(os.path.join(out_dir, "outcomes"), batch_id)) \
            .join(records, ["load_id", "seq", "kind"])
        ok = checked.where(F.col("outcome") == "accepted")

        known_orders = _registry(spark, order_ids, batch_id,
                                 "load_id bigint, header_seq bigint, order_id bigint")
        new_headers = (ok.where(F.col("kind") == "header")
                       .select("load_id", F.col("seq").alias("header_seq"))
                       .join(known_orders, ["load_id", "header_seq"], "left_anti"))
        hwm = max(order_id_mark(t), high_water_mark((known_orders, "order_id")))
        write_once(assign_ids(new_headers, ["load_id", "header_seq"], "order_id", hwm),
                   batch_path(order_ids, batch_id))
        all_orders = (spark.read.parquet(order_ids).where(F.col("batch_id") <= batch_id)
                      .drop("batch_id"))

        known_items = _registry(spark, item_ids, batch_id, "load_id bigint, seq bigint, item_no bigint")
        new_lines = (ok.where(F.col("kind") == "line").select("load_id", "seq")
                     .join(known_items, ["load_id", "seq"], "left_anti"))
        item_hwm = max(item_no_mark(t), high_water_mark((known_items, "item_no")))
        write_once(assign_ids(new_lines, ["load_id", "seq"], "item_no", item_hwm),
                   batch_path(item_ids, batch_id))
        all_items = (spark.read.parquet(item_ids).where(F.col("batch_id") <= batch_id)
                     .drop("batch_id"))

        headers = (ok.where(F.col("kind") == "header")
                   .withColumnRenamed("seq", "_hseq").drop("header_seq")
                   .join(all_orders.withColumnRenamed("header_seq", "_hseq"), ["load_id", "_hseq"])
                   .select("load_id", "order_id", "customer_id", "market_id", "order_date", "status"))
        lines = (ok.where(F.col("kind") == "line").join(all_items, ["load_id", "seq"])
                 .join(all_orders, ["load_id", "header_seq"])
                 .select("load_id", "item_no", "order_id", "product_id", "purchase_price", "qty"))
        write_once(headers, batch_path(os.path.join(out_dir, "order_header"), batch_id))
        write_once(lines, batch_path(os.path.join(out_dir, "order_line"), batch_id))

    stream = table_stream(spark, feed_path, "order_feed", max_files_per_trigger)
    return (stream.writeStream.foreachBatch(ingest)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def _latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last batch that re-decided each load."""
    outcomes = spark.read.parquet(os.path.join(out_dir, "outcomes"))
    return outcomes.groupBy("load_id").agg(F.max("batch_id").alias("batch_id"))


def _current(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    if not batch_ids(spark, path):
        return None
    return (spark.read.parquet(path).join(_latest(spark, out_dir), ["load_id", "batch_id"])
            .drop("batch_id"))


def feed_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return _current(spark, out_dir, "outcomes").select(
        "load_id", "seq", "kind", "header_seq", "outcome", "reason")


def feed_orders(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current order and line tables written by the stream."""
    headers = _current(spark, out_dir, "order_header").drop("load_id")
    lines = _current(spark, out_dir, "order_line").drop("load_id")
    return headers, lines


def order_feed_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                      feed_path: str | None = None) -> DataFrame:
    """Ingest every feed record available now as a stream and return the
    outcome of every record.  Restarting with the same ``out_dir`` resumes."""
    out_dir = out_dir or new_run_dir(spark, "feed-stream")
    feed_path = feed_path or os.path.join(root, "order_feed.parquet")
    run_available(start_feed_stream(spark, root, feed_path, out_dir))
    return feed_outcomes(spark, out_dir)
