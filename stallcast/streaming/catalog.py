"""Catalog changes applied continuously as they arrive.

Every micro-batch appends its distinct changes to a change log (one folder
per batch id, written once even on replay) and recomputes only the products
it touches: those that its updates and deletes name and those that it adds.
Each is derived from its first row and its full change history, so a late
change still takes its place by seq, and products that the stream added can
be changed like any others.  A complete product snapshot is written under the
batch id.  New ids are ``base + seq`` with a base fixed when the stream
first starts, so replays and restarts give the same ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import offset_ids
from ..plans.changes import id_high_water
from ..operators import changes as ch
from ..session import new_run_dir
from ..sources.tables import Tables
from .sources import (batch_ids, batch_path, fixed_base, run_available, table_stream,
                      write_once)

SEQ_FLOOR = 1


def start_catalog_stream(spark: SparkSession, root: str, changes_path: str, out_dir: str,
                         max_files_per_trigger: int | None = None):
    t = Tables(spark, root)
    base = fixed_base(spark, os.path.join(out_dir, "id_base"), lambda: id_high_water(t))
    log_dir = os.path.join(out_dir, "change_log")
    snap_dir = os.path.join(out_dir, "product")
    rejected_dir = os.path.join(out_dir, "rejected")
    original = ch.with_added_seq(t.product.select("product_id", "vendor_id", "name", "current_price"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(ch.parse_changes(batch), batch_path(log_dir, batch_id))
        parsed = spark.read.parquet(batch_path(log_dir, batch_id))
        log = spark.read.parquet(log_dir).where(F.col("batch_id") <= batch_id).drop("batch_id")
        # An add concerns the product that gets its id.
        concerns = F.when(F.col("op") == "add", offset_ids("seq", SEQ_FLOOR, base)).otherwise(
            F.col("product_id"))
        touched = parsed.select(concerns.alias("product_id")).where("product_id IS NOT NULL").distinct()
        history = (log.withColumn("_id", concerns)
                   .join(touched.withColumnRenamed("product_id", "_id"), "_id", "left_semi")
                   .drop("_id").distinct())
        added = ch.accepted_adds(ch.add_requests(history, t.merchant), base, SEQ_FLOOR)
        first = original.join(touched, "product_id", "left_semi").unionByName(
            added.withColumnRenamed("seq", "added_seq"))
        changes = history.where("op <> 'add'")
        recomputed = ch.apply_changes(changes, first, t.merchant, t.order_line, base, SEQ_FLOOR)
        before = [b for b in batch_ids(spark, snap_dir) if b < batch_id]
        previous = spark.read.parquet(batch_path(snap_dir, before[-1])) if before else original
        write_once(previous.join(touched, "product_id", "left_anti").unionByName(recomputed),
                   batch_path(snap_dir, batch_id))
        decided = history.unionByName(parsed).distinct()
        outcomes = ch.change_outcomes(decided, first, t.merchant, t.order_line)
        write_once(outcomes.join(parsed.select("seq"), "seq", "left_semi")
                   .where(F.col("outcome") == "rejected"), batch_path(rejected_dir, batch_id))

    stream = table_stream(spark, changes_path, "catalog_change", max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .trigger(availableNow=True).start())


def current_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The product snapshot of the latest batch."""
    snap_dir = os.path.join(out_dir, "product")
    return spark.read.parquet(batch_path(snap_dir, batch_ids(spark, snap_dir)[-1])).select(
        "product_id", "vendor_id", "name", "current_price", "added_seq")


def catalog_change_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                          changes_path: str | None = None) -> DataFrame:
    """Apply every change available now as a stream and return the current
    product table.  Restarting with the same ``out_dir`` resumes."""
    out_dir = out_dir or new_run_dir(spark, "catalog-stream")
    changes_path = changes_path or os.path.join(root, "catalog_change.parquet")
    run_available(start_catalog_stream(spark, root, changes_path, out_dir))
    return current_catalog(spark, out_dir)
