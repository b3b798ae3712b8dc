"""Loading jobs: the core tables from raw files, and bulk order feeds."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, high_water_mark
from ..operators import loading
from ..session import new_run_dir
from ..sources.schemas import LOAD_ORDER, PRIMARY_KEYS
from ..sources.tables import Tables, materialize, path_exists, table_path, write_bucketed, write_marks
from .common import item_no_mark, order_id_mark


def load_market_tables(spark: SparkSession, raw_root: str, out_dir: str | None = None,
                       bucketed: bool = False) -> DataFrame:
    """Load the seven core tables from ``raw_root`` into ``out_dir``.

    Per table, parents first: typed read (a missing declared column fails,
    defaults fill omitted columns only), exact repeats collapse, distinct
    rows breaking a row rule, sharing a key or referencing a key absent
    from the parent's accepted rows are quarantined with every rule they
    break, and the rest are written as the accepted table.  Id high-water
    marks are recorded for later inserts.  With ``bucketed``, orders and their
    lines are stored in buckets by order, so reports join them without a
    shuffle.  Returns one row per table with rows_read, repeats, rejected and
    accepted.
    """
    out_dir = out_dir or new_run_dir(spark, "load")
    accepted: dict[str, DataFrame] = {}
    counts = []
    marks = []
    for table in LOAD_ORDER:
        raw = spark.read.parquet(table_path(raw_root, table))
        typed = loading.typed_read(raw, table)
        checked = materialize(spark, loading.validate_table(table, typed, accepted),
                              os.path.join(out_dir, "_checked", table))
        good = checked.where(F.size("rules") == 0).drop("_copies", "rules")
        bad = checked.where(F.size("rules") > 0).drop("_copies")
        if bucketed and table in ("order_header", "order_line"):
            accepted[table] = write_bucketed(good, os.path.join(out_dir, "accepted"), table, "order_id")
        else:
            accepted[table] = materialize(spark, good, os.path.join(out_dir, "accepted", f"{table}.parquet"))
        bad.write.parquet(os.path.join(out_dir, "quarantine", f"{table}.parquet"))
        key = PRIMARY_KEYS[table][0]
        # Counts and the id high-water mark of the accepted rows in one pass.
        row = checked.agg(F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("distinct"),
                          F.count_if(F.size("rules") > 0).alias("rejected"),
                          F.max(F.when(F.size("rules") == 0, F.col(key))).alias("top")).first()
        rows_read = int(row["rows_read"] or 0)
        distinct = int(row["distinct"] or 0)
        rejected = int(row["rejected"] or 0)
        counts.append((table, rows_read, rows_read - distinct, rejected, distinct - rejected))
        marks.append((table, key, int(row["top"] or 0)))
    write_marks(spark, os.path.join(out_dir, "accepted"), marks)
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, repeats bigint, rejected bigint, accepted bigint")


def loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The ``order_header``, ``order_line`` or ``rejected`` rows of completed
    feed loads.  Rows of a run that stopped before its ledger entry do not count."""
    runs = spark.read.parquet(os.path.join(out_dir, "loaded_loads")).select("run").distinct()
    return spark.read.parquet(os.path.join(out_dir, table)).join(runs, "run", "left_semi").drop("run")


def load_order_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the bulk order feed of ``root`` into the order tables under
    ``out_dir``.

    Records of each load are linked to their header by seq, validated, and
    accepted headers and lines are appended with new order ids and item
    numbers above the high-water marks of the existing order tables.
    Rejected records are written with their reason.  Every run writes below
    ``run=<id>`` folders of its own, and its ledger entry, written last, makes
    them count (see ``loaded``): a run that is interrupted can be repeated.
    Loads in the ledger are skipped, so loading a load again appends nothing.
    Returns the outcome of every record of this run.
    """
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "order-feed")
    ledger_path = os.path.join(out_dir, "loaded_loads")
    records = t.order_feed.distinct()
    if path_exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path).select("load_id")
        records = records.join(done, "load_id", "left_anti")
    linked = loading.link_feed(records)
    checked = materialize(spark, loading.validate_feed(linked, t.shopper, t.market_day, t.product),
                          os.path.join(out_dir, "_checked", uuid.uuid4().hex))

    order_hwm, item_hwm = order_id_mark(t), item_no_mark(t)
    if path_exists(spark, ledger_path):
        order_hwm = max(order_hwm, high_water_mark((loaded(spark, out_dir, "order_header"), "order_id")))
        item_hwm = max(item_hwm, high_water_mark((loaded(spark, out_dir, "order_line"), "item_no")))

    ok = checked.where(F.col("outcome") == "accepted")
    headers = assign_ids(ok.where(F.col("kind") == "header"), ["load_id", "seq"], "order_id", order_hwm)
    orders = headers.select("order_id", "customer_id", "market_id", "order_date", "status",
                            "load_id", F.col("seq").alias("header_seq"))
    lines = ok.where(F.col("kind") == "line").join(
        orders.select("load_id", "header_seq", "order_id"), ["load_id", "header_seq"])
    items = assign_ids(lines, ["load_id", "seq"], "item_no", item_hwm).select(
        "item_no", "order_id", "product_id", "purchase_price", "qty")
    run = f"run=r-{uuid.uuid4().hex}"
    orders.drop("load_id", "header_seq").write.parquet(os.path.join(out_dir, "order_header", run))
    items.write.parquet(os.path.join(out_dir, "order_line", run))
    checked.where(F.col("outcome") == "rejected").write.parquet(os.path.join(out_dir, "rejected", run))
    checked.select("load_id").distinct().write.parquet(os.path.join(ledger_path, run))
    return loading.feed_outcomes(checked)
