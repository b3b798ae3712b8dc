"""Jobs that bring the shop's logs into its core tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import high_water_mark, with_position
from ..operators import changes as ch
from ..operators import checkout as co
from ..operators import replay
from ..session import new_run_dir
from ..sources.tables import Tables, materialize, path_exists, write_marks
from .changes import id_high_water
from .checkout import order_tables, write_orders
from .common import data_version
from .loading import load_order_feed, loaded
from .reports import write_reports


def replay_log(t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay the changes and checkout requests of ``t`` and write the results
    below ``out_dir``.  Returns outcomes, order rows and the new catalog."""
    spark = t.spark

    def written(df: DataFrame, name: str) -> DataFrame:
        return materialize(spark, df, os.path.join(out_dir, name))

    # Changes get their place in time as seq and keep their own as log_seq.
    parsed = ch.parse_changes(t.catalog_change).withColumnRenamed("seq", "log_seq")
    changes = written(with_position(parsed, ["ts", "log_seq"], "seq", cast="bigint"), "_changes")
    requests = written(co.checkout_requests(t.web_session), "_requests")
    priced = written(co.price_lines(co.request_carts(requests, t.cart_event), t.product), "_carts")

    # Deletes that work unless an earlier order of the log has the product.
    history = ch.product_history(changes, t.product, t.order_line)
    deletes = written(history.where("op = 'delete' AND outcome = 'applied'").select("product_id", "ts", "seq"),
                      "_deletes")
    able = co.judge(requests, priced, t.shopper, t.market_day).where("outcome = 'accepted'")
    links = replay.contested(deletes, priced.join(able, "session_id", "left_semi"), requests)
    deleted = replay.deleted_products(deletes, written(links, "_contested"),
                                      lambda df, name: written(df, f"_deleted-{name}"))

    # Products that an order kept count as sold, and later updates reach them.
    kept = deletes.join(deleted, "product_id", "left_anti").select("product_id")
    sold = written(t.order_line.select("product_id").union(kept).distinct(), "_sold")
    history = ch.product_history(changes, t.product, sold)
    updates = history.where("op = 'update' AND outcome = 'applied'").select("product_id", "ts", "seq", "cents")
    lines = written(replay.lines_at_checkout(priced, requests, written(updates, "_updates"), deleted), "_lines")
    outcomes = written(co.judge(requests, lines, t.shopper, t.market_day), "outcomes")
    order_rows = write_orders(t, outcomes, lines, out_dir)

    top = max(id_high_water(t), high_water_mark((t.cart_event, "product_id")))
    catalog = written(ch.apply_changes(changes, t.product, t.merchant, sold, top, 1).drop("added_seq"),
                      "product.parquet")
    results = ch.change_outcomes(changes, t.product, t.merchant, sold).where("outcome = 'rejected'")
    results.join(changes.select("seq", "log_seq"), "seq").select(
        F.col("log_seq").alias("seq"), "op", "reason").write.parquet(os.path.join(out_dir, "rejected_changes"))
    write_marks(spark, out_dir, [("product", "product_id", max(top, high_water_mark((catalog, "product_id"))))],
                mode="append")
    return outcomes, order_rows, catalog


def replay_shop_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay catalog changes and checkout requests in time order, so that
    every order pays the prices of its own moment; one outcome per request.

    Products ordered earlier in the replay cannot be deleted, and a product
    deleted by then is unknown to a checkout.  Writes the orders with their
    lines in one dataset, the new catalog, and what was rejected."""
    return replay_log(Tables(spark, root), out_dir or new_run_dir(spark, "replay"))[0]


def refresh_shop(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the order feed, replay changes and checkouts on top of it, and
    compute the sales reports over the updated tables.

    Every run writes the new ``order_header``, ``order_line`` and ``product``
    tables, the reports and all rejected records to a folder of its own; an
    entry in ``refreshes``, written last, makes it count.  While the tables of
    ``root`` stay the same, a repeated call returns the reports it has."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "refresh")
    version = data_version(*[t[name] for name in (
        "order_feed", "web_session", "cart_event", "catalog_change", "shopper", "merchant", "market_day",
        "product", "order_header", "order_line")])
    ledger = os.path.join(out_dir, "refreshes")
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).where(F.col("version") == version).first()
        if done:
            return spark.read.parquet(os.path.join(out_dir, done["run"], "reports")).select(*done["columns"])
    run = f"run-{uuid.uuid4().hex}"

    def place(name: str) -> str:
        return os.path.join(out_dir, run, name)

    load_order_feed(spark, root, place("feed"))
    fed = t.replaced(order_header=t.order_header.unionByName(loaded(spark, place("feed"), "order_header")),
                     order_line=t.order_line.unionByName(loaded(spark, place("feed"), "order_line")))
    _, order_rows, catalog = replay_log(fed, place("replay"))
    headers, lines = order_tables(order_rows)
    new = t.replaced(
        order_header=materialize(spark, fed.order_header.unionByName(headers), place("order_header.parquet")),
        order_line=materialize(spark, fed.order_line.unionByName(lines), place("order_line.parquet")),
        product=catalog)
    reports = write_reports(new, place(""))
    spark.createDataFrame([(version, run, reports.columns)], "version string, run string, columns array<string>") \
        .write.mode("append").parquet(ledger)
    return reports
