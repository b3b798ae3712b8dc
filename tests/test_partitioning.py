"""Results do not depend on how many shuffle partitions a run uses."""

from __future__ import annotations

from pyspark.sql import functions as F
from stallcast.operators.catalog import match_login_emails
from stallcast.plans import catalog, loading, reports

from .conftest import data_dir


def _run(spark, partitions: int, job, *args):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        return sorted(map(tuple, job(spark, *args).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_positions_and_folds_ignore_partitioning(spark):
    root = data_dir("sf0.001")
    for job in (reports.best_sellers_ranked, reports.vendor_leaderboard, catalog.cart_state,
                catalog.next_market_per_session):
        assert _run(spark, 3, job, root) == _run(spark, 13, job, root), job.__name__


def test_feed_ids_ignore_partitioning(spark, tmp_path):
    root = data_dir("sf0.001")
    a = _run(spark, 2, loading.load_order_feed, root, str(tmp_path / "a"))
    b = _run(spark, 9, loading.load_order_feed, root, str(tmp_path / "b"))
    assert a == b
    ids_a, ids_b = (sorted(map(tuple, loading.loaded(spark, str(tmp_path / run), "order_line").collect()))
                    for run in ("a", "b"))
    assert ids_a == ids_b


def _run_without_broadcasts(spark, job):
    """The rows and the executed plan of ``job()`` when no side is broadcast
    and small partitions already count as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = job()
        return found.collect(), found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_busy_login_email_is_split_over_tasks(spark):
    """Made-up sessions, half of them of one shopper."""
    sessions = spark.range(40000, numPartitions=16).select(
        F.col("id").alias("session_id"),
        F.when(F.col("id") % 2 == 0, "Hot@shop.example").otherwise(
            F.concat("id", F.lit("@shop.example"))).alias("login_email"))
    shoppers = sessions.where("session_id > 0").select(
        F.col("session_id").alias("customer_id"), F.lit("x").alias("name"),
        F.col("login_email").alias("email"))
    rows, plan = _run_without_broadcasts(spark, lambda: match_login_emails(sessions, shoppers))
    assert len(rows) == 40000
    assert {r["customer_id"] for r in rows if r["email"] == "hot@shop.example"} == {2}
    assert "skew=true" in plan
