"""Plans with automatic broadcasts off, as over tables too large for them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stallcast.operators import sales
from stallcast.plans import forecast, quality, reports

from .conftest import data_dir


@pytest.fixture
def no_broadcasts(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "-1")
    spark.conf.set(names[1], "false")
    yield spark
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _shuffles_of(df, column: str) -> int:
    """Exchanges in the plan whose rows still carry ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "Exchange" in plan
    details = re.findall(r"\(\d+\) Exchange\n(?:Input \[\d+\]: )(.*)", formatted)
    return sum(bool(re.search(rf"\b{column}#", inputs)) for inputs in details)


@pytest.mark.parametrize("job", [reports.best_sellers, reports.revenue_by_weather, reports.vendor_leaderboard,
                                 forecast.demand_history])
def test_order_lines_are_shuffled_once(no_broadcasts, monkeypatch, job):
    # Ranks start from a checkpoint, which would hide the plan before it.
    monkeypatch.setattr(sales, "with_position", lambda df, order: df.withColumn("position", F.lit(1)))
    assert _shuffles_of(job(no_broadcasts, data_dir("sf0.001")), "item_no") == 1


def test_orphans_are_found_without_a_shuffle_of_child_rows(no_broadcasts):
    found = quality.orphan_references(no_broadcasts, data_dir("sf0.001"))
    assert _shuffles_of(found, "qty") == _shuffles_of(found, "item_no") == 0
    assert found.count() > 0
