"""Column helpers: price parsing, exact averages, positions, carry-forward."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F
from stallcast.functions.ids import with_position
from stallcast.functions.joins import dealt_by
from stallcast.functions.money import average_half_away, price_text_cents, valid_price_cents

PRICES = [
    ("1.005", 101), ("0.004", None), ("1000000", None), ("x", None), ("3,50", None),
    ("$5.00", None), ("", None), (None, None), (" 4.25 ", 425), ("-1.00", None), ("7.5", 750),
    ("999999.99", 99999999), ("999999.995", None), (".5", 50), ("+2", 200), ("12", 1200),
    ("0", None), ("2.999", 300), ("0.005", 1), ("00012.50", 1250), ("1.2.3", None), ("\t4.25", None),
]


def test_price_text(spark):
    df = spark.createDataFrame(PRICES, "price string, want bigint")
    cents = price_text_cents(F.col("price"))
    got = df.select("price", F.when(valid_price_cents(cents), cents).alias("cents"), "want").collect()
    for row in got:
        assert row["cents"] == row["want"], row


def test_average_half_away_is_exact(spark):
    # 10,000 lines of 1.01 and 10,001 of 1.00: the true mean is 1.0049997...
    total = decimal.Decimal("1.01") * 10000 + decimal.Decimal("1.00") * 10001
    df = spark.createDataFrame([(total, 20001), (decimal.Decimal("-0.05"), 2),
                                (decimal.Decimal("0.05"), 2), (decimal.Decimal("10.00"), 3)],
                               "total decimal(29,2), n bigint")
    got = [r[0] for r in df.select(average_half_away(F.col("total"), F.col("n"))).collect()]
    assert got == [decimal.Decimal("1.00"), decimal.Decimal("-0.03"), decimal.Decimal("0.03"),
                   decimal.Decimal("3.33")]


def test_with_position_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, id int")
    got = with_position(df, [F.desc("k"), "id"], partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r["position"], r["k"], r["id"]) for r in got) == \
        [(i + 1, k, ident) for i, (k, ident) in enumerate(want)]


def test_price_text_matches_python_decimal(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    def python_cents(text):
        if text is None:
            return None
        t = text.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
            return None
        value = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return int(value * 100) if decimal.Decimal(0) < value <= decimal.Decimal("999999.99") else None

    samples = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet="0123456789.+- x,", max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    samples += ["999999.994", "999999.995", "0.005", "0.0049", "+.5", "-.0", "007", "1."]
    df = spark.createDataFrame([(s,) for s in samples], "price string")
    cents = price_text_cents(F.col("price"))
    got = {r["price"]: r["cents"] for r in
           df.select("price", F.when(valid_price_cents(cents), cents).alias("cents")).collect()}
    for text in samples:
        assert got[text] == python_cents(text), text


def test_average_half_away_matches_python_decimal(spark):
    rng = random.Random(21)
    rows = [(decimal.Decimal(rng.randint(-10**9, 10**9)) / 100, rng.randint(1, 10**6)) for _ in range(2000)]
    rows += [(decimal.Decimal("0.05"), 10), (decimal.Decimal("-0.05"), 10), (decimal.Decimal("0.15"), 2)]
    df = spark.createDataFrame(rows, "total decimal(29,2), n bigint")
    got = [r[0] for r in df.select(average_half_away(F.col("total"), F.col("n"))).collect()]
    want = [(t / n).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) for t, n in rows]
    assert got == want


def test_positions_with_mostly_empty_partitions(spark):
    df = spark.createDataFrame([(i * 7 % 20, i) for i in range(20)], "k int, id int")
    got = sorted((r["position"], r["k"], r["id"]) for r in
                 with_position(df, ["k", "id"], partitions=50, start=5).collect())
    assert [p for p, _, _ in got] == list(range(5, 25))
    assert [k for _, k, _ in got] == sorted(k for k, _ in [(i * 7 % 20, i) for i in range(20)])
    empty = with_position(df.where("k < 0"), ["k"])
    assert empty.count() == 0 and "position" in empty.columns


def test_large_tables_are_dealt_into_bounded_partitions(spark):
    large = spark.range(4000).withColumn("k", F.col("id") % 1000)
    other = spark.range(1000).withColumnRenamed("id", "k")
    lines, headers = dealt_by("k", large, other, rows=4000, rows_per_task=100)
    assert lines.rdd.getNumPartitions() == headers.rdd.getNumPartitions() == 40
    assert max(r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()) < 300
    assert lines.join(headers, "k").count() == 4000
