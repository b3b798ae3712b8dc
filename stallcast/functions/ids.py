"""Positions and surrogate keys computed without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead, rows are
range-partitioned on the sort keys, sorted inside each partition, and
numbered by partition offset plus position within the partition (the
DataFrame form of ``zipWithIndex``).  Only one count per partition reaches
the driver.  The numbered rows are checkpointed first so that the counts
and the numbers come from the same materialized rows, even if an executor
is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _sort_columns(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: list, name: str = "position",
                  start: int = 1, partitions: int | None = None,
                  cast: str = "int") -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = _sort_columns(order)
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    ranged = (ranged
              .sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (ranged.groupBy("_part")
              .agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first"))
              .collect())
    offsets: dict[int, tuple[int, int]] = {}
    running = start
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = (running, row["first"])
        running += row["n"]
    if not offsets:
        return ranged.drop("_part", "_mono").withColumn(name, F.lit(None).cast(cast))
    # One row per partition: a size bounded by the partition count.
    base = spark.createDataFrame([(p, o - f) for p, (o, f) in offsets.items()],
                                 "_part int, _base bigint")
    numbered = (ranged.join(F.broadcast(base), "_part")
                .withColumn(name, (F.col("_base") + F.col("_mono")).cast(cast)))
    return numbered.drop("_part", "_mono", "_base")


def assign_ids(df: DataFrame, order: list, id_col: str, high_water: int) -> DataFrame:
    """Give each row a new ``bigint`` key above ``high_water``, increasing
    with ``order`` and dense within this batch."""
    return with_position(df, order, name=id_col, start=high_water + 1, cast="bigint")


def offset_ids(key: str | Column, key_floor: int, high_water: int) -> Column:
    """New keys from a unique integer key: ``high_water + key - key_floor + 1``.

    Unique and increasing with the key, with gaps, and stable when more rows
    of the same source arrive later.  No shuffle is needed.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (F.lit(high_water) + k - F.lit(key_floor) + F.lit(1)).cast("bigint")


def high_water_mark(*cols: tuple[DataFrame, str]) -> int:
    """Largest value of the given key columns (0 when all are empty), in one
    aggregation over their union."""
    if not cols:
        return 0
    keys = [frame.select(F.col(col).cast("bigint").alias("_k")) for frame, col in cols]
    union = keys[0]
    for other in keys[1:]:
        union = union.unionByName(other)
    value = union.agg(F.max("_k")).first()[0]
    return max(int(value), 0) if value is not None else 0
