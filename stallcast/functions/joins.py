"""Join helpers with explicit size checks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import new_run_dir
from ..sources.tables import materialize

# Largest side (bytes) that is ever broadcast on purpose.  Dimension tables
# that grow with the data are left to the planner's own size threshold and
# to adaptive execution instead.
BROADCAST_MAX_BYTES = 64 << 20

# Rows of a large table that a task compares or joins at once.
ROWS_PER_TASK = 1 << 19


def _row_bytes(df: DataFrame) -> Column:
    """Size of a row in a broadcast table, about 16 bytes a value and text."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    return sum(texts, F.lit(16 * (1 + len(df.columns))))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether the rows of ``df``, measured now, may go to every executor."""
    return (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` has at most
    ``max_bytes``; otherwise return it unchanged (shuffle join)."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def dealt_by(key: str, large: DataFrame, other: DataFrame, rows: int,
             rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Both tables shuffled by ``key``, ready to be joined by it.

    Adaptive execution merges small partitions until they have its target
    size, which compressed rows outgrow in memory many times over.  Where the
    ``rows`` of the large table would fill all cores, the number of partitions
    is therefore fixed: the session's, or more if a task got too many rows."""
    spark = large.sparkSession
    tasks = math.ceil(rows / rows_per_task)
    if tasks <= spark.sparkContext.defaultParallelism:
        return large.repartition(key), other.repartition(key)
    n = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return large.repartition(n, key), other.repartition(n, key)


def spread(df: DataFrame, key: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` shuffled by ``key``, so that each task gets about ``rows_per_task``
    of the ``rows`` that come of it; unchanged if one task can have them all."""
    tasks = math.ceil(rows / rows_per_task)
    return df if tasks <= 1 else df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key)


def splittable(df: DataFrame) -> DataFrame:
    """An aggregated join side, written once and read back.

    A join on the aggregation's own keys would reuse its partitioning, and
    then adaptive execution cannot split a hot key on the other side.  The
    written table is broadcast if its files are small, and else gets a
    shuffle of its own, which leaves the hot key free to be split."""
    return materialize(df.sparkSession, df, new_run_dir(df.sparkSession, "join-side"))
