"""Reading corpora and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallcast.session import new_run_dir, ship_package

# White space between words: blank, tab, newline, vertical tab, form feed,
# carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read
    back: later steps neither recompute it nor lose it with an executor, and
    the planner knows its size."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Most bytes of a table that is sent to every executor.
BROADCAST_BYTES = 16 << 20


def small_side(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df`` marked for a broadcast if its measured size allows it; else as
    it is, so that a join shuffles both sides.  The rows are the same."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def map_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


# Bytes of text that a task holds in expanded form at once.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts whose texts (or byte strings)
    in ``column`` take about ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(int(np.searchsorted(ends, before + size, side="right")), at + 1)
        yield batch.slice(at, stop - at)
        at = stop


def words(text: Column) -> Column:
    """The words of a text (runs of characters other than ``BLANKS``)."""
    return F.array_remove(F.split(text, BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often a
    lambda inside ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)
