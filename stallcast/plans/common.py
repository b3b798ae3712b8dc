"""Shared settings of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import high_water_mark
from ..sources.tables import Tables, stored_mark

# The as-of date of the standard forecast and calendar runs: markets before
# it are history, markets on or after it are upcoming.
FORECAST_AS_OF = dt.date(2026, 7, 1)


def data_version(*frames: DataFrame) -> str:
    """A short fingerprint of the files behind the given tables: their names,
    sizes and modification times, combined on the executors."""
    parts = []
    for df in frames:
        files = df.select("_metadata.file_path", "_metadata.file_size",
                          "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.expr(
            "bit_xor(xxhash64(file_path, file_size, file_modification_time))").alias("h")))
    hashes = [p.first()["h"] or 0 for p in parts]
    return format(hash(tuple(hashes)) & (1 << 64) - 1, "016x")


def order_id_mark(t: Tables) -> int:
    """Highest order id in use or ever given out, orphan lines included."""
    return max(high_water_mark((t.order_header, "order_id"), (t.order_line, "order_id")),
               stored_mark(t, "order_id"))


def item_no_mark(t: Tables) -> int:
    """Highest item number in use or ever given out."""
    return max(high_water_mark((t.order_line, "item_no")), stored_mark(t, "item_no"))
