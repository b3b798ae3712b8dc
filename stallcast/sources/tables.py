"""Typed reads and snapshot writes of the shop's tables.

A table folder holds one Parquet file or directory per table, named
``<table>.parquet``.  Reads always apply the declared schema so that column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema, in buckets if it
    was written so."""
    path = table_path(root, name)
    if path_exists(spark, os.path.join(root, BUCKETS, name)):
        stored = spark.read.parquet(os.path.join(root, BUCKETS, name)).first()
        table = _bucketed_name(path)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({stored['key']}) "
                  f"INTO {stored['n']} BUCKETS LOCATION '{location}'")
        return spark.table(table)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


BUCKETS = "buckets"


def _bucketed_name(path: str) -> str:
    return f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"


def write_bucketed(df: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Write a new table in ``root`` in buckets by ``key``, as many as the
    session has shuffle partitions, and read it back.

    With the same number of shuffle partitions, later jobs join such tables by
    their key without a shuffle; with another number they shuffle as usual.
    """
    spark, path = df.sparkSession, table_path(root, name)
    if path_exists(spark, path):
        raise FileExistsError(path)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, key).write.bucketBy(n, key).option("path", path).saveAsTable(_bucketed_name(path)))
    spark.createDataFrame([(key, n)], "key string, n int").write.parquet(os.path.join(root, BUCKETS, name))
    return read_table(spark, root, name)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).product``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same folder with other rows for the given tables."""
        other = Tables(self.spark, self.root)
        other._cache = self._cache | tables
        return other


MARKS = "high_water_marks"


def stored_mark(t: Tables, key: str) -> int:
    """The highest id ever given out for ``key``, from the marks that jobs
    write beside their tables (0 without any).  It outlives deleted rows."""
    path = os.path.join(t.root, MARKS)
    if not path_exists(t.spark, path):
        return 0
    marks = t.spark.read.parquet(path).where(F.col("key_column") == key)
    return int(marks.agg(F.max("high_water")).first()[0] or 0)


def write_marks(spark: SparkSession, folder: str, marks: list[tuple[str, str, int]],
                mode: str = "errorifexists") -> None:
    """Record (table, key column, highest id) beside the tables in ``folder``."""
    spark.createDataFrame(marks, "table_name string, key_column string, high_water bigint") \
        .write.mode(mode).parquet(os.path.join(folder, MARKS))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and read it back: a lineage cut that
    survives executor loss, and a single consistent snapshot for later steps.
    An existing path is an error, never overwritten."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, name: str, rows: DataFrame, path: str,
               mode: str = "create") -> DataFrame:
    """Write ``rows`` as table ``name`` at ``path``.

    Rows are cast to the declared schema; columns with a default are filled
    only when ``rows`` lacks them entirely (an explicit NULL stays), and any
    other missing column is an error.  ``mode`` is ``create`` (the path must
    not exist) or ``append``.  Returns the table as written.
    """
    from ..operators.loading import typed_read

    if mode not in ("create", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    typed = typed_read(rows, name)
    typed.write.mode("errorifexists" if mode == "create" else "append").parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
