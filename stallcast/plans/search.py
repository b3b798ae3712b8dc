"""Catalog search jobs over the search log.

With an ``index_dir``, the jobs keep the catalog's grams there: the first run
writes them all, later runs only add those of products that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search
from ..sources.tables import Tables
from ..streaming.sources import batch_ids, batch_path, write_once

INDEX_SCHEMA = "product_id long, gram string, batch_id long, size int"


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The stored grams, empty before the first update."""
    if not batch_ids(spark, index_dir):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def update_index(spark: SparkSession, catalog: DataFrame, index_dir: str) -> DataFrame:
    """Bring the index up to the catalog (product_id, name, vendor) and return
    it.  Each update with changes is one new folder."""
    missing = search.unindexed_products(catalog, read_index(spark, index_dir))
    if not missing.isEmpty():
        version = max(batch_ids(spark, index_dir), default=-1) + 1
        by_gram = missing.repartitionByRange("size", "gram").sortWithinPartitions("size", "gram")
        write_once(by_gram, batch_path(index_dir, version), ["size"])
    return read_index(spark, index_dir)


def _index(spark: SparkSession, t: Tables, index_dir: str | None) -> DataFrame | None:
    return index_dir and update_index(spark, search.catalog_with_vendor(t.product, t.merchant), index_dir)


def search_products(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Every distinct logged term with the catalog products it matches."""
    t = Tables(spark, root)
    return search.search_products(t.search_log, t.product, t.merchant, _index(spark, t, index_dir))


def search_hit_counts(spark: SparkSession, root: str, index_dir: str | None = None) -> DataFrame:
    """Number of catalog products each logged search returned."""
    t = Tables(spark, root)
    return search.search_hit_counts(t.search_log, t.product, t.merchant, _index(spark, t, index_dir))
