"""Integrity jobs over the seven core tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..session import new_run_dir
from ..sources.schemas import CORE_TABLES
from ..sources.tables import Tables


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    # One DataFrame per table, listed once: every check below reads the same
    # files, which is one consistent snapshot of immutable Parquet tables.
    t = Tables(spark, root)
    return {name: t[name] for name in CORE_TABLES}


def row_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a not-null, length or positivity rule."""
    return quality.row_rule_violations(_core(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values (and shopper emails) held by more than one row."""
    return quality.duplicate_keys(_core(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key points to no parent row."""
    return quality.orphan_references(_core(spark, root))


def integrity_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count every violation per table and rule, writing the detail rows."""
    out_dir = out_dir or new_run_dir(spark, "audit")
    path = os.path.join(out_dir, "violations")
    quality.audit_details(_core(spark, root)).write.parquet(path)
    return quality.audit_counts(spark.read.parquet(path))
