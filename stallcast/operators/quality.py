"""Integrity checks of the seven core tables.

Parquet has no constraints, so the schema's rules become data-quality jobs:
row rules (not NULL, maximum length, positive amounts), duplicate keys and
orphan references.  Each check is one scan plus at most one aggregation;
reference checks first find the *missing values* (distinct child values
that the parent lacks) and only then go back to the child rows, so a hot
foreign-key value is collapsed map-side instead of being shuffled row by
row, and the missing values are broadcast once their measured size is small.
Key checks do the same with the hashes of keys that occur twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import fits_broadcast
from ..session import new_run_dir
from ..sources.tables import materialize
from ..sources.schemas import (FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, POSITIVE,
                               PRIMARY_KEYS, UNIQUE_KEYS)


def row_key(table: str) -> Column:
    """A row's key as text: its first column, or the composite primary key
    joined by ``:`` (NULL parts render empty)."""
    cols = PRIMARY_KEYS[table]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws(":", *parts)


def row_rule_checks(table: str) -> list[tuple[str, Column]]:
    """(rule name, column that is true when the rule is broken)."""
    checks = [(f"{c}_not_null", F.col(c).isNull()) for c in NOT_NULL[table]]
    checks += [(f"{c}_too_long", F.coalesce(F.length(c) > n, F.lit(False)))
               for c, n in MAX_LENGTH[table]]
    checks += [(f"{c}_not_positive", F.coalesce(F.col(c) <= 0, F.lit(False)))
               for c in POSITIVE[table]]
    return checks


def broken_rules(table: str) -> Column:
    """Array of the row rules a row breaks (empty when it is clean)."""
    checks = row_rule_checks(table)
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in checks]))


def row_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, rule, row_key) breaking a row rule."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.explode(broken_rules(name)).alias("rule"),
                               row_key(name).alias("row_key")))
    return reduce(DataFrame.unionByName, parts).distinct()


def _has_key(key: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])


def repeated_key_rows(tables: dict[str, DataFrame]) -> list[tuple[str, tuple[str, ...], DataFrame]]:
    """(table, key, the rows whose key may be repeated) of every unique key.

    Hashes of the keys are counted first and those that occur twice written,
    in one job for all keys.  If they are few, they are sent to the rows, so
    only rows that share a hash are left to compare."""
    keys = [(name, key) for name in tables for key in UNIQUE_KEYS[name]]
    hashes = reduce(DataFrame.unionByName, [
        tables[name].where(_has_key(key)).groupBy(F.xxhash64(*key).alias("_hash"))
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(F.lit(i).alias("_key"), "_hash")
        for i, (name, key) in enumerate(keys)])
    spark = hashes.sparkSession
    hashes = materialize(spark, hashes, new_run_dir(spark, "repeated-keys"))
    small = fits_broadcast(hashes)
    found = []
    for i, (name, key) in enumerate(keys):
        rows = tables[name].where(_has_key(key))
        if small:
            repeated = hashes.where(F.col("_key") == i).select("_hash")
            rows = rows.join(F.broadcast(repeated), F.xxhash64(*key) == repeated["_hash"], "left_semi")
        found.append((name, key, rows))
    return found


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, with how many rows and how many
    distinct rows hold them.  Exact copies collapse in a first, map-side
    combined aggregation; NULL key values are not reported."""
    parts = []
    for name, key, rows in repeated_key_rows(tables):
        value = F.concat_ws(":", *[F.col(c).cast("string") for c in key])
        parts.append(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .groupBy(value.alias("key_value"))
                     .agg(F.sum("_copies").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"),
                             F.lit(",".join(key)).alias("key_columns"),
                             "key_value", "rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child values absent from the parent key column."""
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = parent.select(F.col(parent_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(keys, "_v", "left_anti")


def orphan_rows(tables: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """(child table, column, its rows without a parent) of every reference.

    The missing values of all references are written once, in one job, and
    sent to the child rows if they are few, so no child row is shuffled."""
    keys = [k for k in FOREIGN_KEYS if k[0] in tables and k[2] in tables]
    if not keys:
        return []
    missing = reduce(DataFrame.unionByName, [
        missing_values(tables[child], column, tables[parent], parent_key)
        .select(F.lit(i).alias("_key"), F.col("_v").cast("bigint").alias("_v"))
        for i, (child, column, parent, parent_key) in enumerate(keys)])
    spark = missing.sparkSession
    missing = materialize(spark, missing, new_run_dir(spark, "missing-references"))
    small = fits_broadcast(missing)
    found = []
    for i, (child, column, _, _) in enumerate(keys):
        values = missing.where(F.col("_key") == i).select("_v")
        rows = tables[child].join(F.broadcast(values) if small else values,
                                  tables[child][column] == values["_v"], "left_semi")
        found.append((child, column, rows))
    return found


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parts = []
    for child, column, rows in orphan_rows(tables):
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(column).alias("column"),
                                 row_key(child).alias("row_key"),
                                 F.col(column).cast("bigint").alias("missing_value")))
    return reduce(DataFrame.unionByName, parts).distinct()


def _row_hash(df: DataFrame) -> Column:
    """Hash of a whole row; the hash function skips NULLs, so their places
    are hashed too."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def audit_details(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation with table, rule, row key and a fingerprint of the
    offending row (so distinct rows can be counted)."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.explode(broken_rules(name)).alias("rule"),
                               row_key(name).alias("row_key"),
                               _row_hash(df).alias("row_hash")))
    dups = duplicate_keys(tables).select(
        "table_name", F.concat(F.lit("duplicate_"), F.regexp_replace("key_columns", ",", "_")).alias("rule"),
        F.col("key_value").alias("row_key"), F.lit(None).cast("bigint").alias("row_hash"))
    parts.append(dups)
    for child, column, rows in orphan_rows(tables):
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(f"orphan_{column}").alias("rule"),
                                 row_key(child).alias("row_key"), _row_hash(rows).alias("row_hash")))
    return reduce(DataFrame.unionByName, parts).distinct()


def audit_counts(details: DataFrame) -> DataFrame:
    """Violations per (table, rule): distinct offending rows, or distinct
    duplicated key values for key rules."""
    return (details.groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).alias("violations")))


# Reference SQL (DuckDB), generated from the declared rules and used by the
# tests.

def _key_text_sql(table: str) -> str:
    cols = PRIMARY_KEYS[table]
    if len(cols) == 1:
        return f"COALESCE(CAST({cols[0]} AS VARCHAR), '')"
    return "concat_ws(':', " + ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


def _row_rules_sql() -> str:
    parts = []
    for table in PRIMARY_KEYS:
        key = _key_text_sql(table)
        rules = [(f"{c}_not_null", f"{c} IS NULL") for c in NOT_NULL[table]]
        rules += [(f"{c}_too_long", f"length({c}) > {n}") for c, n in MAX_LENGTH[table]]
        rules += [(f"{c}_not_positive", f"{c} <= 0") for c in POSITIVE[table]]
        for rule, cond in rules:
            parts.append(f"SELECT DISTINCT '{table}' AS table_name, '{rule}' AS rule, "
                         f"{key} AS row_key FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_keys_sql() -> str:
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            value = ("CAST(" + key[0] + " AS VARCHAR)" if len(key) == 1 else
                     "concat_ws(':', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in key) + ")")
            present = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, {value} AS key_value, "
                f"CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows "
                f"FROM (SELECT *, COUNT(*) AS c FROM {table} GROUP BY ALL) WHERE {present} "
                f"GROUP BY ALL HAVING SUM(c) > 1")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        parts.append(
            f"SELECT DISTINCT '{child}' AS table_name, '{column}' AS \"column\", "
            f"{_key_text_sql(child)} AS row_key, {column} AS missing_value FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


ROW_RULE_VIOLATIONS_SQL = _row_rules_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
ORPHAN_REFERENCES_SQL = _orphans_sql()


def _audit_counts_sql() -> str:
    parts = []
    for table in PRIMARY_KEYS:
        rules = [(f"{c}_not_null", f"{c} IS NULL") for c in NOT_NULL[table]]
        rules += [(f"{c}_too_long", f"length({c}) > {n}") for c, n in MAX_LENGTH[table]]
        rules += [(f"{c}_not_positive", f"{c} <= 0") for c in POSITIVE[table]]
        for rule, cond in rules:
            parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, COUNT(*) AS violations "
                         f"FROM (SELECT DISTINCT * FROM {table} WHERE {cond}) HAVING COUNT(*) > 0")
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            present = " AND ".join(f"{c} IS NOT NULL" for c in key)
            cols = ", ".join(key)
            parts.append(f"SELECT '{table}', 'duplicate_{'_'.join(key)}', COUNT(*) FROM "
                         f"(SELECT {cols} FROM {table} WHERE {present} GROUP BY {cols} "
                         f"HAVING COUNT(*) > 1) HAVING COUNT(*) > 0")
    for child, column, parent, key in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', 'orphan_{column}', COUNT(*) FROM (SELECT DISTINCT * FROM {child} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN "
                     f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) HAVING COUNT(*) > 0")
    return "\nUNION ALL\n".join(parts)


INTEGRITY_AUDIT_SQL = _audit_counts_sql()
