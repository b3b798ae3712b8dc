"""Catalog search: case-insensitive ``%term%`` patterns on product and vendor
names.

Each distinct term is a LIKE pattern (``%`` any run, ``_`` one character,
backslash escapes), matched on lower-cased names.  Pairing every term with
every product does not scale, so terms are split three ways:

* terms with a literal run of at least three characters are *selective*.
  Every match contains that run, hence each of its trigrams; the term is
  joined (equi-join) only to the products containing its catalog-rarest
  trigram, and the pattern is then checked on those candidates.
* terms whose longest literal run has one or two characters use the
  catalog's unigrams or bigrams the same way;
* terms made only of wildcards (or empty) match nearly every product, so
  their pairs are the answer itself: they are counted, broadcast, and
  checked against every product.

The catalog's grams can be kept in a stored index.  Changes of the catalog add
the grams of new and renamed products to it; what it still holds of old names
only gives candidates that the pattern check turns down.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small, splittable
from ..functions.text import contains_pattern

MIN_FRAGMENT = 3


def required_fragment(term: Column) -> Column:
    """The longest literal run of a term (escapes resolved): a substring that
    every match must contain.  Runs are maximal stretches of escaped or
    ordinary characters between unescaped ``%`` and ``_``; a run containing
    sigma, whose lower-case form depends on its neighbours, is not used."""
    runs = F.regexp_extract_all(term, F.lit(r"(?s)((?:\\.|[^%_\\])+)"), 1)
    plain = F.transform(runs, lambda r: F.regexp_replace(r, r"(?s)\\(.)", "$1"))
    longest = F.aggregate(plain, F.lit(""),
                          lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    return F.when(longest.rlike("[Σσς]"), F.lit("")).otherwise(longest)


def catalog_with_vendor(product: DataFrame, merchant: DataFrame) -> DataFrame:
    vendors = merchant.select("vendor_id", F.col("name").alias("vendor"))
    return product.join(vendors, "vendor_id").select(
        "product_id", "name", "current_price", "vendor")


def _grams(col: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters (none when shorter)."""
    n = F.length(col)
    return F.when(n >= size, F.array_distinct(F.transform(
        F.sequence(F.lit(1), n - size + 1), lambda i: F.substr(col, i, F.lit(size))))) \
        .otherwise(F.array().cast("array<string>"))


def catalog_grams(catalog: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Rows (product_id, size, gram): the distinct grams of each product's
    name and vendor in lower case."""
    lname, lvendor = F.lower("name"), F.lower("vendor")
    return reduce(DataFrame.unionByName, [
        catalog.select("product_id", F.lit(size).alias("size"), F.explode(
            F.array_union(_grams(lname, size), _grams(lvendor, size))).alias("gram")) for size in sizes])


def unindexed_products(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """What an index lacks: for each product that is new or has another name or
    vendor, its grams of all sizes, and a row of size 0 that stands for the
    names indexed."""
    names = F.sha2(F.concat_ws("\n", F.octet_length("name"), "name", "vendor"), 256)
    known = index.where(F.col("size") == 0).select("product_id", F.col("gram").alias("_names"))
    new = catalog.select("product_id", "name", "vendor", names.alias("_names")).join(
        known, ["product_id", "_names"], "left_anti")
    return catalog_grams(new, range(1, MIN_FRAGMENT + 1)).unionByName(
        new.select("product_id", F.lit(0).alias("size"), F.col("_names").alias("gram")))


def match_terms(terms: DataFrame, catalog: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(term, product_id) for every product whose name or vendor matches.

    ``terms`` holds distinct ``term`` values; ``catalog`` product_id, name,
    vendor (and any other columns, carried through).  ``index`` holds the grams
    of all its products, and maybe older ones; without it they are computed.
    """
    terms = (terms.where(F.col("term").isNotNull())
             .withColumn("_frag", F.lower(required_fragment(F.col("term"))))
             .withColumn("_pattern", contains_pattern(F.col("term")))
             .withColumn("_size", F.least(F.length("_frag"), F.lit(MIN_FRAGMENT))))
    selective = terms.where(F.col("_size") >= 1)
    wildcards = terms.where(F.col("_size") == 0)

    def hit(df: DataFrame) -> DataFrame:
        return df.where(F.ilike(F.col("name"), F.col("_pattern")) |
                        F.ilike(F.col("vendor"), F.col("_pattern")))

    # Only the gram sizes some term needs (at most three values).
    sizes = sorted(r[0] for r in selective.select("_size").distinct().collect())
    found = None
    if sizes:
        grams = catalog_grams(catalog, sizes) if index is None else index.where(F.col("size").isin(sizes))
        grams = grams.select("product_id", F.col("size").alias("_size"), F.col("gram").alias("_g"))
        freq = grams.groupBy("_size", "_g").agg(F.count(F.lit(1)).alias("_n"))
        term_grams = None
        for size in sizes:
            part = (selective.where(F.col("_size") == size)
                    .select("term", "_size", F.explode(_grams(F.col("_frag"), size)).alias("_g")))
            term_grams = part if term_grams is None else term_grams.unionByName(part)
        rarest = (term_grams.join(freq, ["_size", "_g"], "left")
                  .groupBy("term", "_size")
                  .agg(F.min_by("_g", F.coalesce(F.col("_n"), F.lit(0))).alias("_g")))
        pairs = rarest.join(grams, ["_size", "_g"]).select("term", "product_id")
        if index is not None:
            pairs = pairs.distinct()  # an old and a new name may share the gram
        candidates = (pairs.join(selective.select("term", "_pattern"), "term")
                      .join(catalog, "product_id"))
        found = hit(candidates)
    # Terms made only of wildcards match nearly every product: the pairs are
    # the answer itself.  They are few, counted and broadcast.
    wide = hit(catalog.crossJoin(broadcast_if_small(wildcards.select("term", "_pattern"))))
    cols = ["term"] + catalog.columns
    out = wide.select(*cols)
    return out if found is None else found.select(*cols).unionByName(out)


def search_products(search_log: DataFrame, product: DataFrame, merchant: DataFrame,
                    index: DataFrame | None = None) -> DataFrame:
    """Every distinct logged term with the catalog products it matches."""
    terms = search_log.select("term").distinct()
    return match_terms(terms, catalog_with_vendor(product, merchant), index).select(
        "term", "product_id", "name", "current_price", "vendor")


def search_hit_counts(search_log: DataFrame, product: DataFrame, merchant: DataFrame,
                      index: DataFrame | None = None) -> DataFrame:
    """Number of matching products for every logged search (0 if none)."""
    counts = (search_products(search_log, product, merchant, index)
              .groupBy("term").agg(F.count(F.lit(1)).alias("hits")))
    return (search_log.join(splittable(counts), "term", "left")
            .select("search_id", "session_id", "term",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")))


# Reference SQL (DuckDB), used by the tests: every term against every
# product with DuckDB's own LIKE, after the same escape rules.

SEARCH_PRODUCTS_SQL = r"""
WITH catalog AS (
  SELECT p.product_id, p.name, p.current_price, m.name AS vendor
  FROM product p JOIN merchant m ON p.vendor_id = m.vendor_id),
terms AS (
  SELECT DISTINCT term,
         '%' || regexp_replace(term, '(\\[%_\\])|\\(.)', '\1\2', 'gs') || '%' AS pattern
  FROM search_log WHERE term IS NOT NULL)
SELECT t.term, c.product_id, c.name, c.current_price, c.vendor
FROM terms t JOIN catalog c
  ON lower(c.name) LIKE lower(t.pattern) ESCAPE '\'
  OR lower(c.vendor) LIKE lower(t.pattern) ESCAPE '\'"""

SEARCH_HIT_COUNTS_SQL = f"""
WITH hits AS (SELECT term, COUNT(*) AS n FROM ({SEARCH_PRODUCTS_SQL}) GROUP BY term)
SELECT s.search_id, s.session_id, s.term, CAST(COALESCE(h.n, 0) AS BIGINT) AS hits
FROM search_log s LEFT JOIN hits h USING (term)"""
