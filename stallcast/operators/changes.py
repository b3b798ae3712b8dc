"""Merchant catalog changes applied in bulk.

Changes apply one at a time in ``seq`` order, but each one touches a single
product: an ``add`` creates a fresh id, and ``update``/``delete`` name an
existing product id.  New ids lie above every id the changes mention, so the
fold splits into independent per-product histories, each decided by a few
aggregates instead of a sequential loop:

* a product is deleted by the first delete that names its owner while it is
  unsold (sold products are never deleted);
* an update applies when it names the owner, has a valid price and comes
  before that delete; the highest-seq applied update sets the price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import offset_ids
from ..functions.money import cents_to_money, price_text_cents, valid_price_cents

MAX_NAME_LENGTH = 100


def parse_changes(catalog_change: DataFrame) -> DataFrame:
    """Distinct change rows with ``cents`` and ``valid_price``."""
    cents = price_text_cents(F.col("price"))
    return (catalog_change.select("seq", "ts", "op", "vendor_id", "product_id", "name", "price")
            .distinct()
            .withColumn("cents", cents)
            .withColumn("valid_price", valid_price_cents(F.col("cents"))))


def add_requests(changes: DataFrame, merchant: DataFrame) -> DataFrame:
    """``add`` changes with ``reason`` (NULL when accepted): the first of
    unknown_vendor, bad_name, bad_price."""
    vendors = merchant.select(F.col("vendor_id").alias("_vid")).distinct().withColumn("_known", F.lit(True))
    adds = changes.where(F.col("op") == "add")
    adds = adds.join(vendors, adds["vendor_id"] == vendors["_vid"], "left").drop("_vid")
    reason = (F.when(F.col("_known").isNull(), "unknown_vendor")
              .when(F.col("name").isNull() | (F.length("name") > MAX_NAME_LENGTH), "bad_name")
              .when(~F.col("valid_price"), "bad_price"))
    return adds.withColumn("reason", reason).drop("_known")


def accepted_adds(adds: DataFrame, high_water: int, seq_floor: int) -> DataFrame:
    """New product rows for accepted adds; ids follow seq above ``high_water``."""
    return (adds.where(F.col("reason").isNull())
            .select("seq", offset_ids("seq", seq_floor, high_water).alias("product_id"),
                    "vendor_id", "name", cents_to_money(F.col("cents")).alias("current_price")))


def with_added_seq(product: DataFrame) -> DataFrame:
    """The products with ``added_seq``, NULL where no change added them."""
    if "added_seq" in product.columns:
        return product
    return product.withColumn("added_seq", F.lit(None).cast("bigint"))


def product_history(changes: DataFrame, product: DataFrame, order_line: DataFrame) -> DataFrame:
    """``update`` and ``delete`` changes decided per product.

    Columns: the change columns plus ``outcome`` and ``reason``.  Products
    with an ``added_seq`` exist only for the changes after it.
    """
    owners = with_added_seq(product).select("product_id", F.col("vendor_id").alias("_owner"),
                                            F.col("added_seq").alias("_since"))
    # Sold ids de-duplicated map-side; the hot product costs one row per task.
    sold = (order_line.select("product_id").where(F.col("product_id").isNotNull()).distinct()
            .withColumn("_sold", F.lit(True)))
    ud = (changes.where(F.col("op").isin("update", "delete"))
          .join(owners, "product_id", "left")
          .join(sold, "product_id", "left"))
    match = F.coalesce((F.col("_owner") == F.col("vendor_id"))
                       & (F.col("_since").isNull() | (F.col("seq") > F.col("_since"))), F.lit(False))
    sold_flag = F.coalesce(F.col("_sold"), F.lit(False))
    first_delete = (ud.where((F.col("op") == "delete") & match & ~sold_flag)
                    .groupBy("product_id").agg(F.min("seq").alias("_deleted_at")))
    ud = ud.join(first_delete, "product_id", "left")
    alive = F.col("_deleted_at").isNull() | (F.col("seq") < F.col("_deleted_at"))
    upd_outcome = (F.when(~F.col("valid_price"), "rejected")
                   .when(match & alive, "applied").otherwise("no_match"))
    del_outcome = (F.when(~match | ~(alive | (F.col("seq") == F.col("_deleted_at"))), "no_match")
                   .when(sold_flag, "rejected").otherwise("applied"))
    outcome = F.when(F.col("op") == "update", upd_outcome).otherwise(del_outcome)
    reason = (F.when((F.col("op") == "update") & ~F.col("valid_price"), "bad_price")
              .when((F.col("op") == "delete") & (del_outcome == "rejected"), "sold"))
    return ud.select(*changes.columns, outcome.alias("outcome"), reason.alias("reason"),
                     "_deleted_at")


def change_outcomes(changes: DataFrame, product: DataFrame, merchant: DataFrame,
                    order_line: DataFrame) -> DataFrame:
    """One row per distinct change: seq, op, outcome, reason."""
    adds = add_requests(changes, merchant).select(
        "seq", "op", F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"),
        "reason")
    ud = product_history(changes, product, order_line).select("seq", "op", "outcome", "reason")
    other = (changes.where(~F.col("op").isin("add", "update", "delete") | F.col("op").isNull())
             .select("seq", "op", F.lit("rejected").alias("outcome"),
                     F.lit("unknown_op").alias("reason")))
    return adds.unionByName(ud).unionByName(other)


def apply_changes(changes: DataFrame, product: DataFrame, merchant: DataFrame,
                  order_line: DataFrame, high_water: int, seq_floor: int) -> DataFrame:
    """The product table after all changes, with ``added_seq``."""
    hist = product_history(changes, product, order_line)
    deleted = (hist.where((F.col("op") == "delete") & (F.col("outcome") == "applied"))
               .select("product_id").distinct())
    last_price = (hist.where((F.col("op") == "update") & (F.col("outcome") == "applied"))
                  .groupBy("product_id").agg(F.max_by("cents", "seq").alias("_cents")))
    kept = (with_added_seq(product).join(deleted, "product_id", "left_anti")
            .join(last_price, "product_id", "left")
            .select("product_id", "vendor_id", "name",
                    F.coalesce(cents_to_money(F.col("_cents")), F.col("current_price"))
                    .alias("current_price"), "added_seq"))
    added = accepted_adds(add_requests(changes, merchant), high_water, seq_floor).select(
        "product_id", "vendor_id", "name", "current_price", F.col("seq").alias("added_seq"))
    return kept.unionByName(added)


def update_prices(changes: DataFrame, product: DataFrame) -> DataFrame:
    """Prices after valid updates whose product and vendor both match; other
    products unchanged.  ``updated`` tells whether any update applied."""
    ups = (changes.where((F.col("op") == "update") & F.col("valid_price"))
           .groupBy("product_id", "vendor_id").agg(F.max_by("cents", "seq").alias("_cents")))
    return (product.join(ups, ["product_id", "vendor_id"], "left")
            .select("product_id", "vendor_id", "name",
                    F.coalesce(cents_to_money(F.col("_cents")), F.col("current_price"))
                    .alias("current_price"),
                    F.col("_cents").isNotNull().alias("updated")))


def delete_products(changes: DataFrame, product: DataFrame, order_line: DataFrame) -> DataFrame:
    """Outcome of every delete request (deleted, sold or no_match) and the
    product table without the deleted rows."""
    deletes = changes.where(F.col("op") == "delete")
    hist = product_history(deletes, product, order_line)
    outcome = (F.when(F.col("outcome") == "applied", "deleted")
               .when(F.col("outcome") == "rejected", "sold").otherwise("no_match"))
    return hist.select("seq", "product_id", "vendor_id", outcome.alias("outcome"))


def remaining_products(product: DataFrame, delete_outcomes: DataFrame) -> DataFrame:
    gone = delete_outcomes.where(F.col("outcome") == "deleted").select("product_id").distinct()
    return product.join(gone, "product_id", "left_anti")


# Reference SQL (DuckDB), used by the tests.  Prices are checked as text and
# rounded with decimal arithmetic.

PARSED_CHANGES_SQL = r"""
parsed AS (
  SELECT DISTINCT seq, op, vendor_id, product_id, name, price,
         CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN round(CAST(trim(price, ' ') AS DECIMAL(38,10)), 2) END AS amount
  FROM catalog_change),
changes AS (
  SELECT *, COALESCE(amount > 0 AND amount <= 999999.99, false) AS valid_price FROM parsed)"""

UPDATE_PRICES_SQL = f"""
WITH {PARSED_CHANGES_SQL},
last AS (
  SELECT product_id, vendor_id, arg_max(amount, seq) AS amount
  FROM changes WHERE op = 'update' AND valid_price GROUP BY 1, 2)
SELECT p.product_id, p.vendor_id, p.name,
       CAST(COALESCE(l.amount, p.current_price) AS DECIMAL(8,2)) AS current_price,
       l.amount IS NOT NULL AS updated
FROM product p LEFT JOIN last l ON l.product_id = p.product_id AND l.vendor_id = p.vendor_id"""

CHANGE_HISTORY_SQL = f"""
{PARSED_CHANGES_SQL},
ud AS (
  SELECT c.*, COALESCE(p.vendor_id = c.vendor_id, false) AS matches,
         EXISTS (SELECT 1 FROM order_line l WHERE l.product_id = c.product_id) AS sold
  FROM changes c LEFT JOIN product p ON p.product_id = c.product_id
  WHERE c.op IN ('update', 'delete')),
gone AS (
  SELECT product_id, min(seq) AS deleted_at FROM ud
  WHERE op = 'delete' AND matches AND NOT sold GROUP BY 1),
decided AS (
  SELECT ud.*, g.deleted_at,
         CASE WHEN op = 'update' THEN
                CASE WHEN NOT valid_price THEN 'rejected'
                     WHEN matches AND (deleted_at IS NULL OR seq < deleted_at) THEN 'applied'
                     ELSE 'no_match' END
              ELSE
                CASE WHEN NOT matches OR seq > deleted_at THEN 'no_match'
                     WHEN sold THEN 'rejected' ELSE 'applied' END
         END AS outcome
  FROM ud LEFT JOIN gone g USING (product_id))"""

DELETE_PRODUCTS_SQL = f"""
WITH {CHANGE_HISTORY_SQL}
SELECT seq, product_id, vendor_id,
       CASE outcome WHEN 'applied' THEN 'deleted' WHEN 'rejected' THEN 'sold' ELSE 'no_match' END
         AS outcome
FROM decided WHERE op = 'delete'"""

CATALOG_CHANGE_OUTCOMES_SQL = f"""
WITH {CHANGE_HISTORY_SQL},
adds AS (
  SELECT seq, op,
         CASE WHEN vendor_id NOT IN (SELECT vendor_id FROM merchant) THEN 'unknown_vendor'
              WHEN name IS NULL OR length(name) > 100 THEN 'bad_name'
              WHEN NOT valid_price THEN 'bad_price' END AS reason
  FROM changes WHERE op = 'add')
SELECT seq, op, CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, reason
FROM adds
UNION ALL
SELECT seq, op, outcome,
       CASE WHEN op = 'update' AND outcome = 'rejected' THEN 'bad_price'
            WHEN op = 'delete' AND outcome = 'rejected' THEN 'sold' END
FROM decided"""

# New product ids: above every product id seen, increasing with seq.
_NEW_ID_SQL = """
  (SELECT GREATEST(COALESCE((SELECT max(product_id) FROM product), 0),
                   COALESCE((SELECT max(product_id) FROM order_line), 0),
                   COALESCE((SELECT max(product_id) FROM catalog_change), 0)))
  + seq - (SELECT min(seq) FROM catalog_change) + 1"""

ADD_PRODUCTS_SQL = f"""
WITH {PARSED_CHANGES_SQL}
SELECT seq, CAST({_NEW_ID_SQL} AS BIGINT) AS product_id, vendor_id, name,
       CAST(amount AS DECIMAL(8,2)) AS current_price
FROM changes
WHERE op = 'add' AND vendor_id IN (SELECT vendor_id FROM merchant)
  AND name IS NOT NULL AND length(name) <= 100 AND valid_price"""

APPLY_CATALOG_CHANGES_SQL = f"""
WITH {CHANGE_HISTORY_SQL},
deleted AS (SELECT DISTINCT product_id FROM decided WHERE op = 'delete' AND outcome = 'applied'),
priced AS (
  SELECT product_id, arg_max(amount, seq) AS amount FROM decided
  WHERE op = 'update' AND outcome = 'applied' GROUP BY 1)
SELECT p.product_id, p.vendor_id, p.name,
       CAST(COALESCE(u.amount, p.current_price) AS DECIMAL(8,2)) AS current_price,
       CAST(NULL AS BIGINT) AS added_seq
FROM product p LEFT JOIN priced u USING (product_id)
WHERE p.product_id NOT IN (SELECT product_id FROM deleted)
UNION ALL
SELECT product_id, vendor_id, name, current_price, seq AS added_seq
FROM ({ADD_PRODUCTS_SQL})"""

# The stream gives an added product the id (high-water mark + seq).
CATALOG_CHANGE_STREAM_SQL = APPLY_CATALOG_CHANGES_SQL.replace(
    "+ seq - (SELECT min(seq) FROM catalog_change) + 1", "+ seq")
