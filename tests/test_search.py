"""Search terms match like a brute-force LIKE evaluation, wildcards,
escapes and case included."""

from __future__ import annotations

import re

from stallcast.operators.search import match_terms
from stallcast.plans.search import update_index

# Made-up catalog and terms for the test.
CATALOG = [
    (1, "Rye Loaf", "South Bakery"), (2, "Berry Box", "North Farm"),
    (3, "Strawberry Jam", "North Farm"), (4, "Jam% Special", "Odd & Co "),
    (5, "ye_st cake", "Yeast Works"), (6, "50% Off Honey", "Hive"),
    (7, "Ümlaut Brot", "Bäckerei"), (8, "abc\\", "Slash Stall"), (9, "PLAIN", "x"),
    (10, "r", "q"), (11, "Tab\tName", "Tabs"),
]
TERMS = ["", "r_e", "%", "\\r", "jam\\%", "ye_st", "50%", "_", "BERRY", "north", "berry box",
         "ümlaut", "abc\\", "\\\\", "__________", "zzz", "Jam", " ", "a%c", "\\_", "ber", "tab\tn",
         "r", "Ü", "ye", "5_%", "%%", "q", "__"]


def like_regex(term: str) -> re.Pattern:
    out, i = [".*"], 0
    closing_literal = False
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                out.append(re.escape(term[i + 1]))
                i += 2
                continue
            out.append(re.escape("%"))
            closing_literal = True
            i += 1
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    if not closing_literal:
        out.append(".*")
    return re.compile("".join(out), re.S)


def test_matches_brute_force(spark):
    catalog = spark.createDataFrame(CATALOG, "product_id long, name string, vendor string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    got = {(r["term"], r["product_id"]) for r in match_terms(terms, catalog).collect()}
    want = set()
    for term in TERMS:
        rx = like_regex(term.lower())
        for pid, name, vendor in CATALOG:
            if rx.fullmatch(name.lower()) or rx.fullmatch(vendor.lower()):
                want.add((term, pid))
    assert got == want
    assert ("", 1) in got and ("r_e", 1) in got and ("\\r", 1) in got and ("%", 1) in got
    assert ("jam\\%", 4) in got and ("jam\\%", 3) not in got


def test_stored_index_follows_the_catalog(spark, tmp_path):
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    renamed = [(1, "Rye Roll", "South Bakery"), (12, "New Berry", "Hive"), *CATALOG[3:]]  # 2 and 3 are gone
    written = []
    for rows in (CATALOG, renamed, renamed, CATALOG):
        catalog = spark.createDataFrame(rows, "product_id long, name string, vendor string")
        index = update_index(spark, catalog, str(tmp_path / "index"))
        written.append({(r.batch_id, r.product_id) for r in index.where("size = 0").collect()})
        assert sorted(match_terms(terms, catalog, index).collect()) == sorted(match_terms(terms, catalog).collect())
    first = {(0, product) for product, _, _ in CATALOG}
    assert written == [first] + [first | {(1, 1), (1, 12)}] * 3  # only changed products, each name once
