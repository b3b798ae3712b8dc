"""Lines that recur across documents, by a tree of line templates.

As in log parsing, a line descends a tree of fixed depth: first by its number
of words, then by its leading words.  Words with digits are variable fields,
provided that enough of the line is constant: in table rows and in lines such as
"Born on 3 May 1901" the numbers are the content, so those recur only as they
are, and lines of numbers alone never do.
A leaf can hold several templates and ordinary lines besides.  What is constant
shows in how many different lines of the leaf have a word in its place: a
template's constants are in all its lines, its fields differ.  So the words of
a line that are shared most, ``LEAST_CONSTANT`` percent of it or more, are its
template.  Lines made of words that over half of the leaf's lines have belong
together even if each differs in another place.  Any other line is a template
of its own.

Templates that occur in ``LEAST_DOCUMENTS`` documents or more, long ones in
two, are dropped everywhere but in the document with the smallest id, so a text
that whole documents share survives once.  Lines are counted by hashes; the
text itself is only joined with the list of lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import read_corpus, small_side, words, written

LEADING_WORDS = 4
LEAST_DOCUMENTS = 3
# Lines of so many bytes, about fifty words, recur if two documents have them.
LONG_BYTES = 250
# Lines of fewer words count if their constant part has so many bytes and they
# are no single word, such as a heading, of a script with blanks.
LEAST_WORDS, LEAST_BYTES = 3, 9
# Share of a line's words that its template must keep, in percent, and the
# constant words that make words with digits variable.
LEAST_CONSTANT, LEAST_CONSTANT_WORDS = 80, 5
# Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line, leaf, masked, own, long): one per line; ``masked``
    has single blanks and variable fields as ``<*>``, ``own`` is its hash."""
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    fields = F.transform(words(F.col("value")), lambda w: F.when(w.rlike("[0-9]"), F.when(
        w.rlike(UNSPACED), F.regexp_replace(w, "[0-9]+", "<*>")).otherwise("<*>")).otherwise(w))
    # Most lines have neither digits nor irregular blanks and stay as they are.
    masked = F.when(F.col("value").rlike(r"[0-9\x09-\x0D]|\x20(?:\x20|$)|^\x20"),
                    F.array_join(fields, " ")).otherwise(F.col("value"))
    parts = split.select("doc_id", "line", "value", masked.alias("masked"))
    n_words = 1 + F.length("masked") - F.length(F.replace("masked", F.lit(" "), F.lit("")))
    constant = F.octet_length(F.replace("masked", F.lit("<*>"), F.lit("")))
    constant_words = n_words - (F.octet_length("masked") - constant) / len("<*>")
    # Text without blanks is measured in bytes.
    has_fields = F.contains("masked", F.lit("<*>"))
    variable = F.when(~has_fields, True).when(
        F.col("masked").rlike(UNSPACED), 100 * constant >= LEAST_CONSTANT * F.octet_length("masked")).otherwise(
        (constant_words >= LEAST_CONSTANT_WORDS) & (100 * constant_words >= LEAST_CONSTANT * n_words))
    parts = parts.where((~has_fields | (constant >= n_words)) & ((n_words >= LEAST_WORDS) | (constant >= LEAST_BYTES) & (
        (n_words > 1) | F.col("masked").rlike(UNSPACED)))).select(
        "doc_id", "line", n_words.alias("n_words"), variable.alias("variable"),
        F.when(variable, F.col("masked")).otherwise(F.col("value")).alias("masked"))
    return parts.select(
        "doc_id", "line", "masked", F.xxhash64("masked").alias("own"),
        F.when(F.col("variable"), F.xxhash64("n_words", F.substring_index("masked", " ", LEADING_WORDS)))
        .otherwise(F.xxhash64("masked")).alias("leaf"),
        (F.octet_length("masked") >= LONG_BYTES).alias("long"))


def _least_documents(long: Column) -> Column:
    return F.when(long, 2).otherwise(LEAST_DOCUMENTS)


def _shared_templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows (own, common) of the lines that can share a template with others."""
    busy = written(lines.groupBy("leaf").agg(
        F.count("*").alias("n"), F.min("own").alias("a"), F.max("own").alias("b"), F.max("long").alias("long"),
    ).where((F.col("n") >= _least_documents(F.col("long"))) & (F.col("a") != F.col("b"))).select("leaf"), "leaves")
    busy = small_side(busy, F.lit(64))
    # All lines of a leaf have its leading words; only the others are compared.
    parts = F.split("masked", " ")
    different = _lines(docs).join(busy, "leaf").select(
        "leaf", "own", F.size(parts).alias("size"), F.transform(
            F.slice(parts, LEADING_WORDS + 1, F.size(parts)), lambda w, i: F.xxhash64(w, i)).alias("places"))
    different = written(different.dropDuplicates(["leaf", "own"]), "leaf-lines")
    needed = F.ceil(F.col("size") * LEAST_CONSTANT / 100).cast("int") - LEADING_WORDS
    short = different.where(needed <= 0).select("own", F.col("leaf").alias("common"))
    placed = different.where(needed > 0).select("leaf", "own", "size", F.explode("places").alias("place"))
    lines_in = different.groupBy("leaf").agg(F.count("*").alias("n"))
    having = (placed.groupBy("leaf", "place").agg(F.count("*").alias("having")).where("having > 1")
              .join(lines_in, "leaf").select("leaf", "place", "having", (2 * F.col("having") > F.col("n")).alias("most")))
    shared = (placed.join(having, ["leaf", "place"]).groupBy("leaf", "own", "size")
              .agg(F.sort_array(F.collect_list(F.struct("having", "place")), asc=False).alias("shared"),
                   F.count_if("most").alias("kept")).where(F.size("shared") >= needed))
    least = F.element_at("shared", needed)["having"]
    constants = F.sort_array(F.transform(F.filter("shared", lambda s: s["having"] >= least), lambda s: s["place"]))
    return short.union(shared.select("own", F.when(F.col("kept") >= needed, F.col("leaf")).otherwise(
        F.xxhash64("leaf", constants))))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, lines): the numbers, from 0, of the lines to drop.

    Documents without such lines have no row.  A NULL or empty text has no
    lines, and documents with a NULL id are left alone.  Repeated rows with
    the same doc_id are one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = written(_lines(docs).drop("masked"), "lines")
    shared = written(_shared_templates(docs, lines), "templates")
    placed = lines.join(shared, "own", "left").select(
        "doc_id", "line", "long", F.coalesce("common", "own").alias("template"))
    placed = written(placed, "placed-lines")
    recurring = placed.groupBy("template", "doc_id").agg(F.max("long").alias("long")).groupBy(
        "template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("long").alias("long"))
    recurring = written(recurring.where(F.col("n") >= _least_documents(F.col("long"))).select(
        "template", "first"), "recurring")
    return placed.join(recurring, "template").where("doc_id <> first").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("lines"))


def _without(text: Column, lines: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, i))
    return F.array_join(kept, "\n")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without recurring lines; other columns are unchanged.
    A document may end up empty, but every row stays."""
    found = written(recurring_lines(docs), "lines-to-drop").select(
        F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    found = small_side(found, 64 + 8 * F.size("_lines"))
    text = F.when(found["_lines"].isNull(), docs["text"]).otherwise(
        _without(docs["text"], found["_lines"]))
    return docs.join(found, docs["doc_id"] == found["_id"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_recurring_lines(read_corpus(spark, folder, "documents")).select("doc_id", "text")
