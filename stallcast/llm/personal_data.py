"""Personal data: patterns, and terms that give it away.

Patterns find email addresses, IP addresses, card and phone numbers.  Terms in
a document with such an entity can disclose it even after it is masked.  How
strongly they do is estimated from co-occurrence in the whole corpus: of the
documents with a term, the share that hold the entity says how many bits of
uncertainty about the entity remain once the term is seen.  Terms that leave
almost none are removed, terms that leave little are generalised to their
kind: everywhere in the documents that hold the entity, and only there.

Entities in too few documents, and terms in too many for an entity, can leave
no such pair.  They are dropped before terms and entities of a document are
paired.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallcast.llm.common import let, read_corpus, small_side, written

# Characters on either side of an entity that are its surroundings.
NEAR = 80
# A term needs this many different documents with an entity as evidence.
LEAST_EVIDENCE = 3
# Bits of uncertainty about the entity that a term must leave.
REMOVE_BELOW, GENERALISE_BELOW = 0.5, 1.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """A pattern, a character that each match holds, and the check of a match.

    Patterns match what plain leftmost greedy search would, but cannot try a
    run of characters again from its middle, which keeps long runs cheap."""
    name: str
    pattern: str
    holds: str
    valid: Callable[[Column], Column]


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
                  r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda v: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         ".", lambda v: v.rlike(r"^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])([.]|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         "", lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "+", lambda v: F.length(_digits(v)).between(8, 15)),
)
# A word of three letters or more between blanks, without punctuation around it.
TERM = r"(?<=[\s(])\p{L}{3,}+(?=[),;.!?:]*\s)"

FOUND = "array<struct<start:int,end:int,value:string>>"


def _find(text: Column, pattern: str) -> Column:
    """All matches with their places in code points: matches and the text
    between them alternate, so their lengths add up to the places."""
    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        both = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("all"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + F.length(x["gap"])
            end = begin + F.length(x["value"])
            match = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["all"], F.array(match)).alias("all"))

        return F.when(F.size(found) == 0, F.array().cast(FOUND)).otherwise(
            F.aggregate(both, start, step, lambda done: done["all"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def base_spans(text: Column) -> Column:
    """Valid matches of all kinds, by kind and then place:
    array<struct<kind, start, end, value>>."""
    def of(kind: Kind) -> Column:
        found = F.when(F.contains(text, F.lit(kind.holds)), _find(text, kind.pattern))
        valid = F.filter(F.coalesce(found, F.array().cast(FOUND)), lambda m: kind.valid(m["value"]))
        return F.transform(valid, lambda m: F.struct(
            F.lit(kind.name).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
            m["value"].alias("value")))

    return F.concat(*map(of, KINDS))


def _terms(text: Column) -> Column:
    """The text's different terms in lower case."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(TERM), F.lit(0)))


def _entities(based: DataFrame) -> DataFrame:
    """The entities of each document: doc_id, entity, around (a hash of its
    surroundings), sketch (the least hash of the document's terms, which near
    copies mostly share)."""
    sketch = F.array_min(F.transform(_terms(F.col("text")), lambda t: F.xxhash64(t)))
    entity = based.where(F.size("spans") > 0).select("doc_id", "text", sketch.alias("sketch"), "spans").select(
        "doc_id", "text", "sketch", F.explode("spans").alias("s"))
    begin = F.greatest(F.col("s.start") - NEAR, F.lit(0))
    value = F.when(F.col("s.kind") == "email", F.lower("s.value")).otherwise(
        F.when(F.col("s.kind") == "ip", F.col("s.value")).otherwise(_digits(F.col("s.value"))))
    around = F.xxhash64(F.substring("text", begin + 1, F.col("s.end") + NEAR - begin))
    return (entity.select("doc_id", F.concat("s.kind", F.lit(":"), value).alias("entity"),
                          around.alias("around"), "sketch")
            .groupBy("doc_id", "entity").agg(F.min("around").alias("around"), F.min("sketch").alias("sketch")))


def _evidence() -> Column:
    """Different documents in a group: copies, which agree around the entity
    and in most terms, count once."""
    return F.greatest(F.count_distinct("around"), F.count_distinct("sketch"))


def disclosing_terms(docs: DataFrame, based: DataFrame) -> DataFrame:
    """Rows (doc_id, term, bits): terms of a document that leave at most
    ``GENERALISE_BELOW`` bits of uncertainty about an entity in it, with
    document counts over all docs."""
    held = written(_entities(based), "entity-documents")
    common = held.groupBy("entity").agg(_evidence().alias("evidence"), F.count("*").alias("holders")).where(
        F.col("evidence") >= LEAST_EVIDENCE).select("entity", "holders")
    common = written(common, "common-entities")
    held = held.join(small_side(common, F.octet_length("entity") + 64), "entity")
    terms = based.join(held.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.explode(_terms(F.col("text"))).alias("term")).distinct()
    terms = written(terms, "document-terms")
    wanted = written(terms.groupBy("term").count().where(F.col("count") >= LEAST_EVIDENCE).select("term"), "terms")
    present = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    counts = written(present.join(small_side(wanted, F.octet_length("term") + 64), "term")
                     .groupBy("term").agg(F.count("*").alias("n_docs")), "term-counts")
    # An entity's documents bound those that it shares with a term.
    rare = counts.where(F.col("n_docs") <= 2 ** GENERALISE_BELOW * (common.agg(F.max("holders")).first()[0] or 0))
    both = held.join(terms.join(small_side(rare, F.octet_length("term") + 64), "term"), "doc_id").where(
        F.col("n_docs") <= 2 ** GENERALISE_BELOW * F.col("holders"))
    bits = F.log2(F.max("n_docs") / F.count("*"))
    pairs = both.groupBy("entity", "term").agg(_evidence().alias("evidence"), bits.alias("bits")).where(
        (F.col("evidence") >= LEAST_EVIDENCE) & (F.col("bits") <= GENERALISE_BELOW))
    pairs = written(pairs.drop("evidence"), "term-pairs")
    return both.select("doc_id", "entity", "term").join(pairs, ["entity", "term"]).groupBy("doc_id", "term").agg(
        F.min("bits").alias("bits"))


def _places(based: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Every place of the disclosing terms: doc_id, start, end, bits."""
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))
    found = F.regexp_extract_all(padded, F.lit(TERM), F.lit(0))
    both = F.arrays_zip(F.slice(F.split(padded, TERM, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
    so_far = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("t.gap") + F.length("t.value")).over(so_far).cast("int") - 1
    return (based.join(disclosing.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .select("doc_id", F.posexplode(both).alias("pos", "t"))
            .select("doc_id", F.lower("t.value").alias("term"), (end - F.length("t.value")).alias("start"),
                    end.alias("end"))
            .join(disclosing, ["doc_id", "term"]).select("doc_id", "start", "end", "bits"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start,
    end, action) with places in code points, end exclusive.

    Kinds come in the order of ``KINDS``, then ``term``; within a kind spans
    are ordered by start.  The action is ``mask``, ``remove`` or
    ``generalise``.  A NULL text counts as empty.  Rows with equal doc_id are
    taken as copies of one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    based = texts.select("doc_id", "text", base_spans(F.col("text")).alias("spans"))
    # Only documents with an entity keep their text for the terms around it.
    based = written(based.select("doc_id", "spans", F.when(F.size("spans") > 0, F.col("text"))
                                 .alias("text")), "entities")
    disclosing = written(disclosing_terms(texts, based), "disclosing-terms")
    marks = (_places(based, disclosing)
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
                 "start", "end", F.when(F.col("bits") <= REMOVE_BELOW, "remove")
                 .otherwise("generalise").alias("action")))).alias("terms")))
    marks = written(marks, "marked-terms")
    base = F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lit("mask").alias("action")))
    terms = F.transform("terms", lambda t: F.struct(
        F.lit("term").alias("kind"), t["start"].alias("start"), t["end"].alias("end"),
        t["action"].alias("action")))
    return based.join(marks, "doc_id", "left").select(
        "doc_id", F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, terms)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with masked and generalised spans replaced by their kind in
    brackets and removed ones cut out; overlapping spans are replaced once."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["action"].alias("action"))))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        sign = F.when(s["action"] == "remove", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        parts = F.when(s["start"] < done["at"], done["parts"]).otherwise(
            F.concat(done["parts"], F.array(before, sign)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(ordered, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms masked, and all
    other columns as they were.  doc_id must be unique."""
    spans = find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    text = F.when(spans["_spans"].isNull(), docs["text"]).otherwise(masked(docs["text"], spans["_spans"]))
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_corpus(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count(k.name).alias(f"n_{k.name}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
