"""Quality rules as a short-circuit cascade.

Rules reject documents by cheap statistics of their text.  On a sample, the
cascade measures how long each rule takes and how much it rejects, and then
runs the rules in the order of rejections per second.  A document that one
rule has rejected skips the statistics that only later rules need.  The order
changes the work, never the verdict: a document is kept if no rule rejects it.

Everything is DataFrame expressions within a row; nothing is shuffled.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import let, read_corpus, words

NO_SYMBOLS = r"[^#*$%&|<>]+"
NO_CAPITALS = r"\P{Lu}+"

# Rows on which cost and selectivity of the rules are measured.
SAMPLE_ROWS = 200
# Times that the sample is judged, so that the work outweighs a job's start.
REPEATS = 10

Statistics = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``condition`` holds for its statistics."""
    name: str
    condition: Callable[[Statistics], Column]


# A document needs this much text and may repeat itself this much.
BASE_RULES = (
    Rule("too_short", lambda of: of("n_words") < 50),
    Rule("repeats_itself", lambda of: 100 * of("n_repeat_words") > 50 * of("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda of: 10 * of("n_symbols") > of("n_words")),
    Rule("word_length", lambda of: (of("word_chars") < 2 * of("n_words"))
         | (of("word_chars") > 12 * of("n_words"))),
    Rule("repeated_lines", lambda of: 100 * of("n_dup_lines") > 40 * of("n_lines")),
    Rule("capitals", lambda of: 100 * of("n_capitals") > 40 * of("word_chars")),
)


def _shingle_hashes(ws: Column) -> Column:
    """64-bit hashes of all windows of three words."""
    return F.when(F.size(ws) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3),
        lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))


def _covered_by_repeats(hashes: Column) -> Column:
    """Words covered by a window that occurs twice or more: equal hashes are
    neighbours once sorted."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(ordered, lambda s: F.filter(
        s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.flatten(F.transform(
        starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        F.size(F.array_distinct(covered)))


def statistics(text: Column, ws: Column) -> Statistics:
    """Statistics by name, as expressions over a text and its words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of = {
        "n_words": lambda: F.size(ws),
        "word_chars": lambda: F.length(F.array_join(ws, "")),
        "n_symbols": lambda: F.length(F.regexp_replace(text, NO_SYMBOLS, "")),
        "n_capitals": lambda: F.length(F.regexp_replace(text, NO_CAPITALS, "")),
        "n_lines": lambda: F.size(lines),
        "n_dup_lines": lambda: let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": lambda: let(_shingle_hashes(ws), _covered_by_repeats),
    }
    return lambda name: of[name]().cast("long")


def _first_rejection(rules: Sequence[Rule], of: Statistics) -> Column:
    """The name of the first rule that rejects, or NULL.  Conditions behind
    it are not evaluated, nor are the statistics that only they use."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.condition(of), F.lit(rule.name))
    return verdict


def rule_order(docs: DataFrame, rules: Sequence[Rule] = RULES,
               sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, both measured on a sample of at
    most ``sample_rows`` documents; ties and empty tables keep the order."""
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(text).sample(0.5, seed=1).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, "text string").select(
        "text", words(F.col("text")).alias("words"), F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
    sample = sample.coalesce(1).persist()
    of = statistics(F.col("text"), F.col("words"))

    def measured(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    measured(F.lit(False))
    idle = measured(F.lit(False))[0]
    rates = {}
    for rule in rules:
        took, rejected = min(measured(rule.condition(of)) for _ in range(2))
        rates[rule.name] = rejected / max(took - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda r: -rates[r.name])


def assess(docs: DataFrame, rules: Sequence[Rule] | None = None,
           report: Sequence[str] = ()) -> DataFrame:
    """One row per document: its columns packed as ``document``, the
    statistics named in ``report``, and ``rejected_by``, the first rule of
    the cascade that rejects it, or NULL.  Which rule comes first can differ
    between runs, since their order is measured; whether one rejects cannot.

    A NULL text counts as empty, and an empty text has no words.  Repeated
    rows are judged each by itself.
    """
    order = list(rules) if rules is not None else rule_order(docs)
    text = F.coalesce("text", F.lit(""))
    df = docs.select(F.struct("*").alias("document"), text.alias("text"), words(text).alias("words"))
    known = statistics(F.col("text"), F.col("words"))
    if not report:
        verdict = let(F.col("words"), lambda ws: _first_rejection(order, statistics(F.col("text"), ws)))
        return df.select("document", verdict.alias("rejected_by"))
    df = df.select("*", *[known(name).alias(name) for name in report])
    verdict = _first_rejection(order, lambda name: F.col(name) if name in report else known(name))
    return df.select("document", *report, verdict.alias("rejected_by"))


def keep_good(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return assess(docs, rules).where("rejected_by IS NULL").select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = assess(read_corpus(spark, folder, "documents"), report=report)
    failed = _first_rejection(BASE_RULES, F.col).isNotNull()
    return judged.select("document.doc_id", *report, failed.alias("base_failed"),
                         F.col("rejected_by").isNull().alias("kept"))
