"""Stretches of a text in which the same words come round again and again.

Loops of a generator, pasted blocks and endless lists show as runs: stretches
with a period q (words q apart are equal) that are several periods long and
that no neighbouring word extends.

A run of period q that lasts four periods covers three successive multiples
of q whose words equal those q further on.  These places on the grids of all
periods are the candidates (n log n of them in n words); how far each extends
to both sides is read from the run-length grammar of the words, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, slices
from stallcast.llm.recompression import Grammar

# Shortest run, in words and in periods (at least 4, for the grids above).
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Candidates whose extensions are looked up at once.
BLOCK = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _extended(grammar: Grammar, place: np.ndarray, period: np.ndarray, least_words: int,
              least_periods: int) -> np.ndarray:
    """Rows (start, length, period) of the runs through the candidates, which
    come by period and place, so that those of one run are neighbours."""
    before = grammar.before(place, place + period)
    length = before + grammar.after(place, place + period) + period
    long = length >= np.maximum(least_words, least_periods * period)
    rows = np.stack([place - before, length, period], axis=1)[long]
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)]]


def find_runs(texts: list[np.ndarray], least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """For each text, given as the number of each of its words, its runs as
    rows (start, length, smallest period), by start, then period."""
    if least_periods < 4:
        raise ValueError("runs must last at least four periods")
    found = [np.empty((0, 3), np.int64)] * len(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    # One sequence of all texts, the longest first: a period concerns only
    # the texts at its beginning.  A symbol of its own stands around each.
    order = np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes >= least_words)]
    if not len(order):
        return found
    ends = np.cumsum(sizes[order] + 1)
    starts = ends - sizes[order]
    symbols = np.empty(ends[-1] + 1, np.int64)
    symbols[0] = -1
    for start, end, text in zip(starts.tolist(), ends.tolist(), order.tolist()):
        symbols[start:end] = texts[text]
        symbols[end] = -1 - end
    grammar = Grammar(symbols)
    periods = np.arange(1, sizes[order[0]] // least_periods + 1)
    stretch = ends[np.searchsorted(-sizes[order], -periods * least_periods, side="right") - 1]

    runs, places, held = [found[0]], [], 0

    def look_up() -> None:
        place = np.concatenate([p for p, _ in places])
        period = np.repeat([q for _, q in places], [len(p) for p, _ in places])
        for i in range(0, len(place), BLOCK):
            runs.append(_extended(grammar, place[i:i + BLOCK], period[i:i + BLOCK], least_words, least_periods))
        places.clear()

    for period, end in zip(periods.tolist(), stretch.tolist()):
        same = symbols[:end - period:period] == symbols[period:end:period]
        place = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if len(place):
            places.append((place, period))
            held += len(place)
        if held >= BLOCK:
            look_up()
            held = 0
    if places:
        look_up()
    every = np.concatenate(runs)
    if not len(every):
        return found
    # A stretch also has the multiples of its period: keep the smallest.
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    every = every[np.concatenate([[True], (every[1:, :2] != every[:-1, :2]).any(axis=1)])]
    every = every[np.lexsort((every[:, 2], every[:, 0]))]
    owner = np.searchsorted(starts, every[:, 0], side="right") - 1
    every[:, 0] -= starts[owner]
    grouped = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[grouped], np.arange(len(order) + 1))
    for k in np.unique(owner).tolist():
        found[order[k]] = every[grouped[cuts[k]:cuts[k + 1]]]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of each run only the first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(change[:-1]) == 0)
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per document: doc_id, ``runs`` (start and length in words,
    smallest period; by start, then period) and ``collapsed``, the text with
    only the first period of each run, its words joined by one blank.

    Words are runs of characters other than ASCII white space.  NULL, empty
    and blank texts have no runs and collapse to an empty text.  Repeated rows
    give repeated results; no rows give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(batch, 1) for batch in batches):
            words = [text.as_py().split() for text in part.column(1)]
            numbers = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
            texts = np.split(numbers, np.cumsum([len(w) for w in words])[:-1])
            runs = find_runs(texts, least_words, least_periods)
            rows = np.concatenate(runs)
            offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(RUN)))
            collapsed = pa.array(map(without_repeats, words, runs), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), lists, collapsed], ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_arrow(texts, run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                 "collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the run with most periods (the
    first of equals; NULLs without a run), and checksums of all runs and of
    the collapsed text."""
    # Lengths over periods are compared exactly, as products.
    strongest = F.expr("""aggregate(slice(runs, 2, size(runs)), runs[0], (best, r) ->
        if(r.length * best.period > best.length * r.period, r, best))""")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, strongest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"),
        best.length.alias("length"), best.period.alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
