"""Documents that contain benchmark items, with a few edits at most.

An item with an error budget of k edits is split into k + 1 pieces: however k
edits fall, one piece stays whole.  One automaton finds all pieces of all
items in a single pass over a text; around each hit, Myers' bit-parallel
algorithm computes the edit distance of the item to the closest passage.

Short items are only looked for as they are, as whole words.

Items go to the workers in blocks of bounded size, and every block is matched
against all documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, written

# Edits allowed per hundred characters of an item.
EDITS_PERCENT = 6
# Shorter items must occur without edits and between word boundaries.
SHORT_CHARACTERS = 40
# Characters of items that one automaton holds.
BLOCK_CHARACTERS = 1 << 20

SCHEMA = "doc_id long, item_id long, edits int, start int, end int"


def plain(text: str) -> str:
    """Lower case with single blanks: the form in which texts are compared."""
    return " ".join(text.lower().split())


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any passage of ``text``, and the
    end of the first such passage (Myers 1999, one step per character)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        if score < best[0]:
            best = (score, end)
    return best


@dataclass(frozen=True)
class Item:
    item_id: int
    text: str

    @property
    def budget(self) -> int:
        return 0 if self.short else len(self.text) * EDITS_PERCENT // 100

    @property
    def short(self) -> bool:
        return len(self.text) < SHORT_CHARACTERS


def _inside_word(text: str, at: int) -> bool:
    """Whether a word goes on at this place.  Scripts from Thai on are taken
    to have a boundary everywhere, as many put no blanks between words."""
    around = text[max(0, at - 1):at + 1]
    return 0 < at < len(text) and around.isalnum() and max(around) < "\u0e00"


class ItemFinder:
    """Finds items in texts."""

    def __init__(self, items: tuple[Item, ...]):
        self.items, self.pieces = items, ahocorasick.Automaton()
        for number, item in enumerate(items):
            cuts = [len(item.text) * i // (item.budget + 1) for i in range(item.budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                piece = item.text[a:b]
                places = self.pieces.get(piece, [])
                places.append((number, b))
                self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """For each item in the plain text: number, edits, start and end of
        the closest passage, the first one among equals."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()  # items with the stretches of beginnings looked at
        for last, places in self.pieces.iter(text):
            for number, behind in places:
                item = self.items[number]
                begin = last + 1 - behind
                budget = item.budget
                stretch = begin // (budget + 1)
                if found.get(number, (1,))[0] == 0 or (number, stretch) in tried:
                    continue
                if item.short and (_inside_word(text, begin) or _inside_word(text, last + 1)):
                    continue
                tried.add((number, stretch))
                # The window holds every passage whose hits begin in the stretch.
                first = stretch * (budget + 1)
                low = max(0, first - budget)
                window = text[low:first + len(item.text) + 2 * budget]
                edits, end = closest(item.text, window)
                if edits <= budget and (number not in found or (edits, low + end) < found[number][::2]):
                    start = end - closest(item.text[::-1], window[:end][::-1])[1]
                    found[number] = (edits, low + start, low + end)
        for number, (edits, start, end) in found.items():
            yield number, edits, start, end


@functools.lru_cache(maxsize=1)
def _finder(items: tuple[Item, ...]) -> ItemFinder:
    return ItemFinder(items)


def _blocks(items: DataFrame) -> Iterator[tuple[Item, ...]]:
    """The usable items in blocks of about ``BLOCK_CHARACTERS``."""
    usable = items.select(F.col("item_id").cast("long"), "text").where(
        F.length("text") > 0).distinct()
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_CHARACTERS)
    for block in range(n):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        found = (Item(r.item_id, plain(r.text)) for r in rows.collect())
        yield tuple(i for i in found if i.text)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, edits, start, end): benchmark items found in
    documents, with the closest passage's place in the ``plain`` text.

    NULL and blank texts of either side match nothing.  Repeated rows give
    repeated results; without items the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    result = docs.sparkSession.createDataFrame([], SCHEMA)
    for block in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            finder = _finder(sent.value)
            for batch in batches:
                rows = [(doc.as_py(), finder.items[number].item_id, edits, start, end)
                        for doc, text in zip(batch.column(0), batch.column(1))
                        for number, edits, start, end in finder.find(plain(text.as_py()))]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["doc_id", "item_id", "edits", "start", "end"])

        result = result.union(map_arrow(texts, run, SCHEMA))
    return result


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = written(find_items(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_items(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
