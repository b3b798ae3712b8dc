"""Fill-in-the-middle training texts.

A text is cut at two random places into prefix, middle and suffix, and the
middle is moved to the end, so that a model learns to fill a gap from both
sides.  Cuts fall between units: runs of ASCII letters, or single other
characters.

Whole batches are cut by Arrow functions, without a Python loop over texts:
split the texts into lists of units, flatten the lists with the row each unit
came from, number the units of a row, select those of each part by number,
and join them again per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, slices

# Marks before prefix, suffix and middle.
TAGS = ("<P>", "<S>", "<M>")
# Percentage of texts that are rearranged, and of those the percentage whose
# suffix comes first.
REARRANGED = 90
SUFFIX_FIRST = 20
SEED = 1

# A unit in UTF-8, read byte by byte.  No text holds the byte that marks ends.
UNIT = r"([A-Za-z]+|[\x00-\x7f]|[\xc2-\xf4][\x80-\xbf]+)"
UNIT_END = b"\xff"


def draws(key: Column, seed: int = SEED, count: int = 4) -> list[Column]:
    """``count`` (at most 8) independent numbers below 2**32 for each key, the
    same in every run with this seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def _modulo(number: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _joined(units: pa.Array, counts: pa.Array) -> pa.Array:
    """Units joined into one value a row, ``counts`` units for each."""
    offsets = np.concatenate([[0], np.cumsum(counts.to_numpy())]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), units), b"")


def cut(texts: pa.Array, draw1: pa.Array, draw2: pa.Array) -> tuple[pa.Array, ...]:
    """Number of units, prefix, middle and suffix of each text (as bytes).
    The cuts fall behind ``draw % (units + 1)`` units."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + UNIT_END)
    # Every list ends with what follows the last mark: an empty piece.
    rows = pc.split_pattern(marked, pattern=UNIT_END)
    places = pc.cast(pc.list_value_length(rows), pa.int64())
    cuts = [_modulo(draw, places) for draw in (draw1, draw2)]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    units, row = pc.list_flatten(rows), pc.list_parent_indices(rows)
    number = pc.subtract(pa.array(np.arange(len(units))), pc.take(rows.offsets, row))
    in_prefix = pc.less(number, pc.take(first, row))
    in_suffix = pc.greater_equal(number, pc.take(second, row))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    return (pc.subtract(places, 1),
            _joined(units.filter(in_prefix), first),
            _joined(units.filter(in_middle), pc.subtract(second, first)),
            _joined(units.filter(in_suffix), pc.subtract(places, second)))


def fill_in_middle(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   seed: int = SEED, tags: tuple[str, str, str] = TAGS) -> DataFrame:
    """One row per document: doc_id, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points) and ``output``.

    Forms: ``psm`` (prefix, suffix, middle, each behind its tag), ``spm``
    (suffix, prefix, middle) and ``plain`` (the text as it is, lengths NULL).
    Empty and NULL texts and texts that hold a tag are plain.  Repeated rows
    and rows without an id are cut alike; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    h1, h2, h3, h4 = draws(F.col("doc_id"), seed)
    tagged = F.lit(False)
    for tag in tags:
        tagged |= text.contains(tag)
    form = (F.when((text == "") | tagged | (h3 % 100 >= rearranged), "plain")
            .when(h4 % 100 < suffix_first, "spm").otherwise("psm"))
    prefix_tag, suffix_tag, middle_tag = (t.encode() for t in tags)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                doc, texts, forms, draw1, draw2 = part.columns
                n, prefix, middle, suffix = cut(texts, draw1, draw2)
                plain, spm = pc.equal(forms, "plain"), pc.equal(forms, "spm")
                before = pc.binary_join_element_wise(prefix_tag, prefix, b"")
                after = pc.binary_join_element_wise(suffix_tag, suffix, b"")
                output = pc.binary_join_element_wise(pc.if_else(spm, after, before),
                                                     pc.if_else(spm, before, after),
                                                     middle_tag, middle, b"")
                lengths = [pc.if_else(plain, None, pc.cast(pc.utf8_length(pc.cast(p, pa.string())), pa.int64()))
                           for p in (prefix, middle)]
                output = pc.cast(pc.if_else(plain, texts, output), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [doc, n, forms, *lengths, output],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"),
                       form.alias("form"), h1.alias("draw1"), h2.alias("draw2"))
    return map_arrow(rows, run, "doc_id long, n long, form string, prefix_chars long, "
                                "middle_chars long, output string")


def restored(output: Column, form: Column, tags: tuple[str, str, str] = TAGS) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, "|".join(map(re.escape, tags)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, part lengths and checksums of every document's training text and
    of the text restored from it."""
    return fill_in_middle(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
