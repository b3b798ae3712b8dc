"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up its word shingles; near copies differ
in few bits.  Links between fingerprints are found by multi-index hashing:
two fingerprints within three bits of each other differ in at most one bit in
one of their halves.  So every half is looked up in a table of halves as it
is and with each single bit set, and the full distance of the matches is
verified.  (Setting bits is enough: of two halves that differ in one bit, one
becomes the other by setting it.)

Copies with equal fingerprints are reduced to one row before the search, so
a group of copies costs no more than a single document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, written
from stallcast.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingle hashes whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the
    shingles' hashes.  Only A-Z are lower-cased; repeated shingles count each
    time; a text with fewer words is one shingle, and one without words has
    fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts, ends = (ends - size)[:len(words) - last], ends[last:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fingerprint as a signed 64-bit number); a NULL text
    counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_arrow(texts, run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints within ``max_bits`` (at most 3)
    bits of each other, from distinct values in column ``fingerprint``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves find links of at most 3 bits")
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.expr("fingerprint & 4294967295").alias("value")),
        F.struct(F.lit(1).alias("half"), F.expr("shiftrightunsigned(fingerprint, 32)").alias("value")),
    )).alias("h")).select("fingerprint", "h.half", "h.value")
    nearby = F.expr("""explode(array_distinct(concat(array(value),
        transform(sequence(0, 31), bit -> value | shiftleft(1L, bit)))))""")
    probes = halves.select(F.col("fingerprint").alias("probe"), "half", nearby.alias("value"))
    found = probes.join(halves, ["half", "value"]).where(
        (F.col("probe") != F.col("fingerprint"))
        & (F.bit_count(F.col("probe").bitwiseXOR(F.col("fingerprint"))) <= max_bits))
    return found.select(F.least("probe", "fingerprint").alias("a"),
                        F.greatest("probe", "fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per document.

    component_id is the smallest doc_id that links of at most ``max_bits``
    bits reach, the document's own included.  Texts without words share
    fingerprint 0 and are linked like any others.  Repeated rows give
    repeated results; NULL ids belong to their component but never name it.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    member = components(near_links(first, max_bits))
    # One row per distinct fingerprint, with the smallest id of its component.
    placed = first.join(member, first.fingerprint == member.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(placed.join(least, "component").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that name their component, with all their columns: one
    of each group of near copies, and every document without any."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    extra = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(extra, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_corpus(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
