"""Byte-level BPE: texts to token ids and back.

A split pattern cuts a text into pre-tokens, and the merges of the vocabulary
are applied within each of them.  Long texts are cut into overlapping chunks,
which tasks pre-tokenise in parallel.  A chunk may begin inside a pre-token, so
its first ones can be wrong; but the pattern never looks back, so from the first
boundary that two neighbouring chunks share in their overlap on, both are
cut alike.  There they are stitched, and each encodes the pieces between its
stitches.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stallcast.llm.common import map_arrow, read_corpus, slices, written
from stallcast.llm.token_ids import vocabulary

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Contractions, words, numbers and marks with a blank before them, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Code points in a chunk, and those it shares with the next one.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# A pre-token is certain once this many code points behind it are known.
LOOK_AHEAD = 8
# Documents decoded at once.
DECODED_ROWS = 1000
# Pre-tokens whose ids a worker remembers (about 150 bytes each).
MAX_PIECES = 250_000


@functools.cache
def _newer() -> tuple[regex.Pattern, str]:
    """Letters and numbers that ``regex`` knows from a newer Unicode version
    than ``tiktoken`` does, and the least of them."""
    single = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = set()
    for kind in (r"\p{L}+", r"\p{N}+"):
        known = tiktoken.Encoding("known", pat_str=kind, mergeable_ranks=single, special_tokens={})
        newer |= set("".join(regex.findall(kind, every))) - set(bytes(known.encode_ordinary(every)).decode())
    # U+FFFF is never assigned, so the set is never empty.
    return regex.compile(f"[{''.join(sorted(newer))}\uffff]"), min(newer, default="\uffff")


class Codec(dict):
    """A rank file with its split pattern (one without groups that matches
    all text).  As a dict: ids of the pre-tokens met so far, as little-endian
    unsigned 32-bit numbers."""

    def __init__(self, path: str, pattern: str = PATTERN):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        by_id = dict(zip(ranks.values(), ranks))
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.clear()
        value = self[piece] = array("I", self.encoding.encode_ordinary(piece)).tobytes()
        return value

    def pieces(self, text: str) -> list[str]:
        """The pre-tokens of a text, in order."""
        if not text.isascii():
            newer, least = _newer()
            if max(text) >= least and newer.search(text):
                known = newer.sub("\uffff", text)
                return [text[m.start():m.end()] for m in self.pattern.finditer(known)]
        return self.pattern.findall(text)

    def encode(self, text: str, begin: int = 0, end: int | None = None) -> bytes:
        """Ids of the pre-tokens from ``begin`` to ``end``, two boundaries."""
        pieces = self.pieces(text[begin:])
        if end is not None:
            ends = accumulate(map(len, pieces), initial=begin)
            pieces = [piece for piece, start in zip(pieces, ends) if start < end]
        return b"".join(map(self.__getitem__, pieces))

    def boundaries(self, text: str) -> list[int]:
        """Where pre-tokens start, as far as more text behind cannot move them."""
        starts = accumulate(map(len, self.pieces(text)), initial=0)
        return [start for start in starts if start <= len(text) - LOOK_AHEAD]


@functools.lru_cache(maxsize=2)
def codec(path: str, pattern: str = PATTERN) -> Codec:
    """The worker's codec for a file; its memory lasts over tasks."""
    return Codec(path, pattern)


def _id_lists(ids: list[bytes]) -> pa.Array:
    offsets = pa.array(accumulate((len(i) // 4 for i in ids), initial=0), pa.int32())
    values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(offsets, values)


def _chunked(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Rows (document, doc_id, number, text, last): each text as chunks that
    also hold the first ``overlap`` code points of the next one."""
    schema = pa.schema([("document", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int64()),
                        ("text", pa.string()), ("last", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, doc_id, value in zip(*batch.columns):
                text = value.as_py()
                # The last chunk is longer than an overlap, so that both meet in it.
                starts = range(0, max(len(text) - 2 * overlap, 1), chunk)
                for number, at in enumerate(starts):
                    last = at == starts[-1]
                    part = text[at:] if last else text[at:at + chunk + overlap]
                    row = (document.as_py(), doc_id.as_py(), number, part, last)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)],
                                                     schema=schema)

    return map_arrow(texts.select(F.monotonically_increasing_id().alias("document"), "doc_id", "text"), run,
                     "document long, doc_id long, number long, text string, last boolean")


def _stitched(chunks: DataFrame, path: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """The chunks with ``begin`` and ``end``, the boundaries in their text that
    they share with their neighbours.  A document with an overlap that
    holds no such boundary (one endless word) becomes a single chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = codec(path, pattern)
        for batch in batches:
            found = [split.boundaries(text.as_py()) for text in batch.column(2)]
            head = [[b for b in bounds if b < overlap] for bounds in found]
            tail = [[b - chunk for b in bounds if b >= chunk] for bounds in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(p, pa.list_(pa.int32())) for p in (head, tail))],
                ["document", "number", "head", "tail"])

    bounds = map_arrow(chunks.select("document", "number", "text"), run,
                       "document long, number long, head array<int>, tail array<int>")
    order, whole = Window.partitionBy("document").orderBy("number"), Window.partitionBy("document")
    shared = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    apart = F.lead("number").over(order).isNotNull() & F.col("shared").isNull()
    spans = (bounds.select("document", "number", shared.alias("shared"))
             .select("document", "number", F.coalesce(F.lag("shared").over(order), F.lit(0)).alias("begin"),
                     (F.col("shared") + chunk).alias("end"), apart.alias("apart"))
             .withColumn("apart", F.max("apart").over(whole)))
    placed = chunks.join(spans, ["document", "number"])
    own_text = F.when(F.col("last"), F.col("text")).otherwise(F.substring("text", 1, chunk))
    joined = placed.where("apart").groupBy("document", "doc_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("number", own_text.alias("own")))), lambda c: c.own), "").alias("text"))
    return placed.where("not apart").select("document", "doc_id", "number", "text", "begin", "end").unionByName(
        joined.select("document", "doc_id", F.lit(0).cast("long").alias("number"), "text",
                      F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end")))


def _piece_ids(texts: DataFrame, path: str, pattern: str) -> DataFrame:
    """``ids`` of the pre-tokens between ``begin`` and ``end`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = codec(path, pattern).encode
        for batch in batches:
            for part in slices(batch, 3):
                encoded = list(map(ids, *(c.to_pylist() for c in part.columns[3:])))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], _id_lists(encoded)],
                                                 ["document", "doc_id", "number", "ids"])

    return map_arrow(texts, run, "document long, doc_id long, number long, ids array<int>")


def encode(docs: DataFrame, path: str, pattern: str = PATTERN, chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """One row per document: doc_id and ``ids``, as ``tiktoken`` encodes its
    text without special tokens.

    NULL and empty texts have no ids.  Each row is a document of its own,
    repeated rows and rows without an id included; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    short = texts.where(size <= chunk).select(
        F.lit(0).cast("long").alias("document"), "doc_id", F.lit(0).cast("long").alias("number"), "text",
        F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end"))
    chunks = written(_chunked(texts.where(size > chunk), chunk, overlap), "chunks")
    parts = _piece_ids(_stitched(chunks, path, pattern, chunk, overlap), path, pattern)
    in_order = F.array_sort(F.collect_list(F.struct("number", "ids")))
    long = parts.groupBy("document", "doc_id").agg(F.flatten(F.transform(in_order, lambda c: c.ids)).alias("ids"))
    return _piece_ids(short, path, pattern).select("doc_id", "ids").unionByName(long.select("doc_id", "ids"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids``.  Ids cut within a
    character give part of its bytes; an id that the file lacks gives NULL."""
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = codec(path).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                lists = part.column("ids")
                values = pa.ListArray.from_arrays(
                    pc.subtract(lists.offsets, lists.offsets[0]), tokens.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(values, b"")], names)

    return map_arrow(encoded, run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the
    bytes decoded from them."""
    path = vocabulary(VOCABULARY)
    return decode(encode(read_corpus(spark, folder, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
