"""Packing of token ids into training windows of fixed size.

Every task packs the documents of its partition with a fixed number of open
windows (bounded-space online packing).  A document fills as many windows as
it can by itself; its rest goes to the open window that it fits best.  If it
fits none, the fullest window is emitted, topped up with the head of the rest
when more than ``SLACK`` places in it are free.  At the end of the partition
the windows still open are merged into full ones, so that at most one window
per partition is partly filled.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus
from stallcast.llm.token_ids import MAX_PARTS, encoder, vocabulary

WINDOW = 2048
OPEN_WINDOWS = 64
SLACK = 16
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

# A piece of a document: id, ids of the document before it, its own ids as
# little-endian unsigned 32-bit numbers, ids of the whole document.
Piece = tuple[int, int, bytes, int]
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
OUTPUT_BYTES = 8 << 20


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:4 * at], total), (doc, start + at, ids[4 * at:], total)


class Packer:
    """Packs pieces into windows; ``put`` and ``finish`` yield the windows
    that are done, each a list of pieces."""

    def __init__(self, window: int = WINDOW, open_windows: int = OPEN_WINDOWS, slack: int = SLACK):
        self.window, self.open_windows, self.slack = window, open_windows, slack
        self.open: list[tuple[int, list[Piece]]] = []  # (free places, pieces)

    def put(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece[2]) // 4 >= self.window:
            full, piece = _cut(piece, self.window)
            yield [full]
        while size := len(piece[2]) // 4:
            fits = [i for i, (free, _) in enumerate(self.open) if free >= size]
            if fits:
                best = min(fits, key=lambda i: self.open[i][0])
                free, pieces = self.open.pop(best)
            elif len(self.open) < self.open_windows:
                free, pieces = self.window, []
            else:
                fullest = min(range(len(self.open)), key=lambda i: self.open[i][0])
                free, pieces = self.open.pop(fullest)
                if free > self.slack:
                    head, piece = _cut(piece, free)
                    pieces.append(head)
                yield pieces
                continue
            if free == size:
                yield [*pieces, piece]
            else:
                self.open.append((free - size, [*pieces, piece]))
            return

    def finish(self) -> Iterator[list[Piece]]:
        """Merge the open windows, cutting pieces where a window is full."""
        merged, free = [], self.window
        for _, pieces in sorted(self.open, key=lambda w: w[0]):
            for piece in pieces:
                if len(piece[2]) // 4 > free:
                    head, piece = _cut(piece, free)
                    yield [*merged, head]
                    merged, free = [], self.window
                merged.append(piece)
                free -= len(piece[2]) // 4
                if not free:
                    yield merged
                    merged, free = [], self.window
        self.open = []
        if merged:
            yield merged


def pack(docs: DataFrame, vocabulary_path: str, end_id: int = END_ID, window: int = WINDOW,
         open_windows: int = OPEN_WINDOWS, max_parts: int = MAX_PARTS) -> DataFrame:
    """One row per piece of a document: doc_id, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, and the sequence that holds it at ``offset``.

    Every document ends with ``end_id``, so an empty or NULL text is that id
    alone.  Each row is a document of its own, repeated rows included.
    Sequence ids are unique, not dense.  A worker remembers the ids of
    ``max_parts`` words; fewer take less memory and more time.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, packer = encoder(vocabulary_path, max_parts), Packer(window, open_windows)
        sequence, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = text_ids.encode(text.as_py()) + end
                    yield from packer.put((doc.as_py(), 0, ids, len(ids) // 4))
            yield from packer.finish()

        for pieces in windows():
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            held, sequence = held + 4 * offset, sequence + 1
            if held >= OUTPUT_BYTES:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), SCHEMA.types)),
                                                 schema=SCHEMA)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), SCHEMA.types)),
                                             schema=SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(texts, run, "doc_id long, start long, length long, ids binary, "
                                 "doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_corpus(spark, folder, "documents"), vocabulary(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
