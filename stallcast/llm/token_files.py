"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap tells which ids go on, and the next level holds the next
chunk of those.  A directory of ranks (ones before each block of the bitmap)
leads from an id to its chunk on the next level.  So frequent tokens, which
have small ids, take little space, and any token of any document can be read
without decoding others.

File layout, all numbers little-endian:
  magic ``TOKDAC01``; documents, tokens and levels as uint64;
  size of each level as uint64; document ids as int64;
  first token of each document and the number of tokens as uint64;
  for each level its chunks (uint8), then, but for the last level, its bitmap
  (low bit first, padded to whole blocks) and its ranks (uint32).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, written
from stallcast.llm.storage import open_file, write_file
from stallcast.llm.token_ids import encoder, vocabulary
from stallcast.session import new_run_dir

MAGIC = b"TOKDAC01"
RANK_BITS = 512
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# A file is closed once it holds this many tokens.
FILE_TOKENS = 4 << 20


def encode_file(doc_ids: Sequence[int], documents: Sequence[bytes]) -> bytes:
    """A token file from each document's ids (little-endian uint32)."""
    counts = np.array([len(d) // 4 for d in documents], np.uint64)
    starts = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
    rest = np.frombuffer(b"".join(documents), "<u4")
    sizes, body = [], []
    while True:
        sizes.append(len(rest))
        body.append((rest & 0xFF).astype(np.uint8).tobytes())
        more = rest > 0xFF
        if not more.any():
            break
        blocks = -(-len(rest) // RANK_BITS)
        bits = np.packbits(np.pad(more, (0, blocks * RANK_BITS - len(rest))), bitorder="little")
        ones = np.bitwise_count(bits).reshape(blocks, -1).sum(axis=1, dtype=np.uint32)
        body += [bits.tobytes(), (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes()]
        rest = rest[more] >> 8
    head = np.array([len(documents), starts[-1], len(sizes), *sizes], "<u8").tobytes()
    return b"".join([MAGIC, head, np.array(doc_ids, "<i8").tobytes(), starts.tobytes(), *body])


class TokenFile:
    """Reads a token file; ``data`` can be bytes or a memory map."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        n_docs, self.n_tokens, n_levels = map(int, self._take("<u8", 3))
        sizes = [int(n) for n in self._take("<u8", n_levels)]
        self.doc_ids, self.starts = self._take("<i8", n_docs), self._take("<u8", n_docs + 1)
        self.levels = []
        for i, n in enumerate(sizes):
            chunks, blocks = self._take("u1", n), -(-n // RANK_BITS)
            last = i == n_levels - 1
            self.levels.append((chunks, None, None) if last else (
                chunks, self._take("u1", blocks * RANK_BITS // 8), self._take("<u4", blocks)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self._data, kind, n, self._at)
        self._at += found.nbytes
        return found

    def token(self, i: int) -> int:
        """Token ``i`` of the file, by one step for each of its chunks."""
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if bits is None or not bits[i >> 3] >> (i & 7) & 1:
                return value
            block, byte = i // RANK_BITS, i >> 3
            before = np.bitwise_count(bits[block * RANK_BITS // 8:byte]).sum()
            below = int(bits[byte]) & ((1 << (i & 7)) - 1)
            i = int(ranks[block]) + int(before) + below.bit_count()
        return value

    def tokens(self) -> np.ndarray:
        """All tokens, level by level from the last one up."""
        value = self.levels[-1][0].astype("<u4")
        for chunks, bits, _ in reversed(self.levels[:-1]):
            upper, value = value, chunks.astype("<u4")
            value[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= upper << 8
        return value


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write all documents in ascending doc_id order and return the files in
    that order: path, ``start`` (ids in the files before it), n_tokens.

    Every document ends with ``end_id``; an empty or NULL text is that id
    alone.  Rows with the same doc_id stay separate documents, next to each
    other; a NULL doc_id is refused.  An empty table gives no files.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, part, number = encoder(vocabulary_path), TaskContext.get().partitionId(), 0
        ids, documents, held = [], [], 0

        def close() -> pa.RecordBatch:
            path = write_file(folder, "tokens", encode_file(ids, documents))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                 "path": [path], "n_tokens": pa.array([held], pa.int64())})

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                documents.append(text_ids.encode(text.as_py()) + end)
                held += len(documents[-1]) // 4
                if held >= file_tokens:
                    yield close()
                    ids, documents, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    texts = docs.select(F.expr("coalesce(doc_id, raise_error('doc_id is NULL'))").cast("long")
                        .alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(map_arrow(ordered, run, "part int, number int, path string, n_tokens long"),
                    "token-files")
    # One row per file of millions of tokens: a running sum in one task.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                        "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document in the given files (path, start): doc_id,
    ``start`` (ids of all documents before it), n_tokens, ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as source:
                    found = TokenFile(source.read())
                tokens, cuts = found.tokens(), found.starts.tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": found.doc_ids, "start": found.starts[:-1].astype(np.int64) + start,
                    "n_tokens": np.diff(found.starts).astype(np.int64),
                    "ids": pa.array([tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                                    pa.binary())})

    spread = files.select("path", "start").repartition(
        max(1, files.sparkSession.sparkContext.defaultParallelism * 4))
    return map_arrow(spread, run, "doc_id long, start long, n_tokens long, ids binary")


def token_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as token files; where each document lies in
    them, with a checksum of its ids as read back."""
    files = write_token_files(read_corpus(spark, folder, "documents"), vocabulary(VOCABULARY),
                              new_run_dir(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens",
                                          F.crc32("ids").alias("ids_crc32"))
