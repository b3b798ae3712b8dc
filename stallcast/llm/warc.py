"""Web archives: writing WARC files and reading them, damaged ones included.

Pages with equal payloads are stored once: the page with the smallest id is
written as a ``response``, the others as ``revisit`` records that refer to
it.  Each record is a gzip member of its own.

The reader checks every record.  After a failed check it searches for the
next gzip member or version line and goes on from there; the bytes between
are reported as a gap, so nothing is skipped silently.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallcast.llm.common import map_arrow, read_corpus, written
from stallcast.llm.storage import open_file, write_file
from stallcast.session import new_run_dir

# A file is closed once it holds this many bytes.
FILE_BYTES = 16 << 20
READ_BYTES = 1 << 20
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One gzip member with the page's response, or its revisit record, which
    keeps the HTTP header but no payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


@dataclass(frozen=True)
class Record:
    """A record with its place in the file; for a gap, why it was left out."""
    offset: int
    length: int
    fields: dict[str, str]
    block: bytes
    problem: str | None = None


class _Source:
    """A window on a file that only holds what is being read."""

    def __init__(self, file):
        self.file, self.offset, self.data, self.ended = file, 0, b"", False
        self.size = file.seek(0, io.SEEK_END)
        file.seek(0)

    def more(self) -> bool:
        if not self.ended:
            new = self.file.read(READ_BYTES)
            self.ended, self.data = not new, self.data + new
        return not self.ended

    def fill(self, size: int) -> bool:
        parts, held = [self.data], len(self.data)
        while held < size and not self.ended:
            new = self.file.read(max(READ_BYTES, size - held))
            self.ended = not new
            parts.append(new)
            held += len(new)
        self.data = b"".join(parts)
        return held >= size

    def skip(self, size: int) -> None:
        self.offset, self.data = self.offset + size, self.data[size:]


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = [line.partition(":") for line in lines if line]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError("malformed header")
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _checked(fields: dict[str, str], block: bytes) -> None:
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        raise ValueError("block digest differs")


def _plain_record(source: _Source) -> tuple[int, dict[str, str], bytes]:
    """Length, fields and block of the record at the start of the window."""
    source.fill(len(VERSION))
    if not source.data.startswith(VERSION):
        raise ValueError("no record header")
    # Header lines can have any length; the first that is none ends the search.
    line = 0
    while (end := source.data.find(b"\r\n", line)) != line:
        if end < 0:
            held = len(source.data)
            if not source.fill(2 * held + 1) and len(source.data) == held:
                raise ValueError("record header has no end")
        elif line and source.data.find(b":", line, end) < 0:
            raise ValueError("malformed header")
        else:
            line = end + 2
    end -= 2
    fields = _parse(source.data[:end])
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, size = end + 4, int(fields["content-length"])
    if source.offset + start + size + 4 > source.size:
        raise ValueError("record is longer than the file")
    if not source.fill(start + size + 4) or source.data[start + size:start + size + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where it says")
    return start + size + 4, fields, source.data[start:start + size]


def _gzip_record(source: _Source) -> tuple[int, dict[str, str], bytes]:
    member, parts, fed = zlib.decompressobj(31), [], 0
    while not member.eof:
        if fed == len(source.data) and not source.more():
            raise ValueError("file ends inside a member")
        parts.append(member.decompress(source.data[fed:]))
        fed = len(source.data)
    length = fed - len(member.unused_data)
    inside = _Source(pa.BufferReader(b"".join(parts)))
    size, fields, block = _plain_record(inside)
    if inside.fill(size + 1):
        raise ValueError("member holds more than a record")
    return length, fields, block


def read_records(file) -> Iterator[Record]:
    """All sound records of a WARC file, compressed or not, and the gaps
    between them, in file order."""
    source, gap, problem = _Source(file), None, ""
    while source.fill(len(VERSION)) or source.data:
        begins = source.data.startswith((GZIP, VERSION))
        try:
            if not begins:
                raise ValueError("no record begins here")
            read = _gzip_record if source.data.startswith(GZIP) else _plain_record
            length, fields, block = read(source)
            _checked(fields, block)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = source.offset, str(error)
            # On to the next place where a record can begin.
            source.skip(1)
            while True:
                found = [i for i in (source.data.find(GZIP), source.data.find(VERSION)) if i >= 0]
                if found:
                    source.skip(min(found))
                    break
                source.skip(max(0, len(source.data) - len(VERSION) + 1))
                if not source.more():
                    source.skip(len(source.data))
                    break
            continue
        if gap is not None:
            yield Record(gap, source.offset - gap, {}, b"", problem)
            gap = None
        yield Record(source.offset, length, fields, block)
        source.skip(length)
    if gap is not None:
        yield Record(gap, source.offset - gap, {}, b"", problem)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page and return the files: path, records.

    ``date`` is the capture date of all pages.  A NULL html counts as empty,
    and empty payloads equal each other; a NULL url becomes ``about:blank``.
    page_id must not be NULL; rows that repeat an id and its payload are all
    written as that page.  An empty table gives no files.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = pages.withColumn("key", F.sha1("payload"))
    repeated = written(keyed.groupBy("key").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                       .where(F.col("first") < F.col("last")).select("key", "first"), "repeated-payloads")
    first = F.when(F.col("first") < F.col("page_id"), F.col("first"))
    known = keyed.join(repeated, "key", "left").select("page_id", "url", "payload", first.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            path = write_file(folder, "warc.gz", b"".join(records))
            return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(records)], pa.int64())})

        for batch in batches:
            for page, url, payload, refers_to in zip(*batch.columns):
                records.append(page_record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= file_bytes:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    return written(map_arrow(known, run, "path string, records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """Records of the WARC files in column ``path``: path, offset, length,
    ``fields`` (by lower-case name), ``block`` and ``problem``, which is NULL
    for sound records and says why for a gap of unreadable bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()]
        names = ["path", "offset", "length", "fields", "block", "problem"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_file(path) as file:
                    for r in read_records(file):
                        rows.append((path, r.offset, r.length, list(r.fields.items()), r.block, r.problem))
                        size += len(r.block)
                        if size >= READ_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    spread = files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
    return map_arrow(spread, run, "path string, offset long, length long, fields map<string,string>, "
                                  "block binary, problem string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages; what the archives say about each when read back.
    A gap in the new archives is an error."""
    files = write_archives(read_corpus(spark, folder, "pages"), new_run_dir(spark, "warc"))
    gap = F.raise_error(F.concat_ws(" ", F.lit("unreadable record in"), "path", F.lit("at"), "offset", "problem"))
    records = read_archives(files).where(F.when(F.col("problem").isNull(), True).otherwise(gap.cast("boolean")))

    def page(field: str):
        return F.regexp_extract(F.col("fields")[field], r"urn:page:(-?\d+)", 1).cast("long")

    http = F.substring("block", 1, 200).cast("string")
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.regexp_extract(http, r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring(F.col("fields")["warc-payload-digest"], 6, 32).alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"),
        F.when(F.col("fields")["warc-type"] == "revisit", page("warc-refers-to")).alias("refers_to"))
