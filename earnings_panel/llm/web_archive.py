"""Stores web pages as WARC archives and reads archives back in parallel, each file by many tasks.

Every record is a gzip member of its own. A task gets a range of bytes of a file, looks for gzip's magic number
in it, and takes a place for a record only if what follows inflates to a WARC header. It owns the records that
start inside its range, and reads the last of them to its end beyond the range. A text can't be mistaken for a record: the
magic number is no valid UTF-8, so it never stands in a page that was stored without compression.

A payload that occurs on several pages is kept once, with the smallest page_id; the other pages become revisits
that refer to it. Payloads under ``LEAST_SHARED`` bytes are always stored. Null html is an empty payload. Rows with
equal page_ids give a record each, and if theirs is the smallest id of a payload, all of them hold it. A null page_id
counts as larger than others, a null url is left out of the record, and control characters of a url are percent-encoded.

Archives are written under names that are new for every attempt of a task, and the list of files, written by Spark,
says which of them count. So a repeated task adds nothing, and what a lost executor left behind is never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnings_panel.llm import text_arrays as ta
from earnings_panel.llm.joins import stored, with_bounded_side
from earnings_panel.sources.tables import new_work_dir

LEAST_SHARED = 100
# A file is closed once it has this many bytes.
FILE_BYTES = 1_000_000_000
RANGE_BYTES = 64_000_000
BLOCK_BYTES = 1 << 20
PIECE_BYTES = 1 << 15
BATCH_BYTES = 4_000_000
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path inside that store."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as bytes; a revisit has the HTTP header of its page, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def packed(data: bytes) -> bytes:
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(data) + deflate.flush()


def with_first_page(pages: DataFrame) -> DataFrame:
    """Every page with the digest of its payload, and the page it refers to if another one holds the payload."""
    html = F.coalesce("html", F.lit(""))
    texts = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = texts.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1").select("digest", "first")
    # A digest of 64 characters and an id take about six cells.
    firsts = with_bounded_side(stored(shared, "shared-payloads"), F.lit(6))
    other = F.coalesce(F.col("page_id") > F.col("first"), F.col("first").isNotNull())
    return texts.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", F.when(other, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page below ``folder``; returns the files written, with their sizes.

    ``date`` is when the pages were fetched.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, size = None, "", 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "bytes"])

        for chunk in ta.chunks(batches, "html"):
            for row in zip(*(chunk.column(k).to_pylist() for k in range(5)), strict=True):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, html, digest, refers_to = row
                size += out.write(packed(record(page_id, url, html.encode(), digest, refers_to, date)))
                if size >= FILE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return stored(with_first_page(pages).mapInArrow(run, "path string, bytes long"), "archive-files")


class Blocks:
    """A file read in blocks, of which the last one is kept."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.block = file, 0, b""

    def piece(self, position: int) -> bytes:
        """Some bytes from ``position`` on; none at the end of the file."""
        if not self.start <= position < self.start + len(self.block):
            self.start, self.block = position, self.file.read_at(BLOCK_BYTES, position)
        return self.block[position - self.start : position - self.start + PIECE_BYTES]

    def next_magic(self, position: int, end: int) -> int | None:
        """Where gzip's magic number stands next, from ``position`` and before ``end``."""
        while position < end:
            piece = self.piece(position)
            if len(piece) < len(MAGIC):  # the block ends here: look at its last bytes together with the next ones
                piece = self.file.read_at(PIECE_BYTES, position)
            found = piece.find(MAGIC)
            if found >= 0:
                return position + found if position + found < end else None
            if len(piece) < len(MAGIC):
                return None
            position += len(piece) - len(MAGIC) + 1
        return None


def inflated(blocks: Blocks, position: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``position`` and the member's end, or None if there is no whole record."""
    inflate, parts, size = zlib.decompressobj(wbits=31), [], 0
    try:
        while not inflate.eof:
            piece = blocks.piece(position)
            if not piece:
                return None
            parts.append(inflate.decompress(piece))
            size += len(parts[-1])
            if size >= 5 and not (parts[0] if len(parts[0]) >= 5 else b"".join(parts)).startswith(b"WARC/"):
                return None
            position += len(piece) - len(inflate.unused_data)
    except zlib.error:
        return None
    return (b"".join(parts), position) if size >= 5 else None


def page_number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def fields_of(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def parsed(data: bytes) -> tuple:
    """A record's row: its fields, and its payload if it holds one. A damaged payload is an error."""
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = fields_of(header)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest, kind = fields.get("warc-payload-digest", "").removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return (
        page_number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, page_number(fields.get("warc-refers-to")),
        digest, int(fields_of(http).get("content-length", len(payload))), payload if kind == "response" else None,
    )


def records_between(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start in a range of bytes."""
    store, inside = file_system(path)
    with store.open_input_file(inside) as file:
        blocks, position = Blocks(file), start
        while (position := blocks.next_magic(position, end)) is not None:
            found = inflated(blocks, position)
            if found:
                yield parsed(found[0])
            position = found[1] if found else position + 1


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of archives (``path``, ``bytes``): one row each, with the payload of responses."""
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ).select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for place in batch.to_pylist():
                for row in records_between(place["path"], place["start"], place["end"]):
                    rows.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Writes all pages to archives and returns what these hold, one row per page."""
    files = write_archives(pages, new_work_dir(pages.sparkSession, "archives"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
