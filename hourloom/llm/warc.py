"""Web archives: WARC records written as gzip members, read back in splits.

Every record is a gzip member of its own.  Reading needs no index: tasks
scan their byte ranges for the magic bytes that open a member, and each
task owns the members that start in its range.  The magic also turns up by
chance within compressed data, so a candidate counts only once it inflates
to a record header; what follows a chance hit is joined to the member it
belongs to, also where a range ends in between.  Files are read and
written by Spark's own text format, so any store that Spark knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.plans.workspace import run_dir

#: Opens every gzip member: its two magic bytes and the deflate method.
MAGIC = b"\x1f\x8b\x08"
#: A member without content.  Its last byte is zero, as that of any member under 16 MB.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "headers map<string,string>, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record, headers in the order given; line breaks in values become spaces."""
    lines = ["WARC/1.1", *(f"{k}: {' '.join(str(v).split())}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and payload (past the HTTP headers, if any), or None for other bytes."""
    if not record.startswith(b"WARC/"):
        return None
    head, _, rest = record.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip(): value.strip() for name, _, value in pairs}
    block = rest[: int(headers.get("Content-Length", 0))]
    if headers.get("Content-Type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return headers, block


def write_pages(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 0,
) -> None:
    """Archive every page under ``path``: one ``response`` for each payload, ``revisit`` records for the rest.

    Of pages with equal payloads of at least ``least_bytes`` the one with
    the largest id is the response and the others refer to it; rows that
    share that id are all responses.  A null html counts as empty, and a
    page without an id is always a response.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )
    digests = rows.select("page_id", F.sha1("html").alias("sha"), F.octet_length("html").alias("size"))
    first = digests.filter(F.col("size") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("refers_to"))
    again = digests.join(first, "sha").filter("page_id < refers_to AND size >= " + str(int(least_bytes)))
    # Rows may share an id but not the payload.
    marked = rows.withColumn("sha", F.sha1("html")).join(
        again.select("page_id", "sha", "refers_to").distinct(), ["page_id", "sha"], "left"
    )

    def record(page_id: int | None, url: str | None, html: str, refers_to: int | None) -> bytes:
        payload = html.encode()
        headers = {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": url or "",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "WARC-Payload-Length": str(len(payload)),
            "Content-Type": "application/http; msgtype=response",
        }
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        if refers_to is None:
            return warc_record(headers, block + payload)
        return warc_record(headers | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}, block)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    member = gzip.compress(record(*row), 6, mtime=0)
                    # The line end written after each row is the member's own last byte.
                    out.append((member if not member[-1] else member + EMPTY_MEMBER)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    packed = marked.select("page_id", "url", "html", "refers_to").mapInArrow(members, "member binary")
    packed.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def _inflate(member: bytes) -> tuple[bytes | None, bool]:
    """The member's content if it is whole; whether more bytes could complete it."""
    unzip = zlib.decompressobj(31)
    try:
        content = unzip.decompress(member)
    except zlib.error:
        return None, False
    return (content, False) if unzip.eof else (None, True)


def _opens_record(piece: bytes) -> bool:
    """Whether the piece inflates to the beginning of a record, whole or not."""
    try:
        return zlib.decompressobj(31).decompress(MAGIC + piece, 5) == b"WARC/"
    except zlib.error:
        return False


class _Members:
    """Joins the pieces between magic bytes into whole members."""

    def __init__(self) -> None:
        self.open: bytes | None = None
        self.found: list[tuple[dict[str, str], bytes]] = []

    def add(self, piece: bytes) -> bool:
        """Take the next piece in file order; False if it belongs to no member begun so far."""
        alone = piece
        content, more = _inflate(MAGIC + piece)
        if self.open is not None and (content is None or not content.startswith(b"WARC/")):
            # No record begins here: the magic came up by chance within the open member.
            piece = self.open + MAGIC + piece
            content, more = _inflate(MAGIC + piece)
        if content is None:
            if more:
                self.open = piece
                return True
            if self.open is None:
                return False
            # The open member is damaged: nothing that follows can complete it.
            self.open = alone if _opens_record(alone) else None
            return True
        self.open = None
        if record := parse_record(content):
            self.found.append(record)
        return True


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``headers`` and ``payload`` of every record of the gzipped archives under ``path``.

    Members without a record header are skipped, as are damaged ones.
    """
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    pieces = lines.select(
        F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    record = pa.struct([("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    loose = pa.struct([("file", pa.string()), ("start", pa.int64()), ("number", pa.int64()), ("piece", pa.binary())])

    def batch_of(found: list, left: list) -> pa.RecordBatch:
        records = [{"headers": list(h.items()), "payload": p} for h, p in found] + [None] * len(left)
        pieces = [None] * len(found) + [dict(zip(("file", "start", "number", "piece"), x, strict=True)) for x in left]
        return pa.RecordBatch.from_arrays([pa.array(records, record), pa.array(pieces, loose)], names=["record", "loose"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, split, number, begun = _Members(), None, 0, False
        for batch in batches:
            left = []
            for piece, file, start in zip(*batch.columns, strict=True):
                piece, here = piece.as_py(), (file.as_py(), start.as_py())
                if here != split:
                    if members.open is not None:
                        left.append((*split, number, members.open))
                    members.open, split, number, begun = None, here, 0, False
                number += 1
                if not piece:
                    continue
                # Until a member surely begins here, a piece may belong to one begun in an earlier split.
                begun = begun or _opens_record(piece) or _inflate(MAGIC + piece)[0] is not None
                if not begun or not members.add(piece):
                    left.append((*here, number, piece))
            yield batch_of(members.found, left)
            members.found = []
        if members.open is not None:
            yield batch_of([], [(*split, number, members.open)])

    def join_loose(rows: pa.Table) -> pa.Table:
        members = _Members()
        for piece in rows.sort_by([("start", "ascending"), ("number", "ascending")])["piece"].to_pylist():
            members.add(piece)
        return pa.table(
            [pa.array([list(h.items()) for h, _ in members.found], record[0].type), pa.array([p for _, p in members.found], pa.binary())],
            names=["headers", "payload"],
        )

    scanned = pieces.mapInArrow(
        scan, "record struct<headers:map<string,string>,payload:binary>, loose struct<file:string,start:long,number:long,piece:binary>"
    )
    cut = scanned.filter("loose IS NOT NULL").select("loose.*").groupBy("file").applyInArrow(join_loose, RECORD_SCHEMA)
    return scanned.filter("record IS NOT NULL").select("record.*").union(cut)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list the records."""
    path = run_dir(spark, "warc")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    header = F.col("headers").getItem

    def number(name: str) -> Column:
        return F.regexp_extract(header(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_records(spark, path).select(
        number("WARC-Record-ID").alias("page_id"),
        header("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
