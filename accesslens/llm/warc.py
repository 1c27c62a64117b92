"""Write web pages to WARC archives, and read archives that may be damaged.

The writer stores a payload that occurs several times once, as a response
record; the other pages with it become revisit records that refer to it. Each
record is a gzip member of its own.

The reader checks every record. After a failed check it looks for the next
member that can be unpacked, or in plain files the next version line, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import stored
from accesslens.session import scratch_dir, ship_package
from accesslens.sources.tables import read_table

LEAST_SHARED_BYTES = 1000
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:x-page:"

ARCHIVES = "archive string, records long"
RECORDS = ("archive string, start long, end long, problem string, record_type string, record_id string, "
           "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as plain bytes: a response, or a revisit of ``refers_to``,
    which has the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", "%20", uri),
            "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def pack(record: bytes) -> bytes:
    """A record as a gzip member."""
    z = zlib.compressobj(3, wbits=31)
    return z.compress(record) + z.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html to archives in ``folder``, one per task, and
    return their names. A task that runs again writes another file; only files
    of completed tasks are listed."""
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha1("payload")))
    shared = (rows.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, to in zip(*(c for c in batch.columns)):
                    to = to.as_py()
                    out.write(pack(format_record(f"{ID}{page.as_py()}", url.as_py() or "", payload.as_py(),
                                                 None if to is None else f"{ID}{to}")))
                    count += 1
        if count:
            yield pa.record_batch([[f"{folder}/{name}"], [count]], ["archive", "records"])

    return stored(records.mapInArrow(write, ARCHIVES), "archive-list")


class _Bytes:
    """A stream with a look-ahead as long as the record at hand."""

    def __init__(self, stream):
        self.stream, self.data, self.at, self.dropped = stream, b"", 0, 0

    @property
    def position(self) -> int:
        return self.dropped + self.at

    def more(self) -> bool:
        # As much again as there is: a long record is then copied only a few times.
        new = self.stream.read(max(READ_BYTES, len(self.data) - self.at))
        if new:
            self.data, self.dropped, self.at = self.data[self.at:] + new, self.position, 0
        return bool(new)

    def peek(self, size: int) -> bytes:
        while len(self.data) - self.at < size and self.more():
            pass
        return self.data[self.at:self.at + size]

    def seek(self, mark: bytes) -> None:
        """Go to the next ``mark`` after this position, or to the end."""
        self.at += 1
        while (found := self.data.find(mark, self.at)) < 0:
            self.at = max(self.at, len(self.data) - len(mark) + 1)
            if not self.more():
                found = len(self.data)
                break
        self.at = found


def _unpack(source: _Bytes) -> tuple[bytes, int]:
    """Content and packed length of the gzip member at this position."""
    z, parts, used = zlib.decompressobj(31), [], 0
    while not z.eof:
        piece = source.peek(used + 65536)[used:]
        if not piece:
            raise ValueError("the member is cut short")
        parts.append(z.decompress(piece))
        used += len(piece)
    return b"".join(parts), used - len(z.unused_data)


def _parse(source: _Bytes) -> tuple[dict, int]:
    """Fields and length of the plain record at this position."""
    if source.peek(len(VERSION)) != VERSION:
        raise ValueError("no version line")
    size = 4096
    while b"\r\n\r\n" not in (head := source.peek(size)):
        if len(head) < size:
            raise ValueError("the header has no end")
        size *= 2
    text, _, _ = head.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, length = len(text) + 4, int(fields["content-length"])
    record = source.peek(start + length + 4)
    if record[start + length:] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where it should")
    block = record[start:start + length]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"] != _digest(block):
        raise ValueError("the block has another digest")
    return fields | {"block": block}, len(record)


def _row(fields: dict) -> dict:
    head, _, payload = fields["block"].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        digest = base64.b32decode(digest).hex() or None
    except ValueError:
        digest = None
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return {"record_type": name("warc-type"), "record_id": name("warc-record-id"),
            "refers_to": name("warc-refers-to"), "target_uri": name("warc-target-uri"),
            "payload_bytes": int(size[1]) if size else len(payload), "payload_digest": digest, "payload": payload}


def read_records(stream) -> Iterator[dict]:
    """Rows of RECORDS (without ``archive``) for every record and every gap of
    one archive, packed or plain. A gap has a ``problem`` and no record."""
    source, gap, why = _Bytes(stream), None, ""
    while source.peek(1):
        start, packed = source.position, source.peek(3) == MEMBER
        try:
            if packed:
                content, length = _unpack(source)
                inner, found = _Bytes(io.BytesIO(content)), []
                while inner.peek(1):
                    fields, size = _parse(inner)
                    found.append(_row(fields))
                    inner.at += size
            else:
                fields, length = _parse(source)
                found = [_row(fields)]
        except (ValueError, zlib.error) as e:
            if gap is None:
                gap, why = start, str(e)
            _next_start(source)
            continue
        if gap is not None:
            yield {"start": gap, "end": start, "problem": why}
            gap = None
        source.at += length
        for row in found:
            yield {"start": start, "end": start + length} | row
    if gap is not None:
        yield {"start": gap, "end": source.position, "problem": why}


def _next_start(source: _Bytes) -> None:
    """Go to the next place that looks like a member or a version line."""
    source.at += 1
    mark = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
    while not (found := mark.search(source.data, source.at)):
        source.at = max(source.at, len(source.data) - len(VERSION) + 1)
        if not source.more():
            source.at = len(source.data)
            return
    source.at = found.start()


def read_archives(archives: DataFrame, whole: bool = False) -> DataFrame:
    """All records and gaps (RECORDS) of the files named in ``archive``. With
    ``whole`` a file must have as many records as ``records`` says, or the job fails."""
    ship_package(archives.sparkSession)
    schema = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()),
                        ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, records in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = fs.FileSystem.from_uri(name)
                rows, size, found = [], 0, 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append(row | {"archive": name})
                        found += "problem" not in row
                        size += len(row.get("payload") or b"")
                        if size > READ_BYTES or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if records is not None and found != records:
                    raise ValueError(f"{name} has {found} records instead of {records}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.select("archive", (F.col("records") if whole else F.lit(None).cast("long")).alias("records"))
    return names.repartition(max(1, archives.count()), "archive").mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives in ``folder`` and read them back. One row
    per page: page_id, payload_bytes, payload_digest (hex SHA-1), record_type
    and refers_to, the page that holds the payload of a revisit.

    Of pages with equal payloads of at least 1000 bytes, the largest page_id
    holds it; if that page is repeated, each of its rows does. A null html is
    an empty payload, and a page without an id is never referred to.
    """
    records = read_archives(write_archives(pages, folder), whole=True).where("problem is null")
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(ID) + 1}) as bigint)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold for each page."""
    return archive_round_trip(read_table(spark, folder, "pages"), scratch_dir(spark, "archives"))
