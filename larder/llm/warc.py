"""Write pages as WARC archives and read archives back, one gzip member per record.

Pages with equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once: the
one with the smallest page_id is a ``response``, the others are ``revisit``
records that refer to it.  Shorter payloads are always stored.  A null payload is
empty, a page without url has no target URI, a page without page_id is always a
response.  Repeated rows of one page_id are stored alike.

The reader takes any archive of this form: it inflates members one after another
in small steps, takes blocks by their content length and checks block and payload
digests.  No archive is held in memory, only the record being read.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import (materialize, new_file, one_task_each, open_input, open_output,
                                shared_folder)

MIN_REVISIT_BYTES = 100
#: An archive is closed once it has so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 16
RECORD_ID = "<urn:page:%s>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                 ("refers_to_id", pa.string()), ("payload_digest", pa.string()),
                 ("payload_bytes", pa.int64()), ("payload", pa.binary())]
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to_id string, "
                 "payload_digest string, payload_bytes long, payload binary")


def record(page_id, url: str | None, payload: bytes, digest: str, size: int,
           refers_to, date: str) -> bytes:
    """One compressed record; a revisit keeps only the response's HTTP header."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {size}\r\n\r\n").encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             "WARC-Record-ID: " + RECORD_ID % page_id, f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(3, "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines[3:3] = ["WARC-Refers-To: " + RECORD_ID % refers_to, f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(wbits=31)
    whole = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


class _Inflated:
    """The bytes of all gzip members of a file, inflated as they are asked for."""

    def __init__(self, source):
        self.source, self.raw, self.data = source, b"", bytearray()
        self.member = None

    def _more(self) -> bool:
        self.raw = self.raw or self.source.read(CHUNK)
        if not self.raw:
            if self.member:
                raise ValueError("the archive ends within a record")
            return False
        self.member = self.member or zlib.decompressobj(wbits=31)
        self.data += self.member.decompress(self.raw, CHUNK)
        if self.member.eof:
            self.raw, self.member = self.member.unused_data, None
        else:
            self.raw = self.member.unconsumed_tail
        return True

    def take(self, n: int) -> bytes:
        while len(self.data) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.data[:n])
        del self.data[:n]
        return out

    def header(self) -> bytes | None:
        """Up to the next empty line; None at the end of the archive."""
        seen = 0
        while (end := self.data.find(b"\r\n\r\n", seen)) < 0:
            seen = max(0, len(self.data) - 3)
            if not self._more():
                if self.data:
                    raise ValueError("the archive ends within a header")
                return None
        return self.take(end + 4)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def _check(digest: str | None, data: bytes, what: str) -> None:
    kind, _, value = (digest or "").partition(":")
    if kind == "sha256" and hashlib.sha256(data).hexdigest() != value:
        raise ValueError(f"{what} digest does not match")


def read_records(source) -> Iterator[tuple]:
    """Records of an open archive as tuples in the order of ``RECORD_FIELDS``."""
    inflated = _Inflated(source)
    while (header := inflated.header()) is not None:
        if not header.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = _fields(header)
        block = inflated.take(int(fields["content-length"]))
        if inflated.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        _check(fields.get("warc-block-digest"), block, "block")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["warc-type"]
        if kind == "response":
            _check(fields.get("warc-payload-digest"), payload, "payload")
        size = int(_fields(http).get("content-length", len(payload)))
        yield (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"),
               fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, size,
               payload if kind == "response" else None)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)``; returns the list of archives (``path``)."""
    folder = shared_folder(pages.sparkSession, "warc")
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = (pages.select("page_id", "url", payload.alias("payload"))
             .withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")}))
    stored = (pages.where((F.col("size") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    pages = pages.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches):
        out = path = None
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in
                         ("page_id", "url", "payload", "digest", "size", "refers_to")))
            for row in rows:
                if out is None:
                    path = new_file(folder, ".warc.gz")
                    out = open_output(path)
                out.write(record(*row, date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(pages.mapInArrow(write, "path string"), "warc-files")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``path``; one task reads one archive.

    With ``payloads=False`` payloads are checked but not returned.
    """
    def read(batches):
        schema = pa.schema(RECORD_FIELDS)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_input(path) as source:
                    rows, held = [], 0
                    for row in read_records(source):
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"") + 200
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return one_task_each(archives.select("path")).mapInArrow(read, RECORD_SCHEMA)
