"""Writing web pages to WARC archives and reading them back.

Each record is a gzip member of its own, so an archive can be read from the start of any record. Pages
with equal payloads are stored once; the others become revisit records, which carry the HTTP head and the
digest but no payload.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import new as new_hash, sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize, shared_folder

REVISIT_BYTES = 1000  # smaller payloads are always stored
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "record_id", "refers_to_id", "payload"]
_PAGE = "urn:page:"  # begins the record ids that write_archives gives


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri)))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = b32encode(sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{b32encode(sha1(block).digest()).decode()}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) and return the archives' paths and record counts.

    Of pages whose UTF-8 payloads are equal and have at least REVISIT_BYTES, the one with the largest
    page_id is a response and the others refer to it; rows that share this id are all responses. A null
    html is an empty payload. A null url or id is left out of the record. Each task writes one archive
    under a new name in `folder`, which all executors must reach. An archive counts once it is in the
    returned table; one that a lost task began is never read.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")).otherwise(
        F.xxhash64("page_id", "url").cast("string")))  # so that small pages spread over the join's tasks
    kept = rows.filter(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    rows = rows.join(kept.filter("n > 1").drop("n"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, out = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    system, at = _open(path)
                    system.create_dir(at.rpartition("/")[0])
                    out = system.open_output_stream(at, compression=None)
                page_id, url, payload, refers_to = (batch.column(c)[i].as_py() for c in range(4))
                out.write(_record(page_id, url, payload, refers_to, date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n])], ["path", "records"])

    return materialize(rows.mapInArrow(run, "path string, records long"), "archives")


class _Member:
    """One gzip member, decompressed as far as it is asked for."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.rest, self.data = file, rest, bytearray()
        self.inflate = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        chunk = self.inflate.unconsumed_tail or self.rest or self.file.read(_READ)
        self.rest = b""
        if not chunk:
            raise EOFError("the archive ends within a record")
        self.data += self.inflate.decompress(chunk, _READ)
        if self.inflate.eof:
            self.rest = self.inflate.unused_data
        return True

    def read(self, n: int) -> bytes:
        while len(self.data) < n and self._more():
            pass
        if len(self.data) < n:
            raise EOFError("a record is shorter than its length says")
        out = bytes(self.data[:n])
        del self.data[:n]
        return out

    def head(self) -> dict[str, str]:
        """Fields up to the first empty line, by lower-case name."""
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record has no end of its head")
        lines = re.sub(r"\r\n[ \t]+", " ", self.read(end + 4)[:-4].decode(errors="replace")).split("\r\n")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def end(self) -> bytes:
        while self._more():
            pass
        if self.data != b"\r\n\r\n":
            raise ValueError("a record is longer than its length says")
        return self.rest


def _digest(field: str | None) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest field, written in base 32 or hex; None if there is none or its algorithm is unknown."""
    algorithm, _, value = (field or "").partition(":")
    try:
        size = new_hash(algorithm.lower().replace("-", "")).digest_size
    except ValueError:
        return None
    value = value.strip()
    return algorithm.lower().replace("-", ""), bytes.fromhex(value) if len(value) == 2 * size else b32decode(value.upper() + "=" * (-len(value) % 8))


def _unchunked(body: bytes) -> bytes:
    """A body that was sent in chunks, in one piece; unchanged if it isn't in chunks."""
    out, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if n == 0:
            return b"".join(out)
        out.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
    return body


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The pages of an archive in order: page_id, url, type (response or revisit), refers_to, payload size, SHA-1 of the
    payload in lower-case hex, the record's own id and the one that it refers to, and the payload.

    Reads any archive with one gzip member a record. page_id and refers_to are null for records that
    write_archives didn't write. Records of other types, such as warcinfo and request, are passed over. Digests are
    checked where a record has them. Revisits have no payload; size and digest are those of the page they stand for,
    null where the record doesn't tell. Raises ValueError if a digest doesn't match, EOFError if the archive is cut off.
    """
    rest = file.read(_READ)
    while rest or (rest := file.read(_READ)):
        member = _Member(file, rest)
        head = member.head()
        block = member.read(int(head["content-length"]))
        rest = member.end()
        kind, name = head["warc-type"].lower(), head["warc-record-id"].strip("<>")
        if (known := _digest(head.get("warc-block-digest"))) and new_hash(known[0], block).digest() != known[1]:
            raise ValueError(f"record {name}: its block doesn't match its digest")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        known = _digest(head.get("warc-payload-digest"))
        if kind == "response":
            sent = payload
            if re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked", http):
                payload = _unchunked(payload)
            if known and known[1] not in (new_hash(known[0], payload).digest(), new_hash(known[0], sent).digest()):
                raise ValueError(f"record {name}: its payload doesn't match its digest")
            size, digest = len(payload), sha1(payload).hexdigest()
        else:
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            size, payload = int(length[1]) if length else None, None
            digest = known[1].hex() if known and known[0] == "sha1" else None
        url, refers_to = head.get("warc-target-uri"), head.get("warc-refers-to")
        refers_to = refers_to and refers_to.strip("<>")
        if url is not None:
            url = url.strip("<>")
            if name.startswith(_PAGE):
                url = re.sub(r"%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), url)
        pages = [int(x[len(_PAGE):]) if x and x.startswith(_PAGE) and x != _PAGE else None for x in (name, refers_to)]
        yield pages[0], url, kind, pages[1], size, digest, name, refers_to, payload


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read all records of the archives whose paths the column path names, one archive after the other in each task.

    Columns as in read_records; payload is null for revisits, and for all if `payloads` is false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _FIELDS)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, at = _open(path)
                with system.open_input_stream(at, compression=None) as file:
                    rows, held = [], 0
                    for record in read_records(file):
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(rows[-1][-1] or b"") + 200
                        if held > _READ * 4:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "record_id string, refers_to_id string, payload binary")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below the cluster's shared one."""
    return f"{shared_folder(pages.sparkSession)}/llm/warc-{uuid.uuid4().hex}"
