"""WARC records in ZIP packages, read by range without unpacking.

A package stores (uncompressed) ``archive/data.warc.gz``, one gzip member per
record, and ``indexes/index.cdxj``, one line per record with its place.  The
reader parses the package's central directory, ZIP64 fields included, finds
both members and fetches single records from where they lie.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import files
from ledgerlens.llm.storage import one_per_task, stored

LEAST_REVISIT_BYTES = 100
PACKAGE_BYTES = 32 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
DATE = "1970-01-01T00:00:00Z"
"""Record date when the pages have none; equal pages then give equal records."""

_RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to`` to ``page_id, url, html``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest id is the original (``refers_to`` is null), the others
    refer to it.  Smaller payloads never refer.  A null html counts as empty.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest"))
    repeated = (
        hashed.where(F.octet_length("html") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("same"))
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    marked = hashed.join(repeated, F.col("payload_digest") == F.col("same"), "left")
    other = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return marked.select("page_id", "url", "html", "payload_digest", other.alias("refers_to"))


def _record_name(page: int) -> str:
    return f"<urn:page:{page}>"


def _page_of(name: str) -> int:
    return int(name.removeprefix("<urn:page:").removesuffix(">"))


def build_record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_name(page)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {url.encode('unicode_escape').decode()}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {_record_name(refers_to)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; a stored payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored_whole = fields["WARC-Type"] == "response"
    if stored_whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: payload differs from its digest")
    url, refers_to = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": None if url is None else url.encode().decode("unicode_escape"),
        "payload": payload if stored_whole else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if refers_to is None else _page_of(refers_to),
    }


def build_package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package from (page, gzip member) pairs."""
    index, at = [], 0
    for page, data in records:
        index.append(json.dumps({"page": page, "offset": at, "length": len(data)}))
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(ARCHIVE), b"".join(data for _, data in records))
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return out.getvalue()


class Package:
    """Random access to the stored members of a ZIP file, without extraction."""

    _END, _END64, _LOCATOR = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"

    def __init__(self, source):
        self._source = source
        self._size = source.size()
        self.members = self._directory()

    def _at(self, offset: int, length: int) -> bytes:
        self._source.seek(offset)
        data = self._source.read(length)
        if len(data) != length:
            raise ValueError("the package ends too early")
        return data

    def _directory(self) -> dict[str, tuple[int, int]]:
        """Member name -> (offset of its local header, length)."""
        tail_at = max(0, self._size - 65557)  # end record and the longest comment
        tail = self._at(tail_at, self._size - tail_at)
        end = tail.rfind(self._END)
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, offset = struct.unpack_from("<HII", tail, end + 10)
        if end + tail_at >= 20:
            locator = self._at(end + tail_at - 20, 20)
            if locator[:4] == self._LOCATOR:
                record = self._at(struct.unpack_from("<Q", locator, 8)[0], 56)
                if record[:4] != self._END64:
                    raise ValueError("the ZIP64 end record is missing")
                count, length, offset = struct.unpack_from("<QQQ", record, 32)
        directory, at, members = self._at(offset, length), 0, {}
        for _ in range(count):
            method, packed, whole, name_len, extra_len, note_len, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
            name = directory[at + 46 : at + 46 + name_len].decode()
            extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
            packed, place = self._wide(extra, whole, packed, place)
            if method == zipfile.ZIP_STORED:
                members[name] = (place, packed)
            at += 46 + name_len + extra_len + note_len
        return members

    @staticmethod
    def _wide(extra: bytes, whole: int, packed: int, place: int) -> tuple[int, int]:
        """Sizes and offsets that do not fit 32 bits lie in the ZIP64 extra field."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                full = 0xFFFFFFFF
                if whole == full:
                    next(wide)
                packed = next(wide) if packed == full else packed
                place = next(wide) if place == full else place
            at += 4 + length
        return packed, place

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """``length`` bytes of a stored member from ``offset`` on; by default all."""
        place, size = self.members[name]
        name_len, extra_len = struct.unpack_from("<HH", self._at(place, 30), 26)
        length = size - offset if length is None else length
        if offset < 0 or offset + length > size:
            raise ValueError(f"{name}: range outside the member")
        return self._at(place + 30 + name_len + extra_len + offset, length)


def write_archives(marked: DataFrame) -> tuple[str, DataFrame]:
    """Write the rows of :func:`mark_revisits` as packages; returns the folder and the packages' names."""
    folder = session.run_dir(marked.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = gzip.compress(build_record(page, url, html.encode(), digest, refers_to), 1, mtime=0)
                records.append((page, data))
                size += len(data)
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"name": [files.write_new(folder, build_package(records), ".wacz")]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"name": [files.write_new(folder, build_package(records), ".wacz")]})

    return folder, stored(marked.mapInArrow(write, "name string"), "archive-names")


def read_archives(folder: str, names: DataFrame) -> DataFrame:
    """All records of the named packages, one row each; revisits have a null ``payload``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("url", pa.string()),
                ("payload", pa.binary()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("record_type", pa.string()),
                ("refers_to", pa.int64()),
            ]
        )
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_file(folder, name) as source:
                    package = Package(source)
                    places = [json.loads(line) for line in package.read(INDEX).decode().split("\n")]
                    for i in range(0, len(places), 200):
                        found = (package.read(ARCHIVE, p["offset"], p["length"]) for p in places[i : i + 200])
                        rows = [parse_record(zlib.decompress(data, wbits=31)) for data in found]
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return one_per_task(names).mapInArrow(read, _RECORD)
