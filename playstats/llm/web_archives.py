"""Legacy ARC web archives converted to WARC.

An ARC file starts with a block that names its version and the fields of its header
lines.  Every record is such a line, which ends with the record's length, and so many
bytes after it.  WARC records say more: they have identifiers, exact times, types and
digests, which are derived here from the record and its place.  A record whose payload
another one has too is written without it and refers to that one.

One task reads or writes whole archives.  They are kept to about
``ARCHIVE_BYTES`` on writing; archives of a few hundred megabytes, as crawlers made them, can be read too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.storage import saved

#: Bytes of records in one archive, before compression; a longer record is an archive of its own.
ARCHIVE_BYTES = 16 << 20
#: Fields of a header line if an archive doesn't say which it has.
ARC_FIELDS = ("url", "ip-address", "archive-date", "content-type", "archive-length")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digests that over one in so many records share are few enough to be known to every task.
HOT_SHARE = 1000


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response and what follows it."""
    end = min((at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0), default=len(block))
    return block[:end], block[end:]


@dataclass
class ArcRecord:
    """One record of an ARC archive; ``place`` is where it starts."""

    place: int
    fields: dict[str, str]
    block: bytes
    cut_off: bool

    @property
    def url(self) -> str:
        return self.fields["url"]

    @property
    def kind(self) -> str:
        """The type of WARC record that holds the same."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"

    def parts(self) -> tuple[bytes, bytes]:
        """The HTTP header, if there is one, and the payload."""
        return http_parts(self.block) if self.kind == "response" else (b"", self.block)

    def date(self) -> str:
        """The time in ISO 8601; what a short date leaves out is the earliest possible."""
        d = self.fields["archive-date"]
        d += "00000101000000"[len(d):]
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"

    def record_id(self, archive: str) -> str:
        """An identifier that is the same whenever the archive is converted."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{self.place} {self.url}').urn}>"


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """All records of one archive, compressed or not, of any version.

    Header fields are told apart from the right, as old addresses may hold
    spaces.  Lines that are no header are passed over, up to the next one that is.
    """
    source, names = _opened(content), ARC_FIELDS
    while True:
        place = source.tell()
        line = source.readline()
        if not line:
            return
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        describes = text.startswith("filedesc:")
        values = text.rsplit(" ", 1 if describes else len(names) - 1)
        if len(values) < 2 or not values[-1].isdecimal():
            continue
        length = int(values[-1])
        if describes:
            block = source.read(length)
            lines = block.decode("utf-8", "replace").splitlines()
            names = tuple(lines[1].lower().split()) if len(lines) > 1 else ARC_FIELDS
            values = text.rsplit(" ", len(names) - 1)
        fields = dict(zip(names, values))
        if len(values) < len(names) or not fields.get("archive-date", "").isdecimal():
            continue
        if not describes:
            block = source.read(length)
        yield ArcRecord(place, fields, block, len(block) < length)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _warc(fields: dict[str, str | int | None], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block))


def as_warc(record: ArcRecord, archive: str, original: dict | None = None) -> bytes:
    """The equivalent WARC record, up to the two line ends that close it.

    ``original`` names the record that keeps the payload for this one; besides the
    standard fields, such a record says how long its payload is.
    """
    head, payload = record.parts()
    known = {"WARC-Type": "revisit" if original else record.kind, "WARC-Record-ID": record.record_id(archive),
             "WARC-Date": record.date()}
    if record.kind == "warcinfo":
        block = f"converted-from: {record.url}\r\ndescription: {' '.join(payload.decode('utf-8', 'replace').split())}\r\n".encode()
        return _warc({**known, "Content-Type": "application/warc-fields", "Content-Length": len(block)}, block)
    ip, block = record.fields.get("ip-address"), head if original else record.block
    more = {"WARC-Target-URI": record.url, "WARC-IP-Address": None if ip in ("0.0.0.0", "0", "-") else ip,
            "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
            "WARC-Truncated": "unspecified" if record.cut_off else None}
    if original:
        more |= {"WARC-Profile": REVISIT, "WARC-Refers-To": original["id"], "WARC-Refers-To-Target-URI": original["url"],
                 "WARC-Refers-To-Date": original["date"], "WARC-Truncated": "length", "Payload-Length": len(payload)}
    kind = "application/http; msgtype=response" if record.kind == "response" else record.fields.get("content-type")
    return _warc({**known, **more, "Content-Type": kind, "Content-Length": len(block)}, block)


def write_archives(records: DataFrame, path: str, end: str) -> None:
    """Write archives from a table with one archive a row, each without its last record's ``end``."""
    (records.select(F.col("archive").cast("string")).write.option("lineSep", end).option("compression", "gzip")
     .option("maxRecordsPerFile", 1).text(path))


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _payloads(archives: DataFrame) -> DataFrame:
    """What the choice of originals needs to know about each response."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for r in arc_records(content.as_py()):
                    if r.kind == "response":
                        payload = r.parts()[1]
                        rows.append({"path": path, "place": r.place, "id": r.record_id(path.rsplit("/", 1)[-1]), "url": r.url,
                                     "date": r.date(), "digest": digest(payload), "size": len(payload)})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return archives.mapInArrow(look, "path string, place long, id string, url string, date string, digest string, size long")


def _revisits(found: DataFrame, newest: Column, least_bytes: int) -> DataFrame:
    """Responses whose payload another one keeps, by archive: a list of places and originals for each."""
    found = found.where(F.col("size") >= least_bytes)
    same = saved(found.groupBy("digest").agg(F.max(F.struct(newest.alias("rank"), "date", "id", "url")).alias("kept"),
                                             F.count("*").alias("copies")).where("copies > 1"), "archive-payloads")
    hot = F.col("copies") * HOT_SHARE > found.count()
    # Fewer than HOT_SHARE digests can be hot, so these always fit; the others spread evenly over a shuffle.
    pairs = [found.join(F.broadcast(same.where(hot)), "digest"), found.join(same.where(~hot), "digest")]
    original = F.struct("place", "kept.id", "kept.url", "kept.date")
    return (pairs[0].union(pairs[1]).where(F.col("id") != F.col("kept.id"))
            .groupBy("path").agg(F.collect_list(original).alias("revisits")))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, newest: Column | None = None, least_bytes: int = 0,
                archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Convert the ARC archives in one folder to compressed WARC archives in another, new one.

    Of responses with the same payload of ``least_bytes`` or more, the one with the
    largest ``newest``, an expression over ``url``, ``date`` and ``size`` (else the
    latest), keeps it and the others become revisits.  Records that end too early
    are kept and say so.  Archives without records give none.
    """
    archives = _archives(spark, arc_path)
    found = saved(_payloads(archives), "archive-payloads")
    # Saved, so that Spark plans by the size of this list whether the archives have to move.
    revisits = saved(_revisits(found, F.lit(0) if newest is None else newest, least_bytes), "archive-revisits")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, known in zip(batch.column("path").to_pylist(), batch.column("content"), batch.column("revisits")):
                originals = {r["place"]: r for r in known.as_py() or []}
                name, held, size = path.rsplit("/", 1)[-1], [], 0
                for record in arc_records(content.as_py()):
                    held.append(as_warc(record, name, originals.get(record.place)))
                    size += len(held[-1])
                    if size >= archive_bytes:
                        yield packed(held)
                        held, size = [], 0
                if held:
                    yield packed(held)

    def packed(records: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\r\n\r\n".join(records)], pa.binary())], names=["archive"])

    write_archives(archives.join(revisits, "path", "left").mapInArrow(convert, "archive binary"), warc_path, "\r\n\r\n")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of each record of an archive."""
    source = _opened(content)
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, source.read(int(fields.get("content-length", 0)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records that hold or refer to a web page or file: one row each.

    ``payload`` is what follows the HTTP header; a revisit has none, but the
    ``payload_bytes`` and ``payload_digest`` of the one that it had.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in warc_records(content.as_py()):
                    if fields.get("warc-type") not in ("response", "resource", "revisit"):
                        continue
                    revisit = fields["warc-type"] == "revisit"
                    http = fields.get("content-type", "").startswith("application/http")
                    payload = None if revisit else http_parts(block)[1] if http else block
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
                                 fields.get("warc-refers-to"), fields.get("warc-refers-to-target-uri"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(fields["payload-length"]) if revisit else len(payload), payload))
                    size += len(block)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["record_id", "record_type", "url", "date", "refers_to", "refers_to_url", "payload_digest", "payload_bytes", "payload"]
    kinds = [*[pa.string()] * 7, pa.int64(), pa.binary()]
    return _archives(spark, path).mapInArrow(
        read, ", ".join(f"{n} {t}" for n, t in zip(names, [*["string"] * 7, "long", "binary"])))
