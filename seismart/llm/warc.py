"""Web archives: writing pages as WARC records and putting captures together again.

A capture is spread over several records: what was asked for, what came back,
and notes about it. They name each other in ``WARC-Concurrent-To``, in either
direction and wherever they lie in the archives. ``captures`` joins them over
these identifiers into one nested row per capture. A payload that was archived
before is not stored again: its record is a ``revisit`` that refers to the
record with the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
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
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from seismart.session import broadcast_if_at_most, materialize
from seismart.sources.committed_files import CommittedFilesWriter, WrittenFiles, open_folder

#: A task starts a new archive file after so many bytes.
FILE_BYTES = 1 << 30
#: Bytes of a payload read at a time, and rows and payload bytes returned at a time.
CHUNK, BATCH_ROWS, BATCH_BYTES = 1 << 20, 5_000, 1 << 24
#: Up to so many repeated payloads, or archived responses that others refer to, are sent to every executor.
BROADCAST_ROWS = 300_000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_SCHEMA = "record_id string, id string, url string, payload binary, refers_to string"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string,"
    " payload_digest string, payload_bytes bigint, http_header string, fields map<string,string>"
)
_TYPES = {"record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date"}
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own, so that a reader can start at any record."""
    lines = [f"{name}: {value}\r\n" for name, value in headers if value is not None]
    head = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class ArchiveWriter(CommittedFilesWriter):
    """Writes rows of ``PAGE_SCHEMA`` as a request, a response or revisit, and a metadata record each."""

    def __init__(self, folder: str, date: str):
        super().__init__(folder)
        self.date = date

    def records(self, row: dict) -> bytes:
        payload, address = row["payload"] or b"", _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
        place = re.match(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)", address)
        own = f"<urn:uuid:{row['record_id']}>"

        def written(kind: str, name: str, content: str, block: bytes, *more: tuple[str, str | None]) -> bytes:
            first = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", self.date), ("WARC-Target-URI", address or None)]
            return record([*first, ("Content-Type", content), *more], block)

        answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        digest = ("WARC-Payload-Digest", "sha1:" + _base32(hashlib.sha1(payload).digest()))
        if row["refers_to"]:
            earlier = ("WARC-Refers-To", f"<urn:uuid:{row['refers_to']}>")
            capture = written("revisit", own, "application/http; msgtype=response", answer, digest, ("WARC-Profile", SAME_PAYLOAD), earlier)
        else:
            capture = written("response", own, "application/http; msgtype=response", answer + payload, digest)
        together = ("WARC-Concurrent-To", own)
        request = f"GET {place[2] or '/'} HTTP/1.1\r\nHost: {place[1] or ''}\r\n\r\n".encode()
        notes = b"" if row["id"] is None else f"page-id: {row['id']}\r\n".encode()
        return b"".join([
            written("request", f"<{uuid.uuid4().urn}>", "application/http; msgtype=request", request, together),
            capture,
            written("metadata", f"<{uuid.uuid4().urn}>", "application/warc-fields", notes, together),
        ])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        done, file = WrittenFiles(), None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or file.tell() >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    file = self.create(done, f"pages-{uuid.uuid4().hex}.warc.gz")
                    file.write(record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Date", self.date),
                                       ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                file.write(self.records(row))
        if file is not None:
            file.close()
        return done


def _lines_until_blank(file: io.BufferedReader, left: int) -> bytes:
    """The lines up to and with the next blank one, of at most ``left`` bytes."""
    lines = []
    while left > 0 and (line := file.readline(left)):
        lines.append(line)
        left -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _named_values(lines: bytes) -> list[tuple[str, str]]:
    """(name in lower case, value) of each header line; folded lines are joined."""
    text = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    return [(name.strip().lower(), value.strip()) for name, found, value in (line.partition(":") for line in text.split("\n")) if found]


def read_records(file: io.BufferedReader, with_payload: bool) -> Iterator[dict]:
    """The records of one archive in the columns of ``RECORD_SCHEMA``; payloads are hashed piece by piece."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        headers = _named_values(_lines_until_blank(file, 1 << 30))
        header = dict(headers)
        if "content-length" not in header:
            raise ValueError("a record's header is cut off or gives no length")
        left = int(header["content-length"])
        kind, content = header.get("warc-type"), header.get("content-type", "")
        http = b""
        if content.startswith("application/http"):
            http = _lines_until_blank(file, left)
            left -= len(http)
        sha, size, kept = hashlib.sha1(), left, []
        while left:
            if not (chunk := file.read(min(left, CHUNK))):
                raise ValueError("the archive ends within a record")
            left -= len(chunk)
            sha.update(chunk)
            if with_payload or content == "application/warc-fields":
                kept.append(chunk)
        digest = _base32(sha.digest())
        if kind == "revisit":  # the payload lies elsewhere
            digest, size = header.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        found = {column: header.get(name.lower()) for column, name in _TYPES.items()} | {
            "record_id": header.get("warc-record-id"),
            "concurrent_to": [value for name, value in headers if name == "warc-concurrent-to"],
            "refers_to": header.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": size, "http_header": http.decode("utf-8", "replace"),
            "fields": list(dict(_named_values(b"".join(kept))).items()) if content == "application/warc-fields" else None,
        }
        yield found | ({"payload": None if kind == "revisit" else b"".join(kept)} if with_payload else {})


class _Archive(InputPartition):
    """One archive file."""


class ArchiveReader(DataSourceReader):
    """One task for each archive file below the folder; hidden files and folders are left out."""

    def __init__(self, folder: str, with_payload: bool):
        self.folder, self.with_payload = folder, with_payload

    def partitions(self) -> list[_Archive]:
        system, root = open_folder(self.folder)
        found = system.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True))
        archives = [f.path for f in found if f.is_file and re.search(r"\.warc(\.gz)?$", f.path)]
        return [_Archive(p) for p in sorted(archives) if not re.search("/[_.]", p[len(root) :])] or [_Archive(None)]

    def read(self, partition: _Archive) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        text = pa.string()
        types = {"concurrent_to": pa.list_(text), "payload_bytes": pa.int64(), "fields": pa.map_(text, text), "payload": pa.binary()}
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")] + ["payload"] * self.with_payload
        schema = pa.schema([(n, types.get(n, text)) for n in names])
        rows, held = [], 0
        system, _ = open_folder(self.folder)
        with io.BufferedReader(system.open_input_stream(partition.value, compression="detect"), CHUNK) as file:
            for found in read_records(file, self.with_payload):
                rows.append(found)
                held += len(found.get("payload") or b"")
                if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class ArchiveSource(DataSource):
    """``format("warc")``: reads the records of a folder of archives and writes rows of ``PAGE_SCHEMA``; option ``payload``: true or false."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _with_payload(self) -> bool:
        return self.options.get("payload", "true").lower() == "true"

    def schema(self) -> str:
        return RECORD_SCHEMA + (", payload binary" if self._with_payload() else "")

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self._with_payload())

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"], self.options["date"])


def _with_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with ``key``, which tells them apart: the id, or a new one for each row if ids repeat or are null."""
    if rows.groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty():
        return rows.withColumn("key", F.col("id").cast("string"))
    return materialize(rows.withColumn("key", F.expr("uuid()")))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0,
    date: dt.datetime | None = None,
) -> None:
    """Write a capture for each row of ``pages`` into new archive files under ``folder``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others are revisits of it. Null html
    is an empty payload. Rows without an id are responses only if no equal row
    has one, and of rows that repeat both id and payload one is the response.
    No rows write no file. ``date`` is the time of the captures, by default now.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = _with_keys(pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")))
    content = F.when(F.length("payload") >= least_bytes, F.sha2("payload", 256))
    groups = rows.select("id", "key", content.alias("content")).where("content IS NOT NULL").groupBy("content")
    groups = groups.agg(F.max(F.struct("id", "key")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    groups = materialize(groups.select("content", F.col("kept.key").alias("kept")))
    groups = broadcast_if_at_most(groups, groups.count(), BROADCAST_ROWS)

    written = uuid.uuid4().hex

    def record_id(key: str):
        return F.regexp_replace(F.md5(F.concat(F.lit(written), F.col(key))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    refers_to = F.when(F.col("kept") != F.col("key"), record_id("kept"))
    out = rows.withColumn("content", content).join(groups, "content", "left")
    pages.sparkSession.dataSource.register(ArchiveSource)
    date = date or dt.datetime.now(dt.timezone.utc)
    out = out.select(record_id("key").alias("record_id"), F.col("id").cast("string").alias("id"), "url", "payload", refers_to.alias("refers_to"))
    out.write.format("warc").mode("append").option("date", date.strftime("%Y-%m-%dT%H:%M:%SZ")).save(folder)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives under ``folder``, with the columns of ``RECORD_SCHEMA`` and ``payload``."""
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(folder)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response and revisit record, with the records of the same capture nested in it.

    Adds to the record's columns ``requests`` (array of HTTP headers) and
    ``metadata`` (array of maps of fields); both are empty if there are none.
    Records may name each other in either direction, and over each other.
    Companions that lead to no capture are left out.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    others = materialize(records.where(F.col("record_type").isin("request", "metadata")).select("record_id", "record_type", "concurrent_to", "http_header", "fields"))
    named = main.select("record_id", F.explode("concurrent_to").alias("other")).union(others.select("record_id", F.explode("concurrent_to").alias("other")))
    links = materialize(named.union(named.select("other", "record_id")).distinct())
    open_ends = others.select("record_id")
    reached = main.select(F.col("record_id").alias("other"), F.col("record_id").alias("capture"))
    found = []
    while True:
        near = open_ends.join(links, "record_id").join(reached, "other").select("record_id", "capture").distinct()
        near = materialize(near)
        if near.isEmpty():
            break
        found.append(near)
        open_ends = materialize(open_ends.join(near, "record_id", "left_anti"))
        if open_ends.isEmpty():
            break
        reached = near.withColumnRenamed("record_id", "other")
    owners = found[0] if found else links.select("record_id", F.col("other").alias("capture")).limit(0)
    for more in found[1:]:
        owners = owners.union(more)
    companions = materialize(others.join(owners, "record_id")).groupBy("capture").agg(
        F.collect_list(F.when(F.col("record_type") == "request", F.col("http_header"))).alias("requests"),
        F.collect_list(F.when(F.col("record_type") == "metadata", F.col("fields"))).alias("metadata"),
    )
    joined = main.drop("concurrent_to", "fields").join(companions.withColumnRenamed("capture", "record_id"), "record_id", "left")
    empty = {"requests": F.array().cast("array<string>"), "metadata": F.array().cast("array<map<string,string>>")}
    return joined.withColumns({name: F.coalesce(name, none) for name, none in empty.items()})


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row (id, payload_bytes, payload_digest, record_type, refers_to) for each page archived by ``write_archives``.

    ``refers_to`` is the id of the page whose payload a revisit repeats.
    """
    found = captures(materialize(read_archives(spark, folder, with_payload=False)))
    page = F.get("metadata", F.lit(0))["page-id"]
    found = materialize(found.select("record_id", page.alias("id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
    named = found.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("record_id")).distinct()
    earlier = found.select("record_id", F.col("id").alias("earlier"), F.col("payload_bytes").alias("earlier_bytes")).join(named, "record_id")
    earlier = materialize(earlier.withColumnRenamed("record_id", "refers_to"))
    earlier = broadcast_if_at_most(earlier, earlier.count(), BROADCAST_ROWS)
    return found.join(earlier, "refers_to", "left").select(
        "id", F.coalesce("payload_bytes", "earlier_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("earlier").alias("refers_to")
    )
