"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one partition per file. A record's headers are parsed first; conditions on the header columns
are pushed down and decide whether its block is decoded or skipped. Writing makes one file per task, each
record a gzip member of its own, and publishes the files only when all tasks have succeeded.

The storage is any that ``pyarrow.fs`` opens by URI, shared by all machines.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
# Ids stand in angle brackets in a file, and without them in a table.
IDS = "record_id", "refers_to"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records and bytes of payload that go to Spark in one batch.
BATCH_RECORDS, BATCH_BYTES = 2_000, 16 << 20


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _one_line(value: str) -> str:
    """Control characters would end a header line early; they are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def format_record(row: dict) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP headers of its response but not the payload."""
    payload = row["payload"] or b""
    length = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    revisit = row["record_type"] == "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"Content-Length: {len(block) + (0 if revisit else len(payload))}",
            "Content-Type: application/http; msgtype=response"]
    values = dict(row, payload_digest=row["payload_digest"] and "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode())
    values |= {c: f"<{values[c]}>" for c in IDS if values[c] is not None}
    head += [f"{name}: {_one_line(values[c])}" for c, name in HEADERS.items() if values[c] is not None]
    head += [f"WARC-Profile: {REVISIT_PROFILE}"] * revisit
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + (b"" if revisit else payload) + b"\r\n\r\n"


def _head(stream: io.BufferedIOBase, within: int = 1 << 62) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and what is left of ``within`` bytes after them."""
    out = {}
    while within and (line := stream.readline(within)):
        within -= len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out, within


def read_records(stream: io.BufferedIOBase, wanted=lambda record: True, payloads: bool = True) -> Iterator[dict]:
    """The wanted records of an open, uncompressed WARC stream.

    ``wanted`` sees the header columns only. Blocks of other records are skipped undecoded.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head, _ = _head(stream)
        length = int(head["content-length"])
        row = {c: head.get(name.lower()) for c, name in HEADERS.items()}
        if (digest := row["payload_digest"]) and digest.startswith("sha1:") and len(digest) == 37:
            row["payload_digest"] = base64.b32decode(digest[5:]).hex()
        row |= {c: row[c].removeprefix("<").removesuffix(">") for c in IDS if row[c]}
        if not wanted(row):
            stream.seek(length, 1)
            continue
        row |= {"payload_bytes": length, "payload": None}
        if head.get("content-type", "").startswith("application/http"):
            http, length = _head(stream, length)
            stated = http.get("content-length", "")
            row["payload_bytes"] = int(stated) if stated.isdecimal() else length
        if payloads and row["record_type"] != "revisit":
            row["payload"] = stream.read(length)[:row["payload_bytes"]]
        else:
            stream.seek(length, 1)
        yield row


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.uri = options["path"]
        self.payloads = str(options.get("payloads", "true")).lower() == "true"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith | IsNotNull) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        store, path = _open(self.uri)
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        return [WarcFile(x.path) for x in found if x.is_file and re.search(r"(^|/)[^._/][^/]*\.warc(\.gz)?$", x.path)]

    def _wanted(self, row: dict) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None or not (isinstance(f, IsNotNull) or isinstance(f, EqualTo) and value == f.value
                                     or isinstance(f, In) and value in f.value
                                     or isinstance(f, StringStartsWith) and value.startswith(f.value)):
                return False
        return True

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        store, _ = _open(self.uri)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            rows, size = [], 0
            for row in read_records(io.BufferedReader(stream, 1 << 20), self._wanted, self.payloads):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFile(WriterCommitMessage):
    hidden: str
    final: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        if overwrite:
            raise ValueError("a WARC archive is only ever added to; use mode('append')")
        self.uri = options["path"]
        self.level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile | None:
        store, path = _open(self.uri)
        store.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        done = WrittenFile(f"{path}/_{name}", f"{path}/{name}")
        with store.open_output_stream(done.hidden, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(format_record(row), self.level, mtime=0))
        return done

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, _ = _open(self.uri)
        for m in filter(None, messages):
            store.move(m.hidden, m.final)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Hidden files of tasks that failed stay behind; readers pass over them."""
        store, _ = _open(self.uri)
        for m in filter(None, messages):
            store.delete_file(m.hidden)


class WarcDataSource(DataSource):
    """WARC files. Options: ``path``; ``payloads`` (false: headers only); ``level`` (gzip level for writing).

    Rows to write need the columns of ``SCHEMA``; null header columns are left out of a record, a null payload
    is empty. ``payload_digest`` is a SHA-1 in lower-case hex.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options), overwrite)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
