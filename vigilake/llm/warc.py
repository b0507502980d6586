"""Web archives: write pages as WARC records and assemble captures from records.

A capture is written as a request, a response (or a revisit, when an earlier page had the
same payload) and a metadata record; the request and the metadata name the response in
``WARC-Concurrent-To``. Reading goes the other way: records are joined through those
identifiers into one nested row for each capture, wherever in the archives they stand.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.tables import keep, scratch_path, slices

#: Payloads below this many bytes are always stored, never referred to.
LEAST_REVISIT = 100
DATE = "2020-01-01T00:00:00Z"
RECORD = ("id string, type string, concurrent_to string, refers_to string, uri string, date string, "
          "payload_digest string, headers map<string, string>, http string, payload binary")


def _record(kind: str, own_id: str, content: bytes, content_type: str, **more: str | None) -> bytes:
    """One compressed record; names of ``more`` are header names with underscores."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{own_id}>", f"WARC-Date: {DATE}"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in more.items() if v is not None]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(content)}", "", ""]
    data = "\r\n".join(lines).encode() + content + b"\r\n\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def _capture(key: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    name = "" if key is None else key
    own = f"urn:capture:{name}:response"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    host, _, path = re.sub(r"^\w+://", "", uri).partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha256:{digest}"}
    if original is None:
        main = _record("response", own, http + payload, "application/http;msgtype=response", **about)
    else:
        main = _record("revisit", own, http, "application/http;msgtype=response", **about,
                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       WARC_Refers_To=f"<urn:capture:{original}:response>")
    linked = {"WARC_Target_URI": uri, "WARC_Concurrent_To": f"<{own}>"}
    return (_record("request", f"urn:capture:{name}:request", request, "application/http;msgtype=request", **linked) + main
            + _record("metadata", f"urn:capture:{name}:metadata", f"key: {name}\r\n".encode(), "application/warc-fields", **linked))


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one capture for each page, in one archive for each task; returns their ``path``.

    Null payloads and addresses count as empty. Of pages with equal payloads of at least
    100 bytes, the one with the smallest key is stored and the others refer to it. Files
    appear under their names only when whole, so tasks can run again.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    equal = rows.where((F.octet_length("payload") >= LEAST_REVISIT) & F.col("key").isNotNull()).select("key", "digest")
    first = equal.groupBy("digest").agg(F.min("key").alias("original"), F.max("key").alias("last")).where("last > original")
    repeats = equal.join(first, "digest").where("key > original").select("key", "digest", "original").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        number = TaskContext.get().partitionId()
        partial = f"{root}/{number:07}.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(partial) as out:
            for batch in batches:
                for part in slices(batch, "payload"):
                    for row in part.to_pylist():
                        out.write(_capture(**row))
        fs.move(partial, f"{root}/{number:07}.warc.gz")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{number:07}.warc.gz"]})

    return keep(rows.join(repeats.hint("shuffle_hash"), ["key", "digest"], "left").mapInArrow(write, "path string"), "archive-list")


def _parse(file) -> Iterator[dict]:
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        content, http = file.read(int(headers.get("content-length", 0))), None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, content = content.partition(b"\r\n\r\n")
            http = head.decode(errors="replace")
        yield {"id": headers.get("warc-record-id", "").strip("<>"), "type": headers.get("warc-type"),
               "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None,
               "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
               "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
               "payload_digest": headers.get("warc-payload-digest"), "headers": list(headers.items()), "http": http, "payload": content}


def read_records(archives: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, plain or compressed."""
    text = pa.string()
    schema = pa.schema([*((n, text) for n in ("id", "type", "concurrent_to", "refers_to", "uri", "date", "payload_digest")),
                        ("headers", pa.map_(text, text)), ("http", text), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs, name = FileSystem.from_uri(path)
                with fs.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw:
                    rows, held = [], 0
                    for record in _parse(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw):
                        rows.append(record)
                        held += len(record["payload"])
                        if held > 4 << 20 or len(rows) == 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit: ``response``, ``request``, ``metadata``.

    A record that names no response, or one that is not there, is left out; a response
    without a request or metadata has null there. Of several such records for a response,
    one with the smallest identifier is taken.
    """
    main = F.col("type").isin("response", "revisit")
    row = F.struct(*(c for c in records.columns))
    linked = records.where(~main & F.col("concurrent_to").isNotNull()).groupBy(F.col("concurrent_to").alias("capture")).agg(
        *(F.min_by(row, F.when(F.col("type") == kind, F.col("id"))).alias(kind) for kind in ("request", "metadata")))
    return (records.where(main).select(F.col("id").alias("capture"), row.alias("response"))
            .join(linked.hint("shuffle_hash"), "capture", "left"))
