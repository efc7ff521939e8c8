"""WARC archives of web pages, deduplicated with revisit records.

1. Every page is written as a response record into capture archives, one task
   per input partition, and each record's header fields and place go into an
   index table.
2. Only these headers are shuffled, by payload digest: of records with equal
   payloads of at least ``min_bytes`` bytes the one with the smallest page id is
   the original, and the others are joined to it.
3. Each capture archive is streamed once more into a deduplicated archive with
   fresh headers: originals keep their payload, the others become short revisit
   records (WARC 1.1, identical-payload-digest).

A task writes files of its own name, and only files listed in the index or
manifest tables count, so retried and speculative tasks cause no repeats.
Archives are rolled at a bounded size, so a task holds the headers of one
archive and one payload at a time.

Odd input: a null html is an empty payload and equals other empty ones; a null
url gives no target URI, and control characters in one are percent-encoded;
an empty table gives no archives and no rows; extra columns are ignored.
``page_id`` must not be null and must not repeat.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.sources.raw_zone import arrow_filesystem
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize, run_folder

#: An archive is closed beyond this many payload bytes or records.
ARCHIVE_BYTES = 64 << 20
ARCHIVE_RECORDS = 50_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:x-page:(-?\d+)>")

_INDEX_SQL = "page_id bigint, url string, digest string, payload_bytes bigint, archive string, position int"
_RECORD_SQL = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _clean_uri(url: str) -> str:
    return "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)


def _http(payload_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One gzip member holding a whole WARC record; fields without a value are left out."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _fields(kind: str, page_id: int, url: str | None, digest: str, payload_bytes: int, date: str) -> dict[str, object]:
    return {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:x-page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _clean_uri(url) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": payload_bytes,
        "Content-Type": "application/http; msgtype=response",
    }


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an open archive, one after another."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while version := archive.readline():
            if version.strip() != b"WARC/1.1":
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = {}
            while line := archive.readline().strip():
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = archive.read(int(fields["Content-Length"]))
            archive.read(4)
            yield fields, block


def _capture(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_filesystem(folder)
        stream, name, held, n = None, None, 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*batch.columns):
                page_id, url, payload = page_id.as_py(), url.as_py(), html.as_py() or b""
                if stream is None:
                    name, held, n = f"capture-{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = files.open_output_stream(f"{base}/{name}", compression=None)
                digest = payload_digest(payload)
                stream.write(_record(_fields("response", page_id, url, digest, len(payload), date), _http(len(payload)) + payload))
                rows.append({"page_id": page_id, "url": url, "digest": digest, "payload_bytes": len(payload), "archive": name, "position": n})
                held, n = held + len(payload), n + 1
                if held >= ARCHIVE_BYTES or n >= ARCHIVE_RECORDS:
                    stream.close()
                    stream = None
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)
        if stream is not None:
            stream.close()

    return run


_INDEX = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("archive", pa.string()), ("position", pa.int32())]
)


def write_captures(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write every page as a response record under ``folder``; return the index of headers."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary"))
    return materialize(rows.mapInArrow(_capture(folder, date), _INDEX_SQL), "capture-index")


def resolve_revisits(index: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The index with each repeated payload's original: ``refers_to`` and its url, null for originals."""
    originals = (
        index.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "original")
    )
    repeated = (F.col("payload_bytes") >= min_bytes) & (F.col("original.page_id") != F.col("page_id"))
    return index.join(originals, "digest", "left").select(
        index["*"],
        F.when(repeated, F.col("original.page_id")).alias("refers_to"),
        F.when(repeated, F.col("original.url")).alias("refers_to_url"),
    )


def _deduplicate(captures: str, folder: str, date: str):
    def run(headers: pa.Table) -> pa.Table:
        files, base = arrow_filesystem(folder)
        source, source_base = arrow_filesystem(captures)
        headers = headers.sort_by("position").to_pylist()
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with source.open_input_stream(f"{source_base}/{headers[0]['archive']}", compression=None) as read, files.open_output_stream(
            f"{base}/{name}", compression=None
        ) as write:
            for h, (_, block) in zip(headers, _records(read), strict=True):
                kind = "response" if h["refers_to"] is None else "revisit"
                fields = _fields(kind, h["page_id"], h["url"], h["digest"], h["payload_bytes"], date)
                if kind == "revisit":
                    block = _http(h["payload_bytes"])
                    fields |= {
                        "WARC-Profile": PROFILE,
                        "WARC-Refers-To": f"<urn:x-page:{h['refers_to']}>",
                        "WARC-Refers-To-Target-URI": _clean_uri(h["refers_to_url"]) if h["refers_to_url"] else None,
                    }
                write.write(_record(fields, block))
        return pa.table({"archive": [name], "n_records": pa.array([len(headers)], pa.int64())})

    return run


def write_deduplicated(resolved: DataFrame, captures: str, folder: str, date: str) -> DataFrame:
    """Rewrite every capture archive with fresh headers and revisit records; return the manifest."""
    written = resolved.groupBy("archive").applyInArrow(_deduplicate(captures, folder, date), "archive string, n_records bigint")
    return materialize(written, "archive-manifest")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_filesystem(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
        )
        number = lambda value: int(_RECORD_ID.fullmatch(value)[1]) if value else None
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for fields, block in _records(stream):
                        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                        if fields["WARC-Type"] == "response":
                            payload = block[block.index(b"\r\n\r\n") + 4 :]
                            if payload_digest(payload) != digest or len(payload) != size:
                                raise ValueError(f"{name}: damaged payload of {fields['WARC-Record-ID']}")
                        rows.append(
                            (number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"))
                        )
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest lists, payloads checked against their digests."""
    names = manifest.select("archive")
    return names.repartition(max(names.count(), 1)).mapInArrow(_read(folder), _RECORD_SQL)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write deduplicated archives of ``pages`` in a new run folder and read them back."""
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures, folder = run_folder(spark, "captures"), run_folder(spark, "archives")
    for place in (captures, folder):
        files, base = arrow_filesystem(place)
        files.create_dir(base, recursive=True)
    index = write_captures(pages, captures, date)
    manifest = write_deduplicated(resolve_revisits(index, min_bytes), captures, folder, date)
    return read_archives(manifest, folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report its record: size, digest, type and the page it refers to."""
    return archive_pages(read_table(spark, tables_dir, "pages")).drop("url")
