"""Drop lines that many documents repeat, keeping each in one document.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys of at least ``min_chars`` code points that stand in at
least ``min_docs`` documents lose all their lines, except those in the largest
``doc_id`` that holds the key.

Method: only key hashes (128 bits), document ids and line numbers are
range-partitioned and sorted by (key, document descending, position), never
the text.  Each task streams its sorted rows: the first document of a key
keeps its lines and the later ones drop theirs once enough documents are seen,
so memory holds no more than ``min_docs`` documents of a key.  The range covers
the document as well, so a key of any size spreads over tasks; the first and
last key of each task may continue next door, and these are settled from one
small summary row per task and edge.  The result is a compressed keep bitmap
for each document that loses lines.

Odd input: a null or empty text is one empty line; lines of only white space
have short keys and stay; repeated lines within one document count as one
document; an empty table gives an empty result; extra columns are ignored.
``doc_id`` must not be null and must not repeat.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def _code_points(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "replace"))


_ROW = pa.schema(
    [("k1", pa.int64()), ("k2", pa.int64()), ("doc_id", pa.int64()), ("line", pa.int32()), ("n_lines", pa.int32())]
)
_ROW_SQL = "k1 bigint, k2 bigint, doc_id bigint, line int, n_lines int"
#: What a row of the streamed pass says.
DROPPED, OPEN, SUMMARY = 0, 1, 2


def _key_rows(min_chars: int):
    """One row per line that is long enough to matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, lines, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = (text.as_py() or b"").split(b"\n")
                for i, part in enumerate(parts):
                    if len(part) < min_chars:
                        continue
                    key = line_key(part)
                    if len(key) >= min_chars and _code_points(key) >= min_chars:
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        docs.append(doc_id)
                        lines.append(i)
                        counts.append(len(parts))
            keys = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([keys[:, 0], keys[:, 1], docs, lines, counts], schema=_ROW)

    return run


def _stream_repeats(min_docs: int):
    """Decide one task's rows, sorted by key, document descending and line.

    The first document of a key keeps its lines.  A key that begins in this task
    drops the others as soon as ``min_docs`` documents are seen.  Rows of the
    task's first key, and of its last key if that is still short of documents,
    stay open, since neighbouring tasks may hold more of them; each of these two
    keys also gives a summary row: documents here in ``line``, largest in ``doc_id``.
    """
    schema = _ROW.append(pa.field("state", pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        waiting: list[tuple] = []
        key, is_first, n_docs, last_doc, top_doc = None, True, 0, None, None

        def flush() -> pa.RecordBatch:
            columns = zip(*out) if out else [[] for _ in schema]
            made = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            out.clear()
            return made

        for batch in batches:
            k1, k2 = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            same = (k1[1:] == k1[:-1]) & (k2[1:] == k2[:-1])
            repeated = np.ones(len(k1), dtype=bool)  # the outer rows may go on in the next batch
            repeated[1:-1] = (same[1:] | same[:-1])[: max(0, len(k1) - 2)]
            for a, b, doc_id, line, n_lines in zip(*(c.to_pylist() for c in batch.filter(pa.array(repeated)).columns)):
                if (a, b) != key:
                    if is_first and key is not None:
                        out.append((*key, top_doc, n_docs, 0, SUMMARY))
                        is_first = False
                    waiting.clear()
                    key, n_docs, last_doc, top_doc = (a, b), 0, None, doc_id
                if doc_id != last_doc:
                    n_docs, last_doc = n_docs + 1, doc_id
                row = (a, b, doc_id, line, n_lines)
                if is_first:
                    out.append((*row, OPEN))
                elif doc_id != top_doc:
                    waiting.append(row)
                if n_docs >= min_docs and waiting:
                    out.extend((*w, DROPPED) for w in waiting)
                    waiting.clear()
                if len(out) > 50_000:
                    yield flush()
        if key is not None:
            out.extend((*w, OPEN) for w in waiting)
            out.append((*key, top_doc, n_docs, 0, SUMMARY))
        yield flush()

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for n, dropped in zip(batch.column(1).to_pylist(), batch.column(2)):
            keep = np.ones(n, dtype=bool)
            keep[dropped.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["doc_id", "n_lines", "keep"])


def unpack_bitmap(keep: bytes, n_lines: int) -> np.ndarray:
    """The keep flags of a document's lines."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=n_lines).astype(bool)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, n_lines, keep): the compressed keep bitmap of each document that loses lines."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_key_rows(min_chars), _ROW_SQL)
    rows = materialize(rows, "line-keys")
    order = [F.col("k1"), F.col("k2"), F.col("doc_id").desc()]
    streamed = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order, "line").mapInArrow(_stream_repeats(min_docs), _ROW_SQL + ", state int"),
        "line-repeats",
    )
    # Two rows per task at most, whatever the size of the data.
    edges = (
        streamed.where(F.col("state") == SUMMARY)
        .groupBy("k1", "k2")
        .agg(F.sum("line").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        .where(F.col("n_docs") >= min_docs)
    )
    settled = streamed.where(F.col("state") == OPEN).join(F.broadcast(edges), ["k1", "k2"]).where("doc_id != top_doc")
    columns = ["doc_id", "line", "n_lines"]
    dropped = streamed.where(F.col("state") == DROPPED).select(columns).unionByName(settled.select(columns))
    per_doc = dropped.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_list("line").alias("dropped"))
    return per_doc.mapInArrow(_bitmaps, "doc_id bigint, n_lines int, keep binary")


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_lines", "n_dropped", "kept"]
    for batch in batches:
        total, lost, kept = [], [], []
        for text, keep in zip(batch.column(1), batch.column(2)):
            text, keep = text.as_py() or b"", keep.as_py()
            n = text.count(b"\n") + 1
            if keep is not None:
                flags = unpack_bitmap(keep, n)
                text = b"\n".join(part for part, stays in zip(text.split(b"\n"), flags) if stays)
            total.append(n)
            lost.append(0 if keep is None else int(n - flags.sum()))
            kept.append(text)
        yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(lost, pa.int64()), pa.array(kept, pa.binary())], names=names)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept): each document's remaining lines, as UTF-8 bytes."""
    keep = line_keep_bitmaps(docs, min_chars, min_docs).select("doc_id", "keep")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.join(keep, "doc_id", "left").mapInArrow(_kept_lines, "doc_id bigint, n_lines bigint, n_dropped bigint, kept binary")


def _replace_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of the documents with their remaining lines; the last column is the bitmap."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, keep in enumerate(batch.column(batch.num_columns - 1)):
            if keep.is_valid:
                lines = texts[i].split("\n")
                texts[i] = "\n".join(x for x, stays in zip(lines, unpack_bitmap(keep.as_py(), len(lines))) if stays)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(range(batch.num_columns - 1))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with all its columns and only the remaining lines as ``text``; ``n_chars``, if there, follows."""
    keep = line_keep_bitmaps(docs, min_chars, min_docs).select("doc_id", F.col("keep").alias("_keep_lines"))
    kept = docs.join(keep, "doc_id", "left").select(*docs.columns, "_keep_lines").mapInArrow(_replace_text, docs.schema)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped and the digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
