"""Word spans that occur earlier in the corpus are taken out of documents.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a
window whose words also start earlier (in a smaller ``doc_id``, or earlier in the
same document) is removed; windows are judged on the input, not on what is left.

Windows are compared by 64-bit fingerprints, in two rounds so that only few of
them are shuffled:

1. Each window names an anchor, its least run of ``ANCHOR`` words by hash, so equal
   windows have equal anchors and neighbours mostly share theirs.  Anchors that
   stand in one place only can't belong to a repeated window.
2. The windows of repeated anchors meet by fingerprint, and all but the earliest
   place of each are marked.

In both rounds a task first combines what it has read itself and sends one place
for each hash, so a passage that a third of all documents share costs one row per
task.

Odd input: null and empty texts have no words; a document of fewer than ``WINDOW``
words stays; a long repeated word removes its later windows; an empty table gives
no rows; extra columns are ignored.  ``doc_id`` must not be null and must not repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.hashing import hash_words, shingles, slices_by_bytes
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

WINDOW = 20
ANCHOR = 8
#: Places per shuffled shard, and per flush of a task.
SHARD_PLACES, FLUSH_PLACES = 500_000, 1_000_000
#: Documents' characters for each anchor, to choose the number of shards.
CHARS_PER_ANCHOR = 40

_SHARDED = "shard int, hashes binary, docs binary, places binary"
_PLACES = "doc_id bigint, place int"


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the place of its anchor, the leftmost least of its runs of words."""
    runs = shingles(words, min(ANCHOR, window))
    span = window - min(ANCHOR, window) + 1
    return np.arange(len(runs) - span + 1) + np.lib.stride_tricks.sliding_window_view(runs, span).argmin(axis=1)


class _Places:
    """Collects (hash, document, place) and hands them out by shard, one place per hash."""

    def __init__(self, shards: int, mark_first: bool):
        self._shards, self._mark_first, self._held, self.size = shards, mark_first, [], 0

    def add(self, hashes: np.ndarray, doc_id: int, places: np.ndarray) -> None:
        self._held.append((hashes, np.full(len(hashes), doc_id, np.int64), places.astype(np.int32)))
        self.size += len(hashes)

    def flush(self) -> pa.RecordBatch:
        """Places that share a hash with an earlier one here are settled: they go to shard -1."""
        rows = []
        if self.size:
            h, d, p = (np.concatenate(x) for x in zip(*self._held))
            order = np.lexsort((p, d, h))
            h, d, p = h[order], d[order], p[order]
            later = np.append(False, h[1:] == h[:-1])
            settled = later | np.append(later[1:], False) if self._mark_first else later
            if settled.any():
                rows.append((-1, b"", d[settled].tobytes(), p[settled].tobytes()))
            h, d, p = h[~later], d[~later], p[~later]
            shard = ((h >> np.uint64(32)) % np.uint64(self._shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                rows.append((int(shard[part[0]]), h[part].tobytes(), d[part].tobytes(), p[part].tobytes()))
        self._held, self.size = [], 0
        columns = list(zip(*rows)) or [[]] * 4
        return pa.record_batch([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names=["shard", "hashes", "docs", "places"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, list[int] | None]]:
    """Document id, word hashes and, from a third column, the places found so far."""
    for batch in batches:
        texts, ids = [t or b"" for t in batch.column(1).to_pylist()], batch.column(0).to_pylist()
        for lo, hi in slices_by_bytes(texts):
            words, bounds = hash_words(texts[lo:hi])
            for i, a, b in zip(range(lo, hi), bounds[:-1], bounds[1:]):
                yield ids[i], words[a:b], batch.column(2)[i].values.to_numpy() if batch.num_columns > 2 else None


def _send_anchors(window: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Places(shards, mark_first=True)
        for doc_id, words, _ in _documents(batches):
            if len(words) >= window:
                places = _anchors(words, window)
                places = places[np.append(True, places[1:] != places[:-1])]
                found.add(shingles(words, min(ANCHOR, window))[places], doc_id, places)
            if found.size >= FLUSH_PLACES:
                yield found.flush()
        yield found.flush()

    return run


def _send_windows(window: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Places(shards, mark_first=False)
        for doc_id, words, repeated in _documents(batches):
            starts = np.flatnonzero(np.isin(_anchors(words, window), repeated))
            found.add(shingles(words, window)[starts], doc_id, starts)
            if found.size >= FLUSH_PLACES:
                yield found.flush()
        yield found.flush()

    return run


def _repeated(mark_first: bool):
    """Places whose hash another place of the shard has too; without ``mark_first`` the earliest is spared."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(x.as_py() for x in row) for b in batches for row in zip(b.column("hashes"), b.column("docs"), b.column("places"))]
        h, d, p = (np.concatenate([np.frombuffer(row[i], t) for row in parts]) for i, t in enumerate((np.uint64, np.int64, np.int32)))
        if key[0].as_py() >= 0:
            order = np.lexsort((p, d, h))
            h, d, p = h[order], d[order], p[order]
            later = np.append(False, h[1:] == h[:-1])
            chosen = later | np.append(later[1:], False) if mark_first else later
            d, p = d[chosen], p[chosen]
        yield pa.record_batch([d, p], names=["doc_id", "place"])

    return run


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, places in zip(batch.column("docs"), batch.column("places")):
            yield pa.record_batch([np.frombuffer(docs.as_py(), np.int64), np.frombuffer(places.as_py(), np.int32)], names=["doc_id", "place"])


def _meet(sent: DataFrame, mark_first: bool, name: str) -> DataFrame:
    """(doc_id, places) of all places that share their hash."""
    sent = materialize(sent, name)
    across = sent.where("shard >= 0").groupBy("shard").applyInArrow(_repeated(mark_first), _PLACES)
    found = across.unionByName(sent.where("shard < 0").mapInArrow(_settled, _PLACES))
    return materialize(found.groupBy("doc_id").agg(F.collect_set("place").alias("places")), f"{name}-found")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, places): word numbers at which windows start that also start earlier."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = chars // (CHARS_PER_ANCHOR * SHARD_PLACES) + 1
    anchors = _meet(texts.mapInArrow(_send_anchors(window, shards), _SHARDED), True, "span-anchors")
    windows = texts.join(anchors, "doc_id").mapInArrow(_send_windows(window, 2 * shards), _SHARDED)
    return _meet(windows, False, "span-windows")


def _remove(window: int):
    names = ["doc_id", "n_words", "n_removed", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], names=names)

    return run


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the remaining words, joined by spaces, as UTF-8 bytes."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.join(repeated_windows(docs, window), "doc_id", "left").mapInArrow(
        _remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    )


def deduplicated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed and the digest of the rest."""
    kept = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
