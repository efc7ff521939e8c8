"""Groups of documents whose sets of word shingles are similar, by a size-aware join.

A document's set holds its distinct five-word shingles (A-Z lower-cased; a
shorter text is one shingle, a text without words has none).  Two documents link
when their sets' Jaccard similarity is at least ``percent`` hundredths, and the
result names each document's connected component.

* Equal sets are one class; only its smallest document goes on.
* Small sets: similar sets share a subset that drops at most a fifth of
  either.  All such subsets are enumerated, and equal ones meet in a join.
* Large sets: inverted lists are scanned.  A list belongs to a fixed-size subset
  of a set's shingles, the minima of ``ROWS`` hash orders, so documents that only
  share a passage rarely meet.  With ``LISTS`` lists for each set, two sets just at
  80 % similarity miss each other with a probability below 1e-11.
* The boundary is where enumerating costs more than scanning, by the sizes at
  hand.  Sets just below it take both ways, so pairs across it are found.

Both ways give candidate links, each list contributing a star instead of all
its pairs.  Every connected group of candidates is then compared exactly, by
counting common shingles of all its members at once; groups beyond
``GROUP_DOCS`` are cut into blocks that are compared two by two, so no task holds
more than two blocks and no pairs are ever written.

Odd input: null texts are empty and link with nothing; equal documents link;
an empty table gives no rows; extra columns are ignored.  ``doc_id`` must not be
null and must not repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.hashing import distinct, hash_words, mix, shingles, slices_by_bytes
from realty_lake.operators.graph import connected_components
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

SHINGLE_WORDS = 5
PERCENT = 80
#: Largest set whose subsets may be enumerated.
SMALL_SET = 14
READ_COST = 8
#: Inverted lists that each large set is on, and the shingles that name a list.
LISTS, ROWS = 64, 5
#: From this size on a hash order is cut into ``LISTS`` bins instead of drawing an order for each list.
BINNED_SET = 5 * LISTS
#: Postings per shard of the inverted lists, and per flush of a task.
SHARD_POSTINGS, FLUSH_POSTINGS = 500_000, 1_500_000
#: Members of a candidate group that one task compares with each other.
GROUP_DOCS = 1_024


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for lo, hi in slices_by_bytes(texts):
        words, bounds = hash_words([t.lower() for t in texts[lo:hi]])
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield distinct(shingles(words[a:b], min(size, b - a))) if b > a else words[:0]


def least_common(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any similar set."""
    return -(-percent * n // 100)


def _profile(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, small = [], [], []
            for found in shingle_sets([t or b"" for t in batch.column(1).to_pylist()], size):
                data = found.tobytes()
                sizes.append(len(found))
                keys.append(hashlib.blake2b(data, digest_size=16).digest())
                small.append(data if 0 < len(found) <= SMALL_SET else None)
            k = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), k[:, 0], k[:, 1], pa.array(small, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n", "k1", "k2", "small"])

    return run


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size whose subsets are enumerated, at the least total cost.

    In units of one shuffled row: a subset costs one; a scanned set costs its second
    reading (``READ_COST``) and a posting on each of its lists.
    """
    def cost(boundary: int) -> float:
        spare = lambda n: n - least_common(n, percent)
        subsets = sum(count * sum(comb(n, k) for k in range(spare(n) + 1)) for n, count in sizes.items() if n <= boundary)
        scanned = sum(count * (READ_COST + LISTS) for n, count in sizes.items() if 100 * n > percent * boundary)
        return subsets + scanned

    return min(range(SMALL_SET + 1), key=cost)


def _subsets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(data, dtype=np.uint64)
                for left in range(least_common(len(found), percent), len(found) + 1):
                    chosen = np.array(list(combinations(range(len(found)), left)))
                    keys = mix(mix(found[chosen]).sum(axis=1, dtype=np.uint64) + np.uint64(left)).view(np.int64)
                    rows.extend((key, left, len(found), doc_id) for key in keys.tolist())
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], names=["key", "common", "n", "doc_id"])

    return run


def _links_of_small_sets(profiles: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Each shared subset links its documents to the smallest set that has it."""
    small = profiles.where(F.col("n").between(1, boundary)).select("doc_id", "small")
    subsets = small.mapInArrow(_subsets(percent), "key bigint, common bigint, n bigint, doc_id bigint")
    centers = subsets.groupBy("key", "common").agg(F.min(F.struct("n", "doc_id")).alias("center"), F.count(F.lit(1)).alias("c")).where("c > 1")
    similar = 100 * F.col("common") >= percent * (F.col("n") + F.col("center.n") - F.col("common"))
    return subsets.join(centers, ["key", "common"]).where(similar).select(F.col("doc_id").alias("a"), F.col("center.doc_id").alias("b"))


def list_keys(found: np.ndarray) -> list[np.ndarray]:
    """The inverted lists of a set; sets of about ``BINNED_SET`` shingles are on both kinds."""
    keys = []
    if len(found) >= BINNED_SET:
        total = np.full(LISTS, 1, dtype=np.uint64)
        for row in range(ROWS):
            order = np.sort(mix(found + np.uint64(row + 1)))
            bins = (order >> np.uint64(64 - LISTS.bit_length() + 1)).astype(np.int64)
            first = np.append(True, bins[1:] != bins[:-1])
            least = np.zeros(LISTS, dtype=np.uint64)
            least[bins[first]] = order[first]
            total = mix(total + least)
        keys.append(mix(total + np.arange(LISTS, dtype=np.uint64)))
    if 4 * len(found) <= 5 * BINNED_SET:
        factors = mix(np.arange(1, LISTS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        least = ((found[:, None] ^ (found[:, None] >> np.uint64(29))) * factors[None, :]).min(axis=0)
        total = np.full(LISTS, 2, dtype=np.uint64)
        for row in least.reshape(ROWS, LISTS):
            total = mix(total + row)
        keys.append(mix(total + np.arange(LISTS, dtype=np.uint64)))
    return keys


def _postings(size: int, least: int, shards: int):
    """Rows of (shard, postings); documents that meet on a list within a flush are linked at once (shard -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        hashes, docs, held = [], [], 0

        def flush() -> pa.RecordBatch:
            h = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
            d = np.repeat(np.array([x for x, _ in docs], np.int64), [n for _, n in docs])
            order = np.lexsort((d, h))
            h, d = h[order], d[order]
            first = np.append(True, h[1:] != h[:-1])[: len(h)]
            center = d[np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))] if len(h) else d
            local = np.unique(np.column_stack([d[~first], center[~first]]), axis=0)
            h, d = h[first], d[first]
            shard = (h >> np.uint64(32)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order])) + 1
            rows = [(int(shard[part[0]]), h[part].astype(np.uint32).tobytes(), d[part].tobytes()) for part in np.split(order, cuts) if len(part)]
            if len(local):
                rows.append((-1, local[:, 0].tobytes(), local[:, 1].tobytes()))
            hashes.clear()
            docs.clear()
            columns = list(zip(*rows)) or [[]] * 3
            return pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["shard", "x", "y"])

        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets([t or b"" for t in batch.column(1).to_pylist()], size)):
                if len(found) < least or not len(found):
                    continue
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                if digest in seen:
                    continue
                seen.add(digest)
                keys = list_keys(found)
                hashes.extend(keys)
                docs.append((doc_id, LISTS * len(keys)))
                held += docs[-1][1]
                if held >= FLUSH_POSTINGS:
                    yield flush()
                    held = 0
        yield flush()

    return run


def _scan_lists(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each document of an inverted list to the list's smallest."""
    parts = [(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.int64)) for b in batches for x, y in zip(b.column("x"), b.column("y"))]
    h, d = np.concatenate([x for x, _ in parts]), np.concatenate([y for _, y in parts])
    order = np.lexsort((d, h))
    h, d = h[order], d[order]
    first = np.append(True, h[1:] != h[:-1])
    center = d[np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))]
    links = np.unique(np.column_stack([d, center])[d != center], axis=0)
    yield pa.record_batch([links[:, 0], links[:, 1]], names=["a", "b"])


def _unpack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x, y in zip(batch.column("x"), batch.column("y")):
            yield pa.record_batch([np.frombuffer(x.as_py(), np.int64), np.frombuffer(y.as_py(), np.int64)], names=["a", "b"])


def _links_of_large_sets(texts: DataFrame, profiles: DataFrame, size: int, boundary: int, percent: int) -> DataFrame:
    shards = profiles.count() * LISTS // SHARD_POSTINGS + 1
    postings = materialize(
        texts.mapInArrow(_postings(size, percent * boundary // 100 + 1, shards), "shard int, x binary, y binary"), "shingle-lists"
    )
    met = postings.where("shard >= 0").repartition(max(shards, 1), "shard").groupBy("shard").applyInArrow(_scan_lists, "a bigint, b bigint")
    return met.unionByName(postings.where("shard < 0").mapInArrow(_unpack_links, "a bigint, b bigint"))


def _local_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set it is connected to, by counting common shingles of all pairs."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = df[token] > 1
    number = np.cumsum(df > 1) - 1
    token, owner = number[token[shared]], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = 4096 if len(sets) > 64 else 1 << 16
    for lo in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        a, b = np.searchsorted(token, [lo, lo + step])
        block = np.zeros((len(sets), min(step, int(token[-1]) + 1 - lo)), dtype=np.float32)
        block[owner[a:b], token[a:b] - lo] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    label = np.full(len(sets), -1)
    for i in range(len(sets)):
        if label[i] < 0:
            front = np.array([i])
            while len(front):
                label[front] = i
                front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
    return label


def _compare(size: int, percent: int):
    """Exact links within each group of one task, as (document, smallest document reached)."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for batch in batches:
            ids, comps = batch.column("doc_id").to_pylist(), batch.column("component").to_pylist()
            for doc_id, comp, found in zip(ids, comps, shingle_sets(batch.column("text").to_pylist(), size)):
                docs, sets = groups.setdefault(comp, ([], []))
                docs.append(doc_id)
                sets.append(found)
        pairs = []
        for docs, sets in groups.values():
            order = np.argsort(docs)
            label = _local_groups([sets[i] for i in order], percent)
            docs = np.array(docs)[order]
            pairs.append(np.column_stack([docs, docs[label]]))
        pairs = np.concatenate(pairs)
        yield pa.record_batch([pairs[:, 0], pairs[:, 1]], names=["a", "b"])

    return run


def _confirmed(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, component_id) of the documents of all candidate groups."""
    members = materialize(connected_components(candidates, "a", "b"), "similar-candidates")
    shared_tasks = 4 * members.count() // GROUP_DOCS + 1
    blocks = F.ceil(F.col("size") / GROUP_DOCS).cast("int")
    # Small groups share tasks; a group of several blocks gets a task for each two of them.
    tasks = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select(
        F.col("node").alias("doc_id"),
        "component",
        "blocks",
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(shared_tasks))).alias("task"),
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
    )
    # The same join at every size; a broadcast of the candidates would only do for few of them.
    sets = texts.join(tasks.hint("merge"), "doc_id")
    compare = lambda rows: rows.groupBy("task", "i", "j").applyInArrow(_compare(size, percent), "a bigint, b bigint")
    found = materialize(compare(sets.where("blocks = 1")), "similar-documents").select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
    if tasks.where("blocks > 1").isEmpty():
        return found
    across = connected_components(materialize(compare(sets.where("blocks > 1")), "similar-blocks"), "a", "b")
    return found.unionByName(across.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    own = materialize(texts.mapInArrow(_profile(size), "doc_id bigint, n bigint, k1 bigint, k2 bigint, small binary"), "shingle-profiles")
    small = own.where(F.col("n").between(1, 2 * SMALL_SET)).groupBy("n").count().collect()
    boundary = choose_boundary({r.n: r["count"] for r in small}, percent)
    classes = own.where("n > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("first"))
    firsts = materialize(
        own.join(classes, ["k1", "k2"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "shingle-classes"
    )
    links = _links_of_small_sets(own, boundary, percent).unionByName(_links_of_large_sets(texts, own, size, boundary, percent))
    for side in ("a", "b"):
        links = links.join(firsts.select(F.col("doc_id").alias(side), F.col("first").alias(f"{side}_first")), side)
    links = materialize(links.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")).where("a != b").distinct(), "similar-links")
    groups = _confirmed(texts, links, size, percent).withColumnRenamed("doc_id", "first")
    return firsts.join(groups, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id")
    )


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity group of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
