"""Documents that hold benchmark passages, verbatim or paraphrased.

1. Passages of ``PASSAGE_WORDS`` words are tf-idf vectors over hashed terms.  A
   randomised singular value decomposition of all passages gives a small latent
   space: each task adds its rows to the sketch A'A·Omega, whose size doesn't
   depend on the corpus, and the sketch alone yields the singular vectors
   (a Nystrom approximation).
2. Benchmark items are projected and compared with every stretch of the
   documents that has an item's length, in steps of ``STEP_WORDS`` words; where the
   cosine peaks above a limit, the stretch is a candidate.  The limit is low enough
   for items of 15 words with a fifth of them replaced.
3. Candidates with too few of the item's words, in any order, are passed over.  One
   of the others counts when the longest common subsequence of words covers
   enough of the item, and also of its answer, the item's last words.

Items are the stated query set; they are compared in blocks of ``ITEM_BLOCK``.

Odd input: null or empty texts and items match nothing; items of fewer than
``MIN_ITEM_WORDS`` words are too short to tell and are left out; repeated items
each get their rows; empty tables give no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.hashing import hash_words, slices_by_bytes
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

TERMS = 1 << 13
RANK = 48
PASSAGE_WORDS = 32
STEP_WORDS = 4
MIN_ITEM_WORDS = 8
ITEM_BLOCK = 4_096
MIN_COSINE = 0.6
# Words before and after a stretch that may belong to the item too.
MARGIN_WORDS = 8
WINDOWS_AT_ONCE = 4_096
STRETCHES_AT_ONCE = 1_024
MIN_COVERED = 0.6
ANSWER_WORDS = 8
MIN_ANSWER_COVERED = 0.5
PARTS = 16


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return hash_words([t.lower() for t in texts])


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % TERMS


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        ids = batch.column(0).to_pylist()
        for lo, hi in slices_by_bytes(texts):
            yield ids[lo:hi], *_words(texts[lo:hi])


def _passages(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms in rows of ``size`` words, and the word number at which each row starts.

    Rows never span documents; places beyond a document's end hold the spare term ``TERMS``.
    """
    counts = -(-np.diff(bounds) // size)
    first = np.cumsum(counts) - counts
    starts = np.repeat(bounds[:-1] - first * size, counts) + np.arange(counts.sum()) * size
    places = starts[:, None] + np.arange(size)
    terms = np.append(_terms(words), TERMS)
    return terms[np.where(places < np.repeat(bounds[1:], counts)[:, None], places, len(words))], starts


def _row_sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row of terms the sum of their vectors; ``table`` has a zero vector for the spare term."""
    total = table[rows[:, 0]]
    for column in rows.T[1:]:
        total += table[column]
    return total


def _emit(table: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(range(PARTS), pa.int32()), [p.astype(np.float32).tobytes() for p in np.split(table, PARTS)]], names=["part", "sums"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many passages each term stands; the last parts' spare row counts the passages."""
    table = np.zeros((TERMS + PARTS, 1))
    for _, words, bounds in _in_slices(batches):
        rows = np.sort(_passages(words, bounds, PASSAGE_WORDS)[0].astype(np.int16), axis=1)
        repeated = np.zeros(rows.shape, dtype=bool)
        repeated[:, 1:] = rows[:, 1:] == rows[:, :-1]
        table[:TERMS, 0] += np.bincount(rows[~repeated], minlength=TERMS + 1)[:TERMS]
        table[-1] += len(rows)
    yield _emit(table)


def _sketch(weights: np.ndarray):
    """This task's share of A'A·Omega."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        omega = np.vstack([_omega() * weights[:, None], np.zeros((1, RANK), np.float32)])
        total = np.zeros((TERMS, RANK))
        for _, words, bounds in _in_slices(batches):
            rows, _ = _passages(words, bounds, PASSAGE_WORDS)
            projected = _row_sums(omega, rows)
            for k in range(RANK):
                total[:, k] += np.bincount(rows.ravel(), np.repeat(projected[:, k], PASSAGE_WORDS), TERMS + 1)[:TERMS]
        yield _emit(total * weights[:, None])

    return run


def _omega() -> np.ndarray:
    return np.random.RandomState(7).standard_normal((TERMS, RANK)).astype(np.float32)


def _add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(s.as_py(), np.float32).astype(np.float64) for b in batches for s in b.column("sums"))
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["part", "sums"])


def _summed(texts: DataFrame, job, columns: int) -> np.ndarray:
    """Add up the tables that ``job`` makes in each task; the result's size is fixed."""
    parts = texts.mapInArrow(job, "part int, sums binary").groupBy("part").applyInArrow(_add_up, "part int, sums binary").collect()
    return np.concatenate([np.frombuffer(bytes(r.sums)).reshape(-1, columns) for r in sorted(parts)]) if parts else np.zeros((TERMS + PARTS, columns))


def latent_space(texts: DataFrame) -> np.ndarray:
    """(TERMS, RANK): tf-idf weight of each term times its whitened right singular vectors."""
    counts = _summed(texts, _count_terms, 1)[:, 0]
    weights = np.log((1 + counts[-1]) / (1 + counts[:TERMS])).astype(np.float32)
    sketch = _summed(texts, _sketch(weights), RANK)[:TERMS]
    # A'A is close to Y (Omega'Y)^-1 Y', and its eigenvectors are A's right singular vectors.
    core = _omega().T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    usable = values > max(values.max(), 1e-12) * 1e-9
    left, singular, _ = np.linalg.svd(sketch @ (vectors[:, usable] / np.sqrt(values[usable])), full_matrices=False)
    basis = np.zeros((TERMS, RANK), dtype=np.float32)
    basis[:, : left.shape[1]] = left / np.maximum(singular, 1e-9)
    return basis / max(np.abs(basis).max(), 1e-12) * weights[:, None]


def common_subsequence(a: list[int], b: list[int]) -> list[int]:
    """For each prefix of ``a`` the length of its longest common subsequence with ``b`` (bit-parallel)."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    lengths, total = [], 0
    for i in range(len(a)):
        total += not row >> i & 1
        lengths.append(total)
    return lengths


def _cosines(targets: np.ndarray, sums: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cosine of each target with each stretch from place i to ``ends[i]`` of the running sums."""
    cosines = np.empty((len(targets), len(ends)), dtype=np.float32)
    for lo in range(0, len(ends), STRETCHES_AT_ONCE):
        hi = min(lo + STRETCHES_AT_ONCE, len(ends))
        stretches = (sums[ends[lo:hi]] - sums[lo:hi]).astype(np.float32)
        norms = np.sqrt(np.einsum("ij,ij->i", stretches, stretches))
        np.divide(targets @ stretches.T, np.maximum(norms, 1e-9), out=cosines[:, lo:hi])
    return cosines


def _peaks(cosines: np.ndarray) -> np.ndarray:
    """Places where a row is above the limit and not below its neighbours."""
    at = np.flatnonzero(cosines >= MIN_COSINE)
    padded = np.concatenate([[-1], cosines, [-1]])
    return at[(cosines[at] >= padded[at]) & (cosines[at] > padded[at + 2])]


def _sharing_words(item: np.ndarray, windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the windows at ``starts`` hold enough words of the item for a common subsequence to count.

    ``windows`` are views of the words' upper 16 bits; chance hits only let more windows pass.
    """
    member = np.zeros(1 << 16, dtype=np.uint8)
    member[item >> np.uint64(48)] = 1
    enough = np.empty(len(starts), dtype=bool)
    for lo in range(0, len(starts), WINDOWS_AT_ONCE):
        found = member[windows[starts[lo : lo + WINDOWS_AT_ONCE]]]
        enough[lo : lo + WINDOWS_AT_ONCE] = np.einsum("ij->i", found, dtype=np.uint32, casting="safe") >= MIN_COVERED * len(item)
    return enough


def _search(space, items):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("cosine", pa.float64()), ("covered", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, queries = np.vstack([space.value, np.zeros((1, RANK), np.float32)]), items.value
        by_steps: dict[int, list[int]] = {}
        for i, (_, words) in enumerate(queries):
            by_steps.setdefault(max(1, round(len(words) / STEP_WORDS)), []).append(i)
        unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        targets = {k: unit(np.stack([latent[_terms(queries[i][1])].sum(axis=0) for i in own])) for k, own in by_steps.items()}
        lists = [words.tolist() for _, words in queries]
        for ids, words, bounds in _in_slices(batches):
            if not len(words):
                continue
            rows, starts = _passages(words, bounds, STEP_WORDS)
            sums = np.zeros((len(starts) + 1, RANK))
            np.cumsum(_row_sums(latent, rows), axis=0, out=sums[1:])
            doc = np.searchsorted(bounds, starts, side="right") - 1
            last = np.searchsorted(starts, bounds[1:])[doc]
            best: dict[tuple[int, int], tuple] = {}
            longest = max(by_steps, default=0) * STEP_WORDS + 2 * MARGIN_WORDS
            short_hashes = np.append((words >> np.uint64(48)).astype(np.uint16), np.zeros(longest, np.uint16))
            for k, own in by_steps.items():
                windows = np.lib.stride_tricks.sliding_window_view(short_hashes, k * STEP_WORDS + 2 * MARGIN_WORDS)
                cosines = _cosines(targets[k], sums, np.minimum(np.arange(len(starts)) + k, last))
                for q, row in enumerate(cosines):
                    at = _peaks(row)
                    item = lists[own[q]]
                    lo = np.maximum(bounds[doc[at]], starts[at] - MARGIN_WORDS)
                    hi = np.minimum(bounds[doc[at] + 1], starts[at] + k * STEP_WORDS + MARGIN_WORDS)
                    likely = _sharing_words(queries[own[q]][1], windows, lo)
                    for stretch_at, first, end in zip(at[likely], lo[likely], hi[likely]):
                        lengths = common_subsequence(item, words[first:end].tolist())
                        covered = lengths[-1] / len(item)
                        answer = lengths[-1] - lengths[-1 - ANSWER_WORDS] if len(item) > ANSWER_WORDS else lengths[-1]
                        if covered >= MIN_COVERED and answer >= MIN_ANSWER_COVERED * ANSWER_WORDS:
                            pair = (ids[doc[stretch_at]], queries[own[q]][0])
                            start = int(starts[stretch_at] - bounds[doc[stretch_at]])
                            best[pair] = max(best.get(pair, (0.0,)), (covered, float(row[stretch_at]), start))
            rows = [(d, i, start, cosine, covered) for (d, i), (covered, cosine, start) in best.items()]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 5, schema)], schema=schema)

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start_word, cosine, covered): each benchmark item found in each document."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    space = spark.sparkContext.broadcast(latent_space(texts))
    schema = "doc_id bigint, item_id bigint, start_word bigint, cosine double, covered double"
    found, block = spark.createDataFrame([], schema), []

    def search() -> DataFrame:
        return found.unionByName(texts.mapInArrow(_search(space, spark.sparkContext.broadcast(list(block))), schema))

    for row in benchmark.select("item_id", "text").toLocalIterator():
        words, _ = _words([(row.text or "").encode()])
        if len(words) >= MIN_ITEM_WORDS:
            block.append((row.item_id, words))
        if len(block) == ITEM_BLOCK:
            found = search()
            block.clear()
    return search() if block else found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found."""
    leaks = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
