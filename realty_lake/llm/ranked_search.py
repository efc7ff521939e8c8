"""Ranked lexical search: the best documents for each of a stated set of query items.

The score is a whole-number form of BM25, so ranks don't depend on rounding or on how
the documents are spread:

    score = sum over the item's terms of  w * ((1000000000 * tf) div (1000 * tf + 12 * m))
    w = floor(1000 * ln((2 N + 2) / (2 df + 1))),  m = 75 + (25 * n * N) div L

with N documents that have terms, L terms in all, n terms in the document, df documents
with the term and tf its occurrences in the document.

Every task reads its documents once and writes an index of blocks: for each term asked
for, the block's documents that hold it.  The search then visits each block for each item:

* Short lists are merged term by term into one list of summed scores.
* That list and the long lists are read document by document, in runs.  The merged list
  acts as one more iterator with a known bound: once the long lists alone can't reach the
  worst of the best scores so far, only its documents are looked at, and a document is
  given up as soon as the bounds of the lists left can't lift it there.

Each task returns its best documents for each item, and these are ranked together.

Odd input: null and empty texts have no terms and are found by nothing; an item without
terms has no rows; an item that is repeated exactly counts once, and other texts under
its id are ranked on their own; rows without doc_id are ignored, repeated ones ranked
each; an empty table gives no rows; extra columns are ignored.  Items are searched in
rounds of about ``ROUND_BYTES``, so any number of them fits in memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

TOP = 20
#: Text of the items that are searched at once.
ROUND_BYTES = 16 << 20
#: Documents of a block, and of a run that is scored before the bar is raised.
BLOCK_DOCS, RUN_DOCS = 8_192, 512
#: A list is short when it holds less than this share of the block's documents.
SHORT_SHARE = 1 / 16
_PIECE = 4 << 20

# Digits, letters and all bytes beyond ASCII make terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def term_runs(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data = (text or "").encode().translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


# --- Index ---


def _index_blocks(numbers: dict[bytes, int]):
    """Blocks of documents with the lists of all terms in ``numbers``, as packed arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, lengths, terms, places, counts = [], [], [], [], []

        def block() -> pa.RecordBatch:
            t, d, c = np.array(terms, np.int32), np.array(places, np.int32), np.array(counts, np.int32)
            order = np.argsort(t, kind="stable")
            t = t[order]
            first = np.flatnonzero(np.append(True, t[1:] != t[:-1])[: len(t)])
            n = np.array(lengths, np.int64)
            packed = [np.array(docs, np.int64), n, t[first], np.append(first, len(t)).astype(np.int64), d[order], c[order]]
            columns = [pa.array([a.tobytes()], pa.binary()) for a in packed]
            columns += [pa.array([int((n > 0).sum())]), pa.array([int(n.sum())]), pa.array([t[first].tolist()], pa.list_(pa.int32())), pa.array([np.diff(np.append(first, len(t))).tolist()], pa.list_(pa.int32()))]
            for held in (docs, lengths, terms, places, counts):
                held.clear()
            return pa.record_batch(columns, names=INDEX_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, found = 0, Counter()
                for words in term_runs(text.as_py()):
                    n += len(words)
                    found.update(map(numbers.get, words))
                found.pop(None, None)
                terms.extend(found)
                counts.extend(found.values())
                places.extend([len(docs)] * len(found))
                docs.append(doc_id)
                lengths.append(n)
                if len(docs) == BLOCK_DOCS:
                    yield block()
        if docs:
            yield block()

    return run


INDEX_COLUMNS = ["docs", "lengths", "terms", "starts", "places", "counts", "n_docs", "n_terms", "term", "df"]
INDEX_SCHEMA = (
    "docs binary, lengths binary, terms binary, starts binary, places binary, counts binary, "
    "n_docs bigint, n_terms bigint, term array<int>, df array<int>"
)


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: their number, their terms, and each term's weight."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


def corpus_of(index: DataFrame, n_numbers: int) -> Corpus:
    total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs = total[0] or 0
    weights = np.zeros(n_numbers, dtype=np.int64)
    for term, df in index.select(F.inline(F.arrays_zip("term", "df"))).groupBy("term").agg(F.sum("df")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return Corpus(n_docs, total[1] or 0, weights)


# --- Search ---


class Block:
    """The lists of one block of the index, with the score of each entry for weight 1."""

    def __init__(self, row: dict[str, bytes], corpus: Corpus):
        self.docs = np.frombuffer(row["docs"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        terms, self.starts = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["starts"], np.int64)
        self.places = np.frombuffer(row["places"], np.int32)
        counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        size = 75 + 25 * lengths * corpus.n_docs // max(corpus.n_terms, 1)
        self.scores = 1_000_000_000 * counts // (1000 * counts + 12 * size[self.places])
        self.bounds = np.maximum.reduceat(self.scores, self.starts[:-1]) if len(terms) else np.empty(0, np.int64)
        self.position = {t: i for i, t in enumerate(terms.tolist())}

    def lists(self, query: dict[int, int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(bound, places, scores) of the query's terms, ``query`` giving each term's weight."""
        found = []
        for term, weight in query.items():
            i = self.position.get(term)
            if i is not None and weight:
                part = slice(self.starts[i], self.starts[i + 1])
                found.append((int(self.bounds[i]) * weight, self.places[part], self.scores[part] * weight))
        return found


def _merged(lists: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and summed scores over all lists, term by term."""
    sums = np.zeros(n_docs, dtype=np.int64)
    for _, places, scores in lists:
        sums[places] += scores
    places = np.flatnonzero(sums)
    return places, sums[places]


def _best(docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:top]
    return docs[order], scores[order]


def search_block(
    block: Block, query: dict[int, int], best: tuple[np.ndarray, np.ndarray], top: int
) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (documents and scores, best first) after the block's documents have been considered."""
    lists = sorted(block.lists(query), key=lambda x: x[0])
    is_short = [len(places) < SHORT_SHARE * len(block.docs) for _, places, _ in lists]
    places, sums = _merged([x for x, short in zip(lists, is_short) if short], len(block.docs))
    long = [x for x, short in zip(lists, is_short) if not short]
    reach = np.cumsum([0] + [bound for bound, _, _ in long])  # what the first lists can add together
    bar = int(best[1][-1]) if len(best[1]) == top else 1
    if len(sums) >= top:
        bar = max(bar, int(np.partition(sums, -top)[-top]))  # the final scores are no lower
    # Documents outside the merged list must be on a list that lifts the reach to the bar.
    needed = long[max(int(np.searchsorted(reach, bar)) - 1, 0) :]
    if needed:
        outside = np.unique(np.concatenate([p for _, p, _ in needed]))
        everywhere = np.union1d(places, outside)
        scores = np.zeros(len(everywhere), dtype=np.int64)
        scores[np.searchsorted(everywhere, places)] = sums
        places, sums = everywhere, scores
    for lo in range(0, len(places), RUN_DOCS):
        at, scores = places[lo : lo + RUN_DOCS], sums[lo : lo + RUN_DOCS]
        for k in range(len(long), -1, -1):
            alive = scores + reach[k] >= bar
            at, scores = at[alive], scores[alive]
            if not k or not len(at):
                break
            _, held, added = long[k - 1]
            i = np.minimum(np.searchsorted(held, at), len(held) - 1)
            scores = scores + np.where(held[i] == at, added[i], 0)
        if len(at):
            best = _best(np.concatenate([best[0], block.docs[at]]), np.concatenate([best[1], scores]), top)
            bar = max(bar, int(best[1][-1])) if len(best[1]) == top else bar
    return best


def _search(queries: list[dict[int, int]], corpus: Corpus, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, corpus)
                best = [search_block(block, query, held, top) for query, held in zip(queries, best)]
        query = np.repeat(np.arange(len(queries), dtype=np.int32), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate([x[i] for x in best] or [np.empty(0, np.int64)]) for i in (0, 1))
        yield pa.record_batch([query, docs, scores], names=["query", "doc_id", "score"])

    return run


def _top_rows(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_round(docs: DataFrame, items: list[tuple[int, str]], top: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    counted = [Counter(numbers.setdefault(w, len(numbers)) for words in term_runs(text) for w in words) for _, text in items]
    index = materialize(docs.mapInArrow(_index_blocks(numbers), INDEX_SCHEMA), "search-index")
    corpus = corpus_of(index, len(numbers))
    queries = [{t: n * int(corpus.weights[t]) for t, n in count.items()} for count in counted]
    packed = index.select("docs", "lengths", "terms", "starts", "places", "counts")
    found = packed.mapInArrow(_search(queries, corpus, top), "query int, doc_id bigint, score bigint")
    # Ranked in parts first, so that no task gets the best documents of all others at once.
    parts = _top_rows(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "part"], top)
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "query int, item_id bigint")
    return _top_rows(parts.drop("rank"), ["query"], top).join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` best documents for each item with a score above 0."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    items = items.select(F.col("item_id").cast("bigint"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = size // ROUND_BYTES + 1
    found = None
    for k in range(rounds):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).collect()
        part = _search_round(docs, [tuple(r) for r in asked], top)
        found = part if found is None else found.unionByName(part)
    return found


def searched_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
