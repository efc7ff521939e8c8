import math
import random
import re
from collections import Counter

import pytest

from realty_lake.llm import ranked_search
from realty_lake.llm.ranked_search import search, term_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def expected(texts, items, top):
    counts = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for c in counts for w in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, (c, n) in enumerate(zip(counts, sizes)):
            m = 75 + (25 * n * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 12 * m))
                for w in terms(text) if c[w]
            )
            scores.append((-score, doc_id))
        rows += [(item_id, k + 1, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(rows)


def found(spark, docs, items, top):
    table = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search(docs, table, top).collect())


@pytest.mark.parametrize("block_docs,run_docs,short", [(8_192, 512, 1 / 16), (50, 7, 1 / 4), (64, 16, 0), (64, 16, 2)])
def test_matches_brute_force(spark, make_docs, monkeypatch, block_docs, run_docs, short):
    for name, value in (("BLOCK_DOCS", block_docs), ("RUN_DOCS", run_docs), ("SHORT_SHARE", short)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(block_docs)
    words = [f"w{i}" for i in range(60)] + ["É", "ÄB", "Q7", "the", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    line = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=n))
    texts = [None, "", "...", "same W3 w9", "same W3 w9", "w3 " * 5_000] + [line(rng.randint(1, 60)) for _ in range(500)]
    items = [(i, line(rng.randint(1, 25))) for i in range(30)] + [(90, None), (91, ""), (92, "absent"), (93, "w3 w3 w3")]
    assert found(spark, make_docs(texts), items, 7) == expected(texts, items, 7)


def test_rounds_of_items_give_the_same_rows(spark, make_docs, monkeypatch):
    texts = [f"a{i % 7} b{i % 5} c{i}" for i in range(80)]
    items = [(i, f"a{i % 7} c{i} b1") for i in range(12)] + [(3, "a3 c3 b1")]
    monkeypatch.setattr(ranked_search, "ROUND_BYTES", 40)
    assert found(spark, make_docs(texts), items, 5) == expected(texts, items[:12], 5)


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "Ab9 é_" * 1_000
    whole = [w for words in term_runs(text) for w in words]
    monkeypatch.setattr(ranked_search, "_PIECE", 10)
    assert [w for words in term_runs(text) for w in words] == whole == [w.encode() for w in terms(text)]


def test_empty_tables(spark, make_docs):
    docs = make_docs(["x"])
    assert found(spark, docs.where("false"), [(1, "x")], 5) == []
    assert search(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert found(spark, docs, [(1, "x")], 5) == expected(["x"], [(1, "x")], 5)
