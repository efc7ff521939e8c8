import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from realty_lake.llm import perplexity
from realty_lake.llm.perplexity import (
    DOCUMENT, WORD, Shorter, _shorter_runs, labelled_counts, score_documents, surprises, toxic_words, trusted_style,
)


def test_probabilities_add_up_to_one(spark):
    text = b"the cat sat on the mat and the rat ate that hat " * 3
    seen = Counter(int.from_bytes(text[i : i + 4]) for i in range(len(text) - 3))
    model = Shorter(*_shorter_runs(spark.createDataFrame(list(seen.items()), "code long, n long")))
    for context in (b"the", b"at ", b"zzz"):
        codes = int.from_bytes(context) * 256 + np.arange(256)
        counts = np.array([seen[c] for c in codes.tolist()])
        assert np.isclose(np.exp2(-model.surprise(codes, counts).astype(float)).sum(), 1, atol=1e-3)


def test_joined_surprises_equal_those_computed_directly(make_docs, spark):
    rng = random.Random(2)
    texts = [prose(rng) for _ in range(40)] + ["", None, "é", "word " * 400]
    seen = Counter(t[i : i + 4] for text in texts[:20] for t in [b"\0\0\0" + text.encode()] for i in range(len(t) - 3))
    counts = spark.createDataFrame([(int.from_bytes(run), n) for run, n in seen.items()], "code long, n long")
    docs = make_docs(texts).selectExpr("doc_id", "lang", "cast(text as binary) text")
    model = Shorter(*_shorter_runs(counts))
    got = {r.doc_id: (r.bits, r.n_bytes) for r in surprises(docs, counts).collect()}
    for i, text in enumerate(texts):
        padded = b"\0\0\0" + (text or "").encode()
        runs = [padded[k : k + 4] for k in range(len(padded) - 3)]
        expected = model.surprise(np.array([int.from_bytes(r) for r in runs], dtype=np.int64), np.array([seen[r] for r in runs], dtype=np.int64)).sum()
        assert got[i][1] == len(runs) and np.isclose(got[i][0], expected, rtol=2e-3)


def test_only_trusted_texts_are_counted(make_docs, spark):
    texts = ["abcd", "abcdabcd", None, "wxyz", "abcd"]
    docs = make_docs(texts).selectExpr("nullif(doc_id, 4) doc_id", "lang", "cast(text as binary) text")
    docs = docs.unionAll(docs.where("doc_id = 0"))
    kinds = spark.createDataFrame([(i, perplexity.TRUSTED) for i in (0, 1, 2, 99)] + [(3, perplexity.TOXIC)], "doc_id long, kind int")
    counts = {r.code.to_bytes(4): r.n for r in labelled_counts(docs, kinds).where(f"kind = {perplexity.RUN}").collect()}
    assert counts[b"abcd"] == 4 and counts[b"dabc"] == 1 and b"wxyz" not in counts


def test_long_texts_go_on_in_the_next_block(monkeypatch):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 10)
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["en", None]), pa.array([b"abcdefghijklmnopqrstuvwxy", b"short"])], names=["doc_id", "lang", "text"])
    blocks = list(perplexity._blocks([batch]))
    runs = [perplexity._runs(pieces) for _, _, pieces in blocks]
    assert sum(map(len, runs)) == 30 and len(blocks) == 4
    whole = perplexity._runs([b"\0\0\0abcdefghijklmnopqrstuvwxy", b"\0\0\0short"])
    assert np.array_equal(np.concatenate(runs), whole)


def prose(rng):
    return " ".join(rng.choices(["the", "quick", "fox", "jumps", "over", "lazy", "dogs", "while", "many", "others", "sleep"], k=rng.randint(5, 80)))


def test_held_out_accuracy(make_docs, spark):
    rng = random.Random(1)
    noise = lambda: "".join(rng.choices(string.punctuation + string.digits, k=200))
    good = [prose(rng) for _ in range(300)]
    texts = [*good, *[noise() for _ in range(100)], None, ""]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(310, 0, None)], "doc_id long, quality int, toxic int")
    langs = [rng.choice(["en", "en", None]) for _ in texts]
    kept = {r.doc_id for r in trusted_style(make_docs(texts, langs=langs), labels).collect()}
    assert len([i for i in range(150, 300) if i in kept]) >= 145
    assert not kept & set(range(300, 400)) and {400, 401} <= kept
    assert trusted_style(make_docs(texts), labels.where("false")).count() == len(texts)
    assert score_documents(make_docs(texts).where("false"), labels).count() == 0


def test_toxic_documents_are_rejected_by_their_words(make_docs, spark):
    """The insults are made up for the test, and spelled from the same letters as the other words."""
    rng = random.Random(3)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng).split()
        toxic.append(i % 5 == 0)
        if toxic[-1]:
            words.insert(rng.randint(0, len(words)), rng.choice(["Jumpster,", "slozy", "foxhole!"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, 1, int(toxic[i])) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in trusted_style(make_docs(texts), labels).collect()}
    assert not [i for i in range(300, 600) if toxic[i] and i in kept]
    assert len([i for i in range(300, 600) if not toxic[i] and i in kept]) >= 235


def test_evidence_words_are_telling_and_common(spark):
    """Ordinary words that toxic texts hold a little more often, or that one copied toxic text holds, are none."""
    others = [(DOCUMENT, 0, 9_000, 1_000)]
    words = [(WORD, 1, 0, 500), (WORD, 2, 800, 200), (WORD, 3, 0, 9), (WORD, 4, 10, 30), (WORD, 5, 5_000, 0)]
    counts = spark.createDataFrame(others + words, "kind int, code long, n long, toxic long")
    evidence, _ = toxic_words(counts)
    assert sorted(r.word for r in evidence.collect()) == [1, 4]
