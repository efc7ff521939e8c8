import random

import pytest

from realty_lake.llm.decontamination import common_subsequence, find_leaks, without_leaks


def test_common_subsequence_matches_dynamic_programming():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 20))] for _ in range(2))
        rows = [[0] * (len(b) + 1)]
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(rows[-1][j] + 1 if x == y else max(row[-1], rows[-1][j + 1]))
            rows.append(row)
        assert common_subsequence(a, b) == [r[-1] for r in rows[1:]]


def test_finds_verbatim_and_edited_items_only(make_docs, spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3_000)]
    words = lambda n: rng.choices(vocabulary, k=n)
    items = [words(rng.randint(18, 50)) for _ in range(30)]
    texts, leaks = [], {}
    for i in range(400):
        text = words(rng.randint(30, 400))
        if i % 4 == 0:
            item = list(rng.choice(items))
            leaks[i] = items.index(item)
            if i % 8 == 0:
                for k in rng.sample(range(len(item)), len(item) // 10):
                    item[k] = rng.choice(vocabulary)
            at = rng.randint(0, len(text))
            text[at:at] = item
        texts.append(" ".join(text))
    docs = make_docs([*texts, None, ""])
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(97, None), (98, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert len(found & set(leaks.items())) >= 0.95 * len(leaks)
    assert not found - set(leaks.items())
    assert without_leaks(docs, benchmark.where("false")).count() == 402
    assert find_leaks(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("length", [15, 26, 45])
def test_finds_what_comparing_every_stretch_finds(make_docs, spark, length):
    """Items with a fifth or more of their words replaced, against a search without candidates."""
    rng = random.Random(length)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(2_000)]
    items = [rng.choices(vocabulary, k=length) for _ in range(8)]
    texts = []
    for i in range(240):
        text, item = rng.choices(vocabulary, k=rng.randint(20, 120)), list(items[i % 8])
        for k in rng.sample(range(length), length * (2 + i % 3) // 10):
            item[k] = rng.choice(vocabulary)
        at = rng.randint(0, len(text))
        texts.append(text[:at] + item + text[at:] if i % 4 else text)

    def holds(text, item):
        for start in range(len(text)):
            lengths = common_subsequence(item, text[start : start + length + 16])
            if lengths[-1] >= 0.6 * length and lengths[-1] - lengths[-9] >= 4:
                return True
        return False

    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if holds(text, item)}
    docs = make_docs([" ".join(t) for t in texts]).withColumnRenamed("n_chars", "item_id")
    benchmark = spark.createDataFrame([(j, " ".join(x)) for j, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= expected
    assert len(found) >= 0.9 * len(expected) and len(expected) > 150


def test_a_very_long_text(make_docs, spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(5_000)]
    words, item = rng.choices(vocabulary, k=300_000), rng.choices(vocabulary, k=30)
    words[200_003:200_003] = item
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    [found] = find_leaks(make_docs([" ".join(words), "short"]), benchmark).collect()
    assert (found.doc_id, found.item_id) == (0, 1) and abs(found.start_word - 200_003) <= 8
