import random

import pytest

from realty_lake.llm import jaccard_join
from realty_lake.llm.jaccard_join import choose_boundary, similar_documents


def expected(texts, percent=80):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def made_up_texts(rng, n):
    """Families of edited copies of all sizes, around the similarity limit."""
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one two", "One  two", "one two three"]
    while len(texts) < n:
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 9, 12, 16, 20, 60, 200, 350, 420]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.choice([0, 0, 1]) :]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("group_docs", [2_048, 3])
def test_matches_brute_force(make_docs, monkeypatch, group_docs):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCS", group_docs)
    texts = made_up_texts(random.Random(group_docs), 400)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(make_docs(texts)).collect()}
    assert got == expected(texts)


def test_boundary_follows_cost():
    assert 5 <= choose_boundary({5: 100, 14: 100}, 80) < 14
    assert choose_boundary({14: 1_000}, 80) < 14


def test_empty_table(make_docs):
    assert similar_documents(make_docs(["x"]).where("false")).count() == 0
