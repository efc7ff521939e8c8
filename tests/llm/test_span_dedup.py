import random

import pytest

from realty_lake.llm import span_dedup
from realty_lake.llm.span_dedup import remove_repeated_spans


def expected(texts, window):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            span = tuple(words[at : at + window])
            if span in seen:
                gone.update(range(at, at + window))
            seen.add(span)
        result[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    return result


@pytest.mark.parametrize("window, flush", [(20, 1_000_000), (20, 50), (5, 300)])
def test_matches_brute_force(make_docs, monkeypatch, window, flush):
    monkeypatch.setattr(span_dedup, "FLUSH_PLACES", flush)
    rng = random.Random(window + flush)
    words = lambda n: rng.choices(["a", "the", "é", "of", "Word", "word", "x,"], k=n) if rng.random() < 0.2 else [f"w{rng.randrange(2_000)}" for _ in range(n)]
    passages = [words(rng.randint(10, 60)) for _ in range(25)]
    texts = [None, "", " \n", "same " * 50, "same " * 19]
    for _ in range(250):
        parts = [words(rng.randint(0, 40))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage = rng.choice(passages[:1] + passages)
            parts += [passage[rng.choice([0, 0, 3]) :], words(rng.randint(0, 10))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[:40]
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeated_spans(make_docs(texts), window).collect()}
    assert got == expected(texts, window)


def test_empty_table(make_docs):
    assert remove_repeated_spans(make_docs(["x"]).where("false")).count() == 0
