import random
from collections import Counter

from realty_lake.llm.quality_rules import judge_documents


def expected(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    n = len(words)
    return (
        n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
        n < 50 or 100 * len(covered) > 50 * n,
    )


def test_counts_match_brute_force(make_docs):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b", "a a a a", "é#\x0b$ x\n\n x\nx", "same words here " * 5_000, "\x85a b c a b c"]
    texts += ["".join(rng.choice(["a", "b", "the", "ö"]) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(1, 90))) for _ in range(150)]
    rows = judge_documents(make_docs(texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_hosts_with_many_failures_lose_their_other_documents(make_docs):
    good = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    texts, hosts = [], []
    for h in range(20):
        for i in range(40):
            bad = i < 38 if h == 0 else i < 2
            texts.append("too short" if bad else good(i))
            hosts.append(f"host{h}")
    texts += ["too short", good(1)]
    hosts += ["single", None]
    kept = {r.doc_id: r.kept for r in judge_documents(make_docs(texts, sources=hosts)).collect()}
    for i, (text, host) in enumerate(zip(texts, hosts)):
        assert kept[i] == (text != "too short" and host != "host0")


def test_empty_table(make_docs):
    assert judge_documents(make_docs(["x"]).where("false")).count() == 0
