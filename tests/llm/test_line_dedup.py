import hashlib
import random
from collections import defaultdict

from realty_lake.llm.line_dedup import drop_repeated_lines, line_keep_bitmaps, unpack_bitmap


def expected(texts, min_chars, min_docs):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    result = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        result[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_matches_brute_force_with_one_very_common_line(make_docs):
    rng = random.Random(5)
    pool = [f"made-up line number {k} é" + "x" * (k % 30) for k in range(60)]
    common = "Everyone repeats this line of text again and again"
    texts = [None, "", "\n", "   \n\t", common.upper()]
    for i in range(400):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 6))] + [f"only here {i} " + "y" * 40]
        if i % 3:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["  ", "\t", ""]) + common + " ")
        texts.append("\n".join(lines))
    docs = make_docs(texts)
    got = {r.doc_id: (r.n_lines, r.n_dropped, bytes(r.kept).decode()) for r in drop_repeated_lines(docs, 25, 5).collect()}
    assert got == expected(texts, 25, 5)


def test_bitmaps_only_for_documents_that_lose_lines(make_docs):
    line = "a line of more than forty characters, made up for this test"
    docs = make_docs([f"{i}\n{line}" for i in range(5)] + ["something else"])
    rows = {r.doc_id: unpack_bitmap(bytes(r.keep), r.n_lines).tolist() for r in line_keep_bitmaps(docs).collect()}
    assert rows == {i: [True, False] for i in range(4)}


def test_empty_table(make_docs):
    assert drop_repeated_lines(make_docs(["x"]).where("false")).count() == 0
