import random
import re

from realty_lake.llm.license_rules import BASE_PHRASES, SIGNATURES, rules, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def expected(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    places = [
        (i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_places_match_brute_force(make_docs):
    rng = random.Random(9)
    parts = ["MIT", "license", "License.", "apache", "GENERAL", "public", "é ", "permit", "mit\n", "2.0", "--", "mit license"]
    texts = [None, "", "...", "😀 " * 12 + "a b MIT license 😀 apache license", "mit licenses", "MIT-License" + " word" * 50_000 + " Apache  License"]
    texts += [rng.choice([" ", "\n", ", "]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(200)]
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(make_docs(texts)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_rules_and_suppression(make_docs):
    cases = {
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 1.0),
        "Released under the MIT License.": ("mit", 1.0),
        "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 1.0),
        "licensed under the GNU General Public License, version 3.": ("gpl,gpl-3.0", 1.0),
        "This is not licensed under the Mozilla Public License 2.0": ("", 0.0),
        "SPDX-License-Identifier: CC0-1.0": ("cc0-1.0", 1.0),
        "nothing to see": ("", 0.0),
    }
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(make_docs(list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))
    assert len(rules()) > 200


def shortest_and_longest(signature):
    """A text that a signature matches without its optional parts, and one with them."""
    for keep in (False, True):
        text, group = signature.replace("[cs]", "s").replace("[1-4]", "4").replace(" ?", " "), re.compile(r"\(\?:([^()]*)\)(\??)")
        while group.search(text):
            text = group.sub(lambda m: "" if m[2] and not keep else m[1].split("|")[0], text)
        yield text


def test_every_signature_is_found_on_its_own(make_docs):
    cases = [(label, text) for label, _, signature in SIGNATURES for text in shortest_and_longest(signature)]
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(make_docs([f"Text under {t.upper()}." for _, t in cases])).collect()}
    assert not [case for i, case in enumerate(cases) if case[0] not in got[i]]


def test_notices_across_lines_and_after_a_denied_one(make_docs):
    cases = {
        "# This file is under the Mozilla Public\n# License 2.0": "mpl-2.0",
        "not licensed under the zlib license; the rest is licensed under the zlib license": "zlib",
        "never released under the PHP license": "",
        "GNU Lesser General\n * Public License, version 2.1, or the Artistic License 2.0": "artistic-2.0,gpl,lgpl-2.1",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


def test_license_texts_without_a_name(make_docs):
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without\n * modification": "bsd",
        "you may not use this file except in compliance with the License.": "apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: MIT-0": "mit-0",
        "The board gave permission, free of charge.": "",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


def test_a_number_belongs_to_the_name_behind_it(make_docs):
    cases = {
        "Artistic License, 2-clause BSD or MIT-0": "artistic-1.0,bsd-2-clause,mit-0",
        "GNU General Public License, 3-clause BSD License": "bsd-3-clause,gpl",
        "Apache License 2.0, 3-clause BSD": "apache,apache-2.0,bsd-3-clause",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


def test_short_names(make_docs):
    cases = {
        "Licensed under GPLv3": "gpl-3.0", "GPL-3.0": "gpl-3.0", "Apache-2.0": "apache-2.0", "LGPL v2.1": "lgpl-2.1",
        "MIT licensed": "mit", "AGPL3": "agpl-3.0", "gpl": "", "Apache 20": "",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


def test_empty_table_and_clashing_columns(make_docs):
    docs = make_docs(["MIT license"]).selectExpr("*", "'x' AS words", "1 AS labels", "2 AS n_words")
    assert [r.labels for r in scan_licenses(docs).collect()] == ["mit"]
    assert scan_licenses(docs.where("false")).count() == 0
