"""License notices in documents, found by ordered signature rules.

Text is lower-cased (A-Z) and read as words of letters and digits, across line ends
and comment marks.  A test for the rules' own keywords lets only a few documents
through to them.  One pattern of all signatures, with the words around them, then
cuts every notice out of the text.  It takes the first signature in order that
matches at a place, so those that go on from a shorter one stand before it, and
"licensed under the MIT License" isn't also reported as a bare name.  Each notice
takes the label of the first rule that spans it; "not licensed under ..." has none.

Everything is native column expressions, without any shuffle.

Odd input: a null or empty text has no words and no labels; an empty table gives no
rows; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions.values import bind
from realty_lake.sources.tables import read_table

#: Phrases whose places are counted, and the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label, keyword and signature of each license, over words with one space between them.
#: The keyword is part of one word and stands in all that the signature matches; of a name that
#: has no telling word, the usual spellings are keywords.
#: A signature whose text can start another one's stands after it.
SIGNATURES = [
    ("mit", "licen", "mit (?:x11 )?licen[cs]e"),
    ("mit-0", "attribution", "mit no attribution(?: licen[cs]e)?"),
    ("apache-1.1", "licen", "apache (?:software )?licen[cs]e (?:version |v)?1 1"),
    ("apache-2.0", "licen", "apache (?:software )?licen[cs]e (?:version |v)?2(?: 0)?"),
    ("gpl-1.0", "licen", "(?:gnu )?general public licen[cs]e (?:version |v)?1"),
    ("gpl-2.0", "licen", "(?:gnu )?general public licen[cs]e (?:version |v)?2"),
    ("gpl-3.0", "licen", "(?:gnu )?general public licen[cs]e (?:version |v)?3"),
    ("lgpl-2.0", "licen", "(?:gnu )?library general public licen[cs]e(?: (?:version |v)?2)?"),
    ("lgpl-2.1", "licen", "(?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1"),
    ("lgpl-3.0", "licen", "(?:gnu )?lesser general public licen[cs]e (?:version |v)?3"),
    ("agpl-3.0", "licen", "(?:gnu )?affero general public licen[cs]e(?: (?:version |v)?3)?"),
    ("gfdl", "licen", "(?:gnu )?free documentation licen[cs]e"),
    ("bsd", "licen", "bsd (?:style )?licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?"),
    ("isc", "licen", "isc licen[cs]e"),
    ("zlib", "licen", "zlib(?: libpng)? licen[cs]e"),
    ("mpl-1.1", "licen", "mozilla public licen[cs]e (?:version |v)?1 1"),
    ("mpl-2.0", "licen", "mozilla public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("epl-1.0", "licen", "eclipse public licen[cs]e (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "licen", "eclipse public licen[cs]e (?:version |v)?2(?: 0)?"),
    ("cddl", "licen", "common development and distribution licen[cs]e"),
    ("cpl-1.0", "licen", "common public licen[cs]e"),
    ("eupl", "licen", "european union public licen[cs]e"),
    ("artistic-2.0", "licen", "artistic licen[cs]e (?:version |v)?2(?: 0)?"),
    ("artistic-1.0", "licen", "artistic licen[cs]e(?: 1(?: 0)?)?"),
    ("bsl-1.0", "licen", "boost software licen[cs]e"),
    ("busl-1.1", "licen", "business source licen[cs]e"),
    ("psf-2.0", "licen", "python software foundation licen[cs]e"),
    ("php", "licen", "php licen[cs]e"),
    ("ruby", "licen", "ruby licen[cs]e"),
    ("postgresql", "licen", "postgresql licen[cs]e"),
    ("openssl", "licen", "openssl licen[cs]e"),
    ("unlicense", "licen", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "licen", "(?:sil )?open font licen[cs]e"),
    ("odbl", "licen", "open (?:data commons )?(?:open )?database licen[cs]e"),
    ("ms-pl", "licen", "microsoft public licen[cs]e"),
    ("sspl-1.0", "licen", "server side public licen[cs]e"),
    ("elastic-2.0", "licen", "elastic licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] 0)?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by", "cc", "cc by(?: licen[cs]e)?(?: [1-4] 0)?"),
    ("cc-by", "commons", "creative commons attribution(?: licen[cs]e)?(?: [1-4] 0)?"),
    # Short names.
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:v)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:v)?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:v)?3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?(?:v)?3(?: 0)?"),
    ("apache-2.0", "apache", "apache ?(?:v)?2(?: 0)?"),
    ("mit", "licen", "mit licen[cs]ed"),
    ("mit-0", "mit-0|mit 0", "mit 0"),
    ("bsd", "licen", "bsd licen[cs]ed"),
    ("public-domain", "domain", "public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
]
#: label, keyword and characteristic sentence of license texts and source headers, which need not name the license.
SENTENCES = [
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining"),
    ("mit", "hereby", "permission is hereby granted free of charge"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistributions? and use in source and binary forms"),
    ("bsd-3-clause", "endorse", "names? of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("apache-2.0", "licen", "you may not use this file except in compliance with the licen[cs]e"),
    ("agpl-3.0", "affero", "affero general public licen[cs]e as published by the free software foundation (?:inc )?either version 3"),
    ("lgpl-2.1", "lesser", "lesser general public licen[cs]e as published by the free software foundation (?:inc )?either version 2 1"),
    ("lgpl-3.0", "lesser", "lesser general public licen[cs]e as published by the free software foundation (?:inc )?either version 3"),
    ("lgpl-2.0", "library", "library general public licen[cs]e as published by the free software foundation (?:inc )?either version 2"),
    ("gpl-1.0", "licen", "gnu general public licen[cs]e as published by the free software foundation (?:inc )?either version 1"),
    ("gpl-2.0", "licen", "gnu general public licen[cs]e as published by the free software foundation (?:inc )?either version 2"),
    ("gpl-3.0", "licen", "gnu general public licen[cs]e as published by the free software foundation (?:inc )?either version 3"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "licen", "do what the fuck you want to public licen[cs]e"),
    ("cc0-1.0", "dedicated", "has dedicated the work to the public domain by waiving"),
]
#: Labels that are no identifiers of the SPDX list.
NO_IDENTIFIER = {"public-domain", "all-rights-reserved", "bsd"}
#: priority, confidence, does it report its label, and the words around a signature.
CONTEXTS = [
    (1, 0.6, True, "{}"),
    (2, 0.8, True, "(?:under|see|of) (?:the )?(?:terms of (?:the )?)?{}"),
    (3, 1.0, True, "(?:licensed|released|distributed|available|published|provided|dedicated) (?:under|to) (?:the )?(?:terms of (?:the )?)?(?:a )?{}"),
    (4, 1.0, True, "spdx licen[cs]e identifier {}"),
    (5, 0.0, False, "(?:not|never|neither) (?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?{}"),
]
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _sentences() -> list[tuple[str, str, str]]:
    """SENTENCES, and the SPDX line of each label; longer identifiers come before those they start with."""
    labels = sorted({label for label, *_ in SIGNATURES} - NO_IDENTIFIER, key=lambda label: (-len(label), label))
    version = "(?: [1-9][0-9]*(?: [0-9]+)*)?(?: only| or later)?"
    return SENTENCES + [(k, "spdx", f"spdx licen[cs]e identifier {k.replace('-', ' ').replace('.', ' ')}{version}") for k in labels]


def rules() -> list[tuple[int, float, str | None, str, str]]:
    """(priority, confidence, label, keyword, pattern): every sentence, then every signature in every context, the strongest context first."""
    return [(max(CONTEXTS)[0] + 1, 1.0, *sentence) for sentence in _sentences()] + [
        (priority, confidence, label if reports else None, keyword, context.format(f"(?:{signature})"))
        for priority, confidence, reports, context in sorted(CONTEXTS, reverse=True)
        for label, keyword, signature in SIGNATURES
    ]


def _notice_pattern() -> str:
    """Any sentence, or any signature with the strongest context that stands before it.

    The number in "GPL, 3-clause BSD" belongs to the second name, so none ends before "clause".
    """
    sentences = "|".join(sentence for *_, sentence in _sentences())
    contexts = "|".join(context.format("") for *_, context in sorted(CONTEXTS, reverse=True))
    return f"(?<= )(?:{sentences}|(?:{contexts})(?:{'|'.join(signature for *_, signature in SIGNATURES)}))(?= (?!clause ))"


def _holds_keyword(text: Column) -> Column:
    """Can any rule or base phrase match in the raw text?"""
    keywords = sorted({k for _, _, _, keyword, _ in rules() for k in keyword.split("|")} | {"licen"})
    return bind(F.lower(text), lambda lower: reduce(or_, [F.contains(lower, F.lit(k)) for k in keywords]))


def _as_words(text: Column) -> Column:
    """Lower-cased words with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, _UPPER, _UPPER.lower()), F.lit(" ")), _NOT_WORD, " ")


def _judged() -> str:
    """SQL for the label and confidence of a ``notice``, from the first rule that spans it."""
    cases = [
        f"WHEN notice RLIKE '^(?:{pattern})$' THEN named_struct('label', {f"'{label}'" if label else 'string(NULL)'}, 'confidence', double({confidence}))"
        for _, confidence, label, _, pattern in rules()
    ]
    return f"CASE {' '.join(cases)} END"


def _words_before(prefix: Column) -> Column:
    """Number of the word that follows a prefix of the spaced words."""
    return (F.length(prefix) - F.length(F.replace(prefix, F.lit(" "), F.lit(""))) - 1).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    gated = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(_RAW_WORD)).cast("long").alias("n_words"),
        F.when(_holds_keyword(text), text).alias("text"),
    )
    phrases = "(?:" + "|".join(BASE_PHRASES) + ")"
    spaced = gated.select("doc_id", "n_words", _as_words(F.col("text")).alias("words"))
    notices = F.array_distinct(F.regexp_extract_all("words", F.lit(_notice_pattern()), F.lit(0)))
    hits = F.expr(f"filter(transform(notices, notice -> {_judged()}), hit -> hit.label IS NOT NULL)")
    scanned = spaced.withColumn("notices", notices).select("doc_id", "n_words", "words", hits.alias("hits"))
    place = f"(?<= ){phrases}(?= )"
    n_base = F.coalesce(F.regexp_count("words", F.lit(place)), F.lit(0)).cast("long")
    base = F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(label)) for p, label in BASE_PHRASES.items()]))
    hits = F.coalesce(F.col("hits"), F.array().cast(scanned.schema["hits"].dataType))
    sure = F.coalesce(F.array_max(F.transform(hits, lambda h: h["confidence"])), F.lit(0.0))
    return scanned.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.when(n_base > 0, _words_before(F.regexp_extract("words", f"(?s)^(.*? ){phrases} ", 1))).alias("first_word"),
        F.when(n_base > 0, _words_before(F.regexp_extract("words", f"(?s)^(.* ){phrases} ", 1))).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform(hits, lambda h: h["label"]))), ",").alias("labels"),
        F.greatest(sure, F.when(n_base > 0, 0.6).otherwise(0.0)).alias("score"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
