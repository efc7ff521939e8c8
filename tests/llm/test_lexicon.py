import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from realty_lake.llm.lexicon import Automaton, Codec, digest_round_trip, encode_documents
from realty_lake.llm.vocabulary import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
CODEC = Codec(PATH)


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(), st.text("aé's  \n\t,.!0|\x1c\x1f\x85\xa0́<>", max_size=30), st.lists(st.sampled_from(["<|endoftext|>", " ", "  ", "\n", "a", " the"])).map("".join)))
def test_ids_equal_the_library(text):
    ids = next(CODEC.encode_all([text]))
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.decode(ids) == text


@settings(max_examples=100, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=5)), st.lists(st.binary(max_size=5)))
def test_automaton_numbers_its_words(words, others):
    words = sorted(words)
    automaton = Automaton.build(words)
    asked = [*words, *others]
    assert automaton.find(asked).tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_automaton_shares_suffixes():
    states = len(Automaton.build([b"nation", b"ration", b"station"]).final)
    assert states == len(b"station") + 1


def test_documents_round_trip(make_docs):
    texts = [None, "", "the cat <|endoftext|> the  cat\n", "Émile " * 30_000, *["of the people"] * 20]
    docs = make_docs(texts).withColumnRenamed("source", "ids")
    for r in digest_round_trip(encode_documents(docs, PATH, 5), PATH).collect():
        text = texts[r.doc_id] or ""
        ids = LIBRARY.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert digest_round_trip(encode_documents(docs.where("false"), PATH), PATH).count() == 0
