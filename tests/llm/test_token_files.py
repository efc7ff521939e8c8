import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from realty_lake.llm.token_files import WordEncoder, read_document, read_token_files, write_token_files
from realty_lake.llm.vocabulary import tokenizer_file
from realty_lake.workspace import run_folder

PATH = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = WordEncoder(PATH)


def ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("aAeÉß'sltmdre \n\t,.!0123<|>\x1c\x85\xa0́Σς", max_size=40)))
def test_words_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(ENCODER.encode(text.encode()), ENCODER.id_type).tolist() == ids(text)


@pytest.mark.parametrize("texts", [[None, "", "It's a test.", "<|endoftext|> Émile 123", "word " * 50_000, "It's a test."] * 3, ["x"], []])
def test_files_read_back(make_docs, spark, texts):
    docs, folder = make_docs([*texts, "z"]).where(f"doc_id < {len(texts)}"), run_folder(spark, "token-test")
    manifest = write_token_files(docs, folder, PATH)
    got, start = sorted(read_token_files(manifest, folder, ENCODER.id_type).collect()), 0
    assert len(got) == len(texts)
    for i, (row, text) in enumerate(zip(got, texts)):
        expected = [*ids(text or ""), 1]
        assert tuple(row) == (i, start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    if texts:
        assert read_document(manifest, folder, ENCODER.id_type, len(texts) - 1).tolist() == expected
    assert read_document(manifest, folder, ENCODER.id_type, 999) is None
