import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts, with ids from 0 and made-up languages and sources."""

    def make(texts, langs=None, sources=None, first_id=0):
        rows = [
            (first_id + i, t, langs[i] if langs else "en", sources[i] if sources else f"src{i % 3}", len(t) if t else 0)
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return make
