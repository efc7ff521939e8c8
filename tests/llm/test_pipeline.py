"""The corpus pipeline from end to end, on texts made up for the test."""

import random

import corpus_pipeline


def write_tables(folder, docs, labels, benchmark):
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_copies_and_leaks_go_and_clean_documents_stay(make_docs, spark, tmp_path):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(800)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item, clean = text(30), [text(80) for _ in range(60)]
    docs = make_docs([*clean, clean[0], clean[0], f"{text(20)} {item} {text(20)}", text(20_000), None, ""]).selectExpr("*", "'x' as item_id")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, write_tables(tmp_path / "some", docs, labels, benchmark)).collect()}
    assert set(range(60)) <= kept.keys() and not {60, 61, 62} & kept.keys()
    assert all(kept[i] >= 80 for i in range(60))
    none = corpus_pipeline.run(spark, write_tables(tmp_path / "none", docs.where("false"), labels.where("false"), benchmark))
    assert none.count() == 0
