"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, with their columns, and
its result is written as Parquet before the next one starts, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.llm.decontamination import without_leaks
from realty_lake.llm.jaccard_join import similar_documents
from realty_lake.llm.lexicon import encode_documents
from realty_lake.llm.line_dedup import without_repeated_lines
from realty_lake.llm.perplexity import trusted_style
from realty_lake.llm.vocabulary import tokenizer_file
from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text or are toxic."""
    return trusted_style(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one."""
    return without_repeated_lines(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    kept = similar_documents(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", classify),
    ("line dedup", deduplicate_lines),
    ("similar documents", deduplicate_documents),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
