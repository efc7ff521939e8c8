"""Jobs that generate fictitious batches from the batch plans (or one large batch from a seed).

Plans listed twice count once; plans with num_agents NULL or below 1, or no
random_key, cannot be generated and are skipped (and listed by
:func:`rejected_plans`).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.operators import generate as gen
from realty_lake.plans.landing import read_landed_zone
from realty_lake.plans.simulate import simulate_batches
from realty_lake.schemas import RAW_COLUMNS
from realty_lake.sources.raw_zone import land_files
from realty_lake.sources.tables import distinct_plans, read_table, valid_plans
from realty_lake.workspace import run_folder

log = logging.getLogger(__name__)

# Parameters of the single large generated batch.
TRANSACTIONS = 1_000_000
AGENTS = 1_000
SEED = 42

# Parameters of the simulated lake: a batch a day from the first one on.
BATCHES = 100
MAX_BATCH_ROWS = 5_000
FIRST_BATCH = dt.datetime(2025, 1, 1, 9)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, gen.Vocabulary]:
    plans = valid_plans(read_table(spark, tables_dir, "batch_plans"), need_key=True)
    return plans, gen.Vocabulary.from_table(read_table(spark, tables_dir, "word_lists"))


def rejected_plans(plans: DataFrame) -> DataFrame:
    """Distinct plans that cannot be generated: num_agents NULL or below 1, or random_key NULL."""
    usable = F.coalesce(F.col("num_agents") >= 1, F.lit(False)) & F.col("random_key").isNotNull()
    return distinct_plans(plans).where(~usable)


def generate_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agents of every valid plan, one per slot."""
    plans, vocab = _inputs(spark, tables_dir)
    return gen.generate_agents(plans, vocab)


def generate_identity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller, buyer and property identities for every sale of every valid plan."""
    plans, vocab = _inputs(spark, tables_dir)
    rows = gen.plan_rows(plans, spark.sparkContext.defaultParallelism)
    return gen.generate_identities(rows, vocab)


def generate_deal_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, commission rate and agent share for every sale of every valid plan."""
    plans = valid_plans(read_table(spark, tables_dir, "batch_plans"), need_key=True)
    return gen.generate_terms(gen.plan_rows(plans, spark.sparkContext.defaultParallelism))


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch of 1,000,000 sales with 1,000 agents assigned round robin, seed 42."""
    vocab = gen.Vocabulary.from_table(read_table(spark, tables_dir, "word_lists"))
    agents = gen.generate_agent_table(spark.range(AGENTS), vocab, SEED)
    return gen.generate_transactions(spark.range(TRANSACTIONS), agents, AGENTS, vocab, SEED)


def generate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid plan generated on the executors and landed as ``<batch>.csv``; read back."""
    plans, vocab = _inputs(spark, tables_dir)
    rejected = rejected_plans(read_table(spark, tables_dir, "batch_plans"))
    rejected_path = run_folder(spark, "rejected-plans")
    rejected.write.parquet(rejected_path)
    log.info("plans that cannot be generated are listed at %s", rejected_path)
    rows = gen.generate_batch_rows(plans, vocab, spark.sparkContext.defaultParallelism)
    root = run_folder(spark, "generated") + "/transactions"
    land_files(rows.withColumn("file", F.concat("batch", F.lit(".csv"))), root)
    landed = read_landed_zone(spark, root)
    return landed.select(F.regexp_replace("file", r"\.csv$", "").alias("batch"), *RAW_COLUMNS)


def simulate_lake(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """An empty lake filled with 100 newly drawn batches; its analytic zone."""
    words = read_table(spark, tables_dir, "word_lists")
    root = run_folder(spark, "simulated")
    return simulate_batches(spark, words, root, BATCHES, MAX_BATCH_ROWS, FIRST_BATCH, seed).analytic
