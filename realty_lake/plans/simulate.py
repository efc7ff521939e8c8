"""Fills a lake with newly drawn batches, for tests and trials of any size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.operators.generate import Vocabulary, draw_plans, generate_batch_rows
from realty_lake.plans.lake import LakeRefresh, refresh_lake
from realty_lake.sources.raw_zone import land_files


def simulate_batches(
    spark: SparkSession, word_lists: DataFrame, root: str, batches: int, max_rows: int, first: dt.datetime, seed: int
) -> LakeRefresh:
    """Draw ``batches`` batch sizes, generate and land their sales under ``root`` and build both zones.

    Everything follows from the seed, so the same call gives the same rows on any cluster.
    """
    plans = draw_plans(spark.range(batches), first, max_rows, seed)
    rows = generate_batch_rows(plans, Vocabulary.from_table(word_lists), spark.sparkContext.defaultParallelism)
    raw_root = f"{root}/transactions"
    land_files(rows.withColumn("file", F.concat("batch", F.lit(".csv"))), raw_root)
    return refresh_lake(spark, raw_root, f"{root}/trusted", f"{root}/analytic")
