"""Readers of the lake's input tables and the views every job shares.

``landed_sales`` holds every raw CSV row as delivered, with the file's URI and
landing time.  A file may be delivered again under the same name; the latest
delivery is the valid one, so most jobs start from :func:`current_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def current_rows(landed: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each source file; exact repeats kept.

    The latest landing time per file is a small aggregate (one row per file,
    combined map-side).  It is broadcast, so the rows themselves aren't shuffled:
    Spark can't tell from the size of the sales how few files they came in.
    """
    latest = landed.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return landed.join(F.broadcast(latest), ["source_file", "landed_at"], "left_semi")


def current_rows_dated(landed: DataFrame) -> DataFrame:
    """Current rows with their file's batch stamp, batch date and month.

    The file-level columns are computed on the per-file aggregate that picks
    the latest delivery (one row per file, not per sale), and ride along the
    same join that keeps the current rows, so the path rules run once per file.
    """
    from realty_lake.functions import batch_date, batch_stamp

    # The path rules read a copy of the name taken inside the aggregate: derived from the
    # join key itself, filters on them would be inferred onto every landed row.
    latest = landed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.max("source_file").alias("_name")
    )
    files = latest.select(
        "source_file",
        "landed_at",
        batch_stamp("_name").alias("batch"),
        batch_date("_name").alias("date"),
    ).withColumn("month", F.trunc("date", "month"))
    return landed.join(F.broadcast(files), ["source_file", "landed_at"], "inner")


def deliveries(landed: DataFrame) -> DataFrame:
    """One row per delivery (source_file, landed_at) with its row count, repeats counted."""
    return landed.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_plans(plans: DataFrame) -> DataFrame:
    """Batch plans with repeated rows counted once."""
    return plans.dropDuplicates(["plan_id"])


def valid_plans(plans: DataFrame, need_key: bool = False) -> DataFrame:
    """Distinct plans that can be assigned agents: num_agents at least 1 (and a random_key)."""
    ok = F.col("num_agents") >= 1
    if need_key:
        ok = ok & F.col("random_key").isNotNull()
    return distinct_plans(plans).where(ok)


def file_in_zone(source_file: str = "source_file") -> F.Column:
    """The part of a raw file URI after its last 'transactions/', its name inside the raw zone."""
    path, zone = F.col(source_file), "transactions/"
    inside = path.contains(zone) & ~path.endswith(zone)
    return F.when(inside, F.substring_index(path, zone, -1)).otherwise(F.substring_index(path, "/", -1))


def word_array(list_name: str, field: str = "word") -> F.Column:
    """A column aggregating one list of ``word_lists`` to an array of ``field``, by index; an
    absent list is an error."""
    entry = F.when(F.col("list_name") == list_name, F.struct("word_index", field))
    found = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e[field])
    return F.when(F.size(found) > 0, found).otherwise(F.raise_error(F.lit(f"word list {list_name} is missing")))


def word_list(words: DataFrame, list_name: str) -> F.Column:
    """The words of one list of ``word_lists``, by index, as an array for use in any query.

    It is a scalar subquery: executors compute it once and no join is needed.
    """
    return words.agg(word_array(list_name)).scalar()
