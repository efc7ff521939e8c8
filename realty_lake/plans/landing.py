"""Landing batches in the raw zone: delivered files and newly generated plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import flatten_address
from realty_lake.operators.assign import with_agents
from realty_lake.schemas import RAW_COLUMNS, SALE_FIELDS
from realty_lake.sources.raw_zone import land_files, scan_raw_zone
from realty_lake.sources.tables import current_rows, file_in_zone


def land_deliveries(landed: DataFrame, root: str) -> DataFrame:
    """Write the latest delivery of each file in ``landed`` to ``<root>/<name>``.

    ``name`` is the file's path after 'transactions/', so flat
    ``<stamp>.csv`` files and ``batch=<stamp>/part-...`` files keep their
    layout.  Applying deliveries in landing order would leave exactly these
    files, so earlier deliveries are never written.  Files not in ``landed``
    are untouched.  Returns the manifest (file, n_rows).
    """
    rows = current_rows(landed).select(file_in_zone().alias("file"), *RAW_COLUMNS)
    return land_files(rows, root)


def read_landed_zone(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone read back, with ``file`` the path of each row's file under the zone."""
    raw = scan_raw_zone(spark, root)
    return raw.select(file_in_zone("filepath").alias("file"), *RAW_COLUMNS)


def _decimal_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def pending_batch_rows(plans: DataFrame, rosters: DataFrame, drafts: DataFrame) -> DataFrame:
    """The CSV rows of every valid plan: agents assigned round robin, addresses flattened,
    numbers as decimal text.  Column ``batch`` is the plan's stamp."""
    rows = with_agents(plans, rosters, drafts)
    fields = {
        "property_address": flatten_address("property_address"),
        "property_value": _decimal_text("property_value"),
        "total_comission_percentage": _decimal_text("total_comission_percentage"),
        "agent_comission_share": _decimal_text("agent_comission_share"),
    }
    return rows.select(
        "batch",
        F.col("row_index").cast("string").alias("_c0"),
        *[fields.get(c, F.col(c)).alias(c) for c in SALE_FIELDS],
    )


def rejected_plans(plans: DataFrame) -> DataFrame:
    """Distinct plans that cannot be landed because num_agents is NULL or below 1."""
    return plans.dropDuplicates(["plan_id"]).where(~F.coalesce(F.col("num_agents") >= 1, F.lit(False)))


def land_pending_batches(
    spark: SparkSession, plans: DataFrame, rosters: DataFrame, drafts: DataFrame, root: str, rejected_root: str
) -> DataFrame:
    """Land each valid plan as ``<root>/<batch>.csv`` and return the landed rows read back.

    A batch landed again replaces only its own file.  Plans that cannot be landed are listed
    in a Parquet table at ``rejected_root``.
    """
    rejected_plans(plans).write.mode("overwrite").parquet(rejected_root)
    rows = pending_batch_rows(plans, rosters, drafts)
    land_files(rows.withColumn("file", F.concat("batch", F.lit(".csv"))), root)
    landed = read_landed_zone(spark, root)
    return landed.select(F.regexp_replace("file", r"\.csv$", "").alias("batch"), *RAW_COLUMNS)
