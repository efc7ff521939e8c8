"""Stream landed deliveries into an upserted table of sales per batch date and state.

State kept between micro-batches: a *file totals* table with, for the
current delivery of each raw file, its rows and value per state.  A raw
file's rows all share one batch date (from its name), so both tables are
partitioned by date and a micro-batch only rewrites the dates of the files it
brings.  A later delivery of a file replaces (retracts) the file's earlier
totals; a delivery older than the one already held is ignored.  There is no
lateness cut-off: a very late file updates its own, old, date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from realty_lake.functions import batch_date, parse_value, state_or_null
from realty_lake.streaming.upserts import ensure_table, in_values, overwrite_partitions, stage

FILE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("property_state", T.StringType(), True),
        T.StructField("n_sales", T.LongType(), True),
        T.StructField("total_value", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("property_state", T.StringType(), True),
        T.StructField("n_sales", T.LongType(), True),
        T.StructField("total_value", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)


def _file_totals(rows: DataFrame) -> DataFrame:
    per_delivery = rows.groupBy(
        "source_file", "landed_at", state_or_null("property_address").alias("property_state"),
        batch_date("source_file").alias("date"),
    ).agg(F.count(F.lit(1)).alias("n_sales"), F.sum(parse_value("property_value")).alias("total_value"))
    latest = rows.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return per_delivery.join(latest, ["source_file", "landed_at"], "left_semi")


def upsert_batch(batch: DataFrame, totals_root: str, result_root: str) -> None:
    """Fold one micro-batch of delivered rows into the file totals and the result table."""
    spark = batch.sparkSession
    incoming = stage(_file_totals(batch), "day-state-incoming")
    dates = [r.date for r in incoming.select("date").distinct().collect()]
    if not dates:
        return
    held = spark.read.schema(FILE_TOTALS_SCHEMA).parquet(totals_root).where(in_values("date", dates))
    held_latest = held.groupBy("source_file").agg(F.max("landed_at").alias("held_at"))
    newer = (
        incoming.join(held_latest, "source_file", "left")
        .where(F.col("held_at").isNull() | (F.col("landed_at") >= F.col("held_at")))
        .drop("held_at")
    )
    kept = held.join(newer.select("source_file").distinct(), "source_file", "left_anti")
    updated = stage(kept.unionByName(newer).select(*FILE_TOTALS_SCHEMA.fieldNames()), "day-state-totals")
    overwrite_partitions(updated, totals_root, "date")
    result = updated.groupBy("date", "property_state").agg(
        F.sum("n_sales").alias("n_sales"), F.sum("total_value").alias("total_value")
    )
    overwrite_partitions(result.select(*RESULT_SCHEMA.fieldNames()), result_root, "date")


def start_sales_by_day_state(
    deliveries: DataFrame, totals_root: str, result_root: str, checkpoint: str
) -> StreamingQuery:
    """Start the upserting stream; it processes what is available, then stops."""
    spark = deliveries.sparkSession
    ensure_table(spark, totals_root, FILE_TOTALS_SCHEMA, "date")
    ensure_table(spark, result_root, RESULT_SCHEMA, "date")
    return (
        deliveries.writeStream.foreachBatch(lambda batch, _id: upsert_batch(batch, totals_root, result_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_sales_by_day_state(spark: SparkSession, result_root: str) -> DataFrame:
    """The upserted table: (date, property_state, n_sales, total_value)."""
    table = spark.read.schema(RESULT_SCHEMA).parquet(result_root)
    return table.select("date", "property_state", "n_sales", "total_value")
