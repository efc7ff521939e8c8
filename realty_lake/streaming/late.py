"""Flag, as files land, deliveries that arrive late or repeat an earlier file.

Every micro-batch reduces its rows to deliveries (file, landing time, rows),
looks up earlier deliveries of the same files in a table of deliveries seen
by earlier batches, and writes its flagged deliveries and its seen deliveries
under its own batch id.  A replayed batch reads only earlier batches and
replaces its own output, so each delivery is reported once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from realty_lake.functions import batch_stamp, seconds_between, stamp_time
from realty_lake.streaming.upserts import ensure_table, overwrite_partitions

# A delivery is late when it lands more than this many seconds after its batch stamp.
LATE_AFTER_SECONDS = 3600

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)
FLAGGED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("stamp_time", T.TimestampNTZType(), True),
        T.StructField("delay_seconds", T.LongType(), True),
        T.StructField("late", T.BooleanType(), True),
        T.StructField("redelivery", T.BooleanType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def flag_batch(batch: DataFrame, batch_id: int, seen_root: str, flagged_root: str) -> None:
    """Flag the deliveries of one micro-batch and record them as seen."""
    spark = batch.sparkSession
    deliveries = batch.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("n_rows"))
    earlier = (
        spark.read.schema(SEEN_SCHEMA).parquet(seen_root).where(F.col("batch_id") < batch_id)
        .join(deliveries.select("source_file").distinct(), "source_file", "left_semi")
        .select("source_file", "landed_at")
    )
    first = earlier.unionByName(deliveries.select("source_file", "landed_at")).groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    stamp = stamp_time(batch_stamp("source_file"))
    delay = seconds_between(stamp, "landed_at")
    flagged = deliveries.join(first, "source_file").select(
        "source_file",
        "landed_at",
        stamp.alias("stamp_time"),
        delay.alias("delay_seconds"),
        F.coalesce(delay > LATE_AFTER_SECONDS, F.lit(False)).alias("late"),
        (F.col("landed_at") > F.col("first_landed_at")).alias("redelivery"),
        "n_rows",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    ).where(F.col("late") | F.col("redelivery"))
    overwrite_partitions(flagged, flagged_root, "batch_id")
    seen = deliveries.select("source_file", "landed_at", F.lit(batch_id).cast("bigint").alias("batch_id"))
    overwrite_partitions(seen, seen_root, "batch_id")


def start_late_deliveries(deliveries: DataFrame, seen_root: str, flagged_root: str, checkpoint: str) -> StreamingQuery:
    """Start flagging; the stream processes what is available, then stops."""
    spark = deliveries.sparkSession
    ensure_table(spark, seen_root, SEEN_SCHEMA, "batch_id")
    ensure_table(spark, flagged_root, FLAGGED_SCHEMA, "batch_id")
    return (
        deliveries.writeStream.foreachBatch(lambda batch, batch_id: flag_batch(batch, batch_id, seen_root, flagged_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_late_deliveries(spark: SparkSession, flagged_root: str) -> DataFrame:
    """Every flagged delivery, once."""
    return spark.read.schema(FLAGGED_SCHEMA).parquet(flagged_root).drop("batch_id")
