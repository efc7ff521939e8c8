"""Stream landed deliveries into an append-only trusted log, exactly once.

Rows are cleaned with the trusted rules as they arrive and appended to a
Parquet table partitioned by state.  The file sink commits each micro-batch
in its metadata log together with the source offsets in the checkpoint, so a
stop at any point and a restart neither lose nor repeat a delivery.  Every
delivery is kept, earlier deliveries of a re-delivered file included, with
its landing time.

Each task writes a file for every state it meets.  Many small objects would be read by many
small tasks, so those are merged, and the files of a micro-batch don't grow with its objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from realty_lake.operators.facts import analytic_rows
from realty_lake.sources.zones import STORAGE_OPTIONS, from_trusted_storage, to_trusted_storage, trusted_storage_schema

# Writing tasks of a micro-batch for each core, at most.
WRITERS_PER_CORE = 4

_EXTRA = T.StructType([T.StructField("landed_at", T.TimestampNTZType(), True)])


def start_trusted_log(deliveries: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Start appending the cleaned stream to ``table_root``; processes what is available, then stops."""
    stored = to_trusted_storage(analytic_rows(deliveries, keep=("landed_at",)), ["landed_at"])
    writers = WRITERS_PER_CORE * deliveries.sparkSession.sparkContext.defaultParallelism
    return (
        stored.coalesce(writers).writeStream.format("parquet")
        .option("path", table_root)
        .option("checkpointLocation", checkpoint)
        .options(**STORAGE_OPTIONS)
        .partitionBy("property_state")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_trusted_log(spark: SparkSession, table_root: str) -> DataFrame:
    """The trusted log as committed by the stream (uncommitted files are never listed)."""
    stored = spark.read.schema(trusted_storage_schema(_EXTRA)).parquet(table_root)
    return from_trusted_storage(stored, ["landed_at"])
