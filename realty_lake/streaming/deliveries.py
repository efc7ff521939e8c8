"""The stream of deliveries: landed raw rows, each with its file URI and landing time.

Deliveries arrive as files in a landing log folder (any file format Spark
streams; Parquet here), each file holding whole deliveries.  The schema is
fixed, so the stream never infers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from realty_lake.schemas import RAW_COLUMNS

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        *[T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS],
    ]
)


def delivery_stream(spark: SparkSession, log_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivered rows landing under ``log_root``, oldest files first."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_root)
