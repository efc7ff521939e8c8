"""The stream of raw CSV objects: every object of the raw zone once, with its modification time.

A delivery is known by its object alone, so no delivery log is needed.  Objects are read whatever
their age and in whatever order they appear: Spark would otherwise pass over those much older
than the newest one it has seen.  Which objects were read is kept in the query's checkpoint.

A stream has one schema, so all objects must have the usual header; another one stops the query
with an error rather than filling the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.schemas import RAW_COLUMNS, all_strings

# Longer than any zone lives.
_ANY_AGE = "36500d"


def raw_object_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the CSV objects under ``root`` with ``source_file``, the object's URI, and ``landed_at``,
    its modification time in UTC to the millisecond."""
    reader = (
        spark.readStream.schema(all_strings(["" if c == "_c0" else c for c in RAW_COLUMNS]))
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", _ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Built from the epoch, so the session's time zone doesn't shift it.
    seconds = (F.unix_millis("_metadata.file_modification_time").cast("decimal(18,3)") / 1000).cast("decimal(18,6)")
    landed_at = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    read = reader.csv(root).select("*", F.col("_metadata.file_path").alias("source_file"), landed_at.alias("landed_at"))
    return read.toDF(*RAW_COLUMNS, "source_file", "landed_at")
