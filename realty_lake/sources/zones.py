"""The trusted and analytic Parquet zones: partitioned sinks and scans.

Both sinks replace the whole zone (static overwrite, pinned so a caller's
dynamic-overwrite session setting cannot silently keep stale partitions).
Rows are rebalanced by the partition key before writing: each partition then
gets a few well-sized files instead of one file per task and key, and
adaptive execution splits a skewed key (such as a very common state) over
several writers.  There are few states, so a large trusted zone does without that
shuffle: each writer holds enough rows of every state for a file of its own.

The state rule returns a whole address when it holds no '/'.  Such texts can run past
the 255-byte limit of folder names, and nearly each is a value of its own, so a folder
for each would make folders and small files grow with the sales.  Values over
:data:`MAX_FOLDER_VALUE_BYTES` therefore share :data:`SHARED_FOLDERS` folders by their
hash.  Folders only serve pruning: every row keeps its state in the files' column
:data:`STATE_TEXT`, and scans read it from there.

Columns that raw files brought beyond the lake's own are stored as text and
found again in the files, so readers needn't know them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realty_lake.schemas import CPF_COLUMNS, NAME_COLUMNS, PHONE_COLUMNS, TRUSTED_COLUMNS, all_strings, extra_columns, quoted, trusted_columns

log = logging.getLogger(__name__)

# Longest partition value, in UTF-8 bytes, with a folder of its own; names of states are shorter.
MAX_FOLDER_VALUE_BYTES = 20
# Number of folders for all longer values.
SHARED_FOLDERS = 16
# Raw text for each task that writes unshuffled rows by state.  A task can sort as much in memory.
WRITER_BYTES = 128 << 20
# Data column holding the state.
STATE_TEXT = "property_state_text"
_SHARED_PREFIX = "_long_"
# Columns in which nearly every sale has a value of its own: a dictionary of them takes time to
# build and saves no space, and their least and greatest values, which take time too, let no reader skip a file.
_DISTINCT_COLUMNS = ["_c0", *CPF_COLUMNS, *PHONE_COLUMNS, *NAME_COLUMNS, "property_address", "property_id", "person_id", "raw_name", "raw_phone"]
# Write options of all Parquet tables that hold sales.
STORAGE_OPTIONS = {
    "compression": "zstd",
    **{f"{option}#{c}": "false" for option in ("parquet.enable.dictionary", "parquet.column.statistics.enabled") for c in _DISTINCT_COLUMNS},
}


def _folder_safe(c: Column) -> Column:
    too_long = F.octet_length(c) > MAX_FOLDER_VALUE_BYTES
    place = F.pmod(F.xxhash64(c), F.lit(SHARED_FOLDERS)).cast("string")
    return F.when(too_long, F.concat(F.lit(_SHARED_PREFIX), place)).otherwise(c)


def _write_partitioned(df: DataFrame, root: str, key: str, writers: int = 0) -> None:
    (
        (df.coalesce(writers) if writers else df.hint("rebalance", key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**STORAGE_OPTIONS)
        .partitionBy(key)
        .parquet(root)
    )


def stored_extra_columns(spark: SparkSession, root: str) -> list[str]:
    """Columns beyond the lake's own in the zone at ``root``, from one file's footer."""
    try:
        return extra_columns(spark.read.option("recursiveFileLookup", True).parquet(root).columns)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise


def trusted_storage_schema(extra: T.StructType | None = None) -> T.StructType:
    """Schema of stored trusted rows: data columns, the state text, ``extra``, then the partition."""
    data = [c for c in TRUSTED_COLUMNS if c != "property_state"]
    fields = [T.StructField(c, T.StringType(), True) for c in [*data, STATE_TEXT]]
    return T.StructType([*fields, *(extra.fields if extra else []), T.StructField("property_state", T.StringType(), True)])


def to_trusted_storage(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Trusted rows as stored: the state in STATE_TEXT, and its folder as ``property_state`` last."""
    state = F.nullif(F.col("property_state"), F.lit(""))
    return df.select(
        *[F.col(c) for c in TRUSTED_COLUMNS if c != "property_state"],
        state.alias(STATE_TEXT),
        *[F.col(quoted(c)) for c in extra],
        _folder_safe(state).alias("property_state"),
    )


def from_trusted_storage(stored: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Stored trusted rows back to the trusted columns (then ``extra``)."""
    state = F.col(STATE_TEXT).alias("property_state")
    return stored.select(*[state if c == "property_state" else F.col(c) for c in TRUSTED_COLUMNS], *map(quoted, extra))


def write_trusted(df: DataFrame, root: str, writers: int = 0) -> None:
    """Replace the trusted zone at ``root`` with ``df``, partitioned by property_state.

    An empty or NULL state goes to the default partition.  ``writers`` tasks write the rows
    where they are read, each a file for every state it meets; without it the rows are
    shuffled by state first.
    """
    _write_partitioned(to_trusted_storage(df, extra_columns(df.columns)), root, "property_state", writers)


def direct_writers(n_bytes: int, cores: int) -> int:
    """How many tasks should write ``n_bytes`` of raw text by state without a shuffle; 0 when
    there is too little for ``cores`` tasks, which would leave small files."""
    writers = n_bytes // WRITER_BYTES
    return writers if writers >= cores else 0


def scan_trusted(spark: SparkSession, root: str, states: list[str] | None = None) -> DataFrame:
    """Read the trusted zone with an explicit schema; ``states`` prunes partitions."""
    extra = stored_extra_columns(spark, root)
    stored = spark.read.schema(trusted_storage_schema(all_strings(extra))).parquet(root)
    if states is not None:
        in_folders = F.col("property_state").isin(*[_folder_safe(F.lit(s)) for s in states])
        stored = stored.where(in_folders & F.col(STATE_TEXT).isin(*states))
    return from_trusted_storage(stored, extra).select(*map(quoted, trusted_columns(extra)))


def scan_trusted_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows per state partition of the trusted zone, by the state's text."""
    stored = spark.read.schema(trusted_storage_schema()).parquet(root)
    return stored.groupBy(F.col(STATE_TEXT).alias("part_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def _analytic_schema(extra: list[str]) -> T.StructType:
    return T.StructType([*all_strings(trusted_columns(extra)).fields, T.StructField("date", T.DateType(), True)])


@dataclass(frozen=True)
class TableShape:
    """Row count, column count and schema of a written table."""

    n_rows: int
    n_columns: int
    schema: str


def write_analytic(df: DataFrame, root: str) -> TableShape:
    """Replace the analytic zone at ``root`` with ``df``, partitioned by date.

    The row count is observed during the write itself, so the shape report
    costs no second scan.  A NULL date goes to the default partition.
    """
    shape = Observation("analytic_shape")
    schema = _analytic_schema(extra_columns(df.columns))
    observed = df.select(*map(quoted, schema.fieldNames())).observe(shape, F.count(F.lit(1)).alias("n_rows"))
    _write_partitioned(observed, root, "date")
    report = TableShape(
        n_rows=int(shape.get["n_rows"]),
        n_columns=len(schema),
        schema=schema.simpleString(),
    )
    log.info("analytic zone %s: %d rows, %d columns, %s", root, report.n_rows, report.n_columns, report.schema)
    return report


def scan_analytic(spark: SparkSession, root: str) -> DataFrame:
    """Read the analytic zone with an explicit schema; filters on ``date`` prune folders."""
    return spark.read.schema(_analytic_schema(stored_extra_columns(spark, root))).parquet(root)
