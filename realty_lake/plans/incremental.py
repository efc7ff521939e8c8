"""Incremental upkeep of the trusted and analytic zones from new deliveries.

Each run takes some delivered rows (whole deliveries), keeps the deliveries not yet
processed, and appends the rows of those that are newer than what the zone holds of
their file.  Nothing that is already stored is read or rewritten, so a run costs as
much as its new rows, however large their partitions are.

A log next to the zone lists the processed deliveries, each with the run that wrote
its rows.  It is written last.  Readers take from the log the latest delivery of each
file and keep only its rows, so replaced deliveries are never seen, nor are the rows
of a run that stopped before its log: the same increment then writes them anew.

Rows no longer seen, and the small files that runs leave, go when the zone is compacted
(:mod:`realty_lake.plans.compaction`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realty_lake.operators.facts import analytic_rows
from realty_lake.schemas import ANALYTIC_COLUMNS
from realty_lake.sources.zones import STATE_TEXT, STORAGE_OPTIONS, from_trusted_storage, to_trusted_storage, trusted_storage_schema
from realty_lake.streaming.upserts import ensure_table, in_values, read_partitioned, stage

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        # Partitions of its rows, where something is derived from whole partitions.
        T.StructField("parts", T.ArrayType(T.StringType()), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)
# What a stored row tells about its delivery, besides ``filepath``.
DELIVERY_FIELDS = [T.StructField("landed_at", T.TimestampNTZType(), True), T.StructField("run_id", T.StringType(), True)]
_DELIVERY = T.StructType(DELIVERY_FIELDS)


@dataclass(frozen=True)
class ZoneLayout:
    """How a zone stores rows: its partition column, how delivered rows become stored rows (with
    ``filepath``, ``landed_at`` and the partition column), and how they are read back."""

    partition: str
    schema: T.StructType
    to_storage: Callable[[DataFrame], DataFrame]
    from_storage: Callable[[DataFrame], DataFrame]
    #: Column with the partition's value, where the partition column only holds a folder name.
    value: str | None = None

    def stored_rows(self, delivered: DataFrame) -> DataFrame:
        return self.to_storage(analytic_rows(delivered, keep=("landed_at",)))


def _analytic_storage_schema() -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in ANALYTIC_COLUMNS if c != "date"]
    return T.StructType([*fields, *DELIVERY_FIELDS, T.StructField("date", T.DateType(), True)])


TRUSTED_LAYOUT = ZoneLayout(
    partition="property_state",
    schema=trusted_storage_schema(_DELIVERY),
    to_storage=lambda rows: to_trusted_storage(rows, ["landed_at"]),
    from_storage=from_trusted_storage,
    value=STATE_TEXT,
)
ANALYTIC_LAYOUT = ZoneLayout(
    partition="date",
    schema=_analytic_storage_schema(),
    to_storage=lambda rows: rows.select(*[c for c in ANALYTIC_COLUMNS if c != "date"], "landed_at", "date"),
    from_storage=lambda stored: stored.select(*ANALYTIC_COLUMNS),
)


def read_log(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{state_root}/deliveries")


def _winners(increment: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deliveries not yet processed, the file deliveries that replace what the zone holds)."""
    deliveries = increment.select("source_file", "landed_at").distinct()
    fresh = deliveries.join(log, ["source_file", "landed_at"], "left_anti")
    held = log.groupBy("source_file").agg(F.max("landed_at").alias("held_at"))
    newest = fresh.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    winners = newest.join(held, "source_file", "left").where(
        F.col("held_at").isNull() | (F.col("landed_at") > F.col("held_at"))
    )
    return fresh, winners.select("source_file", "landed_at")


def apply_increment(
    spark: SparkSession, increment: DataFrame, zone_root: str, state_root: str, layout: ZoneLayout, publish=None
) -> None:
    """Fold the deliveries in ``increment`` (landed rows) into the zone at ``zone_root``.

    ``publish(parts, log)`` updates what is derived from whole partitions: it gets those that
    gained or lost rows, and the log as it will be.  It runs before the deliveries are logged,
    so after a stop anywhere the same increment repeats it.
    """
    log_root = f"{state_root}/deliveries"
    ensure_table(spark, log_root, LOG_SCHEMA, "run_id")
    ensure_table(spark, zone_root, layout.schema, layout.partition)
    log = read_log(spark, state_root)
    fresh, winners = (stage(df, "increment-deliveries") for df in _winners(increment, log))
    if fresh.isEmpty():
        return
    run_id = F.lit(uuid.uuid4().hex)
    delivered = increment.join(winners, ["source_file", "landed_at"], "left_semi")
    rows = layout.stored_rows(delivered).withColumn("run_id", run_id).select(*layout.schema.fieldNames())
    balanced = rows.hint("rebalance", layout.partition)
    balanced.write.mode("append").options(**STORAGE_OPTIONS).partitionBy(layout.partition).parquet(zone_root)
    entries = fresh.select("source_file", "landed_at", F.lit(None).cast("array<string>").alias("parts"), run_id.alias("run_id"))
    if publish:
        part = F.col(layout.partition).cast("string")
        parts = rows.groupBy(F.col("filepath").alias("source_file"), "landed_at").agg(F.collect_set(part).alias("parts"))
        entries = stage(entries.drop("parts").join(parts, ["source_file", "landed_at"], "left"), "increment-log")
        changed = entries.unionByName(log.join(winners, "source_file", "left_semi")).select(F.explode("parts").alias("part"))
        publish([r.part for r in changed.distinct().collect()], log.unionByName(entries))
    entries.select(*LOG_SCHEMA.fieldNames()).write.mode("append").partitionBy("run_id").parquet(log_root)


def current_stored_rows(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Of stored rows those written for the latest delivery of their file."""
    latest = log.groupBy(F.col("source_file").alias("filepath")).agg(F.max(F.struct("landed_at", "run_id")).alias("latest"))
    latest = latest.select("filepath", "latest.landed_at", "latest.run_id")
    return stored.join(latest, ["filepath", "landed_at", "run_id"], "left_semi")


def read_stored(spark: SparkSession, zone_root: str, state_root: str, layout: ZoneLayout) -> DataFrame:
    """The zone's current rows as stored."""
    stored = read_partitioned(spark, zone_root, layout.schema, layout.partition)
    return current_stored_rows(stored, read_log(spark, state_root))


def read_partitions(spark: SparkSession, zone_root: str, layout: ZoneLayout, parts: list[str], log: DataFrame) -> DataFrame:
    """Current stored rows of some partitions, by a log that need not be written yet."""
    stored = read_partitioned(spark, zone_root, layout.schema, layout.partition)
    return current_stored_rows(stored.where(in_values(layout.partition, parts)), log)


def read_zone(spark: SparkSession, zone_root: str, state_root: str, layout: ZoneLayout) -> DataFrame:
    """The zone's current rows: for every file, the rows of its latest delivery."""
    return layout.from_storage(read_stored(spark, zone_root, state_root, layout))
