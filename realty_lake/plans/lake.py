"""The two zone builds and the refresh that chains them.

build_trusted: raw CSV zone -> clean phones, names and state -> Parquet by state.
build_analytic: trusted zone -> batch date from each row's raw file -> Parquet by date.
refresh_lake:  both, in order, stopping before the analytic zone if the first fails.

Each step is a single scan, one projection of native expressions and one
partitioned write: there is no shuffle besides the rebalance before writing, which
the trusted zone skips when it is large.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import batch_date, path_segment_date
from realty_lake.operators.facts import cleaned_columns
from realty_lake.schemas import NEEDED_COLUMNS, extra_columns, quoted, trusted_columns
from realty_lake.sources.raw_zone import read_raw_zone
from realty_lake.sources.zones import (
    TableShape,
    direct_writers,
    scan_analytic,
    scan_trusted,
    scan_trusted_partitions,
    write_analytic,
    write_trusted,
)

log = logging.getLogger(__name__)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw rows with ``filepath`` -> the 17 trusted columns and any extra ones, in one projection."""
    cleaned = cleaned_columns()
    return raw.select(*[cleaned.get(c, F.col(quoted(c))).alias(c) for c in trusted_columns(extra_columns(raw.columns))])


def add_batch_date(trusted: DataFrame, segment: int | None = None) -> DataFrame:
    """Append ``date``, the batch date of each row's raw file.

    By default the date comes from the batch stamp naming the file (or its
    ``batch=`` folder).  ``segment=n`` instead reads the first ten characters
    of the n-th '/'-separated piece of the path, the lake's older rule,
    which is NULL for files under a ``transactions/`` folder.
    """
    date = batch_date("filepath") if segment is None else path_segment_date("filepath", segment)
    return trusted.withColumn("date", date)


def build_trusted(spark: SparkSession, raw_root: str, trusted_root: str, rejected_root: str | None = None) -> DataFrame:
    """Rebuild the trusted zone from every CSV under ``raw_root``; return it read back.

    Files whose header lacks a phone, name or address column are left out and logged, and
    listed in a Parquet table at ``rejected_root`` (filepath, missing) if that is given.
    """
    raw = read_raw_zone(spark, raw_root, NEEDED_COLUMNS)
    if rejected_root:
        raw.rejected.write.mode("overwrite").parquet(rejected_root)
    n_rejected = raw.rejected.count()
    if n_rejected:
        log.warning("%d raw files lack a needed column and are left out: %s", n_rejected, rejected_root or raw_root)
    writers = direct_writers(raw.n_bytes, spark.sparkContext.defaultParallelism)
    write_trusted(clean_sales(raw.rows), trusted_root, writers)
    return scan_trusted(spark, trusted_root)


@dataclass(frozen=True)
class AnalyticBuild:
    zone: DataFrame
    shape: TableShape


def build_analytic(
    spark: SparkSession, trusted_root: str, analytic_root: str, segment: int | None = None
) -> AnalyticBuild:
    """Rebuild the analytic zone from the trusted zone; return it read back and its shape."""
    shape = write_analytic(add_batch_date(scan_trusted(spark, trusted_root), segment), analytic_root)
    return AnalyticBuild(scan_analytic(spark, analytic_root), shape)


@dataclass(frozen=True)
class LakeRefresh:
    trusted: DataFrame
    analytic: DataFrame
    shape: TableShape


def refresh_lake(
    spark: SparkSession,
    raw_root: str,
    trusted_root: str,
    analytic_root: str,
    segment: int | None = None,
    rejected_root: str | None = None,
) -> LakeRefresh:
    """Rebuild trusted, then analytic.  A failure in the first step propagates before the
    analytic zone is touched, so it never publishes rows derived from a stale trusted zone."""
    trusted = build_trusted(spark, raw_root, trusted_root, rejected_root)
    analytic = build_analytic(spark, trusted_root, analytic_root, segment)
    return LakeRefresh(trusted, analytic.zone, analytic.shape)


def zone_partitions(spark: SparkSession, refresh: LakeRefresh, trusted_root: str) -> DataFrame:
    """Rows per partition of both zones: (zone, part_value, n_rows); NULL is the default partition."""
    trusted = scan_trusted_partitions(spark, trusted_root).select(
        F.lit("trusted").alias("zone"), "part_value", "n_rows"
    )
    analytic = refresh.analytic.groupBy(F.date_format("date", "yyyy-MM-dd").alias("part_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return trusted.unionByName(analytic.select(F.lit("analytic").alias("zone"), "part_value", "n_rows"))


def table_shape(zone: DataFrame) -> DataFrame:
    """One row: the zone's row count, column count and schema text."""
    return zone.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(zone.columns)).cast("int").alias("n_columns"),
        F.lit(zone.schema.simpleString()).alias("schema"),
    )


__all__ = [
    "AnalyticBuild",
    "LakeRefresh",
    "add_batch_date",
    "build_analytic",
    "build_trusted",
    "clean_sales",
    "refresh_lake",
    "table_shape",
    "zone_partitions",
]
