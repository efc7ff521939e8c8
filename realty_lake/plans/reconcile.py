"""Row-count reconciliation of raw files across the three zones after a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.sources.tables import current_rows, file_in_zone

def _count() -> Column:
    """Rows of a group, NULLs included."""
    return F.count(F.lit(1))


class ReconciliationError(RuntimeError):
    """Raised when a raw file's rows do not all reach both zones."""


def reconcile(landed: DataFrame, trusted: DataFrame, analytic: DataFrame) -> DataFrame:
    """Per source file: rows of its latest delivery, and its rows in the trusted and analytic zones.

    Zone rows are matched to their file by the path under 'transactions/'.
    All three inputs are reduced to one row per file before joining.
    """
    raw = current_rows(landed).groupBy("source_file").agg(_count().alias("raw_rows"))
    per_zone = {
        name: zone.groupBy(file_in_zone("filepath").alias("file")).agg(_count().alias(f"{name}_rows"))
        for name, zone in (("trusted", trusted), ("analytic", analytic))
    }
    joined = (
        raw.withColumn("file", file_in_zone())
        .join(per_zone["trusted"], "file", "left")
        .join(per_zone["analytic"], "file", "left")
    )
    trusted_rows = F.coalesce(F.col("trusted_rows"), F.lit(0)).cast("bigint")
    analytic_rows = F.coalesce(F.col("analytic_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        "raw_rows",
        trusted_rows.alias("trusted_rows"),
        analytic_rows.alias("analytic_rows"),
        ((F.col("raw_rows") == trusted_rows) & (trusted_rows == analytic_rows)).alias("ok"),
    )


def reconcile_or_fail(report: DataFrame, path: str) -> DataFrame:
    """Store the report at ``path``; raise ReconciliationError when any file is not ok."""
    report.write.parquet(path)
    stored = report.sparkSession.read.parquet(path)
    bad = stored.where(~F.col("ok")).count()
    if bad:
        raise ReconciliationError(f"{bad} raw files do not reconcile across zones; report at {path}")
    return stored
