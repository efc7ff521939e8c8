"""Validate current raw rows: valid rows go on to the trusted zone, failing rows to a quarantine table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from realty_lake.operators.facts import analytic_rows
from realty_lake.operators.quality import quarantine_reasons
from realty_lake.schemas import TRUSTED_COLUMNS
from realty_lake.sources.zones import scan_trusted, write_trusted
from realty_lake.workspace import materialize


class QuarantineCountError(RuntimeError):
    """Raised when valid and quarantined rows do not add up to the input rows."""


@dataclass(frozen=True)
class QuarantineRun:
    trusted: DataFrame
    quarantine: DataFrame
    n_valid: int
    n_quarantined: int


def quarantine_and_load(
    spark: SparkSession, current: DataFrame, states: Column, trusted_root: str, quarantine_root: str
) -> QuarantineRun:
    """Split ``current`` rows by validation; write valid rows cleaned to the trusted zone and
    failing rows, with their sorted reasons, to a Parquet quarantine table.

    The rows are tagged with their reasons once and stored in the run folder,
    so both writes read the same rows; row counts are observed during both
    writes and must add up to the tagged rows.
    """
    tagged = materialize(current.withColumn("reasons", quarantine_reasons(states)), "quarantine-tagged")
    n_input = tagged.count()
    valid_seen, failing_seen = Observation("valid_rows"), Observation("quarantined_rows")
    failing = tagged.where(F.size("reasons") > 0).observe(failing_seen, F.count(F.lit(1)).alias("n"))
    failing.write.mode("overwrite").parquet(quarantine_root)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons").observe(valid_seen, F.count(F.lit(1)).alias("n"))
    write_trusted(analytic_rows(valid).select(*TRUSTED_COLUMNS), trusted_root)
    n_valid, n_failing = int(valid_seen.get["n"]), int(failing_seen.get["n"])
    if n_valid + n_failing != n_input:
        raise QuarantineCountError(f"{n_valid} valid + {n_failing} quarantined != {n_input} input rows")
    return QuarantineRun(scan_trusted(spark, trusted_root), spark.read.parquet(quarantine_root), n_valid, n_failing)
