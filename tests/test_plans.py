"""Reconciliation fails on a mismatch; quarantine splits current rows into trusted and quarantined."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import tables_dir
from realty_lake.plans.quarantine import quarantine_and_load
from realty_lake.plans.reconcile import ReconciliationError, reconcile, reconcile_or_fail
from realty_lake.schemas import RAW_COLUMNS
from realty_lake.sources.tables import current_rows, read_table, word_list


def test_reconciliation_fails_when_a_zone_loses_rows(spark, tmp_path):
    # Made-up rows: one raw file with two rows, of which the trusted zone kept one.
    landed = spark.createDataFrame(
        [("s3://b/transactions/2023-10-01-090000.csv", dt.datetime(2023, 10, 1, 10), str(i)) for i in range(2)],
        "source_file string, landed_at timestamp_ntz, _c0 string",
    )
    zone = spark.createDataFrame([("file:/x/transactions/2023-10-01-090000.csv",)] * 2, "filepath string")
    report = reconcile(landed, zone.limit(1), zone)
    with pytest.raises(ReconciliationError):
        reconcile_or_fail(report, str(tmp_path / "report"))
    assert reconcile_or_fail(reconcile(landed, zone, zone), str(tmp_path / "ok")).where("ok").count() == 1


def test_quarantine_splits_current_rows(spark, tmp_path):
    folder = tables_dir("odd")
    current = current_rows(read_table(spark, folder, "landed_sales"))
    states = word_list(read_table(spark, folder, "word_lists"), "state")
    run = quarantine_and_load(spark, current, states, str(tmp_path / "trusted"), str(tmp_path / "quarantine"))
    n = current.count()
    assert run.n_valid + run.n_quarantined == n
    assert run.trusted.count() == run.n_valid and run.quarantine.count() == run.n_quarantined
    assert run.quarantine.where(F.size("reasons") == 0).count() == 0
    assert set(run.quarantine.columns) >= {"source_file", *RAW_COLUMNS, "reasons"}
