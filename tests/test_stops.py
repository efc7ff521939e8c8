"""Incremental tables: appended rows, re-deliveries, compaction, and stops at any point between
their steps.  All rows are made up for the test."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from realty_lake.operators.facts import analytic_rows
from realty_lake.plans import compaction
from realty_lake.plans.compaction import RowCountError, compact_zone
from realty_lake.plans.entity_upserts import OWNERS, PERSONS, PHONE_HISTORY, read_entities, upsert_entities
from realty_lake.plans.incremental import ANALYTIC_LAYOUT, TRUSTED_LAYOUT, apply_increment, read_zone
from realty_lake.schemas import ANALYTIC_COLUMNS, RAW_COLUMNS
from realty_lake.sources.tables import current_rows


def delivery(spark, name, hour, n_rows, first=0):
    rows = [(f"/transactions/{name}.csv", dt.datetime(2023, 10, 2, hour), str(i + first)) for i in range(n_rows)]
    landed = spark.createDataFrame(rows, "source_file string, landed_at timestamp_ntz, _c0 string")
    number = F.lpad("_c0", 11, "9")
    fields = {c: F.concat(F.lit(f"{c} {hour} / "), "_c0") for c in RAW_COLUMNS}
    fields |= {"_c0": F.col("_c0"), "property_id": number, "property_value": F.lit("100000")}
    fields |= {"seller_cpf": F.translate(number, "9", "1"), "buyer_cpf": F.translate(number, "9", "2"), "agent_cpf": F.lit("33333333333")}
    fields |= {f"{role}_phone": F.concat(F.lit("1190000000"), F.lit(str(hour % 10))) for role in ("seller", "buyer", "agent")}
    return landed.select("source_file", "landed_at", *[fields[c].alias(c) for c in RAW_COLUMNS])


def contents(df):
    return sorted(map(str, df.select(*ANALYTIC_COLUMNS).collect()))


def data_files(folder):
    return {p for p in Path(folder).rglob("*.parquet")}


def stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


def test_an_increment_leaves_stored_files_alone(spark, tmp_path):
    zone, state = str(tmp_path / "zone"), str(tmp_path / "state")
    large = delivery(spark, "2023-10-01-090000", 1, 500)
    apply_increment(spark, large, zone, state, ANALYTIC_LAYOUT)
    before = {p: p.stat().st_mtime_ns for p in data_files(zone)}
    small = delivery(spark, "2023-10-01-180000", 2, 1)
    apply_increment(spark, small, zone, state, ANALYTIC_LAYOUT)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert sum(p.stat().st_size for p in data_files(zone) - set(before)) < min(p.stat().st_size for p in before)
    assert read_zone(spark, zone, state, ANALYTIC_LAYOUT).count() == 501


def test_a_stop_before_the_log_doubles_no_rows(spark, tmp_path, monkeypatch):
    zone, state = str(tmp_path / "zone"), str(tmp_path / "state")
    first = delivery(spark, "2023-10-01-090000", 1, 6)
    second = delivery(spark, "2023-10-01-180000", 2, 3).unionByName(delivery(spark, "2023-10-01-090000", 3, 2))
    apply_increment(spark, first, zone, state, ANALYTIC_LAYOUT)
    with pytest.raises(RuntimeError, match="stopped"):
        apply_increment(spark, second, zone, state, ANALYTIC_LAYOUT, publish=stop)
    assert contents(read_zone(spark, zone, state, ANALYTIC_LAYOUT)) == contents(analytic_rows(first))
    for _ in range(2):
        apply_increment(spark, second, zone, state, ANALYTIC_LAYOUT)
        assert contents(read_zone(spark, zone, state, ANALYTIC_LAYOUT)) == contents(analytic_rows(current_rows(first.unionByName(second))))


@pytest.fixture()
def fed_zone(spark, tmp_path):
    """A trusted zone after five increments, one of them a re-delivery that drops rows, and its rows."""
    zone, state = str(tmp_path / "zone"), str(tmp_path / "state")
    parts = [delivery(spark, f"2023-10-01-09000{k % 4}", k, 2 if k == 4 else 5) for k in range(5)]
    same_state = F.when(F.col("_c0") < "3", F.lit("Rua A / SP")).otherwise(F.col("property_address"))
    parts = [p.withColumn("property_address", same_state) for p in parts]
    landed = parts[0]
    for k, part in enumerate(parts):
        apply_increment(spark, part, zone, state, TRUSTED_LAYOUT)
        landed = landed.unionByName(part) if k else landed
    return zone, state, sorted(map(str, read_zone(spark, zone, state, TRUSTED_LAYOUT).collect())), landed


def test_compaction_keeps_every_row(spark, fed_zone):
    zone, state, rows, landed = fed_zone
    assert len(rows) == current_rows(landed).count() == 17
    done = compact_zone(spark, zone, state, TRUSTED_LAYOUT)
    report = {r.part_value: (r.n_rows, r.files_before, r.files_after) for r in done.partitions.collect()}
    assert report == {"SP": (11, 5, 1), "3": (3, 4, 1), "4": (3, 4, 1)} and done.n_rewritten == 3
    assert sorted(map(str, read_zone(spark, zone, state, TRUSTED_LAYOUT).collect())) == rows
    files = data_files(zone)
    assert compact_zone(spark, zone, state, TRUSTED_LAYOUT).n_rewritten == 0 and data_files(zone) == files
    later = delivery(spark, "2023-10-01-090001", 9, 1)
    apply_increment(spark, later, zone, state, TRUSTED_LAYOUT)
    assert read_zone(spark, zone, state, TRUSTED_LAYOUT).count() == current_rows(landed.unionByName(later)).count()


def test_large_partitions_get_files_of_the_target_size(spark, tmp_path):
    zone, state = str(tmp_path / "zone"), str(tmp_path / "state")
    for k in range(8):
        apply_increment(spark, delivery(spark, f"2023-10-01-09000{k}", k, 400), zone, state, ANALYTIC_LAYOUT)
    target = max(p.stat().st_size for p in data_files(zone)) * 3
    # Else Spark puts these few rows in one task, as is right for small files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        done = compact_zone(spark, zone, state, ANALYTIC_LAYOUT, target).partitions.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.part_value, r.n_rows, r.files_before, r.files_after) for r in done] == [("2023-10-01", 3_200, 8, 2)]
    assert compact_zone(spark, zone, state, ANALYTIC_LAYOUT, target).n_rewritten == 0


def test_compaction_fails_when_rows_would_change(spark, fed_zone, monkeypatch):
    zone, state, rows, _ = fed_zone
    kept, calls = compaction.current_stored_rows, []

    def lossy(stored, log):
        calls.append(1)
        return kept(stored, log).where("_c0 != '0'") if len(calls) == 2 else kept(stored, log)

    monkeypatch.setattr(compaction, "current_stored_rows", lossy)
    with pytest.raises(RowCountError):
        compact_zone(spark, zone, state, TRUSTED_LAYOUT)
    assert sorted(map(str, read_zone(spark, zone, state, TRUSTED_LAYOUT).collect())) == rows


@pytest.mark.parametrize("entity", [PERSONS, PHONE_HISTORY, OWNERS], ids=["persons", "phones", "owners"])
def test_entities_leave_with_the_rows_that_named_them(spark, tmp_path, entity):
    root = str(tmp_path / "entities")
    first, again = delivery(spark, "2023-10-01-090000", 1, 4), delivery(spark, "2023-10-01-090000", 2, 2, first=3)
    for part in (first, again):
        upsert_entities(spark, part, root, entity)
    expected = entity.compute(entity.rows(again))
    assert sorted(map(str, read_entities(spark, root, entity).collect())) == sorted(map(str, expected.collect()))
