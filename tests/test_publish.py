"""Zones published as tables; all rows are made up for the tests."""

import pytest
from oracle import duckdb_rows, tables_dir

from realty_lake.jobs import lake as jobs
from realty_lake.plans.lake import refresh_lake
from realty_lake.plans.publish import describe_tables, publish_lake
from realty_lake.schemas import ANALYTIC_COLUMNS, RAW_COLUMNS, TRUSTED_COLUMNS


def test_all_columns_are_described(spark):
    folder = tables_dir("odd")
    got = {(r.table_name, r.position): tuple(r)[2:] for r in jobs.publish_lake_tables(spark, folder).collect()}
    assert len(got) == 50
    filled = ", ".join(f"count({c})" for c in [*RAW_COLUMNS, "property_state", "date"])
    counts = dict(zip([*RAW_COLUMNS, "property_state", "date"], duckdb_rows(folder, f"WITH {jobs.SALES_FACTS} SELECT {filled}, count(*) FROM facts")[1][0]))
    total = duckdb_rows(folder, f"WITH {jobs.SALES_FACTS} SELECT count(*) FROM facts")[1][0][0]
    for table, columns, partition in (("raw", RAW_COLUMNS, None), ("trusted", TRUSTED_COLUMNS, "property_state"), ("analytic", ANALYTIC_COLUMNS, "date")):
        for i, c in enumerate(columns):
            kind = "date" if c == "date" else "string"
            assert got[table, i + 1] == (c, kind, table != "raw" and c == partition, counts.get(c, total)), (table, c)


def write(root, name, state, header=None):
    (root / "raw").mkdir(exist_ok=True)
    names = header or RAW_COLUMNS
    line = ",".join(f"Rua / {state}" if c == "property_address" else f"{c} x" for c in names)
    (root / "raw" / name).write_text(",".join("" if c == "_c0" else c for c in names) + f"\n{line}\n")


def test_publishing_again_follows_the_zones(spark, tmp_path):
    roots = [str(tmp_path / name) for name in ("raw", "trusted", "analytic")]
    write(tmp_path, "2024-01-01-000000.csv", "SP")
    refresh_lake(spark, *roots)
    publish_lake(spark, *roots, "publish_test")
    assert [r.property_state for r in spark.table("publish_test.trusted").collect()] == ["SP"]
    write(tmp_path, "2024-01-01-000000.csv", "RJ")
    write(tmp_path, "2024-01-02-000000.csv", "MG")
    refresh_lake(spark, *roots)
    before = sorted(p for p in tmp_path.rglob("*"))
    tables = publish_lake(spark, *roots, "publish_test")
    assert sorted(r.property_state for r in spark.sql("SELECT * FROM publish_test.trusted").collect()) == ["MG", "RJ"]
    assert spark.table("publish_test.analytic").select("date").distinct().count() == 2
    assert describe_tables(spark, tables).count() == 50 and sorted(p for p in tmp_path.rglob("*")) == before
    write(tmp_path, "2024-01-03-000000.csv", "SP", RAW_COLUMNS[::-1])
    with pytest.raises(ValueError, match="different headers"):
        publish_lake(spark, *roots, "publish_test")
