"""The three zones end to end on a small hand-written raw zone, plus plan and file checks.

All rows below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows, tables_dir
from realty_lake.jobs import lake as lake_jobs
from realty_lake.jobs.sql_parts import CURRENT_ROWS
from realty_lake.plans import lake
from realty_lake.plans.landing import land_pending_batches, read_landed_zone
from realty_lake.schemas import ANALYTIC_COLUMNS, RAW_COLUMNS, TRUSTED_COLUMNS
from realty_lake.sources.raw_zone import land_files, scan_raw_zone
from realty_lake.sources.tables import read_table
from realty_lake.sources.zones import scan_trusted, write_trusted

HEADER = ",seller_name,seller_cpf,seller_phone,buyer_name,buyer_cpf,buyer_phone,agent_name,agent_cpf,agent_phone,property_address,property_id,property_value,total_comission_percentage,agent_comission_share"
FIRST = [
    '0,Dr. João Silva,000.000.001-00,+55 (011) 90000-0001,Ana Souza,000.000.002-00,+55 21 9 0000 0002,Sra. Lia Rocha,000.000.003-00,+55 (31) 90000-0003,"Rua A, 10, Centro, Vila Nova / SP",00000000101,350000,0.05,0.4',
    '1,Caio P. Melo,000.000.004-00,(01) 90000-0004,Srta. Bia Reis,000.000.005-00,+55 (041) 90000 0005,Sra. Lia Rocha,000.000.003-00,+55 (31) 90000-0003,"Rua B, 22, Lapa, Serra Alta / SP",00000000102,799000,0.06,0.8',
]
SECOND = [
    '0,Eva Dias,000.000.006-00,+55 51 90000-0006,Sr. Rui Lima,000.000.007-00,+55 (061) 90000-0007,Téo Paz,000.000.008-00,+55 71 90000-0008,"Rua C, 3, Sé, Porto Claro / RJ",00000000103,100000,0.04,0.2',
    '1,Dra. Isa Luz,000.000.009-00,+55 (081) 90000-0009,Gil Sá,000.000.010-00,+55 84 90000-0010,Téo Paz,000.000.008-00,+55 71 90000-0008,"Rua D, 4 /",00000000104,250000,0.05,0.55',
]
EXPECTED = {
    "00000000101": ("João Silva", "Ana Souza", "Lia Rocha", "5511900000001", "5521900000002", "5531900000003", "SP", dt.date(2023, 10, 1)),
    "00000000102": ("Melo", "Bia Reis", "Lia Rocha", "01900000004", "5541900000005", "5531900000003", "SP", dt.date(2023, 10, 1)),
    "00000000103": ("Eva Dias", "Rui Lima", "Téo Paz", "5551900000006", "5561900000007", "5571900000008", "RJ", dt.date(2023, 10, 2)),
    "00000000104": ("Isa Luz", "Gil Sá", "Téo Paz", "5581900000009", "5584900000010", "5571900000008", None, dt.date(2023, 10, 2)),
}


@pytest.fixture()
def golden(tmp_path):
    raw = tmp_path / "raw" / "transactions"
    raw.mkdir(parents=True)
    (raw / "2023-10-01-090000.csv").write_text("\n".join([HEADER, *FIRST]) + "\n", encoding="utf-8")
    folder = raw / "batch=2023-10-02-180000"
    folder.mkdir()
    (folder / "part-00000-abc.csv").write_text("\n".join([HEADER, *SECOND]) + "\n", encoding="utf-8")
    return tmp_path


def test_golden_lake(spark, golden):
    refresh = lake.refresh_lake(spark, str(golden / "raw"), str(golden / "trusted"), str(golden / "analytic"))
    trusted, analytic = refresh.trusted, refresh.analytic
    assert trusted.columns == TRUSTED_COLUMNS and analytic.columns == ANALYTIC_COLUMNS
    assert dict(analytic.dtypes)["date"] == "date" and all(t == "string" for c, t in analytic.dtypes if c != "date")
    got = {
        r.property_id: (r.seller_name, r.buyer_name, r.agent_name, r.seller_phone, r.buyer_phone, r.agent_phone, r.property_state, r.date)
        for r in analytic.collect()
    }
    assert got == EXPECTED
    assert refresh.shape.n_rows == 4 and refresh.shape.n_columns == 18
    assert {r.filepath.rsplit("transactions/", 1)[1] for r in trusted.collect()} == {
        "2023-10-01-090000.csv", "batch=2023-10-02-180000/part-00000-abc.csv"
    }
    folders = sorted(p for p in os.listdir(golden / "trusted") if not p.startswith(("_", ".")))
    assert folders == ["property_state=RJ", "property_state=SP", "property_state=__HIVE_DEFAULT_PARTITION__"]
    before = sorted(map(tuple, analytic.collect()))
    again = lake.refresh_lake(spark, str(golden / "raw"), str(golden / "trusted"), str(golden / "analytic"))
    assert sorted(map(tuple, again.analytic.collect())) == before


def test_literal_segment_rule_gives_null_dates(spark, golden):
    build = lake.build_trusted(spark, str(golden / "raw"), str(golden / "trusted"))
    depth = len(build.first().filepath.split("/"))
    analytic = lake.build_analytic(spark, str(golden / "trusted"), str(golden / "analytic"), segment=3).zone
    assert depth > 4
    assert analytic.where(F.col("date").isNotNull()).count() == 0


def test_zone_builds_stay_native_and_prune(spark, golden):
    refresh = lake.refresh_lake(spark, str(golden / "raw"), str(golden / "trusted"), str(golden / "analytic"))
    cleaned = lake.clean_sales(scan_raw_zone(spark, str(golden / "raw")))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    quarter = refresh.analytic.where(F.col("date").between(dt.date(2023, 10, 2), dt.date(2023, 10, 31)))
    scan = quarter._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in scan
    assert quarter.count() == 2


def test_refresh_removes_states_that_left_the_raw_zone(spark, golden):
    trusted = str(golden / "trusted")
    lake.build_trusted(spark, str(golden / "raw"), trusted)
    (golden / "raw" / "transactions" / "batch=2023-10-02-180000" / "part-00000-abc.csv").write_text(HEADER + "\n")
    rebuilt = lake.build_trusted(spark, str(golden / "raw"), trusted)
    assert {r.property_state for r in rebuilt.collect()} == {"SP"}
    assert not (golden / "trusted" / "property_state=RJ").exists()


def test_raw_file_cases(spark, tmp_path):
    raw = tmp_path / "transactions"
    raw.mkdir()
    lines = [
        HEADER,
        '0,"Ana ""Aninha"", Souza",1,2,3,4,5,6,7,8,"Rua A\nCentro / SP",9,10,0.05,0.2',
        "1,short,row",
        "2,a,b,c,d,e,f,g,h,i,j,k,l,m,n,extra,fields",
        '3,  spaced  ,,,,,,,,,"x",,,,',
    ]
    (raw / "2023-10-03-000000.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r._c0: r for r in scan_raw_zone(spark, str(raw)).collect()}
    assert rows["0"].seller_name == 'Ana "Aninha", Souza'
    assert rows["0"].property_address == "Rua A\nCentro / SP"
    assert rows["1"].seller_cpf == "row" and rows["1"].seller_phone is None and rows["1"].agent_comission_share is None
    assert rows["2"].agent_comission_share == "n"
    assert rows["3"].seller_name == "  spaced  " and rows["3"].seller_cpf is None


def test_landing_replaces_only_its_file(spark, tmp_path):
    root = str(tmp_path / "transactions")
    first = spark.createDataFrame(
        [("a.csv", "0", " x "), ("b.csv", "0", "y,\"z\"\n")], "file string, _c0 string, seller_name string"
    )
    columns = ["_c0", "seller_name"]
    land_files(first, root, columns)
    land_files(spark.createDataFrame([("a.csv", "0", "new")], "file string, _c0 string, seller_name string"), root, columns)
    back = {r.file: r.seller_name for r in read_landed_zone(spark, root).collect()}
    assert back == {"a.csv": "new", "b.csv": 'y,"z"\n'}


def test_empty_zone_reads_with_schema(spark, tmp_path):
    empty = tmp_path / "raw"
    empty.mkdir()
    assert scan_raw_zone(spark, str(empty)).count() == 0
    assert scan_raw_zone(spark, str(empty)).columns == [*RAW_COLUMNS, "filepath"]


def test_long_state_values_round_trip(spark, tmp_path):
    values = ["y" * 300, "SP", "", None]
    rows = spark.createDataFrame(
        [tuple(f"v{i}" for _ in TRUSTED_COLUMNS[:-1]) + (state,) for i, state in enumerate(values)],
        ", ".join(f"{c} string" for c in TRUSTED_COLUMNS),
    )
    write_trusted(rows, str(tmp_path / "trusted"))
    back = sorted((r.property_state or "-") for r in scan_trusted(spark, str(tmp_path / "trusted")).collect())
    assert back == sorted(["y" * 300, "SP", "-", "-"])
    assert scan_trusted(spark, str(tmp_path / "trusted"), ["y" * 300]).first().property_state == "y" * 300


def test_plans_without_agents_are_listed(spark, tmp_path):
    folder = tables_dir("odd")
    plans, rosters, drafts = (read_table(spark, folder, t) for t in ("batch_plans", "agent_rosters", "deal_drafts"))
    land_pending_batches(spark, plans, rosters, drafts, str(tmp_path / "transactions"), str(tmp_path / "rejected"))
    _, expected = duckdb_rows(folder, "SELECT DISTINCT plan_id FROM batch_plans WHERE num_agents IS NULL OR num_agents < 1")
    assert sorted(r.plan_id for r in spark.read.parquet(str(tmp_path / "rejected")).collect()) == sorted(r[0] for r in expected)


def test_build_trusted_job_keeps_every_current_row(spark):
    folder = tables_dir("odd")
    trusted = lake_jobs.build_trusted(spark, folder)
    _, rows = duckdb_rows(folder, f"WITH {CURRENT_ROWS} SELECT count(*) FROM current_rows")
    assert trusted.count() == rows[0][0]
    files = trusted.select(F.regexp_extract("filepath", "transactions/(.*)$", 1).alias("f")).distinct().count()
    _, n_files = duckdb_rows(folder, "SELECT count(DISTINCT source_file) FROM landed_sales")
    assert files == n_files[0][0]


def test_batch_date_filters_stay_on_the_file_table(spark):
    from realty_lake.jobs import sales

    df = sales.commission_by_agent_month(spark, tables_dir("odd"))
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert filters and not any("regexp_extract(source_file" in line for line in filters)


def test_landing_nothing_leaves_a_readable_empty_zone(spark, tmp_path):
    root = str(tmp_path / "transactions")
    land_files(spark.createDataFrame([], "file string, _c0 string, seller_name string"), root, ["_c0", "seller_name"])
    assert read_landed_zone(spark, root).count() == 0


def test_refresh_stops_before_the_analytic_zone_when_trusted_fails(spark, golden):
    analytic = golden / "analytic"
    lake.refresh_lake(spark, str(golden / "raw"), str(golden / "trusted"), str(analytic))
    before = sorted(os.listdir(analytic))
    with pytest.raises(Exception):
        lake.refresh_lake(spark, str(golden / "missing"), str(golden / "trusted"), str(analytic))
    assert sorted(os.listdir(analytic)) == before


def test_scans_read_only_the_columns_a_query_needs(spark):
    from realty_lake.jobs import sales

    df = sales.commission_by_agent_month(spark, tables_dir("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas and not any("seller_name" in line or "buyer_phone" in line for line in schemas)
