"""Personal data of people without a recent deal leaves all three zones.  All rows are made up for the test."""

import datetime as dt
from pathlib import Path

import pytest
from oracle import assert_same_rows, tables_dir
from pyspark.sql import functions as F

from realty_lake.jobs import lake
from realty_lake.plans.lake import refresh_lake
from realty_lake.sources.zones import scan_analytic, scan_trusted

CUTOFF = dt.date(2024, 1, 1)
HEADER = ",seller_name,seller_cpf,seller_phone,buyer_name,buyer_cpf,buyer_phone,agent_name,agent_cpf,agent_phone,property_address,property_id,property_value,total_comission_percentage,agent_comission_share"


def sale(index, seller, buyer, agent, state="SP"):
    people = ",".join(f"Dr. P{p} Q,{str(p) * 11 if p else ''},(11) 9000{p}" for p in (seller, buyer, agent))
    return f'{index},{people},"Rua A, 1 / {state}",12345678901,100000,0.05,0.5'


@pytest.fixture
def zones(spark, tmp_path):
    """Person 1 sells last in 2023, 2 and 3 also in 2024, 4 only in a file without a date; 0 has no number."""
    raw = tmp_path / "raw" / "transactions"
    raw.mkdir(parents=True)
    files = {
        "2023-10-01-090000.csv": [HEADER, sale(0, 1, 2, 3), sale(0, 1, 2, 3), sale(1, 0, 1, 3, "RJ")],
        "2024-02-01-090000.csv": [HEADER, sale(0, 2, 0, 3)],
        "undated.csv": [HEADER, sale(0, 1, 4, 0)],
        # Other order, a further column, and a field with a line feed.
        "2023-11-01-090000.csv": [f"note,{HEADER}", f'"two\nlines",{sale(0, 1, 3, 2, "MG")}'],
    }
    for name, lines in files.items():
        (raw / name).write_text("\n".join(lines) + "\n")
    roots = str(raw), str(tmp_path / "trusted"), str(tmp_path / "analytic")
    refresh_lake(spark, *roots)
    return roots


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def files(*roots):
    return {p: p.stat().st_mtime_ns for root in roots for p in Path(root).rglob("*") if p.suffix in (".csv", ".parquet")}


def people(df):
    return {(r.filepath.rsplit("/")[-1][:7], r._c0, *[c and c[0] for c in (r.seller_cpf, r.buyer_cpf, r.agent_cpf)]) for r in df.collect()}


def check_cleared(spark, roots, n_before):
    analytic = scan_analytic(spark, roots[2])
    assert analytic.count() == n_before
    expected = {("2023-10", "0", None, "2", "3"), ("2023-10", "1", None, None, "3"), ("2024-02", "0", "2", None, "3"), ("undated", "0", None, "4", None), ("2023-11", "0", None, "3", "2")}
    assert people(analytic) == people(scan_trusted(spark, roots[1])) == expected
    for role in ("seller", "buyer", "agent"):
        gone = analytic.where(F.col(f"{role}_cpf").isNull() & (F.col("date") < F.lit(CUTOFF)))
        assert gone.where(F.coalesce(f"{role}_name", f"{role}_phone").isNotNull()).count() == 0
    assert {r.buyer_name for r in analytic.where("date >= '2024-01-01'").collect()} == {"P0 Q"}
    assert {r.note for r in analytic.collect()} == {None, "two\nlines"}
    assert not any("1" * 11 in p.read_text() for p in Path(roots[0]).glob("*.csv"))
    rebuilt = refresh_lake(spark, roots[0], roots[1] + "-again", roots[2] + "-again")
    assert rows(rebuilt.analytic) == rows(analytic) and rows(rebuilt.trusted) == rows(scan_trusted(spark, roots[1]))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_reference(spark, scale):
    folder = tables_dir(scale)
    cleared = lake.expire_personal_data(spark, folder)
    file = F.regexp_extract("filepath", "transactions/(.*)$", 1).alias("file")
    assert_same_rows(cleared.select(*[file if c == "filepath" else c for c in cleared.columns]), folder, lake.EXPIRE_PERSONAL_DATA_SQL)
