"""Raw files whose headers differ; all rows are made up for the tests."""

import datetime as dt

import pytest

from realty_lake.plans.lake import build_analytic, build_trusted, refresh_lake
from realty_lake.schemas import NEEDED_COLUMNS, RAW_COLUMNS
from realty_lake.sources.raw_zone import read_raw_zone, scan_raw_zone


def write(folder, name, header, *lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def line(row, columns):
    return ",".join(f"{c} {row}" if c != "_c0" else str(row) for c in columns)


def header(columns):
    return ",".join("" if c == "_c0" else c for c in columns)


@pytest.fixture()
def zone(tmp_path):
    usual, other = RAW_COLUMNS, ["store", *reversed(RAW_COLUMNS), "Agency"]
    write(tmp_path / "raw", "2023-10-01-090000.csv", header(usual), line(0, usual), line(1, usual))
    write(tmp_path / "raw" / "batch=2023-10-02-090000", "part-0.csv", header(other), line(2, other) + ",beyond")
    return tmp_path


def test_columns_are_matched_by_each_header(spark, zone):
    raw = scan_raw_zone(spark, str(zone / "raw"))
    assert raw.columns == [*RAW_COLUMNS, "Agency", "store", "filepath"]
    rows = {r._c0: r.asDict() for r in raw.collect()}
    assert set(rows) == {"0", "1", "2"}
    for key, row in rows.items():
        assert all(row[c] == f"{c} {key}" for c in RAW_COLUMNS[1:])
        assert (row["Agency"], row["store"]) == (("Agency 2", "store 2") if key == "2" else (None, None))


def test_extra_columns_reach_both_zones_and_leave_again(spark, zone):
    roots = [str(zone / name) for name in ("raw", "trusted", "analytic")]
    refresh = refresh_lake(spark, *roots)
    assert refresh.trusted.columns[8:12] == ["agent_comission_share", "Agency", "store", "filepath"]
    assert refresh.analytic.columns == [*refresh.trusted.columns, "date"] and refresh.shape.n_columns == 20
    got = {(r._c0, r.store, r.agent_name, r.date) for r in refresh.analytic.collect()}
    assert got == {("0", None, "agent_name 0", dt.date(2023, 10, 1)), ("1", None, "agent_name 1", dt.date(2023, 10, 1)), ("2", "store 2", "agent_name 2", dt.date(2023, 10, 2))}
    write(zone / "raw" / "batch=2023-10-02-090000", "part-0.csv", header(RAW_COLUMNS), line(2, RAW_COLUMNS))
    assert len(refresh_lake(spark, *roots).analytic.columns) == 18


def test_files_without_a_needed_column_are_listed(spark, zone):
    write(zone / "raw", "2023-10-03-090000.csv", "seller_name,seller_name,BUYER_NAME", "a,b,c")
    (zone / "raw" / "2023-10-04-090000.csv").write_text("")
    trusted = build_trusted(spark, str(zone / "raw"), str(zone / "trusted"), str(zone / "rejected"))
    assert trusted.count() == 3
    listed = {r.filepath.rsplit("/", 1)[1]: sorted(r.missing) for r in spark.read.parquet(str(zone / "rejected")).collect()}
    lacking = sorted(c for c in NEEDED_COLUMNS if c not in ("seller_name", "buyer_name"))
    assert listed == {"2023-10-03-090000.csv": lacking}
    # Without needed columns the file is read, the first of two equal names counts, and what it lacks is NULL.
    row = [r for r in read_raw_zone(spark, str(zone / "raw")).rows.collect() if r._c0 is None]
    assert [(r.seller_name, r.buyer_name, r.agent_name) for r in row] == [("a", "c", None)]


def test_column_names_that_the_zones_add_are_left_out(spark, tmp_path):
    columns = [*RAW_COLUMNS, "date", "FilePath", "a `quoted`.name"]
    write(tmp_path / "raw", "2023-10-01-090000.csv", "﻿" + header(columns), line(0, columns))
    build_trusted(spark, str(tmp_path / "raw"), str(tmp_path / "trusted"))
    row = build_analytic(spark, str(tmp_path / "trusted"), str(tmp_path / "analytic")).zone.first().asDict()
    assert row["date"] == dt.date(2023, 10, 1) and row["filepath"].endswith(".csv") and len(row) == 19
    assert row["a `quoted`.name"] == "a `quoted`.name 0"


def test_a_zone_below_a_folder_of_its_own_name(spark, tmp_path):
    from realty_lake.plans.landing import read_landed_zone

    root = tmp_path / "transactions" / "lake" / "transactions"
    write(root / "batch=2023-10-02-090000", "part-0.csv", header(RAW_COLUMNS), line(0, RAW_COLUMNS))
    assert read_landed_zone(spark, str(root)).first().file == "batch=2023-10-02-090000/part-0.csv"
