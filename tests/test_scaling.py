"""What jobs shuffle, sort and write doesn't depend on how many files, odd addresses or people there are.

All rows below are made up for the tests.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import tables_dir
from realty_lake.jobs.sales import facts
from realty_lake.functions import batch_date
from realty_lake.operators import graph, model, people, properties, quality
from realty_lake.plans import lake
from realty_lake.schemas import RAW_COLUMNS, TRUSTED_COLUMNS, TRUSTED_SCHEMA
from realty_lake.sources import zones
from realty_lake.sources.raw_zone import csv_line, land_files, scan_raw_zone
from realty_lake.sources.tables import current_rows, current_rows_dated, file_in_zone, read_table
from realty_lake.sources.zones import SHARED_FOLDERS, scan_trusted, write_trusted


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def without_small_tables(spark, size="-1"):
    """A session that takes every table for a large one."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", size)
    return session


def test_addresses_without_a_state_share_folders(spark, tmp_path):
    addresses = [f"Rua das Flores, {i}, Centro, Vila Nova" for i in range(60)]
    rows = spark.createDataFrame(
        [tuple("v" for _ in TRUSTED_COLUMNS[:-1]) + (state,) for state in [*addresses, "SP"]],
        ", ".join(f"{c} string" for c in TRUSTED_COLUMNS),
    )
    root = str(tmp_path / "trusted")
    write_trusted(rows, root)
    folders = [p for p in os.listdir(root) if p.startswith("property_state=")]
    assert "property_state=SP" in folders and len(folders) <= SHARED_FOLDERS + 1
    assert sorted(r.property_state for r in scan_trusted(spark, root).collect()) == sorted([*addresses, "SP"])
    assert [r.property_state for r in scan_trusted(spark, root, addresses[:1]).collect()] == addresses[:1]


def test_current_rows_are_kept_without_shuffling_them(spark):
    landed = read_table(without_small_tables(spark), tables_dir("odd"), "landed_sales")
    for rows in (current_rows(landed), current_rows_dated(landed)):
        plan = plan_of(rows)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def appearance(person, batch, number):
    return (person, batch, 0, 0, number)


def test_only_people_with_new_numbers_are_put_in_order(spark, monkeypatch):
    ordered = []
    numbered = people.number_within
    monkeypatch.setattr(people, "number_within", lambda df, *a: ordered.extend(r.person_id for r in df.collect()) or numbered(df, *a))
    old, new = "2024-01-01-000000", "2024-02-01-000000"
    rows = [appearance("a", new, "11900000001"), appearance("a", old, "+11 90000-0001"), appearance("b", old, "11900000002"), appearance("b", new, "11900000003"), appearance("c", None, "11900000004")]
    apps = spark.createDataFrame(rows, "person_id string, batch string, c0_num long, role_order int, raw_phone string")
    history = people.phone_history_of(apps).orderBy("person_id", "version").collect()
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    assert [tuple(r) for r in history] == [
        ("a", 1, "11900000001", first, None, True),
        ("b", 1, "11900000002", first, second, False),
        ("b", 2, "11900000003", second, None, True),
        ("c", 1, "11900000004", None, None, True),
    ]
    assert set(ordered) == {"b"}


def test_the_latest_owner_is_found_without_ordering_all_sales(spark, monkeypatch):
    monkeypatch.setattr(properties, "number_within", None)
    sales = [("f", str(i), i, batch, "1" * 11, "s", buyer, f"Dr. {buyer}", 5) for i, (batch, buyer) in enumerate([("2024-02-01", "x"), ("2024-03-01", "y"), (None, "z")])]
    rows = spark.createDataFrame(sales, "source_file string, _c0 string, c0_num long, batch string, property_id string, seller_id string, buyer_id string, buyer_name string, value long")
    assert [tuple(r) for r in properties.property_latest_owner(rows).collect()] == [("1" * 11, "y", "y", dt.date(2024, 3, 1), 5, 3)]


def test_columns_are_profiled_one_at_a_time(spark):
    rows = spark.createDataFrame([(" x", None), (" x", None), ("é", None), (None, None)], "a string, b string")
    profile = quality.column_profile(rows, ["a", "b"])
    assert sorted(map(tuple, profile.collect())) == [("a", 4, 1, 2, 1, 2, 2), ("b", 4, 4, 0, None, None, 0)]
    assert "Expand" not in plan_of(profile)
    assert quality.column_profile(rows.limit(0), ["a"]).count() == 0


def test_networks_are_searched_by_number(spark, monkeypatch):
    kinds, search = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda edges: kinds.extend(dict(edges.dtypes).values()) or search(edges))
    sales = spark.createDataFrame([("00000000012", "00000000003"), ("99999999999", None)], "seller_id string, buyer_id string")
    found = {tuple(r) for r in graph.people_network_components(sales).collect()}
    assert found == {("00000000012", "00000000003", 2), ("00000000003", "00000000003", 2), ("99999999999", "99999999999", 1)}
    assert set(kinds) == {"bigint"}


def test_scoring_deals_does_not_gather_a_states_sales(spark):
    session = without_small_tables(spark, "20000")
    scored = model.deal_anomaly_scores(facts(session, tables_dir("sf0.01")))
    assert "SortMergeJoin" not in plan_of(scored.select(F.sum("score")))


def test_landing_searches_no_field_by_regular_expressions(spark, tmp_path):
    texts = ["plain", " outer ", "\t", 'a "b"', '"', "a,b", "line\nfeed", "line\rfeed", "\\", '\\"', "#", "é", None]
    rows = spark.createDataFrame([("s3://x/transactions/a/b.csv", str(i), t) for i, t in enumerate(texts)], "source_file string, _c0 string, seller_name string")
    plan = plan_of(rows.select(file_in_zone(), csv_line(["_c0", "seller_name"]))).lower()
    assert "rlike" not in plan and "regexp" not in plan
    land_files(rows.withColumn("file", file_in_zone()), str(tmp_path), ["_c0", "seller_name"])
    assert (tmp_path / "a" / "b.csv").exists()
    assert {int(r._c0): r.seller_name for r in scan_raw_zone(spark, str(tmp_path)).collect()} == dict(enumerate(texts))


def test_files_inside_a_zone(spark):
    names = {"s3://x/transactions/a.csv": "a.csv", "/transactions/transactions/b=1/c.csv": "b=1/c.csv", "/x/d.csv": "d.csv", "e.csv": "e.csv", "/transactions/": "", None: None}
    rows = spark.createDataFrame([(n,) for n in names], "source_file string")
    assert {r.source_file: r.file for r in rows.select("source_file", file_in_zone().alias("file")).collect()} == names


def test_zones_keep_no_dictionary_of_values_that_hardly_repeat(spark, tmp_path):
    rows = spark.range(500).select(*[F.concat(F.lit(c), "id").alias(c) for c in TRUSTED_COLUMNS[:-1]], F.lit("SP").alias("property_state"))
    write_trusted(rows, str(tmp_path / "trusted"))
    group = pq.ParquetFile(next((tmp_path / "trusted").rglob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert {c.compression for c in columns.values()} == {"ZSTD"}
    assert not columns["seller_cpf"].has_dictionary_page and columns["property_state_text"].has_dictionary_page


def test_a_large_trusted_zone_is_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    raw, plans, write = str(tmp_path / "transactions"), [], zones._write_partitioned
    rows = spark.range(60).select((F.col("id") % 3).cast("string").alias("file"), *[F.concat(F.lit("x / S"), F.col("id") % 2).alias(c) for c in RAW_COLUMNS])
    land_files(rows.withColumn("file", F.concat(F.lit("2024-01-0"), F.col("file"), F.lit(".csv"))), raw)
    monkeypatch.setattr(zones, "_write_partitioned", lambda df, root, key, writers=0: plans.append(writers) or write(df, root, key, writers))
    shuffled = lake.build_trusted(spark, raw, str(tmp_path / "small")).collect()
    monkeypatch.setattr(zones, "WRITER_BYTES", 1)
    direct = lake.build_trusted(spark, raw, str(tmp_path / "large")).collect()
    assert plans[0] == 0 and plans[1] == sum(p.stat().st_size for p in (tmp_path / "transactions").glob("*.csv"))
    assert len(direct) == 60 and sorted(direct) == sorted(shuffled)


def test_only_enough_text_for_all_cores_is_written_without_a_shuffle():
    size = zones.WRITER_BYTES
    assert [zones.direct_writers(n, 4) for n in (0, 4 * size - 1, 4 * size, 9 * size)] == [0, 0, 4, 9]


def test_batch_dates_search_no_whole_path(spark):
    plan = plan_of(spark.range(1).select(batch_date(F.concat(F.lit("s3://x/batch=2024-02-03-1/part-"), F.col("id")))))
    assert "regexp_extract" not in plan.lower()


def test_trusted_files_hold_no_useless_statistics(spark, tmp_path):
    write_trusted(spark.createDataFrame([["x"] * len(TRUSTED_COLUMNS)], TRUSTED_SCHEMA), str(tmp_path / "zone"))
    (path,) = (tmp_path / "zone").rglob("*.parquet")
    group = pq.ParquetFile(path).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    measured = {c for c, stored in columns.items() if stored.statistics and stored.statistics.has_min_max}
    assert "property_id" not in measured and "filepath" in measured
