"""The stream of raw CSV objects; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from realty_lake.schemas import RAW_COLUMNS
from realty_lake.streaming.raw_objects import raw_object_stream
from realty_lake.streaming.trusted_log import WRITERS_PER_CORE, read_trusted_log, start_trusted_log


def write(folder, name, number, modified, columns=RAW_COLUMNS):
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    header = ",".join("" if c == "_c0" else c for c in columns)
    path.write_text(header + "\n" + ",".join(f'"{c}\n{number}"' for c in columns) + "\n")
    nanos = (modified - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) * 1_000
    os.utime(path, ns=(nanos, nanos))


def test_old_objects_and_restarts(spark, tmp_path):
    raw, log, state = tmp_path / "raw", str(tmp_path / "log"), str(tmp_path / "state")

    def run():
        start_trusted_log(raw_object_stream(spark, str(raw), 1), log, state).awaitTermination()
        return sorted((r._c0, r.landed_at) for r in read_trusted_log(spark, log).collect())

    times = [dt.datetime(2024, 3, 31, 2, 30, 0, 123_000), dt.datetime(2001, 1, 1), dt.datetime(2024, 3, 31, 2, 30)]
    write(raw, "2024-03-01-000000.csv", 0, times[0])
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert run() == [("_c0\n0", times[0])]
        write(raw / "batch=2001-01-01-000000", "part-0.csv", 1, times[1])
        write(raw / "again", "2024-03-01-000000.csv", 2, times[2])
        expected = [(f"_c0\n{i}", t) for i, t in enumerate(times)]
        assert run() == expected and run() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_another_header_stops_the_stream(spark, tmp_path):
    write(tmp_path / "raw", "2024-03-01-000000.csv", 0, dt.datetime(2024, 1, 1), RAW_COLUMNS[::-1])
    query = start_trusted_log(raw_object_stream(spark, str(tmp_path / "raw")), str(tmp_path / "log"), str(tmp_path / "state"))
    with pytest.raises(StreamingQueryException, match="header"):
        query.awaitTermination()


def test_many_small_objects_share_writers(spark, tmp_path):
    writers = WRITERS_PER_CORE * spark.sparkContext.defaultParallelism
    for i in range(writers + 5):
        write(tmp_path / "raw", f"2024-03-01-{i:06}.csv", i, dt.datetime(2024, 1, 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1b")
    try:
        start_trusted_log(raw_object_stream(spark, str(tmp_path / "raw")), str(tmp_path / "log"), str(tmp_path / "state")).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_trusted_log(spark, str(tmp_path / "log")).count() == writers + 5
    # Spark names files after the task that wrote them.
    assert len({path.name.split("-")[1] for path in (tmp_path / "log").rglob("*.parquet")}) <= writers
