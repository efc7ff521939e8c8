"""Hand-derived vectors for the column rules, each branch plus NULL and Unicode white space.

All inputs are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from realty_lake.functions import (
    WHITE_SPACE,
    batch_date,
    batch_stamp,
    cpf_is_valid,
    extract_state,
    flatten_address,
    format_stamp,
    normalize_phone,
    parse_rate,
    parse_value,
    path_segment_date,
    path_segment_date_text,
    person_id,
    seconds_between,
    stamp_date,
    stamp_time,
    strip_name_title,
)


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


PHONES = [
    ("+55 (011) 90000-0001", "5511900000001"),
    ("+55 (31) 90000-0003", "5531900000003"),
    ("+55 21 9 0000 0002", "5521900000002"),
    ("(01) 2345-6789", "0123456789"),
    ("(0)11 2345", "0112345"),
    ("011 2345.6789 r2", "0112345.6789r2"),
    ("(123) (04) 5", "12345"),
    ("(12) (034) 5", "120345"),
    ("((011) 5", "0115"),
    ("(011 5", "115"),
    ("", ""),
    (")(011) 5", "0115"),
    ("\t(011) 5", "\t115"),
    (None, None),
]


def test_normalize_phone(spark):
    got = apply(spark, normalize_phone, [p for p, _ in PHONES])
    assert got == [e for _, e in PHONES]
    again = apply(spark, normalize_phone, [e for _, e in PHONES])
    assert again == [e for _, e in PHONES]


NAMES = [
    ("Dr. João Silva", "João Silva"),
    (" Ana Souza ", " Ana Souza "),
    ("João P. Silva", "Silva"),
    ("Dr. João P. Silva", "João P"),
    ("Rui Lima Jr.", ""),
    ("Sra.\tLia ", "Lia"),
    ("Sr.　Rui ", "Rui"),
    (None, None),
]


def test_strip_name_title(spark):
    assert apply(spark, strip_name_title, [n for n, _ in NAMES]) == [e for _, e in NAMES]


ADDRESSES = [
    ("Rua A, 10, Vila Nova / SP", "SP"),
    ("Rua B, s/n, Serra / MG", "n, Serra"),
    ("Rua C, 3", "Rua C, 3"),
    ("Rua D / rj ", "rj"),
    ("Rua E /", ""),
    ("Rua F /\tSP ", "SP"),
    (None, None),
]


def test_extract_state(spark):
    assert apply(spark, extract_state, [a for a, _ in ADDRESSES]) == [e for _, e in ADDRESSES]


def test_white_space_set():
    assert len(WHITE_SPACE) == 29
    assert all(ch.isspace() for ch in WHITE_SPACE)


PATHS = [
    ("s3://b/transactions/2023-10-01-090000.csv", "2023-10-01-090000", dt.date(2023, 10, 1)),
    ("file:///t/batch=2023-10-02-090000/part-0.csv", "2023-10-02-090000", dt.date(2023, 10, 2)),
    ("file:///2020-01-01/2023-10-01-090000.csv", "2023-10-01-090000", dt.date(2023, 10, 1)),
    ("file:///2020-01-01/sales.csv", None, None),
    ("s3://b/transactions/2023-02-30-090000.csv", "2023-02-30-090000", None),
    ("s3://b/transactions/2024-02-29-090000.csv", "2024-02-29-090000", dt.date(2024, 2, 29)),
    ("s3://b/batch=2023-10-03-120000/other.csv", None, None),
    (None, None, None),
]


def test_batch_stamp_and_date(spark):
    assert apply(spark, batch_stamp, [p for p, _, _ in PATHS]) == [s for _, s, _ in PATHS]
    assert apply(spark, batch_date, [p for p, _, _ in PATHS]) == [d for _, _, d in PATHS]


def test_literal_segment_date(spark):
    paths = ["s3://b/transactions/2023-10-01-090000.csv", "s3://b/2023-10-01-090000.csv", "a/b", "s3://b/2023/x"]
    assert apply(spark, lambda c: path_segment_date_text(c, 3), paths) == ["transactio", "2023-10-01", None, "2023"]
    assert apply(spark, lambda c: path_segment_date(c, 3), paths) == [None, dt.date(2023, 10, 1), None, None]


def test_stamp_date_rejects_bad_days(spark):
    values = ["2024-02-29", "2023-02-30", "transactio", "", "2023"]
    assert apply(spark, stamp_date, values) == [dt.date(2024, 2, 29), None, None, None, None]


def test_flatten_address(spark):
    got = apply(spark, flatten_address, ["Rua A, 10\nCentro\nVila Nova / SP", "a\r\nb", None])
    assert got == ["Rua A, 10, Centro, Vila Nova / SP", "a\r, b", None]


def test_format_stamp(spark):
    ts = [dt.datetime(2023, 10, 1, 17, 5, 9, 900000), dt.datetime(2024, 1, 2, 3, 4, 5)]
    assert apply(spark, format_stamp, ts, "timestamp_ntz") == ["2023-10-01-170509", "2024-01-02-030405"]


def test_stamp_time_and_delay(spark):
    df = spark.createDataFrame(
        [("2023-10-01-090000", dt.datetime(2023, 10, 1, 10, 0, 0, 500000)), ("2023-10-01-090000", dt.datetime(2023, 10, 1, 8, 59, 59, 500000))],
        "s string, landed timestamp_ntz",
    )
    rows = df.select(stamp_time("s").alias("t"), seconds_between(stamp_time("s"), "landed").alias("d")).collect()
    assert rows[0].t == dt.datetime(2023, 10, 1, 9, 0, 0)
    assert [r.d for r in rows] == [3600, -1]


@pytest.mark.parametrize(
    "text,value",
    [("350000", 350000), ("350000.0", None), ("R$ 350.000,00", None), ("1234567890", None), ("12\n", None), (None, None)],
)
def test_parse_value(spark, text, value):
    assert apply(spark, parse_value, [text]) == [value]


def test_parse_rate(spark):
    assert apply(spark, parse_rate, ["0.05", "0,05", "0.", ".5", "0.2", None]) == [0.05, None, None, None, 0.2, None]


def test_cpf(spark):
    values = ["271.828.182-05", "27182818205", "271.828.182-06", "111.111.111-11", "123", None]
    assert apply(spark, cpf_is_valid, values) == [True, True, False, False, False, False]
    assert apply(spark, person_id, values) == ["27182818205", "27182818205", "27182818206", "11111111111", None, None]


def test_stamps_and_delays_ignore_daylight_saving(spark):
    from pyspark.sql import functions as F

    from realty_lake.functions.paths import format_stamp, seconds_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 00:00:00' a, timestamp_ntz'2024-03-10 02:30:00.9' b")
        row = df.select(format_stamp("b"), seconds_between("a", "b"), seconds_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-03-10-023000", 9000, -9001)
