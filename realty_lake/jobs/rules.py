"""Jobs that apply one lake rule to every distinct raw value, for review and testing.

Each reads the delivered rows, takes the distinct values of the relevant
columns (a partially-combined hash aggregate) and applies the rule as a
native expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import (
    ascii_digits,
    batch_date,
    batch_stamp,
    cpf_is_valid,
    extract_state,
    flatten_address as flatten,
    format_stamp,
    normalize_phone as phone_rule,
    path_segment_date,
    path_segment_date_text,
    strip_name_title as name_rule,
)
from realty_lake.jobs import sql_parts as q
from realty_lake.operators.columns import map_columns, string_udf
from realty_lake.schemas import CPF_COLUMNS, NAME_COLUMNS, PHONE_COLUMNS
from realty_lake.sources.tables import read_table


def distinct_values(df: DataFrame, columns: Sequence[str], alias: str) -> DataFrame:
    """Distinct non-NULL values found in any of ``columns``, as one column."""
    values = df.select(F.explode(F.array(*columns)).alias(alias))
    return values.where(F.col(alias).isNotNull()).distinct()


def _union_sql(columns: Sequence[str], alias: str, table: str = "landed_sales") -> str:
    parts = [f"SELECT {c} AS {alias} FROM {table}" for c in columns]
    return f"(SELECT DISTINCT * FROM ({' UNION '.join(parts)}) WHERE {alias} IS NOT NULL)"


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw phone and its trusted-zone form."""
    phones = distinct_values(read_table(spark, tables_dir, "landed_sales"), PHONE_COLUMNS, "raw_phone")
    return phones.select("raw_phone", phone_rule("raw_phone").alias("phone"))


NORMALIZE_PHONE_SQL = (
    f"SELECT raw_phone, {q.phone('raw_phone')} AS phone FROM {_union_sql(PHONE_COLUMNS, 'raw_phone')}"
)


def strip_name_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw person name and its trusted-zone form."""
    names = distinct_values(read_table(spark, tables_dir, "landed_sales"), NAME_COLUMNS, "raw_name")
    return names.select("raw_name", name_rule("raw_name").alias("name"))


STRIP_NAME_TITLE_SQL = f"SELECT raw_name, {q.name('raw_name')} AS name FROM {_union_sql(NAME_COLUMNS, 'raw_name')}"


def extract_state_of_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw property address and the state the trusted rule derives."""
    addresses = distinct_values(read_table(spark, tables_dir, "landed_sales"), ["property_address"], "address")
    return addresses.select("address", extract_state("address").alias("state"))


EXTRACT_STATE_SQL = (
    f"SELECT address, {q.state('address')} AS state FROM {_union_sql(['property_address'], 'address')}"
)


def _source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_sales").select("source_file").distinct()


def batch_date_of_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw file's batch stamp and batch date."""
    files = _source_files(spark, tables_dir)
    return files.select("source_file", batch_stamp("source_file").alias("batch"), batch_date("source_file").alias("date"))


BATCH_DATE_SQL = f"""
SELECT source_file, {q.stamp('source_file')} AS batch, {q.stamp_date(q.stamp('source_file'))} AS date
FROM (SELECT DISTINCT source_file FROM landed_sales)"""


def literal_path_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older date rule: ten characters of the fourth '/'-piece of each file URI."""
    files = _source_files(spark, tables_dir)
    return files.select(
        "source_file",
        path_segment_date_text("source_file", 3).alias("segment"),
        path_segment_date("source_file", 3).alias("date"),
    )


LITERAL_PATH_DATE_SQL = f"""
SELECT source_file, segment, {q.stamp_date('segment')} AS date
FROM (SELECT source_file, substr(string_split(source_file, '/')[4], 1, 10) AS segment
      FROM (SELECT DISTINCT source_file FROM landed_sales))"""


def flatten_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drafted address on one line."""
    drafts = read_table(spark, tables_dir, "deal_drafts")
    return drafts.select("plan_id", "row_index", flatten("property_address").alias("property_address"))


FLATTEN_ADDRESS_SQL = (
    "SELECT plan_id, row_index, replace(property_address, chr(10), ', ') AS property_address FROM deal_drafts"
)


def landing_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's landing time written as a batch stamp."""
    landed = read_table(spark, tables_dir, "landed_sales")
    deliveries = landed.select("source_file", "landed_at").distinct()
    return deliveries.select("source_file", "landed_at", format_stamp("landed_at").alias("landed_stamp"))


LANDING_STAMP_SQL = """
SELECT source_file, landed_at, strftime(landed_at, '%Y-%m-%d-%H%M%S') AS landed_stamp
FROM (SELECT DISTINCT source_file, landed_at FROM landed_sales)"""


def cpf_check_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct taxpayer number text, its bare digits and whether its check digits hold."""
    cpfs = distinct_values(read_table(spark, tables_dir, "landed_sales"), CPF_COLUMNS, "cpf")
    return cpfs.select("cpf", ascii_digits("cpf").alias("digits"), cpf_is_valid("cpf").alias("valid"))


CPF_CHECK_DIGITS_SQL = f"""
SELECT cpf, digits, coalesce(CASE WHEN length(digits) = 11 THEN {q.cpf_valid('digits')} END, false) AS valid
FROM (SELECT cpf, {q.digits('cpf')} AS digits FROM {_union_sql(CPF_COLUMNS, 'cpf')})"""


def map_columns_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-supplied string function (here the identity) applied to the three phone columns."""
    landed = read_table(spark, tables_dir, "landed_sales")
    return map_columns(landed, PHONE_COLUMNS, string_udf(lambda s: s))


MAP_COLUMNS_UDF_SQL = """
SELECT *, seller_phone AS seller_phone_applied_udf, buyer_phone AS buyer_phone_applied_udf,
       agent_phone AS agent_phone_applied_udf
FROM landed_sales"""
