"""Column operators on the tables where they are of use, and scans of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.functions import normalize_phone, strip_name_title
from realty_lake.jobs.lake import land_landed_sales
from realty_lake.jobs.sql_parts import CURRENT_ROWS
from realty_lake.jobs import sql_parts as q
from realty_lake.operators.columns import drop_columns, map_columns, rename_column, strip_column_marker
from realty_lake.schemas import NAME_COLUMNS, PHONE_COLUMNS, RAW_COLUMNS
from realty_lake.sources.raw_zone import scan_raw_zone
from realty_lake.sources.tables import read_table


def map_columns_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent rosters with the normalized phone beside the one given, for a phone directory."""
    return map_columns(read_table(spark, tables_dir, "agent_rosters"), ["agent_phone"], normalize_phone)


MAP_COLUMNS_SQL = f"SELECT *, {q.phone('agent_phone')} AS agent_phone_applied_udf FROM agent_rosters"


def rename_file_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row, with its file's URI under the name that raw-zone scans give it."""
    return rename_column(read_table(spark, tables_dir, "landed_sales"), "source_file", "filepath")


RENAME_COLUMN_SQL = "SELECT * RENAME (source_file AS filepath) FROM landed_sales"


def drop_uncleaned_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafted sales without the names and phones of their parties, for pricing work."""
    return drop_columns(read_table(spark, tables_dir, "deal_drafts"), NAME_COLUMNS + PHONE_COLUMNS)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (seller_name, seller_phone, buyer_name, buyer_phone) FROM deal_drafts"


def strip_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster slot's cleaned agent name under its plain column name."""
    rosters = read_table(spark, tables_dir, "agent_rosters").select("plan_id", "slot", "agent_name")
    return strip_column_marker(map_columns(rosters, ["agent_name"], strip_name_title).drop("agent_name"))


STRIP_COLUMN_MARKER_SQL = f"SELECT plan_id, slot, {q.name('agent_name')} AS agent_name FROM agent_rosters"


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw zone scanned as all-string CSV columns."""
    return scan_raw_zone(spark, land_landed_sales(spark, tables_dir)).select(*RAW_COLUMNS)


CSV_SCAN_SQL = f"WITH {CURRENT_ROWS} SELECT {', '.join(RAW_COLUMNS)} FROM current_rows"


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw zone scanned with each row's file name under the zone root."""
    raw = scan_raw_zone(spark, land_landed_sales(spark, tables_dir))
    return raw.select(*RAW_COLUMNS, F.regexp_extract("filepath", r"transactions/(.*)$", 1).alias("file"))


FILE_LINEAGE_SQL = f"""WITH {CURRENT_ROWS}
SELECT {', '.join(RAW_COLUMNS)}, regexp_extract(source_file, 'transactions/(.*)$', 1) AS file FROM current_rows"""
