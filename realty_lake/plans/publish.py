"""Publishes the three zones as catalog tables, so they can be queried by name.

The tables are external: they point at the zones' folders and leave the files alone.  Publishing
again replaces the entries, so new columns and partitions appear and vanished ones go.

Texts too long for a state stand in the ``trusted`` table as the name of the folder they share;
the zone's own reader gives their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realty_lake.schemas import RAW_COLUMNS, RAW_SCHEMA, quoted
from realty_lake.sources.raw_zone import read_headers
from realty_lake.sources.zones import scan_analytic, scan_trusted

_CSV_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "recursiveFileLookup": "true", "pathGlobFilter": "*.csv",
}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _publish(spark: SparkSession, table: str, root: str, schema: T.StructType, source: str, partition: str | None = None) -> None:
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    options = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in (_CSV_OPTIONS if source == "csv" else {}).items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING {source} {f'OPTIONS ({options})' if options else ''} "
        f"{f'PARTITIONED BY ({quoted(partition)})' if partition else ''} LOCATION {_text(root)}"
    )
    if partition:
        spark.catalog.recoverPartitions(table)


def publish_lake(spark: SparkSession, raw_root: str, trusted_root: str, analytic_root: str, database: str) -> list[str]:
    """Publish the zones as ``raw``, ``trusted`` and ``analytic`` in ``database``; return the tables' full names.

    A table reads CSV columns by place, so raw files must all have the usual header, else ValueError.
    """
    if not read_headers(spark, raw_root).where(F.col("columns") != F.array(*map(F.lit, RAW_COLUMNS))).isEmpty():
        raise ValueError(f"raw files under {raw_root} have different headers and can't be one table")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    names = [f"{quoted(database)}.{zone}" for zone in ("raw", "trusted", "analytic")]
    _publish(spark, names[0], raw_root, RAW_SCHEMA, "csv")
    _publish(spark, names[1], trusted_root, scan_trusted(spark, trusted_root).schema, "parquet", "property_state")
    _publish(spark, names[2], analytic_root, scan_analytic(spark, analytic_root).schema, "parquet", "date")
    return names


def describe_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, position, column_name, data_type, is_partition, n_filled) of each column, by querying the tables."""
    described = None
    for table in tables:
        columns = spark.catalog.listColumns(table)
        entries = [
            F.struct(
                F.lit(table.rsplit(".", 1)[1]).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("data_type"), F.lit(c.isPartition).alias("is_partition"), F.count(quoted(c.name)).alias("n_filled"),
            )
            for i, c in enumerate(columns)
        ]
        rows = spark.table(table).agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
        described = rows if described is None else described.unionByName(rows)
    return described
