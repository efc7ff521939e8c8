"""Upserted entity tables (persons, phone histories, property owners) kept current incrementally.

Each entity table sits on a *store* of the rows it is computed from (person appearances,
property sales), partitioned by a hash bucket of the entity key and maintained by
:func:`realty_lake.plans.incremental.apply_increment`.  After each increment, the buckets
that gained or lost rows are recomputed from the store and overwritten in the entity table.
All rows of an entity live in its bucket, so the recomputation is exact: merging increments
gives the same table as one full build, a late delivery rewrites the history it falls into,
an older sale never replaces a newer owner, entities that a re-delivery no longer names are
gone, and rerunning an increment changes nothing.

An overwrite only reaches partitions that get rows, so every recomputed bucket also gets one
row without a key, which readers skip.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realty_lake.operators.facts import sales_facts
from realty_lake.operators.people import appearances, person_dimension_of, phone_history_of
from realty_lake.operators.properties import property_latest_owner
from realty_lake.plans.incremental import DELIVERY_FIELDS, ZoneLayout, apply_increment, read_partitions
from realty_lake.streaming.upserts import ensure_table, overwrite_partitions, read_partitioned

# Buckets of the entity stores and tables.
ENTITY_BUCKETS = 64

_APPEARANCE_FIELDS = [
    ("filepath", T.StringType()), *[(f.name, f.dataType) for f in DELIVERY_FIELDS], ("source_file", T.StringType()),
    ("_c0", T.StringType()), ("c0_num", T.LongType()), ("batch", T.StringType()), ("date", T.DateType()),
    ("role", T.StringType()), ("role_order", T.IntegerType()), ("person_id", T.StringType()),
    ("raw_name", T.StringType()), ("raw_phone", T.StringType()), ("bucket", T.IntegerType()),
]
_SALE_FIELDS = [
    ("filepath", T.StringType()), *[(f.name, f.dataType) for f in DELIVERY_FIELDS], ("source_file", T.StringType()),
    ("_c0", T.StringType()), ("c0_num", T.LongType()), ("batch", T.StringType()), ("property_id", T.StringType()),
    ("seller_id", T.StringType()), ("buyer_id", T.StringType()), ("buyer_name", T.StringType()),
    ("value", T.LongType()), ("bucket", T.IntegerType()),
]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(ENTITY_BUCKETS)).cast("int")


@dataclass(frozen=True)
class EntityStore:
    """A bucketed store of current rows and the entity table computed from it."""

    key: str
    fields: list
    rows: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    output: T.StructType

    def layout(self) -> ZoneLayout:
        schema = _schema(self.fields)
        names = [n for n, _ in self.fields if n != "run_id"]

        class Layout(ZoneLayout):
            def stored_rows(inner, delivered: DataFrame) -> DataFrame:
                return self.rows(delivered).withColumn("bucket", _bucket(self.key)).select(*names)

        return Layout("bucket", schema, lambda df: df, lambda df: df)


def _appearance_rows(delivered: DataFrame) -> DataFrame:
    return appearances(sales_facts(delivered), keep=("landed_at",)).withColumn("filepath", F.col("source_file"))


def _sale_rows(delivered: DataFrame) -> DataFrame:
    facts = sales_facts(delivered).where(F.col("property_id").rlike(r"^[0-9]{11}\z"))
    return facts.withColumn("filepath", F.col("source_file"))


PERSONS = EntityStore(
    "person_id", _APPEARANCE_FIELDS, _appearance_rows, person_dimension_of,
    T.StructType([
        T.StructField("person_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()), T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()), T.StructField("n_seller", T.LongType()),
        T.StructField("n_buyer", T.LongType()), T.StructField("n_agent", T.LongType()),
    ]),
)
PHONE_HISTORY = EntityStore(
    "person_id", _APPEARANCE_FIELDS, _appearance_rows, phone_history_of,
    T.StructType([
        T.StructField("person_id", T.StringType()), T.StructField("version", T.IntegerType()),
        T.StructField("number", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType()),
    ]),
)
OWNERS = EntityStore(
    "property_id", _SALE_FIELDS, _sale_rows, property_latest_owner,
    T.StructType([
        T.StructField("property_id", T.StringType()), T.StructField("owner_id", T.StringType()),
        T.StructField("owner_name", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("value", T.LongType()), T.StructField("n_sales", T.LongType()),
    ]),
)


def _table_schema(entity: EntityStore) -> T.StructType:
    return T.StructType([*entity.output.fields, T.StructField("bucket", T.IntegerType())])


def upsert_entities(spark: SparkSession, increment: DataFrame, root: str, entity: EntityStore) -> None:
    """Fold ``increment`` (landed rows) into the store under ``root`` and rebuild the touched buckets
    of the entity table ``<root>/table``."""
    store_root, state_root, table_root = f"{root}/store", f"{root}/state", f"{root}/table"
    schema, layout = _table_schema(entity), entity.layout()
    ensure_table(spark, table_root, schema, "bucket")

    def publish(touched: list[str], log: DataFrame) -> None:
        if touched:
            rows = read_partitions(spark, store_root, layout, touched, log)
            rebuilt = entity.compute(rows).withColumn("bucket", _bucket(entity.key))
            emptied = spark.createDataFrame([(int(b),) for b in touched], "bucket int")
            overwrite_partitions(rebuilt.unionByName(emptied, allowMissingColumns=True).select(*schema.fieldNames()), table_root, "bucket")

    apply_increment(spark, increment, store_root, state_root, layout, publish)


def read_entities(spark: SparkSession, root: str, entity: EntityStore) -> DataFrame:
    """The entity table as upserted so far."""
    table = read_partitioned(spark, f"{root}/table", _table_schema(entity), "bucket")
    return table.where(F.col(entity.key).isNotNull()).select(*entity.output.fieldNames())
