"""People in the sales: sellers, buyers and agents keyed by their bare taxpayer number.

Every sale row gives up to three *appearances*, one per role.  Per-person
results are aggregations over appearances (partially combined, so a very
active agent does not overload one task); ordered histories number each
person's appearances with range-partitioned slices instead of one window
per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import normalize_phone, person_id, phone_number, stamp_time, strip_name_title
from realty_lake.operators.facts import one_per_row_key
from realty_lake.operators.ordering import number_within
from realty_lake.schemas import ROLES
from realty_lake.workspace import materialize


def _count() -> Column:
    return F.count(F.lit(1))


def appearances(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (sale row, role) with a bare taxpayer number.

    Columns: source_file, _c0, c0_num, batch, date, the ``keep`` columns, role,
    role_order, person_id, raw_name, raw_phone.  The three roles are unfolded with one
    explode, so the sales are scanned once.
    """
    roles = F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.lit(i).alias("role_order"),
                person_id(f"{role}_cpf").alias("person_id"),
                F.col(f"{role}_name").alias("raw_name"),
                F.col(f"{role}_phone").alias("raw_phone"),
            )
            for i, role in enumerate(ROLES)
        ]
    )
    sale = ["source_file", "_c0", "c0_num", "batch", "date", *keep]
    return facts.select(*sale, F.explode(roles).alias("a")).select(*sale, "a.*").where(
        F.col("person_id").isNotNull()
    )


def _order_key(*extra: Column) -> Column:
    """Appearance order: batch stamp, then _c0 as a number, then role (seller, buyer, agent)."""
    return F.struct(F.col("batch").alias("b"), F.col("c0_num").alias("c"), F.col("role_order").alias("r"), *extra)


def person_dimension(facts: DataFrame) -> DataFrame:
    """One row per person: most frequent cleaned name, latest phone, active dates and role counts."""
    return person_dimension_of(appearances(facts))


def person_dimension_of(apps: DataFrame) -> DataFrame:
    """The person dimension from appearances (see :func:`appearances`).

    Name ties go to the smallest name in code-point order.  The phone is the
    cleaned phone of the last appearance that has one.
    """
    names = (
        apps.select("person_id", strip_name_title("raw_name").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("person_id", "name")
        .agg(_count().alias("n"))
        .groupBy("person_id")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name"))).alias("best"))
        .select("person_id", F.col("best.name").alias("name"))
    )
    last_phone = F.max(
        F.when(F.col("raw_phone").isNotNull(), _order_key(normalize_phone("raw_phone").alias("phone")))
    )
    activity = apps.groupBy("person_id").agg(
        last_phone.alias("last_phone"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.count_if(F.col("role") == role).alias(f"n_{role}") for role in ROLES],
    )
    return activity.join(names, "person_id", "left").select(
        "person_id",
        "name",
        F.col("last_phone.phone").alias("phone"),
        "first_date",
        "last_date",
        *[f"n_{role}" for role in ROLES],
    )


def phone_history_scd2(facts: DataFrame) -> DataFrame:
    """Versioned phone history per person: a new version opens whenever the number changes.

    The number is the last eleven digits, so formatting changes are not
    versions.  Appearances are ordered per person without gathering a
    person's appearances in one task (:func:`number_within`); a version ends
    where the next one starts, found by an equi-join on (person, version).
    """
    return phone_history_of(appearances(facts))


def phone_history_of(appearances_: DataFrame) -> DataFrame:
    """The versioned phone history from appearances (see :func:`appearances`).

    Most people keep one number, and their only version is a grouped minimum; just the
    appearances of the others are put in order.
    """
    order = ["batch", "c0_num", "role_order", "number"]
    known = appearances_.select(
        "person_id", "batch", "c0_num", "role_order", phone_number("raw_phone").alias("number")
    ).where(F.col("number").isNotNull())
    people = materialize(
        known.groupBy("person_id").agg(
            F.min(F.struct("batch", "number")).alias("first"), F.min("number").alias("lowest"), F.max("number").alias("highest")
        ).select("person_id", "first.*", (F.col("lowest") == F.col("highest")).alias("constant")),
        "phone-numbers",
    )
    since = people.where("constant").select("person_id", "number", stamp_time("batch").alias("valid_from"))
    constant = since.select(
        "person_id", F.lit(1).alias("version"), "number", "valid_from",
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    changing = materialize(people.where(~F.col("constant")).select("person_id"), "people-with-new-numbers")
    apps = known.join(changing, "person_id", "left_semi")
    changes = number_within(apps, "person_id", order, ["number"]).where(
        ~F.col("prev_number").eqNullSafe(F.col("number"))
    )
    versions = number_within(changes.select(*apps.columns), "person_id", order).select(
        "person_id", F.col("seq").cast("int").alias("version"), "number", stamp_time("batch").alias("valid_from")
    )
    following = versions.select(
        "person_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    history = versions.join(following, ["person_id", "version"], "left")
    return history.select(
        "person_id", "version", "number", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    ).unionByName(constant)


def name_variants_per_cpf(facts: DataFrame) -> DataFrame:
    """Taxpayer numbers seen under two or more raw name spellings, with the sorted spellings."""
    apps = appearances(facts).where(F.col("raw_name").isNotNull())
    spellings = apps.select("person_id", "raw_name").distinct()
    per_person = spellings.groupBy("person_id").agg(
        _count().alias("n_variants"),
        F.countDistinct(strip_name_title("raw_name")).alias("n_clean"),
        F.array_sort(F.collect_list("raw_name")).alias("variants"),
    )
    return per_person.where(F.col("n_variants") >= 2)


def repeat_buyers(facts: DataFrame, min_purchases: int = 3) -> DataFrame:
    """People who bought at least ``min_purchases`` times, with spend and spread over states."""
    rows = one_per_row_key(facts).where(F.col("buyer_id").isNotNull())
    per_buyer = rows.groupBy(F.col("buyer_id")).agg(
        _count().alias("n_purchases"),
        F.countDistinct("property_id").alias("n_properties"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.countDistinct("property_state").alias("n_states"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_buyer.where(F.col("n_purchases") >= min_purchases)


def agent_client_reach(facts: DataFrame) -> DataFrame:
    """Per agent: sales, distinct clients (sellers and buyers) and clients met on two or more sales."""
    rows = one_per_row_key(facts).where(F.col("agent_id").isNotNull())
    n_sales = rows.groupBy("agent_id").agg(_count().alias("n_sales"))
    clients = rows.select(
        "agent_id",
        F.explode(F.array_distinct(F.array_compact(F.array("seller_id", "buyer_id")))).alias("client"),
    )
    per_client = clients.groupBy("agent_id", "client").agg(_count().alias("n"))
    reach = per_client.groupBy("agent_id").agg(
        _count().alias("n_clients"), F.count_if(F.col("n") >= 2).alias("n_returning")
    )
    return n_sales.join(reach, "agent_id", "left").select(
        "agent_id",
        "n_sales",
        F.coalesce("n_clients", F.lit(0)).cast("bigint").alias("n_clients"),
        F.coalesce("n_returning", F.lit(0)).cast("bigint").alias("n_returning"),
    )
