"""Data-quality reports on delivered files and batch plans, and the quarantine split.

Every report is an aggregation (partially combined before the shuffle) over
the delivered rows or over the small per-delivery table; no report collects
rows of a file or a person into one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realty_lake.functions import (
    batch_date,
    batch_stamp,
    cpf_is_valid,
    digit_shape,
    extract_state,
    has_outer_space,
    normalize_phone,
    person_id,
    seconds_between,
    stamp_time,
    state_or_null,
)
from realty_lake.schemas import CPF_COLUMNS, PHONE_COLUMNS, RAW_COLUMNS, SALE_FIELDS
from realty_lake.sources.tables import deliveries

def _count() -> Column:
    """Rows of a group, NULLs included."""
    return F.count(F.lit(1))


def _stacked(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (input row, column): the column's name and its value."""
    return df.unpivot([], list(columns), name, value)


def column_profile(landed: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Per text column: rows, NULLs, distinct values, length range and values with outer white space.

    Each column's values are counted on their own, so a task holds those of one column at a time.
    """
    v, n = F.col("value"), F.col("n")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0))

    def profile(name: str) -> DataFrame:
        return landed.select(F.col(name).alias("value")).groupBy("value").agg(_count().alias("n")).agg(
            F.lit(name).alias("column_name"),
            F.sum("n").alias("n_rows"),
            total(v.isNull()).alias("n_null"),
            F.count(v).alias("n_distinct"),
            F.min(F.length(v)).cast("int").alias("min_length"),
            F.max(F.length(v)).cast("int").alias("max_length"),
            total(has_outer_space(v)).alias("n_outer_space"),
        )

    # Without rows there is no profile.
    return reduce(DataFrame.unionByName, map(profile, columns)).where(F.col("n_rows") > 0)


def phone_format_profile(landed: DataFrame) -> DataFrame:
    """Raw phone values counted by shape (every ASCII digit shown as '9')."""
    phones = _stacked(landed.select(*PHONE_COLUMNS), PHONE_COLUMNS).where(F.col("value").isNotNull())
    return phones.groupBy(digit_shape("value").alias("shape")).agg(
        _count().alias("n"),
        F.countDistinct("value").alias("n_distinct"),
        F.max(F.length(normalize_phone("value"))).cast("int").alias("max_normalized_length"),
    )


def duplicate_rows_report(landed: DataFrame) -> DataFrame:
    """Groups of rows repeated exactly inside one delivery, with their number of copies."""
    copies = landed.groupBy(*landed.columns).agg(_count().alias("copies")).where(F.col("copies") > 1)
    return copies.select("source_file", "landed_at", "_c0", "copies")


def relanded_batch_diff(landed: DataFrame) -> DataFrame:
    """For files delivered more than once: fields the latest delivery changed against the one before.

    Deliveries are ranked per file on the small per-delivery table; only the
    rows of the last two deliveries of re-delivered files are compared,
    joined on (file, _c0) after dropping exact repeats.
    """
    ranked = deliveries(landed).select(
        "source_file",
        "landed_at",
        F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("landed_at"))).alias("recency"),
        F.count(F.lit(1)).over(Window.partitionBy("source_file")).alias("n_deliveries"),
    ).where((F.col("n_deliveries") > 1) & (F.col("recency") <= 2))
    rows = landed.join(ranked, ["source_file", "landed_at"]).dropDuplicates(["source_file", "landed_at", "_c0"])
    latest = rows.where(F.col("recency") == 1).select(
        "source_file", "_c0", F.struct(*SALE_FIELDS).alias("latest")
    )
    previous = rows.where(F.col("recency") == 2).select(
        "source_file", "_c0", F.struct(*SALE_FIELDS).alias("previous")
    )
    both = previous.join(latest, ["source_file", "_c0"], "full_outer")
    changed = F.explode(
        F.filter(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"previous.{c}").alias("previous"),
                        F.col(f"latest.{c}").alias("latest"),
                    )
                    for c in SALE_FIELDS
                ]
            ),
            lambda s: ~s["previous"].eqNullSafe(s["latest"]),
        )
    )
    matched = both.where(F.col("previous").isNotNull() & F.col("latest").isNotNull()).select(
        "source_file", "_c0", changed.alias("d")
    ).select("source_file", "_c0", "d.column_name", "d.previous", "d.latest")
    one_side = both.where(F.col("previous").isNull() | F.col("latest").isNull()).select(
        "source_file",
        "_c0",
        F.lit("_c0").alias("column_name"),
        F.when(F.col("previous").isNotNull(), F.col("_c0")).alias("previous"),
        F.when(F.col("latest").isNotNull(), F.col("_c0")).alias("latest"),
    )
    return matched.unionByName(one_side)


def batch_profile(landed: DataFrame, current: DataFrame) -> DataFrame:
    """Per current raw file: stamp, lateness, deliveries, rows, repeats, agents, properties, NULL fields.

    Rows of a delivery with the same ``_c0`` are copies, so repeats show in its distinct count.
    """
    nulls = sum((F.col(c).isNull().cast("int") for c in SALE_FIELDS), F.lit(0))
    per_file = current.groupBy("source_file", "landed_at").agg(
        _count().alias("n_rows"),
        F.countDistinct("_c0").alias("n_distinct_rows"),
        F.countDistinct(person_id("agent_cpf")).alias("n_agents"),
        F.countDistinct("property_id").alias("n_properties"),
        F.sum(nulls).alias("n_null_fields"),
    )
    n_deliveries = landed.select("source_file", "landed_at").distinct().groupBy("source_file").agg(
        _count().alias("n_deliveries")
    )
    stamp = batch_stamp("source_file")
    return per_file.join(n_deliveries, "source_file").select(
        "source_file",
        stamp.alias("batch"),
        "landed_at",
        seconds_between(stamp_time(stamp), "landed_at").alias("delay_seconds"),
        "n_deliveries",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
        "n_agents",
        "n_properties",
        F.col("n_null_fields").cast("bigint").alias("n_null_fields"),
    )


def late_partition_report(landed: DataFrame, close_after_days: int = 2) -> DataFrame:
    """Per batch date: deliveries, late ones (landed on or after date + close_after_days) and their rows."""
    per_delivery = deliveries(landed).withColumn("date", batch_date("source_file")).where(F.col("date").isNotNull())
    closed_at = F.date_add("date", close_after_days).cast("timestamp_ntz")
    late = F.col("landed_at") >= closed_at
    return per_delivery.groupBy("date").agg(
        _count().alias("n_deliveries"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_late_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def state_partition_profile(current: DataFrame, states: Column) -> DataFrame:
    """Rows per trusted state value, whether it is a known state code, and its length."""
    state = state_or_null("property_address")
    per_state = current.groupBy(state.alias("property_state")).agg(_count().alias("n_rows"))
    return per_state.select(
        "property_state",
        "n_rows",
        F.coalesce(F.array_contains(states, F.col("property_state")), F.lit(False)).alias("known"),
        F.length("property_state").cast("int").alias("length"),
    )


# Reasons a current raw row is quarantined, with the rule of each.
QUARANTINE_REASONS = [
    "missing_field",
    "bad_value",
    "bad_rate",
    "bad_share",
    "bad_state",
    "bad_cpf",
]


def quarantine_reasons(states: Column) -> Column:
    """Sorted array of the reasons a raw row fails validation (empty when valid)."""
    digits_only = r"^[0-9]{1,9}\z"
    rate_text = r"^0\.[0-9]+\z"
    any_null = F.lit(False)
    for c in SALE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    bad_cpf = F.lit(False)
    for c in CPF_COLUMNS:
        bad_cpf = bad_cpf | (F.col(c).isNotNull() & ~cpf_is_valid(c))
    known_state = F.coalesce(F.array_contains(states, extract_state("property_address")), F.lit(False))
    checks = {
        "missing_field": any_null,
        "bad_value": ~F.coalesce(F.col("property_value").rlike(digits_only), F.lit(False)),
        "bad_rate": ~F.coalesce(F.col("total_comission_percentage").rlike(rate_text), F.lit(False)),
        "bad_share": ~F.coalesce(F.col("agent_comission_share").rlike(rate_text), F.lit(False)),
        "bad_state": ~known_state,
        "bad_cpf": bad_cpf,
    }
    flagged = F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS])
    return F.sort_array(F.array_except(flagged, F.array(F.lit(None).cast("string"))))


def plan_validation(plans: DataFrame, rosters: DataFrame, drafts: DataFrame) -> DataFrame:
    """Per distinct plan: listings, roster slots, drafts, the reasons it cannot be landed, and ok."""
    listed = plans.groupBy("plan_id").agg(
        _count().alias("n_listed"),
        F.first("batch", ignorenulls=True).alias("batch"),
        F.first("num_transactions", ignorenulls=True).alias("num_transactions"),
        F.first("num_agents", ignorenulls=True).alias("num_agents"),
        F.first("random_key", ignorenulls=True).alias("random_key"),
    )
    slots = rosters.groupBy("plan_id").agg(
        _count().alias("n_slots"),
        F.countDistinct("slot").alias("slot_values"),
        F.min("slot").alias("min_slot"),
        F.max("slot").alias("max_slot"),
    )
    rows = drafts.groupBy("plan_id").agg(
        _count().alias("n_drafts"),
        F.countDistinct("row_index").alias("index_values"),
        F.min("row_index").alias("min_index"),
        F.max("row_index").alias("max_index"),
    )
    joined = listed.join(slots, "plan_id", "left").join(rows, "plan_id", "left")
    n_slots = F.coalesce(F.col("n_slots"), F.lit(0))
    n_drafts = F.coalesce(F.col("n_drafts"), F.lit(0))
    agents = F.col("num_agents")
    exact_slots = (
        (n_slots == agents) & (F.col("slot_values") == agents) & (F.col("min_slot") == 0) & (F.col("max_slot") == agents - 1)
    )
    n = F.col("num_transactions")
    exact_drafts = F.when(
        n_drafts == 0, n == 0
    ).otherwise(
        (n_drafts == n) & (F.col("index_values") == n) & (F.col("min_index") == 0) & (F.col("max_index") == n - 1)
    )
    checks = [
        ("draft_mismatch", ~F.coalesce(exact_drafts, F.lit(False))),
        ("no_agents", agents.isNull() | (agents < 1)),
        ("no_key", F.col("random_key").isNull()),
        ("roster_mismatch", (agents >= 1) & ~F.coalesce(exact_slots, F.lit(False))),
        ("too_many_agents", F.coalesce(agents > n, F.lit(False))),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])))
    return joined.select(
        "plan_id",
        "batch",
        "n_listed",
        n_slots.cast("bigint").alias("n_slots"),
        n_drafts.cast("bigint").alias("n_drafts"),
        reasons.alias("reasons"),
        (F.size(F.array_remove(reasons, "no_key")) == 0).alias("ok"),
    )


def pending_batch_totals(plans: DataFrame, drafts: DataFrame) -> DataFrame:
    """Per valid plan with drafts: sales, value, commission and agent earnings it will land."""
    valid = plans.where(F.col("num_agents") >= 1).dropDuplicates(["plan_id"]).select("plan_id", "batch")
    value = F.col("property_value")
    commission = value * F.col("total_comission_percentage")
    return drafts.join(valid, "plan_id").groupBy("plan_id", "batch").agg(
        _count().alias("n_sales"),
        F.sum(value).cast("bigint").alias("total_value"),
        F.sum(commission).alias("commission"),
        F.sum(commission * F.col("agent_comission_share")).alias("agent_earnings"),
    )
