"""Derived columns shared by the analytic queries, computed once as native expressions.

The analytic zone's rows are the current rows of the landed sales with the
trusted rules applied and a batch date; these views compute the same rows
straight from ``landed_sales`` (no zone round trip), with ``filepath`` the
file's delivered URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import (
    batch_date,
    batch_stamp,
    normalize_phone,
    parse_rate,
    parse_value,
    person_id,
    state_or_null,
    strip_name_title,
)
from realty_lake.schemas import ANALYTIC_COLUMNS, RAW_COLUMNS, ROLES


def cleaned_columns() -> dict[str, Column]:
    """The trusted zone's cleaned columns by name, each from the raw column it replaces."""
    phones = {f"{role}_phone": normalize_phone(f"{role}_phone") for role in ROLES}
    names = {f"{role}_name": strip_name_title(f"{role}_name") for role in ROLES}
    return phones | names | {"property_state": state_or_null("property_address")}


def analytic_rows(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The analytic zone's 18 columns computed from current landed rows, then the ``keep`` columns.

    A ``date`` column already present (see ``current_rows_dated``) is used as is.
    """
    cleaned = cleaned_columns() | {
        "filepath": F.col("source_file"),
        "date": F.col("date") if "date" in current.columns else batch_date("source_file"),
    }
    return current.select(*[cleaned.get(c, F.col(c)).alias(c) for c in ANALYTIC_COLUMNS], *keep)


def sales_facts(current: DataFrame) -> DataFrame:
    """Current landed rows (raw text kept) plus typed and derived columns.

    ``current`` may already hold batch, date and month (``current_rows_dated``);
    otherwise they are derived from each row's file path.

    Added: batch, date, month, c0_num, property_state, value, rate, share,
    commission, agent_amount and seller_id / buyer_id / agent_id (bare
    11-digit taxpayer numbers, else NULL).  Columns a query does not use are
    pruned by the optimizer.
    """
    value = parse_value("property_value")
    rate = parse_rate("total_comission_percentage")
    share = parse_rate("agent_comission_share")
    dated = "date" in current.columns
    date = F.col("date") if dated else batch_date("source_file")
    return current.select(
        "source_file",
        "landed_at",
        *RAW_COLUMNS,
        (F.col("batch") if dated else batch_stamp("source_file")).alias("batch"),
        date.alias("date"),
        (F.col("month") if dated else F.trunc(date, "month")).alias("month"),
        F.col("_c0").try_cast("bigint").alias("c0_num"),
        state_or_null("property_address").alias("property_state"),
        value.alias("value"),
        rate.alias("rate"),
        share.alias("share"),
        (value * rate).alias("commission"),
        (value * rate * share).alias("agent_amount"),
        *[person_id(f"{r}_cpf").alias(f"{r}_id") for r in ROLES],
    )


def one_per_row_key(facts: DataFrame) -> DataFrame:
    """Current rows with exact repeats (same source_file and _c0) counted once."""
    return facts.dropDuplicates(["source_file", "_c0"])
