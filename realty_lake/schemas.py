"""Column names and schemas of the three lake zones.

Every raw field is text in all zones, money included; only the analytic
``date`` is typed.  The spelling ``comission`` is part of the data contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The 14 sale fields of a landed CSV row, in file order.
SALE_FIELDS = [
    "seller_name",
    "seller_cpf",
    "seller_phone",
    "buyer_name",
    "buyer_cpf",
    "buyer_phone",
    "agent_name",
    "agent_cpf",
    "agent_phone",
    "property_address",
    "property_id",
    "property_value",
    "total_comission_percentage",
    "agent_comission_share",
]

# Raw CSV columns: the row index written under a blank header, then the sale fields.
RAW_COLUMNS = ["_c0", *SALE_FIELDS]

PHONE_COLUMNS = ["seller_phone", "buyer_phone", "agent_phone"]
NAME_COLUMNS = ["seller_name", "buyer_name", "agent_name"]
CPF_COLUMNS = ["seller_cpf", "buyer_cpf", "agent_cpf"]
ROLES = ["seller", "buyer", "agent"]

# Trusted zone column order: untouched columns, lineage, then the cleaned columns.
TRUSTED_COLUMNS = [
    "_c0",
    "seller_cpf",
    "buyer_cpf",
    "agent_cpf",
    "property_address",
    "property_id",
    "property_value",
    "total_comission_percentage",
    "agent_comission_share",
    "filepath",
    "seller_phone",
    "buyer_phone",
    "agent_phone",
    "seller_name",
    "buyer_name",
    "agent_name",
    "property_state",
]

ANALYTIC_COLUMNS = [*TRUSTED_COLUMNS, "date"]

# What the zones add to the raw columns.
ADDED_COLUMNS = ["filepath", "property_state", "property_state_text", "date"]
# Raw columns without which a file cannot be cleaned.
NEEDED_COLUMNS = [*PHONE_COLUMNS, *NAME_COLUMNS, "property_address"]


def trusted_columns(extra: Sequence[str] = ()) -> list[str]:
    """The trusted columns with ``extra`` raw columns behind the other untouched ones."""
    at = TRUSTED_COLUMNS.index("filepath")
    return [*TRUSTED_COLUMNS[:at], *extra, *TRUSTED_COLUMNS[at:]]


def extra_columns(columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that raw files brought beyond the lake's own."""
    return [c for c in columns if c not in RAW_COLUMNS and c not in ADDED_COLUMNS]


def all_strings(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_SCHEMA = all_strings(RAW_COLUMNS)
TRUSTED_SCHEMA = all_strings(TRUSTED_COLUMNS)
ANALYTIC_SCHEMA = T.StructType(
    [*TRUSTED_SCHEMA.fields, T.StructField("date", T.DateType(), True)]
)


def quoted(name: str) -> str:
    """A column name taken from a file, safe to use as a column reference."""
    return "`" + name.replace("`", "``") + "`"
