"""Linking person appearances that lack a usable taxpayer number to known persons.

Known persons are appearances whose taxpayer number is complete and passes
its check digits.  An appearance without one is matched by blocking keys,
never by comparing all pairs: first the phone number (its last eleven
digits), then a name key (lower case, accents and titles removed, initials
and suffixes dropped).  A key links only when it points to exactly one known
person; keys shared by several persons are reported as ambiguous, not
guessed.  Each step is a grouped count and an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realty_lake.functions import cpf_is_valid, person_id, phone_number
from realty_lake.schemas import ROLES

# Accented Latin letters and their plain forms, for name keys.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def name_key(name: Column | str) -> Column:
    """Lower-case name without accents, dotted words (titles, initials, 'Jr.') or extra spaces."""
    x = F.col(name) if isinstance(name, str) else name
    bare = F.translate(F.lower(F.regexp_replace(x, r"\p{M}", "")), ACCENTED, PLAIN)
    words = F.filter(F.split(F.trim(F.regexp_replace(bare, r"\s+", " ")), " "), lambda w: ~w.contains(".") & (w != ""))
    key = F.array_join(words, " ")
    return F.when(key != "", key)


def appearances_with_keys(current: DataFrame) -> DataFrame:
    """One row per (row, role): raw identity fields, the valid person id if any, and match keys."""
    roles = F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.col(f"{role}_cpf").alias("raw_cpf"),
                F.col(f"{role}_name").alias("raw_name"),
                F.col(f"{role}_phone").alias("raw_phone"),
            )
            for role in ROLES
        ]
    )
    apps = current.select("source_file", "_c0", F.explode(roles).alias("a")).select("source_file", "_c0", "a.*")
    valid = F.when(cpf_is_valid("raw_cpf"), person_id("raw_cpf"))
    return apps.select(
        "*",
        valid.alias("known_id"),
        phone_number("raw_phone").alias("phone_key"),
        name_key("raw_name").alias("name_key"),
    )


def _unique_owner(known: DataFrame, key: str) -> DataFrame:
    """Per key value: the single person holding it, or NULL when several do, and their number."""
    owners = known.where(F.col(key).isNotNull()).select(key, "known_id").distinct()
    return owners.groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{key}_owners"), F.min("known_id").alias(f"{key}_person")
    )


def resolve_persons(current: DataFrame) -> DataFrame:
    """Every appearance without a valid taxpayer number, linked to a known person where possible.

    Columns: source_file, _c0, role, raw_cpf, raw_name, raw_phone,
    person_id (NULL when unresolved), method ('phone', 'name' or NULL) and
    candidates (known persons sharing the deciding key).
    """
    apps = appearances_with_keys(current)
    known = apps.where(F.col("known_id").isNotNull())
    by_phone = _unique_owner(known, "phone_key")
    by_name = _unique_owner(known, "name_key")
    unknown = apps.where(F.col("known_id").isNull() & (F.col("raw_cpf").isNotNull() | F.col("raw_name").isNotNull()))
    matched = unknown.join(by_phone, "phone_key", "left").join(by_name, "name_key", "left")
    phone_hit = F.col("phone_key_owners") == 1
    name_hit = F.col("name_key_owners") == 1
    person = F.when(phone_hit, F.col("phone_key_person")).when(name_hit, F.col("name_key_person"))
    method = F.when(phone_hit, F.lit("phone")).when(name_hit, F.lit("name"))
    candidates = F.when(name_hit & ~F.coalesce(phone_hit, F.lit(False)), F.col("name_key_owners")).otherwise(F.coalesce(
        F.when(F.col("phone_key_owners") > 0, F.col("phone_key_owners")), F.col("name_key_owners"), F.lit(0)
    ))
    return matched.select(
        "source_file", "_c0", "role", "raw_cpf", "raw_name", "raw_phone",
        person.alias("person_id"), method.alias("method"), candidates.cast("bigint").alias("candidates"),
    )
