"""Cleaning rules of the trusted zone, as native column expressions.

The three rules are deliberately literal: they keep the second piece of a
split rather than guessing the "real" name or state, so that the lake's
output is predictable.  Every rule maps NULL to NULL and stays inside
whole-stage codegen (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed by the name and state rules: the characters that
# Python's str.strip() removes (U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).  Spark's own
# trim() only removes the ASCII space.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Characters dropped from phone numbers after the area-code rule.
PHONE_PUNCTUATION = "()+- "

# The first bracket of the text is "(" and three non-bracket characters follow it.
_LONG_FIRST_GROUP = r"^[^()]*\([^()]{3}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_phone(c: Column | str) -> Column:
    """Drop the leading zero of a bracketed area code, then brackets, '+', '-' and spaces.

    '(0' is removed everywhere only when the first bracket group holds at least
    three characters, so '(011)' becomes '11' but '(01)' keeps its zero.
    Digits, dots, letters and tabs are kept in order.  Idempotent.
    """
    x = _col(c)
    without_zero = F.when(x.rlike(_LONG_FIRST_GROUP), F.replace(x, F.lit("(0"), F.lit(""))).otherwise(x)
    return F.translate(without_zero, PHONE_PUNCTUATION, "")


def _second_piece(x: Column, sep: str) -> Column:
    # Cut out by its two separators: splitting would make a text of every piece.
    piece = F.substring_index(F.substring_index(x, sep, 2), sep, -1)
    return F.when(x.contains(sep), F.btrim(piece, F.lit(WHITE_SPACE))).otherwise(x)


def strip_name_title(c: Column | str) -> Column:
    """Keep the text between the first and second '.', trimmed; no dot keeps the name as is.

    'Dr. João Silva' gives 'João Silva', 'João P. Silva' gives 'Silva' and a
    name whose only dot is last gives ''.
    """
    return _second_piece(_col(c), ".")


def extract_state(c: Column | str) -> Column:
    """Keep the text between the first and second '/', trimmed; no slash keeps the address."""
    return _second_piece(_col(c), "/")


def state_or_null(c: Column | str) -> Column:
    """extract_state with an empty result turned into NULL, as stored in the trusted zone."""
    return F.nullif(extract_state(c), F.lit(""))


def flatten_address(c: Column | str) -> Column:
    """Put a multi-line address on one line: every line feed becomes ', '."""
    return F.replace(_col(c), F.lit("\n"), F.lit(", "))


def has_outer_space(c: Column | str) -> Column:
    """True when the text begins or ends with one of WHITE_SPACE."""
    x = _col(c)
    return F.length(x) != F.length(F.btrim(x, F.lit(WHITE_SPACE)))
