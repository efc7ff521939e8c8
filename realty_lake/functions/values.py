"""Typed readings of the raw text fields: money, rates, taxpayer numbers, phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_value(c: Column | str) -> Column:
    """A price of one to nine ASCII digits as a bigint; anything else ('350000.0', 'R$ ...') is NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]{1,9}\z"), x.cast("bigint"))


def parse_rate(c: Column | str) -> Column:
    """A rate written '0.' and one or more digits as a double; '0,05' and others are NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^0\.[0-9]+\z"), x.cast("double"))


def ascii_digits(c: Column | str) -> Column:
    """The ASCII digits of a text, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def person_id(cpf: Column | str) -> Column:
    """The bare taxpayer number: its digits when there are exactly eleven, else NULL."""
    d = ascii_digits(cpf)
    return F.when(F.length(d) == 11, d)


def _check_digit(total: Column) -> Column:
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def bind(value: Column, body) -> Column:
    """``body(x)`` with ``x`` bound to ``value`` evaluated once.

    Column expressions are trees, so using a sub-expression many times copies
    it; binding it to a lambda variable keeps the tree small when ``value`` is
    itself large (for example a generated column).
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def cpf_is_valid(cpf: Column | str) -> Column:
    """True when the number has 11 digits, not all equal, and both check digits hold.

    With digits d1..d11: d10 = c(10 d1 + ... + 2 d9) and
    d11 = c(11 d1 + ... + 3 d9 + 2 d10), where c(s) is 0 when s mod 11 < 2
    and 11 - s mod 11 otherwise.  Punctuation is ignored, and the digits are
    cleaned once.
    """
    def valid(d: Column) -> Column:
        digit = [F.substring(d, i, 1).cast("int") for i in range(1, 12)]
        first = sum((F.lit(10 - i) * digit[i] for i in range(9)), F.lit(0))
        second = sum((F.lit(11 - i) * digit[i] for i in range(10)), F.lit(0))
        checked = (digit[9] == _check_digit(first)) & (digit[10] == _check_digit(second))
        return F.when(F.length(d) == 11, ~d.rlike(r"^([0-9])\1{10}$") & checked)

    return F.coalesce(bind(ascii_digits(cpf), valid), F.lit(False))


def cpf_check_digits(first_nine: Column) -> Column:
    """The two check digits (as text) that complete a nine-digit taxpayer number."""
    digit = [F.substring(first_nine, i, 1).cast("int") for i in range(1, 10)]
    d10 = _check_digit(sum((F.lit(10 - i) * digit[i] for i in range(9)), F.lit(0)))
    d11 = _check_digit(sum((F.lit(11 - i) * digit[i] for i in range(9)), F.lit(0)) + F.lit(2) * d10)
    return F.concat(d10.cast("string"), d11.cast("string"))


def phone_number(phone: Column | str) -> Column:
    """The last eleven ASCII digits of a phone; NULL when it holds fewer."""
    d = ascii_digits(phone)
    return F.when(F.length(d) >= 11, F.substring(d, -11, 11))


def digit_shape(c: Column | str) -> Column:
    """The text with every ASCII digit replaced by '9'."""
    return F.regexp_replace(_col(c), r"[0-9]", "9")
