"""Money expressions for statement text.

Printed money looks like ``$1,234.56``, ``−$45.10`` (U+2212 minus), ``-$5`` or
``1234.5``.  After trimming, U+2212 becomes '-', and every ',' and '$' is
deleted; what is left must be an optional sign and digits with at most one
decimal point.  Values are rounded half up to cents as ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col, unicode_trim

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def money_is_missing(c: Column | str) -> Column:
    """Null, empty or the text 'nan' in any case, after trimming."""
    return _missing_trimmed(c, unicode_trim(c))


def _missing_trimmed(c: Column | str, t: Column | str) -> Column:
    t = _col(t)
    return _col(c).isNull() | (t == "") | (F.lower(t) == "nan")


def plain_number(t: Column | str) -> Column:
    """Trimmed money text with a plain minus, without commas and dollar signs."""
    return F.translate(_col(t), "−,$", "-")


def parse_money(c: Column | str) -> Column:
    """Decimal value of printed money; null when missing or unreadable."""
    return parse_plain_number(plain_number(unicode_trim(c)))


def parse_plain_number(digits: Column | str) -> Column:
    """``parse_money`` given the cell's ``plain_number``.  Missing text has no
    digits, so it never has the form of a number."""
    digits = _col(digits)
    return F.when(digits.rlike(_NUMBER), digits.try_cast(MONEY_TYPE))


def money_error(c: Column | str) -> Column:
    """True for present money text that does not read (``(5.00)``, ``--``)."""
    return money_error_parsed(c, unicode_trim(c), parse_money(c))


def money_error_parsed(c: Column | str, t: Column | str, value: Column | str) -> Column:
    """``money_error`` given the raw cell ``c``, its trimmed text ``t`` and its parsed ``value``."""
    return _col(value).isNull() & ~_missing_trimmed(c, t)


def parse_money_or_zero(c: Column | str) -> Column:
    """Lenient reading: a missing or unreadable amount becomes 0.00."""
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY_TYPE))
