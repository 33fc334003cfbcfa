"""Date expressions for statement text.

Statements print dates like ``Jul 22, 2023``.  The accepted language is
exactly: a three-letter English month abbreviation in any case, one space, a
one- or two-digit day, a comma, one space and a four-digit year, naming a real
calendar day.  A regular expression fixes the shape; Spark's date parser,
which is strict, case-insensitive and uses English month names whatever the
machine's locale, checks the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col, unicode_trim

STATEMENT_PATTERN = "MMM d, yyyy"
_STATEMENT_FORM = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"

# Further forms tried, in order, when the format is not declared.
_MIXED_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]


def parse_statement_date(c: Column | str) -> Column:
    """``Jul 4, 2024``, ``Jul 04, 2024`` or ``JUL 4, 2024`` to 2024-07-04.
    Anything else (``Feb 30, 2024``, ``July 4, 2024``, ``2023-07-04``) is null."""
    return parse_statement_date_trimmed(unicode_trim(c))


def parse_statement_date_trimmed(t: Column | str) -> Column:
    """``parse_statement_date`` of text already trimmed of white space."""
    t = _col(t)
    return F.when(t.rlike(_STATEMENT_FORM), F.try_to_date(t, STATEMENT_PATTERN))


def date_is_missing(c: Column | str) -> Column:
    """Null, or empty after trimming white space."""
    c = _col(c)
    return c.isNull() | (unicode_trim(c) == "")


def statement_date_error(c: Column | str) -> Column:
    """True for present text that does not read as a statement date."""
    return ~date_is_missing(c) & parse_statement_date(c).isNull()


def parse_mixed_date(c: Column | str) -> Column:
    """Try, in order: the statement form (``Jul 4, 2024``), ``yyyy-MM-dd``,
    the full month name (``July 4, 2024``) and ``M/d/yyyy`` (leading zeros
    optional).  The first form that names a real day wins; else null."""
    t = unicode_trim(c)
    tries = [parse_statement_date_trimmed(t)]
    tries += [F.when(t.rlike(form), F.try_to_date(t, pattern)) for form, pattern in _MIXED_FORMS]
    return F.coalesce(*tries)
