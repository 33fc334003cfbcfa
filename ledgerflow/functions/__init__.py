"""Column expressions shared by the operators.  All are native Spark
expressions, so they stay inside whole-stage code generation."""

from ledgerflow.functions.dates import (
    date_is_missing,
    parse_mixed_date,
    parse_statement_date,
    statement_date_error,
)
from ledgerflow.functions.money import money_is_missing, money_error, parse_money, parse_money_or_zero
from ledgerflow.functions.text import (
    after_last_marker,
    blank_to_null,
    clean_description,
    key_all,
    key_spaces,
    unicode_trim,
)

__all__ = [
    "after_last_marker",
    "blank_to_null",
    "clean_description",
    "date_is_missing",
    "key_all",
    "key_spaces",
    "money_error",
    "money_is_missing",
    "parse_mixed_date",
    "parse_money",
    "parse_money_or_zero",
    "parse_statement_date",
    "statement_date_error",
    "unicode_trim",
]
