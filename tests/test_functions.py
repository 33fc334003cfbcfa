"""Edge values of the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    clean_description,
    key_all,
    key_spaces,
    money_error,
    parse_mixed_date,
    parse_money,
    parse_money_or_zero,
    parse_statement_date,
    statement_date_error,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


JUL_4 = dt.date(2024, 7, 4)


def test_statement_dates(spark):
    got = _one(spark, ["Jul 4, 2024", "Jul 04, 2024", "JUL 4, 2024", "  Jul 4, 2024\n",
                       "Feb 30, 2024", "July 4, 2024", "Sept 3, 2023", "2023-07-04", "Feb 29, 2024", None, ""],
               parse_statement_date)
    assert got == [JUL_4, JUL_4, JUL_4, JUL_4, None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_date_errors_flag_present_text_only(spark):
    got = _one(spark, ["Jul 4, 2024", "Feb 30, 2024", "pending", None, "", "  \n"], statement_date_error)
    assert got == [False, True, True, False, False, False]


def test_mixed_dates(spark):
    got = _one(spark, ["2024-07-04", "July 4, 2024", "7/4/2024", "07/04/2024", "Jul 4, 2024", "july 4, 2024",
                       "Sept 3, 2023", "Feb 30, 2024", "pending", None], parse_mixed_date)
    assert got == [JUL_4] * 6 + [None] * 4


def test_money(spark):
    got = _one(spark, ["$1,234.56", "−$45.10", "-$5", "1.005", "0.25", " $2.50\n", "", "nan", "NaN", None,
                       "(5.00)", "abc", "PENDING", "--", "12.3.4", "1e5"], parse_money)
    assert got == [Decimal("1234.56"), Decimal("-45.10"), Decimal("-5.00"), Decimal("1.01"), Decimal("0.25"),
                   Decimal("2.50"), None, None, None, None, None, None, None, None, None, None]


def test_money_errors(spark):
    got = _one(spark, ["$1.00", "", "nan", None, "(5.00)", "--"], money_error)
    assert got == [False, False, False, False, True, True]


def test_money_or_zero(spark):
    got = _one(spark, ["", "abc", "−$45.10", None], parse_money_or_zero)
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("-45.10"), Decimal("0.00")]


def test_descriptions(spark):
    got = _one(spark, ["a View more b View more c", "abc", "  View more  x  y \n", None, "View more "],
               clean_description)
    assert got == ["c", "abc", "x  y", None, ""]


@pytest.mark.parametrize("name,all_key,space_key", [
    ("Épargne (12)", "_pargne__12_", "Épargne_(12)"),
    ("Travel Card", "Travel_Card", "Travel_Card"),
    ("A-1", "A_1", "A-1"),
    ("A 1", "A_1", "A_1"),
    ("\U0001F4B3 card", "__card", "\U0001F4B3_card"),
])
def test_account_keys(spark, name, all_key, space_key):
    df = spark.createDataFrame([(name,)], "v string")
    row = df.select(key_all("v"), key_spaces("v")).first()
    assert (row[0], row[1]) == (all_key, space_key)
