"""Round trips: money and dates rendered in every printed style the
statements use parse back to the same value."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import parse_money, parse_statement_date

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

cents = st.integers(min_value=-10**13, max_value=10**13)
days = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31))


def _renderings(c: int) -> list[str]:
    value = Decimal(c) / 100
    body = f"{abs(value):.2f}"
    grouped = f"{abs(value):,.2f}"
    sign_ascii = "-" if value < 0 else ""
    sign_unicode = "−" if value < 0 else ""
    return [f"{sign_ascii}{body}", f"{sign_ascii}${grouped}", f"{sign_unicode}${grouped}",
            f"  {sign_ascii}${grouped}\n", f"{sign_ascii}{abs(value).normalize():f}"]


def _date_renderings(d: dt.date) -> list[str]:
    mon = MONTHS[d.month - 1]
    return [f"{mon} {d.day}, {d.year}", f"{mon} {d.day:02d}, {d.year}", f"{mon.upper()} {d.day}, {d.year}",
            f" {mon} {d.day}, {d.year} "]


@settings(max_examples=15, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40))
def test_money_survives_render_and_parse(spark, values):
    rows = [(text, Decimal(c) / 100) for c in values for text in _renderings(c)]
    df = spark.createDataFrame(rows, "text string, expected decimal(18,2)")
    bad = df.filter(~parse_money(F.col("text")).eqNullSafe(F.col("expected"))).collect()
    assert bad == []


@settings(max_examples=15, deadline=None)
@given(st.lists(days, min_size=1, max_size=40))
def test_dates_survive_render_and_parse(spark, values):
    rows = [(text, d) for d in values for text in _date_renderings(d)]
    df = spark.createDataFrame(rows, "text string, expected date")
    bad = df.filter(~parse_statement_date(F.col("text")).eqNullSafe(F.col("expected"))).collect()
    assert bad == []
