"""The spending analyses on a small invented ledger, worked by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import spending

ROWS = [
    ("2024-07-01", "PAYROLL", "1000.00", "deposits", "Debit_Card", "1000.00"),
    ("2024-07-02", "RENT", "600.00", "withdraw", "Debit_Card", "-600.00"),
    ("2024-07-03", "DINNER", "150.00", "credit", "Restaurants", "-150.00"),
    ("2024-07-04", "LUNCH", "50.00", "credit", "Restaurants", "-50.00"),
    ("2024-07-05", "No Transaction", "0.00", "No Transaction", "No Transaction", "0.00"),
    ("2024-08-01", "BRUNCH", "100.00", "credit", "Restaurants", "-100.00"),
]


@pytest.fixture(scope="module")
def signed(spark):
    rows = []
    for date, description, amount, kind, category, processed in ROWS:
        day = dt.date.fromisoformat(date)
        rows.append((7, day, description, Decimal(amount), kind, category, day.year, day.month, Decimal(processed)))
    return spark.createDataFrame(rows, "owner_id bigint, Date date, Description string, Amount decimal(18,2), Type string, "
                                       "Category string, Year int, Month int, Processed_Amount decimal(18,2)")


def _rows(df, *cols):
    return sorted(tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.select(*cols).collect())


def test_category_spending(signed):
    found = spending.monthly_category_spending(signed)
    assert _rows(found, "owner_id", "Month", "Category", "Transaction_Count", "Total_Spending", "Spending_Share") == [
        (7, 7, "Debit_Card", 1, -600.0, 0.75), (7, 7, "Restaurants", 2, -200.0, 0.25), (7, 8, "Restaurants", 1, -100.0, 1.0)]


def test_category_rank(signed):
    found = spending.category_spending_rank(signed)
    assert _rows(found, "Spending_Rank", "Category", "Transaction_Count", "Total_Spending") == [
        (1, "Debit_Card", 1, -600.0), (2, "Restaurants", 3, -300.0)]


def test_type_stats(signed):
    found = spending.transaction_type_stats(signed)
    assert _rows(found, "Type", "Transaction_Count", "Total_Amount", "Average_Amount", "Stddev_Amount", "Max_Amount") == [
        ("credit", 3, 300.0, 100.0, 50.0, 150.0), ("deposits", 1, 1000.0, 1000.0, None, 1000.0),
        ("withdraw", 1, 600.0, 600.0, None, 600.0)]


def test_large_transactions(signed):
    assert _rows(spending.large_transactions(signed, spread=0.9), "Description", "Z_Score") == [("DINNER", 1.0)]
    assert spending.large_transactions(signed, spread=1.0).count() == 0


def test_spending_mix(signed):
    found = spending.monthly_spending_mix(signed)
    assert _rows(found, "Month", "Total_Income", "Total_Spending", "Card_Spending", "Net_Cash_Flow", "Card_Share", "Savings_Rate") == [
        (7, 1000.0, -800.0, -200.0, 200.0, 0.25, 0.2), (8, 0.0, -100.0, -100.0, -100.0, 1.0, None)]
