"""Golden statements, worked by hand: four small invented statements (three
bank accounts and one card) with duplicates, repeats, zero amounts, blank
cells, a negative deposit and a source that prints withdrawals negative."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.profile import null_profile
from ledgerflow.operators.reports import monthly_cash_flow, sign_amounts
from ledgerflow.operators.ledger import add_year_month
from ledgerflow.plans.ledger import build_ledger, build_signed_ledger, cash_flow_report
from ledgerflow.plans.pages import statement_periods

CHEQUING = [
    ("Jun 28, 2024", "PAYROLL", None, "$2,000.00", "$2,500.00"),
    ("Jun 29, 2024", 'GROCER, "MAIN" ST', "$45.10", None, "$2,454.90"),
    ("Jun 29, 2024", 'GROCER, "MAIN" ST', "$45.10", None, "$2,454.90"),
    ("Jun 29, 2024", 'GROCER, "MAIN" ST', "$45.10", None, "$2,409.80"),
    ("Jul 2, 2024", "CARD PAYMENT", "$100.00", None, "$2,309.80"),
    ("Jul 2, 2024", "FEE WAIVED", "$0.00", None, "$2,309.80"),
    ("Jul 03, 2024", "FEE AND REBATE", "$4.00", "$1.50", "$2,307.30"),
]
SAVINGS = [
    ("Jun 28, 2024", "INTEREST", None, "0.25", "$1,000.25"),
    ("Jul 3, 2024", "REVERSAL", None, "-0.05", "$1,000.20"),
]
NEGATED = [
    ("Jul 3, 2024", "RENT", "−$1,200.00", None, "$300.00"),
    ("Jul 2, 2024", "COFFEE", "-$3.00", None, None),
    ("Jul 2, 2024", "COFFEE", "-$3.00", None, None),
    ("Jun 28, 2024", "TRANSFER IN", None, "$500.00", "$1,506.00"),
]
CARD = [
    ("Jul 3, 2024", "Restaurants", "CAFE", "$12.50"),
    ("Jul 3, 2024", "Restaurants", "CAFE", "$12.50"),
    ("Jul 2, 2024", None, "PAYMENT RECEIVED", "−$100.00"),
    ("Jun 29, 2024", "Retail", "CARD CHECK", "$0.00"),
]

BANK_SCHEMA = ("file_id bigint, line_no int, account_id bigint, owner_id bigint, Date string, "
               "Description string, Withdrawals string, Deposits string, Balance string")
CARD_SCHEMA = ("file_id bigint, line_no int, account_id bigint, owner_id bigint, Date string, "
               "Category string, Merchant string, Amount string")
ACCOUNT_SCHEMA = ("account_id bigint, owner_id bigint, layout string, kind string, account_name string, "
                  "withdrawal_sign string, fill_blank_amounts boolean")


def _bank(spark):
    rows = []
    for file_id, (account, lines) in enumerate([(1, CHEQUING), (2, SAVINGS), (3, NEGATED)], start=10):
        rows += [(file_id, i + 1, account, 1, *line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, BANK_SCHEMA)


def _card(spark):
    return spark.createDataFrame([(20, i + 1, 4, 1, *line) for i, line in enumerate(CARD)], CARD_SCHEMA)


def _accounts(spark):
    return spark.createDataFrame([
        (1, 1, "positional", "banking", "chequing", "positive", False),
        (2, 1, "positional", "banking", "savings", "positive", False),
        (3, 1, "tagged", "banking", "negated", "negative", True),
        (4, 1, "card", "credit", "Travel Card", "positive", False),
    ], ACCOUNT_SCHEMA)


EXPECTED_LEDGER = [
    ("2024-06-28", "INTEREST", "0.25", "deposits", "Debit_Card", "0.25"),
    ("2024-06-28", "PAYROLL", "2000.00", "deposits", "Debit_Card", "2000.00"),
    ("2024-06-28", "TRANSFER IN", "500.00", "deposits", "Debit_Card", "500.00"),
    ("2024-06-29", "CARD CHECK", "0.00", "credit", "Retail", "0.00"),
    ("2024-06-29", 'GROCER, "MAIN" ST', "45.10", "withdraw", "Debit_Card", "-45.10"),
    ("2024-06-29", 'GROCER, "MAIN" ST', "45.10", "withdraw", "Debit_Card", "-45.10"),
    ("2024-06-30", "No Transaction", "0.00", "None", "None", "0.00"),
    ("2024-07-01", "No Transaction", "0.00", "None", "None", "0.00"),
    ("2024-07-02", "PAYMENT RECEIVED", "-100.00", "credit", "Debit_Card", "0.00"),
    ("2024-07-02", "CARD PAYMENT", "100.00", "withdraw", "Debit_Card", "-100.00"),
    ("2024-07-02", "COFFEE", "3.00", "withdraw", "Debit_Card", "-3.00"),
    ("2024-07-03", "CAFE", "12.50", "credit", "Restaurants", "-12.50"),
    ("2024-07-03", "CAFE", "12.50", "credit", "Restaurants", "-12.50"),
    ("2024-07-03", "FEE AND REBATE", "1.50", "deposits", "Debit_Card", "1.50"),
    ("2024-07-03", "REVERSAL", "-0.05", "deposits", "Debit_Card", "0.05"),
    ("2024-07-03", "FEE AND REBATE", "4.00", "withdraw", "Debit_Card", "-4.00"),
    ("2024-07-03", "RENT", "1200.00", "withdraw", "Debit_Card", "-1200.00"),
]


def test_golden_ledger(spark):
    ledger = sign_amounts(build_ledger(_bank(spark), _card(spark), _accounts(spark), keys=()))
    rows = ledger.orderBy("Date", "Type", "Description", "Amount", "Category").collect()
    got = [(str(r.Date), r.Description, str(r.Amount), r.Type, r.Category, str(r.Processed_Amount)) for r in rows]
    assert got == EXPECTED_LEDGER
    assert [r.is_gap for r in rows].count(True) == 2
    assert all(r.is_gap == (r.Description == "No Transaction") for r in rows)
    assert {(r.Year, r.Month) for r in rows} == {(2024, 6), (2024, 7)}


def _report(df):
    return sorted((r.Year, r.Month, r.Transaction_Count, str(r.Total_Income), str(r.Total_Spending),
                   str(r.Net_Cash_Flow)) for r in df.collect())


def test_golden_reports(spark):
    first = cash_flow_report(_bank(spark), _card(spark), _accounts(spark), keys=())
    assert _report(first) == [(2024, 6, 7, "2500.25", "-90.20", "2410.05"),
                              (2024, 7, 10, "1.55", "-1332.00", "-1330.45")]
    signed = add_year_month(build_signed_ledger(_bank(spark), _card(spark), _accounts(spark), keys=()))
    second = monthly_cash_flow(signed, keys=())
    assert _report(second) == [(2024, 6, 8, "2500.25", "-135.30", "2364.95"),
                               (2024, 7, 11, "1.50", "-1335.05", "-1333.55")]


def test_keyed_run_equals_separate_runs(spark):
    """Two holders with the same statements give each the single-holder result."""
    bank, card, accounts = _bank(spark), _card(spark), _accounts(spark)
    twice_bank = bank.unionByName(bank.withColumn("owner_id", F.lit(2).cast("bigint")))
    twice_card = card.unionByName(card.withColumn("owner_id", F.lit(2).cast("bigint")))
    keyed = cash_flow_report(twice_bank, twice_card, accounts)
    single = _report(cash_flow_report(bank, card, accounts, keys=()))
    for owner in (1, 2):
        assert _report(keyed.filter(F.col("owner_id") == owner)) == single


def test_null_profile_on_negated(spark):
    raw = spark.createDataFrame(NEGATED, "Date string, Description string, Withdrawals string, "
                                         "Deposits string, Balance string")
    got = {r.column_name: (r.missing_values, r.percentage, r.rank) for r in null_profile(raw).collect()}
    assert got["Deposits"] == (3, 75.0, 1)
    assert got["Balance"] == (2, 50.0, 2)
    assert got["Withdrawals"] == (1, 25.0, 3)
    assert got["Date"] == (0, 0.0, 4) and got["Description"] == (0, 0.0, 5)


def test_card_statement_label_runs_first_to_last_row(spark):
    rows = spark.createDataFrame(
        [(7, i + 1, 1, 4, "Travel Card", d) for i, (d, *_rest) in enumerate(CARD)],
        "capture_id bigint, seq bigint, owner_id bigint, account_id bigint, account string, Date string")
    (row,) = statement_periods(rows).collect()
    assert row.label == "Travel_Card_20240703_to_20240629.csv"
    assert row.rows == 4


@pytest.mark.parametrize("lines,expected", [([], 0), ([("", "X", "$1.00", None, None)], 0)])
def test_empty_input_gives_empty_ledger(spark, lines, expected):
    bank = spark.createDataFrame([(1, i + 1, 1, 1, *line) for i, line in enumerate(lines)], BANK_SCHEMA)
    card = spark.createDataFrame([], CARD_SCHEMA)
    assert build_ledger(bank, card, _accounts(spark)).count() == expected
