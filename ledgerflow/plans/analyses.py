"""Analyses of statements beyond the ledger, as functions of ``(spark, root)``.

Those that start from raw statements parse them once, into typed tables in the
folder ``out`` or a new one of the shared folder, with the quarantine beside
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import balances, coverage, habits, history, merchants, transfers
from ledgerflow.operators.ledger import conform_card_rows, default_category, union_transactions, unpivot_bank_rows
from ledgerflow.operators.reports import monthly_cash_flow, sign_amounts
from ledgerflow.plans.ledger import build_typed_ledger, ruled_bank_rows, stage_statements, typed_transactions
from ledgerflow.plans.stored import signed_stored_ledger
from ledgerflow.schemas import BANK_MONEY, CREDIT, LINEAGE
from ledgerflow.session import run_folder
from ledgerflow.sources import tables


def _staged_linked(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    return stage_statements(tables.linked_bank_rows(spark, root), tables.linked_card_rows(spark, root), out)


def _linked_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The monthly report of holders with linked cards, written once."""
    ledger = build_typed_ledger(*_staged_linked(spark, root, out), tables.accounts(spark, root))
    monthly_cash_flow(sign_amounts(ledger)).write.mode("overwrite").parquet(f"{out}/monthly_cash_flow")
    return spark.read.parquet(f"{out}/monthly_cash_flow")


def _lines(bank: DataFrame, card: DataFrame) -> DataFrame:
    """Typed rows as transactions that still tell their file and line."""
    return union_transactions(unpivot_bank_rows(bank, [*LINEAGE, "Date", "Description"]), conform_card_rows(card, LINEAGE))


def daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every bank account's closing balance on every day."""
    return balances.daily_balances(tables.linked_bank_rows(spark, root))


def ledger_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each printed balance follows from the lines before it."""
    return balances.check_balances(tables.linked_bank_rows(spark, root), tables.accounts(spark, root))


def transfer_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Withdrawals matched to the card payments they make.  The table
    ``double_counted`` in ``out`` tells how much monthly reports count twice."""
    out = out or run_folder(spark, "transfer-pairs")
    bank, card = _staged_linked(spark, root, out)
    transfers.transfer_pairs(ruled_bank_rows(bank, tables.accounts(spark, root)), card).write.mode("overwrite").parquet(f"{out}/transfer_pairs")
    pairs = spark.read.parquet(f"{out}/transfer_pairs")
    transfers.double_counted(pairs).write.mode("overwrite").parquet(f"{out}/double_counted")
    return pairs


def recurring_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Subscriptions and standing bills: the same payee and amount month after month."""
    bank, card = _staged_linked(spark, root, out or run_folder(spark, "recurring-payments"))
    return habits.recurring_payments(sign_amounts(typed_transactions(bank, card, tables.accounts(spark, root))))


def budget_variance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spending per category in the stored ledgers beside the budgets."""
    return habits.budget_variance(signed_stored_ledger(spark, root), tables.budgets(spark, root))


def missing_statements(spark: SparkSession, root: str) -> DataFrame:
    """Months for which an account has no bank or card statement file."""
    bank, card = (coverage.missing_months(rows).select(F.lit(source).alias("source"), "*")
                  for source, rows in (("bank", tables.bank_rows(spark, root)), ("card", tables.card_rows(spark, root))))
    return bank.union(card)


def categorize_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Spending categories for bank withdrawals, learned from card lines."""
    return merchants.categorize_withdrawals(tables.linked_bank_rows(spark, root), tables.linked_card_rows(spark, root))


def merged_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One transaction history per account out of overlapping exports."""
    out = out or run_folder(spark, "merged-transactions")
    return history.merge_exports(_lines(*stage_statements(tables.bank_rows(spark, root), tables.card_rows(spark, root), out)))


def _merged_linked(spark: SparkSession, root: str, out: str) -> DataFrame:
    return history.merge_exports(_lines(*_staged_linked(spark, root, out)))


def card_debt(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What is owed on each card at every month's end, and since when."""
    merged = _merged_linked(spark, root, out or run_folder(spark, "card-debt"))
    return history.card_debt(merged.where(F.col("Type") == CREDIT))


def merchant_spending(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each holder's spending per merchant, however statements print its name."""
    return merchants.merchant_spending(_merged_linked(spark, root, out or run_folder(spark, "merchant-spending")))


def report_revisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How each holder's monthly figures changed as statements arrived."""
    out = out or run_folder(spark, "report-revisions")
    bank, card = stage_statements(tables.bank_rows(spark, root), tables.card_rows(spark, root), out)
    ruled = ruled_bank_rows(bank, tables.accounts(spark, root))
    first_seen = ruled.groupBy("owner_id", "Date", "Description", *BANK_MONEY).agg(F.min("exported_at").alias("exported_at"))
    keys = ["owner_id", "exported_at"]
    transactions = union_transactions(unpivot_bank_rows(first_seen, [*keys, "Date", "Description"]), conform_card_rows(card, keys))
    return history.report_revisions(sign_amounts(default_category(transactions)))


def seasonal_patterns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trend and season of each holder's monthly income and spending."""
    return habits.seasonal_patterns(_linked_report(spark, root, out or run_folder(spark, "seasonal-patterns")))


def spending_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each holder's expected spending per month, past months included."""
    return habits.spending_forecast(_linked_report(spark, root, out or run_folder(spark, "spending-forecast")))
