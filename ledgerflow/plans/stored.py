"""Reports and spending analyses over ledgers written earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.reports import monthly_cash_flow, sign_amounts
from ledgerflow.operators.spending import (
    category_spending_rank,
    large_transactions,
    monthly_category_spending,
    monthly_spending_mix,
    transaction_type_stats,
)
from ledgerflow.sources import tables
from ledgerflow.sources.ledger_io import stored_ledger_text, typed_stored_ledger


def read_stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows, typed, with leftover header lines dropped."""
    return typed_stored_ledger(stored_ledger_text(tables.ledger_exports(spark, root)))


def signed_stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows with their signed amount."""
    return sign_amounts(read_stored_ledger(spark, root))


def stored_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash flow per holder from stored ledgers."""
    return monthly_cash_flow(signed_stored_ledger(spark, root))


def category_spending(spark: SparkSession, root: str) -> DataFrame:
    """Per holder, month and category: spending rows, total and share."""
    return monthly_category_spending(signed_stored_ledger(spark, root))


def top_spending_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per holder: every category's spending over the whole ledger, ranked."""
    return category_spending_rank(signed_stored_ledger(spark, root))


def type_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per holder and transaction type: count and size figures."""
    return transaction_type_stats(read_stored_ledger(spark, root))


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions far larger than the holder's usual ones of their type."""
    return large_transactions(read_stored_ledger(spark, root))


def spending_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per holder and month: card share of spending and savings rate."""
    return monthly_spending_mix(signed_stored_ledger(spark, root))
