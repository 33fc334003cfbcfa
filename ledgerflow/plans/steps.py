"""Single-step jobs over the landed tables: typing, account rules,
deduplication, unpivot, union, defaults and calendar steps.  Each runs one
operator (or a short chain) so that it can be checked on its own."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import (
    clean_description,
    parse_mixed_date,
    parse_money,
    parse_money_or_zero,
    parse_statement_date,
    statement_date_error,
)
from ledgerflow.functions.money import money_error
from ledgerflow.operators import clean, gaps, ledger
from ledgerflow.schemas import BANK_MONEY, LINEAGE
from ledgerflow.session import run_folder, stored
from ledgerflow.sources import tables
from ledgerflow.sources.statements import as_statement_text


def _bank(spark: SparkSession, root: str) -> DataFrame:
    return tables.bank_rows(spark, root)


def _card(spark: SparkSession, root: str) -> DataFrame:
    return tables.card_rows(spark, root)


# Column cleaning ----------------------------------------------------------


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Statement dates read strictly, with an error flag for present text
    that does not read."""
    return _bank(spark, root).select("file_id", "line_no", "account_id", F.col("Date").alias("Date_text"),
                                     parse_statement_date("Date").alias("Date"),
                                     statement_date_error("Date").alias("date_error"))


def normalize_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates of undeclared format, read by the first matching form."""
    return _bank(spark, root).select("file_id", "line_no", F.col("Date").alias("Date_text"),
                                     parse_mixed_date("Date").alias("Date"))


def normalize_money(spark: SparkSession, root: str) -> DataFrame:
    """The three money columns read alone, with a row-level error flag."""
    error = reduce(lambda a, b: a | b, [money_error(c) for c in BANK_MONEY])
    return _bank(spark, root).select("file_id", "line_no", "account_id",
                                     *[parse_money(c).alias(c) for c in BANK_MONEY], error.alias("money_error"))


def normalize_money_or_zero(spark: SparkSession, root: str) -> DataFrame:
    """Lenient money: missing or unreadable amounts are 0.00."""
    return _bank(spark, root).select("file_id", "line_no", *[parse_money_or_zero(c).alias(c) for c in BANK_MONEY])


def clean_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions cut after the last 'View more' and trimmed."""
    return _bank(spark, root).select("file_id", "line_no", clean_description("Description").alias("Description"))


def _typed_and_quarantined(rows: DataFrame, source: str, money: Sequence[str], text: Sequence[str]) -> DataFrame:
    """The readable rows, typed; those left out are written to the quarantine.  Each row is parsed once."""
    out = run_folder(rows.sparkSession, f"{source}-statement")
    typed = stored(clean.type_with_rejects(rows, money, text), f"typed-{source}")
    clean.listed_rejects(typed, source).write.parquet(f"{out}/quarantine")
    return typed.filter("_ok")


def normalize_bank_statement(spark: SparkSession, root: str) -> DataFrame:
    """Typed bank rows; the rows left out are written to the quarantine."""
    typed = _typed_and_quarantined(_bank(spark, root), "bank", BANK_MONEY, ["Description"])
    return typed.select(*LINEAGE, "Date", "Description", *BANK_MONEY)


def normalize_card_statement(spark: SparkSession, root: str) -> DataFrame:
    """Typed card rows; the rows left out are written to the quarantine."""
    typed = _typed_and_quarantined(_card(spark, root), "card", ["Amount"], ["Category", "Merchant"])
    return typed.select(*LINEAGE, "Date", "Category", "Merchant", "Amount")


def validate_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every blocking cell with its reason, written as the quarantine table
    and returned as written."""
    out = run_folder(spark, "validate")
    clean.validate_statements(_bank(spark, root), _card(spark, root)).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# Account rules and deduplication ---------------------------------------------


def _typed_bank(spark: SparkSession, root: str) -> DataFrame:
    return clean.normalize_bank_statement(_bank(spark, root))


def _ruled(spark: SparkSession, root: str) -> DataFrame:
    return ledger.with_account_rules(_typed_bank(spark, root), tables.accounts(spark, root))


_TYPED_BANK = [*LINEAGE, "Date", "Description", *BANK_MONEY]


def fix_withdrawal_sign(spark: SparkSession, root: str) -> DataFrame:
    """Absolute withdrawals for sources printing them negative."""
    return ledger.fix_withdrawal_sign(_ruled(spark, root)).select(*_TYPED_BANK)


def zero_fill_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Zero for blank money where the source means zero, after the sign fix."""
    return ledger.zero_fill_amounts(ledger.fix_withdrawal_sign(_ruled(spark, root))).select(*_TYPED_BANK)


def dedupe_statements(spark: SparkSession, root: str) -> DataFrame:
    """Repeated bank statement rows removed per holder."""
    return ledger.dedupe_statements(ledger.zero_fill_amounts(ledger.fix_withdrawal_sign(_ruled(spark, root))))


def drop_empty_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed bank rows that carry a non-zero withdrawal or deposit."""
    return ledger.drop_empty_amounts(_typed_bank(spark, root)).select(*_TYPED_BANK)


# Transactions -------------------------------------------------------------


def _unpivoted(spark: SparkSession, root: str) -> DataFrame:
    return ledger.unpivot_bank_rows(_typed_bank(spark, root), [*LINEAGE, "Date", "Description"])


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    return ledger.conform_card_rows(clean.normalize_card_statement(_card(spark, root)), LINEAGE)


def _union(spark: SparkSession, root: str) -> DataFrame:
    return ledger.union_transactions(_unpivoted(spark, root), _conformed(spark, root))


def unpivot_bank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each typed bank row as zero, one or two transactions."""
    return _unpivoted(spark, root)


def conform_card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed card rows shaped as 'credit' transactions."""
    return _conformed(spark, root)


def union_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Bank and card transactions stacked by column name."""
    return _union(spark, root)


def default_category(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with every null category labelled 'Debit_Card'."""
    return ledger.default_category(_union(spark, root))


def distinct_types(spark: SparkSession, root: str) -> DataFrame:
    """The distinct transaction types before gap filling."""
    return _union(spark, root).select("Type").distinct()


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's earliest and latest transaction date."""
    return gaps.date_bounds(_union(spark, root))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per day between each holder's bounds."""
    return gaps.date_spine(gaps.date_bounds(_union(spark, root)))


def fill_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Transactions densified to every day of each holder's span.  They are
    written once, as both the rows and the days are taken from them."""
    return gaps.fill_date_gaps(ledger.default_category(stored(_union(spark, root), "transactions")))


def fill_ledger_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled rows with the ledger's defaults."""
    return ledger.fill_ledger_defaults(fill_date_gaps(spark, root))


def add_year_month(spark: SparkSession, root: str) -> DataFrame:
    """The filled rows with integer Year and Month."""
    return ledger.add_year_month(fill_ledger_defaults(spark, root))


# Statement text --------------------------------------------------------------


def read_statements(spark: SparkSession, root: str) -> DataFrame:
    """Bank export rows with the fixed all-text statement schema."""
    return as_statement_text(_bank(spark, root), "bank")


def union_statements(spark: SparkSession, root: str) -> DataFrame:
    """The statement rows of all bank accounts and files, stacked by column
    name.  The landed table holds every account's files, so it is one source
    and is scanned once."""
    return ledger.union_statements([read_statements(spark, root)])
