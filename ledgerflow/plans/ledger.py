"""Raw statements to the daily ledger.

Bank rows: typed, account rules applied (absolute or negated withdrawals for
sources that print them negative; zero for blank money where the source means
zero), deduplicated per holder on the five statement columns, unpivoted into
'withdraw' and 'deposits' transactions.  Card rows: typed and shaped as
'credit' transactions, repeats kept.  Then: union, default category, one
filler row per empty day of each holder's span, defaults, Year and Month.

The whole build is one lazy plan.  It shuffles for the deduplication (keyed on
all statement columns), for the distinct transaction days used by gap filling,
and nothing else; transactions themselves are never shuffled on the date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.clean import (
    listed_rejects,
    normalize_bank_statement,
    normalize_card_statement,
    type_with_rejects,
)
from ledgerflow.operators.gaps import fill_date_gaps
from ledgerflow.operators.ledger import (
    add_year_month,
    conform_card_rows,
    dedupe_statements,
    default_category,
    fill_ledger_defaults,
    fix_withdrawal_sign,
    union_transactions,
    unpivot_bank_rows,
    with_account_rules,
    zero_fill_amounts,
)
from ledgerflow.operators.reports import monthly_cash_flow, sign_amounts
from ledgerflow.schemas import BANK_MONEY
from ledgerflow.session import run_folder
from ledgerflow.sources import tables
from ledgerflow.sources.ledger_io import write_ledger

OWNER = ("owner_id",)


def ruled_bank_rows(typed: DataFrame, accounts: DataFrame, sign_mode: str = "abs",
                    zero_fill: bool = True) -> DataFrame:
    """Typed bank rows with the account rules applied, lineage kept."""
    ruled = fix_withdrawal_sign(with_account_rules(typed, accounts), sign_mode)
    if zero_fill:
        ruled = zero_fill_amounts(ruled)
    return ruled


def typed_transactions(bank: DataFrame, card: DataFrame, accounts: DataFrame, keys: Sequence[str] = OWNER,
                       sign_mode: str = "abs", zero_fill: bool = True, dedupe: bool = True) -> DataFrame:
    """``ledger_transactions`` of rows that are typed already."""
    bank = ruled_bank_rows(bank, accounts, sign_mode, zero_fill)
    if dedupe:
        bank = dedupe_statements(bank, keys)
    bank_tx = unpivot_bank_rows(bank, [*keys, "Date", "Description"])
    return default_category(union_transactions(bank_tx, conform_card_rows(card, keys)))


def ledger_transactions(bank_raw: DataFrame, card_raw: DataFrame, accounts: DataFrame,
                        keys: Sequence[str] = OWNER, sign_mode: str = "abs", zero_fill: bool = True,
                        dedupe: bool = True) -> DataFrame:
    """Bank and card transactions with default categories:
    ``*keys, Date, Description, Amount, Type, Category``."""
    return typed_transactions(normalize_bank_statement(bank_raw), normalize_card_statement(card_raw), accounts,
                              keys, sign_mode, zero_fill, dedupe)


def ledger_from_transactions(tx: DataFrame, keys: Sequence[str] = OWNER,
                             days_from: DataFrame | None = None) -> DataFrame:
    """Gap filling, defaults, Year and Month over typed transactions (day
    sets from ``days_from`` when given, see ``fill_date_gaps``)."""
    filled = fill_ledger_defaults(fill_date_gaps(tx, keys, defaults=True, days_from=days_from))
    return add_year_month(filled).select(*keys, "Date", "Description", "Amount", "Type", "Category",
                                         "Year", "Month", "is_gap")


def build_typed_ledger(bank: DataFrame, card: DataFrame, accounts: DataFrame,
                       keys: Sequence[str] = OWNER) -> DataFrame:
    """``build_ledger`` of rows that are typed already.  Day sets are gathered
    from the transactions before deduplication, which have the same days, so
    the deduplication shuffle runs once."""
    tx = typed_transactions(bank, card, accounts, keys)
    days = typed_transactions(bank, card, accounts, keys, dedupe=False)
    return ledger_from_transactions(tx, keys, days_from=days)


def build_ledger(bank_raw: DataFrame, card_raw: DataFrame, accounts: DataFrame,
                 keys: Sequence[str] = OWNER) -> DataFrame:
    """The deduplicated daily ledger per key (per holder by default; ``keys=()``
    treats all rows as one holder's), as one lazy plan.  It parses the raw
    text for the transactions and again for the day sets; jobs that may write
    use ``stage_statements`` and ``build_typed_ledger``, which parse once."""
    return build_typed_ledger(normalize_bank_statement(bank_raw), normalize_card_statement(card_raw), accounts, keys)


def build_typed_signed_ledger(bank: DataFrame, card: DataFrame, accounts: DataFrame,
                              keys: Sequence[str] = OWNER) -> DataFrame:
    """Second ledger variant: negated (not absolute) withdrawals for sources
    printing them negative, no zero filling, repeated bank rows all kept, no
    Year or Month, and ``Processed_Amount`` leaving deposits as printed."""
    tx = typed_transactions(bank, card, accounts, keys, sign_mode="negate", zero_fill=False, dedupe=False)
    filled = fill_ledger_defaults(fill_date_gaps(tx, keys, defaults=True))
    return sign_amounts(filled, deposits="keep").select(
        *keys, "Date", "Description", "Amount", "Type", "Category", "is_gap", "Processed_Amount")


def build_signed_ledger(bank_raw: DataFrame, card_raw: DataFrame, accounts: DataFrame,
                        keys: Sequence[str] = OWNER) -> DataFrame:
    """``build_typed_signed_ledger`` of raw rows, as one lazy plan."""
    return build_typed_signed_ledger(normalize_bank_statement(bank_raw), normalize_card_statement(card_raw),
                                     accounts, keys)


def cash_flow_report(bank_raw: DataFrame, card_raw: DataFrame, accounts: DataFrame,
                     keys: Sequence[str] = OWNER, include_gaps: bool = True) -> DataFrame:
    """Monthly income, spending and net cash flow per key from raw statements."""
    ledger = build_ledger(bank_raw, card_raw, accounts, keys)
    return monthly_cash_flow(sign_amounts(ledger), keys, include_gaps=include_gaps)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.bank_rows(spark, root), tables.card_rows(spark, root), tables.accounts(spark, root)


# Jobs over the landed tables -------------------------------------------------


def stage_statements(bank_raw: DataFrame, card_raw: DataFrame, out: str,
                     rejected: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse every raw row once.  The typed rows are written under ``out``,
    the failing cells of those left out to ``out``/quarantine, together with
    what was ``rejected`` before; returns the readable bank and card rows."""
    typed = {"bank": type_with_rejects(bank_raw, BANK_MONEY, ["Description"]),
             "card": type_with_rejects(card_raw, ["Amount"], ["Category", "Merchant"])}
    staged = {}
    for source, rows in typed.items():
        rows.write.mode("overwrite").parquet(f"{out}/typed_{source}")
        staged[source] = rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/typed_{source}")
    rejects = [listed_rejects(rows, source) for source, rows in staged.items()] + [rejected] * (rejected is not None)
    reduce(DataFrame.unionByName, rejects).write.mode("overwrite").parquet(f"{out}/quarantine")
    bank, card = (rows.filter("_ok").drop("_ok", "_rejects") for rows in staged.values())
    return bank, card


def staged_inputs(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bank and card rows of the landed tables, parsed once into typed tables
    under ``out`` beside the quarantine, and the accounts."""
    bank, card, accounts = _inputs(spark, root)
    return *stage_statements(bank, card, out), accounts


LEDGER_TABLE = ["Date", "Description", "Amount", "Type", "Category", "Year", "Month", "is_gap"]


def written_ledger(bank: DataFrame, card: DataFrame, accounts: DataFrame, out: str, keys: Sequence[str] = OWNER) -> DataFrame:
    """Build the ledger of typed rows, write it partitioned by Year and Month
    in place of the table ``ledger`` in ``out``, and return it as written."""
    write_ledger(build_typed_ledger(bank, card, accounts, keys), f"{out}/ledger", whole=True)
    return bank.sparkSession.read.parquet(f"{out}/ledger").select(*keys, *LEDGER_TABLE)


def owner_ledgers_job(spark: SparkSession, root: str, keys: Sequence[str] = OWNER, out: str | None = None) -> DataFrame:
    """Build every holder's ledger, quarantine the rows left out, write the
    ledger partitioned by Year and Month, and return the written ledger.  The
    tables ``ledger`` and ``quarantine`` are in the folder ``out``, or in a
    new one of the shared folder."""
    out = out or run_folder(spark, "ledger")
    return written_ledger(*staged_inputs(spark, root, out), out, keys)


def owner_ledgers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every holder's deduplicated daily ledger (written, then read back)."""
    return owner_ledgers_job(spark, root, OWNER, out)


def combined_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All rows as one holder's ledger (written, then read back)."""
    return owner_ledgers_job(spark, root, (), out)


def signed_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The second ledger variant with signed amounts, written to the table
    ``signed_ledger`` in ``out`` and read back."""
    out = out or run_folder(spark, "signed-ledger")
    build_typed_signed_ledger(*staged_inputs(spark, root, out)).write.mode("overwrite").parquet(f"{out}/signed_ledger")
    return spark.read.parquet(f"{out}/signed_ledger")


def cash_flow_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw statements to each holder's monthly report: quarantine the rows
    left out, write the table ``monthly_cash_flow`` in ``out`` and return it."""
    out = out or run_folder(spark, "cash-flow")
    ledger = build_typed_ledger(*staged_inputs(spark, root, out))
    monthly_cash_flow(sign_amounts(ledger), OWNER).write.mode("overwrite").parquet(f"{out}/monthly_cash_flow")
    return spark.read.parquet(f"{out}/monthly_cash_flow")


def cash_flow_without_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash flow per holder counting only real transactions."""
    ledger = build_typed_ledger(*staged_inputs(spark, root, run_folder(spark, "cash-flow")))
    return monthly_cash_flow(sign_amounts(ledger), OWNER, include_gaps=False)


def cash_flow_combined(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report over all rows treated as one holder's."""
    ledger = build_typed_ledger(*staged_inputs(spark, root, run_folder(spark, "cash-flow")), ())
    return monthly_cash_flow(sign_amounts(ledger), ())


def signed_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash flow per holder on the second variant's signed amounts."""
    signed = build_typed_signed_ledger(*staged_inputs(spark, root, run_folder(spark, "cash-flow")))
    return monthly_cash_flow(add_year_month(signed))


def ledger_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Per holder: the ledger's span, its filler days and transaction rows."""
    ledger = build_typed_ledger(*staged_inputs(spark, root, run_folder(spark, "gap-days")))
    return (ledger.groupBy("owner_id")
                  .agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
                       F.count_if(F.col("is_gap")).alias("gap_days"),
                       F.count_if(~F.col("is_gap")).alias("transaction_rows"))
                  .select("owner_id", "first_date", "last_date",
                          (F.datediff("last_date", "first_date") + 1).cast("bigint").alias("days"),
                          "gap_days", "transaction_rows"))
