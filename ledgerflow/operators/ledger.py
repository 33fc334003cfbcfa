"""Ledger assembly steps: account rules, deduplication, unpivot, card rows,
union and defaults.

Account rules come from the ``accounts`` table (one row per account): sources
that print withdrawals as negative amounts, and sources whose blank money cells
mean zero.  Rules are data joined onto the rows, not code paths per bank.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE
from ledgerflow.schemas import (
    BANK_MONEY,
    CREDIT,
    DEBIT_CARD,
    DEPOSITS,
    NO_TRANSACTION,
    NONE_TEXT,
    WITHDRAW,
)

RULE_COLUMNS = ["withdrawal_sign", "fill_blank_amounts"]


def with_account_rules(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach each row's account rules.  ``accounts`` has one row per account,
    so the join neither drops nor repeats statement rows (an unknown account
    gets no rules).  Spark broadcasts the three-column side when its size is
    under the broadcast threshold and otherwise sort-merges, splitting the
    busy account's partition with adaptive skew handling."""
    rules = accounts.select("account_id", *RULE_COLUMNS)
    return rows.join(rules, "account_id", "left")


def fix_withdrawal_sign(df: DataFrame, mode: str = "abs") -> DataFrame:
    """For accounts whose ``withdrawal_sign`` is 'negative', make Withdrawals
    positive: ``abs`` (the default) or ``negate``.  Null stays null."""
    w = F.col("Withdrawals")
    fixed = F.abs(w) if mode == "abs" else -w
    return df.withColumn(
        "Withdrawals",
        F.when(F.col("withdrawal_sign") == "negative", fixed).otherwise(w).cast(MONEY_TYPE),
    )


def zero_fill_amounts(df: DataFrame, money: Sequence[str] = BANK_MONEY) -> DataFrame:
    """For accounts with ``fill_blank_amounts``, null money becomes 0.00.
    Only money columns are filled, those that ``df`` has; descriptions are
    left for the defaults."""
    zero = F.lit(0).cast(MONEY_TYPE)
    fill = F.coalesce(F.col("fill_blank_amounts"), F.lit(False))
    return df.withColumns({c: F.when(fill, F.coalesce(F.col(c), zero)).otherwise(F.col(c))
                           for c in money if c in df.columns})


def dedupe_statements(df: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Distinct bank rows on the keys and the five statement columns, nulls
    equal; account, file and line are ignored, and so is a money column that
    ``df`` lacks.  Idempotent.  The aggregate is partial on the map side, and
    the shuffle key includes date and description, so one busy holder does
    not land in one task."""
    return df.select(*keys, "Date", "Description", *(c for c in BANK_MONEY if c in df.columns)).distinct()


def union_statements(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of any number of statement tables by column name; a table
    lacking a column contributes null there.  Nothing is deduplicated."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_empty_amounts(df: DataFrame) -> DataFrame:
    """Bank rows whose Withdrawals or Deposits is neither null nor zero."""
    return df.filter((F.col("Withdrawals") != 0) | (F.col("Deposits") != 0))


def unpivot_bank_rows(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Each bank row gives a 'withdraw' row and a 'deposits' row, one scan
    (an Expand), then rows whose amount is null or zero are dropped.  Balance
    is dropped; Category is a null string."""
    renamed = df.select(*ids, F.col("Withdrawals").alias(WITHDRAW), F.col("Deposits").alias(DEPOSITS))
    long = renamed.unpivot(list(ids), [WITHDRAW, DEPOSITS], "Type", "Amount")
    return (long.filter(F.col("Amount") != 0)
                .select(*ids, F.col("Amount").cast(MONEY_TYPE).alias("Amount"), "Type",
                        F.lit(None).cast("string").alias("Category")))


def conform_card_rows(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Card rows as transactions: Merchant as Description, Type 'credit'."""
    extra = [c for c in ids if c != "Date"]
    return df.select(*extra, "Date", F.col("Merchant").alias("Description"), "Amount",
                     F.lit(CREDIT).alias("Type"), "Category")


def union_transactions(bank: DataFrame, card: DataFrame) -> DataFrame:
    """Bag union of bank and card transactions by column name."""
    return bank.unionByName(card, allowMissingColumns=True)


def default_category(df: DataFrame) -> DataFrame:
    """Every null Category, card rows included, becomes 'Debit_Card'."""
    return df.withColumn("Category", F.coalesce(F.col("Category"), F.lit(DEBIT_CARD)))


def fill_ledger_defaults(df: DataFrame) -> DataFrame:
    """Null Amount 0.00, Description 'No Transaction', Type and Category the
    text 'None'.  Real rows with a null description or amount are filled too;
    ``is_gap`` tells filler rows apart."""
    return df.withColumns({
        "Amount": F.coalesce(F.col("Amount"), F.lit(0).cast(MONEY_TYPE)),
        "Description": F.coalesce(F.col("Description"), F.lit(NO_TRANSACTION)),
        "Type": F.coalesce(F.col("Type"), F.lit(NONE_TEXT)),
        "Category": F.coalesce(F.col("Category"), F.lit(NONE_TEXT)),
    })


def add_year_month(df: DataFrame) -> DataFrame:
    """Integer calendar Year and Month (1-12) of Date."""
    return df.withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
