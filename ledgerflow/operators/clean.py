"""Typing of raw statement rows, and the list of cells that block a row.

Rows keep their lineage columns; a row is left out of the typed table when its
date is missing or unreadable, or when any money cell is present but
unreadable.  ``statement_rejects`` lists exactly those cells with a reason, so
that the typed table and the quarantine together account for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import blank_to_null, date_is_missing, money_error, statement_date_error, unicode_trim
from ledgerflow.functions.dates import parse_statement_date_trimmed
from ledgerflow.functions.money import money_error_parsed, parse_plain_number, plain_number
from ledgerflow.schemas import BANK_MONEY

MISSING_DATE = "missing_date"
UNREADABLE_DATE = "unreadable_date"
UNREADABLE_MONEY = "unreadable_money"


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def _typed(df: DataFrame, money: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Parse each row once.  Trimmed text, and then the parsed values, are
    computed in projections of their own, as the steps above them read them
    more than once; the values and the row's ``_ok`` flag then come out of a
    single one-row ``inline`` generator, above which a filter on ``_ok`` stays
    (a filter is never pushed beneath a generator's output), so the parse is
    not repeated in the filter."""
    present = _present(df, money)
    trimmed = df.withColumns({f"_t_{c}": unicode_trim(c) for c in ["Date", *present]})
    plain = trimmed.withColumns({f"_n_{c}": plain_number(f"_t_{c}") for c in present})
    pre = plain.withColumns({"_v_Date": parse_statement_date_trimmed("_t_Date"),
                             **{f"_v_{c}": parse_plain_number(f"_n_{c}") for c in present}})
    ok = F.col("_v_Date").isNotNull()
    for c in present:
        ok = ok & ~money_error_parsed(c, f"_t_{c}", f"_v_{c}")
    values = {
        "Date": F.col("_v_Date"),
        **{c: blank_to_null(c) for c in text},
        **{c: F.col(f"_v_{c}") for c in present},
        "_ok": ok,
    }
    keep = [c for c in df.columns if c not in values]
    parsed = pre.select(*keep, F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))
    return parsed.select(*[c for c in df.columns], "_ok")


def type_bank_rows(df: DataFrame, money: Sequence[str] = BANK_MONEY) -> DataFrame:
    """Parse ``Date`` and the money columns of every row, keeping all rows; the
    boolean ``_ok`` tells whether the row reads.  Money columns absent from
    the input stay absent."""
    return _typed(df, money, ["Description"])


def normalize_bank_statement(df: DataFrame, money: Sequence[str] = BANK_MONEY) -> DataFrame:
    """Typed bank rows: readable date, readable (or missing) money.  Rows with
    a missing or unreadable date or an unreadable money cell are left out.
    Description is verbatim except that an empty string becomes null."""
    return type_bank_rows(df, money).filter("_ok").drop("_ok")


def normalize_card_statement(df: DataFrame) -> DataFrame:
    """Typed card rows: readable date and readable (or missing) amount.
    Category and Merchant are verbatim except that '' becomes null."""
    return _typed(df, ["Amount"], ["Category", "Merchant"]).filter("_ok").drop("_ok")


def _failing_cells(money: Sequence[str], within: str = "") -> Column:
    """The cells that block a row, with their reasons; ``within`` is the prefix
    of a struct that holds the raw text."""
    date = f"{within}Date"
    date_reason = (F.when(date_is_missing(date), F.lit(MISSING_DATE))
                   .when(statement_date_error(date), F.lit(UNREADABLE_DATE)))
    cells = [F.struct(F.lit("Date").alias("column_name"), date_reason.alias("reason"), F.col(date).alias("value"))]
    for c in money:
        cells.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(money_error(f"{within}{c}"), F.lit(UNREADABLE_MONEY)).alias("reason"),
                              F.col(f"{within}{c}").alias("value")))
    return F.filter(F.array(*cells), lambda x: x["reason"].isNotNull())


def _listed(df: DataFrame, source: str, failing: Column, lineage: Sequence[str]) -> DataFrame:
    return (df.select(*lineage, F.explode(failing).alias("cell"))
              .select(F.lit(source).alias("source"), *lineage, "cell.column_name", "cell.reason", "cell.value"))


REJECT_LINEAGE = ("file_id", "line_no", "account_id")


def statement_rejects(df: DataFrame, source: str, money: Sequence[str],
                      lineage: Sequence[str] = REJECT_LINEAGE) -> DataFrame:
    """One row per failing cell per row occurrence: ``source, *lineage,
    column_name, reason, value``.  A narrow step: no shuffle."""
    return _listed(df, source, _failing_cells(_present(df, money)), lineage)


def type_with_rejects(df: DataFrame, money: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Every row typed, with ``_ok`` and, for a row that does not read, its
    failing cells in ``_rejects``: one table from which both the typed rows
    and the quarantine can be taken without parsing again."""
    present = _present(df, money)
    typed = _typed(df.withColumn("_raw", F.struct("Date", *present)), money, text)
    return typed.withColumn("_rejects", F.when(~F.col("_ok"), _failing_cells(present, "_raw."))).drop("_raw")


def listed_rejects(typed: DataFrame, source: str, lineage: Sequence[str] = REJECT_LINEAGE) -> DataFrame:
    """``statement_rejects`` of a table made by ``type_with_rejects``."""
    return _listed(typed.filter(~F.col("_ok")), source, F.col("_rejects"), lineage)


def validate_statements(bank: DataFrame, card: DataFrame) -> DataFrame:
    """Failing cells of bank and card rows, with their reasons."""
    return statement_rejects(bank, "bank", BANK_MONEY).unionByName(statement_rejects(card, "card", ["Amount"]))
