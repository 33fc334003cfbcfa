"""Profiles, audits and manifests over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import key_all, key_spaces, parse_statement_date
from ledgerflow.functions.dates import date_is_missing, statement_date_error
from ledgerflow.functions.money import money_error, parse_money
from ledgerflow.operators import clean, ledger, profile
from ledgerflow.schemas import BANK_COLUMNS, BANK_MONEY, CARD_COLUMNS
from ledgerflow.sources import tables


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw bank rows, most missing first."""
    return profile.null_profile(tables.bank_rows(spark, root))


def column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null count and row count per column of the raw bank rows."""
    return profile.column_counts(tables.bank_rows(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the typed money columns."""
    return profile.summary_stats(clean.normalize_bank_statement(tables.bank_rows(spark, root)), BANK_MONEY)


def dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per holder, typed bank rows before and after deduplication, in one
    pass: rows are grouped on the deduplication key with their multiplicity,
    then summed per holder."""
    typed = ledger.with_account_rules(clean.normalize_bank_statement(tables.bank_rows(spark, root)),
                                      tables.accounts(spark, root))
    filled = ledger.zero_fill_amounts(ledger.fix_withdrawal_sign(typed))
    groups = filled.groupBy("owner_id", "Date", "Description", *BANK_MONEY).agg(F.count(F.lit(1)).alias("n"))
    return (groups.groupBy("owner_id")
                  .agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
                  .select("owner_id", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed")))


def _quality(rows: DataFrame, source: str, statement_cols: list[str], money: list[str],
             amount_cols: list[str], zero_is_empty: bool) -> DataFrame:
    """Quality figures of one statement table, per account.  A kept row has
    no amount when every one of ``amount_cols`` is null (or zero, where
    ``zero_is_empty``)."""
    unreadable_money = F.lit(False)
    for c in money:
        unreadable_money = unreadable_money | money_error(c)
    date = parse_statement_date("Date")
    kept = date.isNotNull() & ~unreadable_money
    no_amount = F.lit(True)
    for c in amount_cols:
        v = parse_money(c)
        no_amount = no_amount & ((v.isNull() | (v == 0)) if zero_is_empty else v.isNull())
    flagged = rows.select(
        "account_id", "file_id", *statement_cols, date.alias("_date"),
        date_is_missing("Date").alias("_missing"), statement_date_error("Date").alias("_bad_date"),
        unreadable_money.alias("_bad_money"), (kept & no_amount).alias("_no_amount"))
    # Per account and distinct raw text: the multiplicity and flag counts.
    # Grouping on the text first keeps the busy account spread over tasks.
    combos = (flagged.groupBy("account_id", *statement_cols)
                     .agg(F.count(F.lit(1)).alias("n"), F.count_if("_missing").alias("m"),
                          F.count_if("_bad_date").alias("d"), F.count_if("_bad_money").alias("u"),
                          F.count_if("_no_amount").alias("z"), F.min("_date").alias("lo"), F.max("_date").alias("hi")))
    per_account = (combos.groupBy("account_id")
                         .agg(F.sum("n").alias("rows"), F.sum("m").alias("missing_date"),
                              F.sum("d").alias("unreadable_date"), F.sum("u").alias("unreadable_money"),
                              F.sum("z").alias("no_amount"), (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
                              F.min("lo").alias("first_date"), F.max("hi").alias("last_date")))
    files = flagged.select("account_id", "file_id").distinct().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("files"))
    return (per_account.join(files, "account_id")
                       .select(F.lit(source).alias("source"), "account_id", "rows", "files", "missing_date",
                               "unreadable_date", "unreadable_money", "no_amount", "repeated",
                               "first_date", "last_date"))


def statement_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per account: volume, files, bad dates, bad amounts, empty rows, repeats."""
    bank = _quality(tables.bank_rows(spark, root), "bank", BANK_COLUMNS, BANK_MONEY, ["Withdrawals", "Deposits"],
                    zero_is_empty=True)
    card = _quality(tables.card_rows(spark, root), "card", CARD_COLUMNS, ["Amount"], ["Amount"], zero_is_empty=False)
    return bank.unionByName(card)


def _file_periods(rows: DataFrame, source: str) -> DataFrame:
    return (rows.groupBy("file_id")
                .agg(F.min("account_id").alias("account_id"), F.min("exported_at").alias("exported_at"),
                     F.count(F.lit(1)).alias("lines"),
                     F.min_by("Date", "line_no").alias("_first"), F.max_by("Date", "line_no").alias("_last"))
                .withColumn("source", F.lit(source)))


def period_label(name, first, last):
    """``<name with spaces as _>_<yyyyMMdd>_to_<yyyyMMdd>.csv``; null when
    either date is null."""
    return F.when(first.isNotNull() & last.isNotNull(),
                  F.concat(key_spaces(name), F.lit("_"), F.date_format(first, "yyyyMMdd"), F.lit("_to_"),
                           F.date_format(last, "yyyyMMdd"), F.lit(".csv")))


def export_file_periods(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of export files: account, first and last line dates (by line
    number, so newest-first files give reversed periods), label and lines."""
    files = _file_periods(tables.bank_rows(spark, root), "bank").unionByName(
        _file_periods(tables.card_rows(spark, root), "card"))
    names = tables.accounts(spark, root).select("account_id", "account_name")
    dated = files.join(names, "account_id", "left").select(
        "source", "file_id", "account_id", "exported_at", "lines",
        parse_statement_date("_first").alias("first_date"), parse_statement_date("_last").alias("last_date"),
        "account_name")
    return dated.select("source", "file_id", "account_id", "exported_at", "lines", "first_date", "last_date",
                        period_label(F.col("account_name"), F.col("first_date"), F.col("last_date")).alias("label"))


def account_keys(spark: SparkSession, root: str) -> DataFrame:
    """Both storage-key forms of every account name."""
    return tables.accounts(spark, root).select("account_id", "account_name",
                                               key_all("account_name").alias("key_all"),
                                               key_spaces("account_name").alias("key_spaces"))


def account_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """A holder's differently named accounts sharing a storage key.  Names
    are made distinct before they are gathered, so a group holds one entry
    per distinct name."""
    keyed = tables.accounts(spark, root).select("owner_id", key_all("account_name").alias("account_key"),
                                                "account_name")
    per_name = keyed.groupBy("owner_id", "account_key", "account_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("owner_id", "account_key")
                    .agg(F.array_sort(F.collect_list("account_name")).alias("names"), F.sum("n").alias("accounts"))
                    .filter(F.size("names") >= 2))
