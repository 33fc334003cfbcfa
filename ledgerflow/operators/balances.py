"""Printed balances: the balance history of accounts, and whether the lines of
a statement file add up.

Files print their lines oldest-first or newest-first.  Windows over lines run
within one file, and windows over days within one account's calendar, so
neither grows with the number of files or rows of a busy account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import money_error, parse_money, parse_statement_date
from ledgerflow.functions.money import MONEY_TYPE, TOTAL_TYPE
from ledgerflow.operators.ledger import fix_withdrawal_sign, with_account_rules


def with_place(lines: DataFrame) -> DataFrame:
    """Add ``_place``, which orders a file's lines in time: by ``line_no``, or
    in reverse if the file's first ``Date`` that reads is later than its last."""
    file, dated = Window.partitionBy("file_id"), F.when(F.col("Date").isNotNull(), F.col("line_no"))
    newest_first = F.min_by("Date", dated).over(file) > F.max_by("Date", dated).over(file)
    return lines.withColumn("_place", F.when(newest_first, -F.col("line_no")).otherwise(F.col("line_no")))


def daily_balances(bank_raw: DataFrame) -> DataFrame:
    """Each account's closing balance on every day from its first to its last
    line with a readable date and balance: ``account_id, Date, Balance,
    carried``.  Of several files with lines for a day, the latest export
    counts.  A day without lines carries the balance of the day before."""
    lines = bank_raw.select("account_id", "file_id", "line_no", "exported_at", parse_statement_date("Date").alias("Date"),
                            parse_money("Balance").alias("Balance"))
    known = with_place(lines).where("Date is not null and Balance is not null")
    closing = known.groupBy("account_id", "Date").agg(F.max_by("Balance", F.struct("exported_at", "file_id", "_place")).alias("Balance"))
    following = F.lead("Date").over(Window.partitionBy("account_id").orderBy("Date"))
    spans = closing.withColumn("_last", F.coalesce(F.date_sub(following, 1), "Date"))
    days = spans.select("account_id", F.col("Date").alias("_printed"), "Balance", F.explode(F.sequence("Date", "_last")).alias("Date"))
    return days.select("account_id", "Date", "Balance", (F.col("Date") > F.col("_printed")).alias("carried"))


def check_balances(bank_raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each line's printed balance beside the one expected from the nearest
    earlier line that has one and the amounts since then, within its file:
    ``file_id, line_no, account_id, Balance, expected_balance, difference,
    status`` (ok, break, unchecked or no_balance)."""
    once = bank_raw.dropDuplicates(["file_id", "line_no"])
    lines = once.select("file_id", "line_no", "account_id", parse_statement_date("Date").alias("Date"),
                        *(parse_money(c).alias(c) for c in ("Withdrawals", "Deposits", "Balance")),
                        (money_error("Withdrawals") | money_error("Deposits")).alias("_unreadable"))
    placed = with_place(fix_withdrawal_sign(with_account_rules(lines, accounts)))
    earlier = Window.partitionBy("file_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    since = placed.withColumns({"_start": F.last("Balance", ignorenulls=True).over(earlier), "_section": F.count("Balance").over(earlier)})
    section = Window.partitionBy("file_id", "_section").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(MONEY_TYPE)
    moved = F.sum(F.coalesce("Deposits", zero) - F.coalesce("Withdrawals", zero)).over(section)
    expected = F.when(~F.max("_unreadable").over(section), F.col("_start") + moved).cast(TOTAL_TYPE)
    difference = (F.col("Balance") - F.col("expected_balance")).cast(TOTAL_TYPE)
    status = (F.when(F.col("Balance").isNull(), "no_balance").when(F.col("expected_balance").isNull(), "unchecked")
               .when(F.col("difference") == 0, "ok").otherwise("break"))
    return (since.withColumn("expected_balance", expected).withColumn("difference", difference)
                 .select("file_id", "line_no", "account_id", "Balance", "expected_balance", "difference", status.alias("status")))
