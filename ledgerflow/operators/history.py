"""One transaction history per account out of overlapping exports, what is
owed on a card, and how monthly figures changed as statements arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import TOTAL_TYPE
from ledgerflow.operators.habits import month_number, month_start
from ledgerflow.schemas import TRANSACTION_COLUMNS


def merge_exports(transactions: DataFrame) -> DataFrame:
    """``transactions`` with their file and line, each once although several
    files show it: ``account_id, owner_id, Date, Description, Amount, Type,
    Category``.  Equal lines of one file are separate transactions, so a
    transaction stands as often as in the file that shows it most often."""
    equal = ["account_id", "owner_id", *TRANSACTION_COLUMNS]
    shown = transactions.groupBy("file_id", *equal).agg(F.count_distinct("line_no").alias("_times"))
    most = shown.groupBy(*equal).agg(F.max("_times").cast("int").alias("_times"))
    return most.select(*equal, F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("col")


def card_debt(lines: DataFrame) -> DataFrame:
    """What is owed on each card at every month's end, and the date of the
    oldest charge that isn't paid in full: ``account_id, Year, Month, owed,
    oldest_unpaid``.  Credits pay the oldest charges first.

    A day's charges are unpaid while the charges up to that day exceed the
    credits so far.  Both sums only grow, so days and month ends are put in one
    order of their sums: the first day after a month end is its oldest unpaid."""
    amount = F.coalesce("Amount", F.lit(0))
    days = lines.groupBy("account_id", "Date").agg(F.sum(F.greatest(amount, F.lit(0))).alias("_charged"),
                                                   F.sum(F.greatest(-amount, F.lit(0))).alias("_credited"))
    so_far = Window.partitionBy("account_id").orderBy("Date")
    days = days.select("account_id", "Date", "_charged", F.sum("_charged").over(so_far).alias("_charges"), F.sum("_credited").over(so_far).alias("_credits"))
    months = days.groupBy("account_id", month_number("Date").alias("_month")).agg(F.max(F.struct("Date", "_charges", "_credits")).alias("_end"))
    following = F.lead("_month").over(Window.partitionBy("account_id").orderBy("_month"))
    ends = months.withColumn("_next", F.coalesce(following, F.col("_month") + 1)).select(
        "account_id", F.explode(F.sequence(F.col("_month"), F.col("_next") - 1)).alias("_month"), "_end._charges", "_end._credits")
    none = F.lit(None)
    events = days.where("_charged > 0").select("account_id", F.col("_charges").alias("_sum"), F.lit(0).alias("_kind"), "Date",
                                               none.cast("int").alias("_month"), none.cast(TOTAL_TYPE).alias("owed")).union(
        ends.select("account_id", F.col("_credits").alias("_sum"), F.lit(1), none.cast("date"), "_month", (F.col("_charges") - F.col("_credits")).cast(TOTAL_TYPE)))
    later = Window.partitionBy("account_id").orderBy("_sum", "_kind").rowsBetween(1, Window.unboundedFollowing)
    oldest = F.when(F.col("owed") > 0, F.min("Date").over(later))
    return events.withColumn("oldest_unpaid", oldest).where("_kind = 1").select(
        "account_id", F.year(month_start("_month")).alias("Year"), F.month(month_start("_month")).alias("Month"), "owed", "oldest_unpaid")


def report_revisions(signed: DataFrame) -> DataFrame:
    """How monthly figures changed from one run of the report to the next, on
    the first day of every month: ``run_date, owner_id, Year, Month, revision,
    Total_Income, Total_Spending, Net_Cash_Flow``, a row for each run that
    changed a holder's month.  ``signed`` transactions tell in ``exported_at``
    when they first arrived, so every run adds to the one before."""
    amount = F.col("Processed_Amount")
    run = F.add_months(F.trunc("exported_at", "month"), 1)
    added = signed.groupBy("owner_id", F.year("Date").alias("Year"), F.month("Date").alias("Month"), run.alias("run_date")).agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("_income"), F.sum(F.least(amount, F.lit(0))).alias("_spending"))
    month = Window.partitionBy("owner_id", "Year", "Month").orderBy("run_date")
    figures = added.withColumns({"_run": F.row_number().over(month), "Total_Income": F.sum("_income").over(month).cast(TOTAL_TYPE),
                                 "Total_Spending": F.sum("_spending").over(month).cast(TOTAL_TYPE)})
    changed = figures.where("_run = 1 or _income <> 0 or _spending <> 0")
    return changed.select("run_date", "owner_id", "Year", "Month", (F.row_number().over(month) - 1).alias("revision"), "Total_Income", "Total_Spending",
                          (F.col("Total_Income") + F.col("Total_Spending")).cast(TOTAL_TYPE).alias("Net_Cash_Flow"))
