"""Spending analyses over a signed ledger (rows carrying ``Processed_Amount``
from ``sign_amounts``): where the money goes by category, how large each kind
of transaction usually is, which transactions stand out, and how much of the
spending is on the card and how much of the income is kept.

Every analysis is an aggregation that is partial on the map side, so a holder
with a third of all rows still sends only one partial row per task and group.
Windows run only over aggregated rows whose groups are bounded by the number
of categories.  The one join (transactions to their holder's per-type
figures) has at most three rows per holder on its small side; adaptive query
execution broadcasts that side when its measured size allows and otherwise
splits the partitions of a busy holder across tasks (skew join).

A transaction's size is its absolute amount: withdrawals and deposits are
printed positive in most sources, card payments negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE, TOTAL_TYPE
from ledgerflow.schemas import CREDIT, DEPOSITS, WITHDRAW

TRANSACTION_TYPES = (WITHDRAW, DEPOSITS, CREDIT)


def _real(df: DataFrame) -> DataFrame:
    """Rows that are transactions (not filler days) and carry an amount."""
    return df.filter(F.col("Type").isin(*TRANSACTION_TYPES) & F.col("Amount").isNotNull())


def _ratio(num, den):
    """``num / den`` as a double; null when ``den`` is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_category_spending(signed: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Per keys, Year, Month and Category: the number of spending rows
    (``Processed_Amount`` below zero), their total (negative) and the
    category's share of that month's spending."""
    x = F.col("Processed_Amount")
    per_category = (signed.filter(x < 0).groupBy(*keys, "Year", "Month", "Category")
                          .agg(F.count(F.lit(1)).alias("Transaction_Count"),
                               F.sum(x).cast(TOTAL_TYPE).alias("Total_Spending")))
    month = Window.partitionBy(*keys, "Year", "Month")
    return per_category.withColumn("Spending_Share",
                                   _ratio(F.col("Total_Spending"), F.sum("Total_Spending").over(month)))


def category_spending_rank(signed: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Per keys and Category over the whole ledger: spending rows, their total
    and the category's rank, 1 for the category with the most spending (ties
    by category name, no category last)."""
    x = F.col("Processed_Amount")
    totals = (signed.filter(x < 0).groupBy(*keys, "Category")
                    .agg(F.count(F.lit(1)).alias("Transaction_Count"),
                         F.sum(x).cast(TOTAL_TYPE).alias("Total_Spending")))
    order = Window.partitionBy(*keys).orderBy(F.col("Total_Spending").asc(), F.col("Category").asc_nulls_last())
    return totals.withColumn("Spending_Rank", F.row_number().over(order))


def transaction_type_stats(ledger: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Per keys and Type (withdraw, deposits, credit): how many transactions
    carry an amount, and the total, mean, sample standard deviation and
    largest of their sizes."""
    size = F.abs(F.col("Amount"))
    return (_real(ledger).groupBy(*keys, "Type")
                .agg(F.count(F.lit(1)).alias("Transaction_Count"),
                     F.sum(size).cast(TOTAL_TYPE).alias("Total_Amount"),
                     (F.sum(size).cast("double") / F.count(F.lit(1))).alias("Average_Amount"),
                     F.stddev_samp(size.cast("double")).alias("Stddev_Amount"),
                     F.max(size).cast(MONEY_TYPE).alias("Max_Amount")))


def large_transactions(ledger: DataFrame, keys: Sequence[str] = ("owner_id",), spread: float = 3.0) -> DataFrame:
    """Transactions whose size exceeds the mean size of the holder's
    transactions of the same type by more than ``spread`` sample standard
    deviations, with those figures and the transaction's z-score.  Types
    with fewer than two transactions, or all of one size, flag nothing."""
    stats = transaction_type_stats(ledger, keys).select(*keys, "Type", "Average_Amount", "Stddev_Amount")
    size = F.abs(F.col("Amount")).cast("double")
    z = (size - F.col("Average_Amount")) / F.col("Stddev_Amount")
    joined = _real(ledger).join(stats, [*keys, "Type"])
    return (joined.filter((F.col("Stddev_Amount") > 0) & (size > F.col("Average_Amount") +
                                                          F.lit(spread) * F.col("Stddev_Amount")))
                  .select(*keys, "Date", "Description", "Amount", "Type", "Category",
                          "Average_Amount", "Stddev_Amount", z.alias("Z_Score")))


def monthly_spending_mix(signed: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Per keys, Year and Month: income, spending, the card's part of the
    spending, the card's share of spending and the savings rate (net cash
    flow over income).  Shares are null when there is nothing to divide by."""
    x = F.col("Processed_Amount")
    zero = F.lit(0).cast(MONEY_TYPE)
    mix = (signed.groupBy(*keys, "Year", "Month")
                 .agg(F.sum(F.when(x > 0, x).otherwise(zero)).cast(TOTAL_TYPE).alias("Total_Income"),
                      F.sum(F.when(x < 0, x).otherwise(zero)).cast(TOTAL_TYPE).alias("Total_Spending"),
                      F.sum(F.when((x < 0) & (F.col("Type") == CREDIT), x).otherwise(zero))
                       .cast(TOTAL_TYPE).alias("Card_Spending"),
                      F.coalesce(F.sum(x), zero).cast(TOTAL_TYPE).alias("Net_Cash_Flow")))
    return mix.withColumns({
        "Card_Share": _ratio(F.col("Card_Spending"), F.col("Total_Spending")),
        "Savings_Rate": _ratio(F.col("Net_Cash_Flow"), F.col("Total_Income")),
    })
