"""Signing and monthly cash-flow reports.

Signing rules: a 'withdraw' row is spending (-|Amount|); a 'deposits' row is
income (|Amount|, or the printed amount in the second ledger variant); a
'credit' row with a positive amount is a card purchase (-Amount); everything
else, card payments and refunds, zero amounts and filler rows, counts 0.

Card spending can thus count twice: the card purchase is spending, and so is
the bank withdrawal that pays the card bill.  That is the rule of the report
and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE, TOTAL_TYPE
from ledgerflow.schemas import CREDIT, DEPOSITS, WITHDRAW


def sign_amounts(df: DataFrame, deposits: str = "abs") -> DataFrame:
    """Add ``Processed_Amount``.  ``deposits='abs'`` makes every deposit
    income; ``deposits='keep'`` leaves negative deposits negative."""
    a = F.col("Amount")
    t = F.col("Type")
    deposit = F.abs(a) if deposits == "abs" else a
    signed = (F.when(t == WITHDRAW, -F.abs(a))
               .when(t == DEPOSITS, deposit)
               .when((t == CREDIT) & (a > 0), -a)
               .otherwise(F.lit(0)))
    return df.withColumn("Processed_Amount", signed.cast(MONEY_TYPE))


def monthly_cash_flow(df: DataFrame, keys: Sequence[str] = ("owner_id",), include_gaps: bool = True,
                      amount: str = "Processed_Amount") -> DataFrame:
    """Per keys, Year and Month: row count (filler rows included unless
    ``include_gaps`` is false), income (positive amounts), spending (negative
    amounts, 0.00 when none) and the net sum.  Partial aggregation on the map
    side keeps one busy holder from overloading a reducer."""
    if not include_gaps:
        df = df.filter(~F.col("is_gap"))
    x = F.col(amount)
    zero = F.lit(0).cast(MONEY_TYPE)
    return (df.groupBy(*keys, "Year", "Month")
              .agg(F.count(F.lit(1)).alias("Transaction_Count"),
                   F.sum(F.when(x > 0, x).otherwise(zero)).cast(TOTAL_TYPE).alias("Total_Income"),
                   F.sum(F.when(x < 0, x).otherwise(zero)).cast(TOTAL_TYPE).alias("Total_Spending"),
                   F.coalesce(F.sum(x), zero).cast(TOTAL_TYPE).alias("Net_Cash_Flow")))
