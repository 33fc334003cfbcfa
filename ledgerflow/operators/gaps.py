"""Calendar densification: every day between a holder's first and last
transaction gets at least one ledger row.

The plan never shuffles transactions.  Gap filling is written as

    transactions  UNION ALL  filler rows for the empty days

which yields the same rows as a left join from the calendar.  The empty days
of a holder are ``array_except(sequence(first, last), days)``, where ``days``
is the set of the holder's transaction days.  Days are made distinct first,
on the map side and then by holder and day, so a holder's set is gathered from
as many rows as there are days in the span, even when one holder owns a third
of all transactions.  No join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import NO_TRANSACTION, NONE_TEXT
from ledgerflow.functions.money import MONEY_TYPE


def transaction_days(tx: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Distinct (keys, Date) of dated transactions."""
    return tx.filter(F.col("Date").isNotNull()).select(*keys, "Date").distinct()


def date_bounds(tx: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Earliest and latest transaction date per key: ``*keys, min_date, max_date``."""
    days = transaction_days(tx, keys)
    return days.groupBy(*keys).agg(F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))


def date_spine(bounds: DataFrame, keys: Sequence[str] = ("owner_id",),
               lo: str = "min_date", hi: str = "max_date") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; reversed bounds give
    no rows (``sequence`` alone would count down)."""
    return (bounds.filter(F.col(lo) <= F.col(hi))
                  .select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi))).alias("Date")))


def gap_days(tx: DataFrame, keys: Sequence[str] = ("owner_id",)) -> DataFrame:
    """Calendar days inside each key's bounds that have no transaction."""
    spans = transaction_days(tx, keys).groupBy(*keys).agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"),
                                     F.collect_set("Date").alias("_days"))
    empty = F.array_except(F.sequence(F.col("_lo"), F.col("_hi")), F.col("_days"))
    return spans.select(*keys, F.explode(empty).alias("Date"))


def fill_date_gaps(tx: DataFrame, keys: Sequence[str] = ("owner_id",), defaults: bool = False,
                   days_from: DataFrame | None = None) -> DataFrame:
    """Densify transactions to every day of each key's span.

    A day with n transactions keeps those n rows (``is_gap`` false); a day
    with none gets one row with the keys and Date set (``is_gap`` true).  With
    ``defaults`` the filler row carries 'No Transaction', 0.00 and 'None'
    instead of nulls.  Rows with a null Date are dropped.  Empty input gives
    an empty result.

    ``days_from``, when given, is any table with the same (keys, Date) pairs
    as ``tx``, such as ``tx`` before deduplication: the day sets are then
    gathered from it, so the plan for ``tx`` is not computed a second time
    (deduplication drops copies, never a day)."""
    tx = tx.filter(F.col("Date").isNotNull())
    real = tx.select(*keys, "Date", "Description", "Amount", "Type", "Category", F.lit(False).alias("is_gap"))
    if defaults:
        blank = [F.lit(NO_TRANSACTION).alias("Description"), F.lit(0).cast(MONEY_TYPE).alias("Amount"),
                 F.lit(NONE_TEXT).alias("Type"), F.lit(NONE_TEXT).alias("Category")]
    else:
        blank = [F.lit(None).cast("string").alias("Description"), F.lit(None).cast(MONEY_TYPE).alias("Amount"),
                 F.lit(None).cast("string").alias("Type"), F.lit(None).cast("string").alias("Category")]
    filler = gap_days(tx if days_from is None else days_from, keys).select(
        *keys, "Date", *blank, F.lit(True).alias("is_gap"))
    return real.unionByName(filler)


def fill_date_gaps_in_months(tx: DataFrame, months: DataFrame, keys: Sequence[str] = ("owner_id",),
                             defaults: bool = True, spans: DataFrame | None = None) -> DataFrame:
    """``fill_date_gaps`` restricted to the calendar months in ``months``
    (``Year, Month``), for rebuilding only the months a change touches.

    Each key's bounds come from ``spans`` (``*keys, _lo, _hi``) when given, so
    ``tx`` need only hold the wanted months; otherwise from all of ``tx`` (a
    two-column aggregate).  Day sets are gathered only inside the wanted
    months.  The
    months a key spans come from ``sequence`` over its own bounds and are
    matched to the wanted months by a semi-join with the small month table,
    so no key is paired with months outside its span."""
    dated = tx.filter(F.col("Date").isNotNull()).withColumns(
        {"Year": F.year("Date"), "Month": F.month("Date")})
    wanted = F.broadcast(months.select("Year", "Month").distinct())
    if spans is None:
        spans = dated.groupBy(*keys).agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    per_month = (spans.select(*keys, "_lo", "_hi", F.explode(F.sequence(
                     F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))).alias("_m"))
                      .withColumns({"Year": F.year("_m"), "Month": F.month("_m")})
                      .join(wanted, ["Year", "Month"], "left_semi"))
    inside = dated.join(wanted, ["Year", "Month"], "left_semi")
    days = inside.groupBy(*keys, "Year", "Month").agg(F.collect_set("Date").alias("_days"))
    first = F.greatest(F.col("_lo"), F.col("_m"))
    last = F.least(F.col("_hi"), F.last_day("_m"))
    empty = F.array_except(F.sequence(first, last), F.coalesce(F.col("_days"), F.array().cast("array<date>")))
    gap = per_month.join(days, [*keys, "Year", "Month"], "left").select(*keys, F.explode(empty).alias("Date"))
    real = inside.select(*keys, "Date", "Description", "Amount", "Type", "Category", F.lit(False).alias("is_gap"))
    if defaults:
        blank = [F.lit(NO_TRANSACTION).alias("Description"), F.lit(0).cast(MONEY_TYPE).alias("Amount"),
                 F.lit(NONE_TEXT).alias("Type"), F.lit(NONE_TEXT).alias("Category")]
    else:
        blank = [F.lit(None).cast("string").alias("Description"), F.lit(None).cast(MONEY_TYPE).alias("Amount"),
                 F.lit(None).cast("string").alias("Type"), F.lit(None).cast("string").alias("Category")]
    return real.unionByName(gap.select(*keys, "Date", *blank, F.lit(True).alias("is_gap")))
