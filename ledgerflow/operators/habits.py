"""Patterns in a holder's months: recurring payments, budgets, seasons and a
forecast.  Transactions are aggregated first, so windows run over months only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import unicode_trim
from ledgerflow.functions.money import MONEY_TYPE, TOTAL_TYPE
from ledgerflow.functions.text import WHITE_SPACE
from ledgerflow.schemas import NO_TRANSACTION


def month_number(date: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column | str) -> Column:
    number = F.col(number) if isinstance(number, str) else number
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def recurring_payments(signed: DataFrame, least: int = 3) -> DataFrame:
    """Payees charging the same amount in ``least`` or more consecutive
    months, from signed transactions: ``owner_id, payee, amount, first_month,
    last_month, months``.  Payees are compared in lower case with single
    spaces.  A month without the payment, or with another amount, ends a run."""
    payee = unicode_trim(F.regexp_replace(F.lower("Description"), f"[{WHITE_SPACE}]+", " "))
    spent = signed.where((F.col("Processed_Amount") < 0) & (F.col("Description") != NO_TRANSACTION))
    months = spent.select("owner_id", payee.alias("payee"), (-F.col("Processed_Amount")).cast(MONEY_TYPE).alias("amount"),
                          month_number("Date").alias("_month")).where("payee <> ''").distinct()
    order = Window.partitionBy("owner_id", "payee", "amount").orderBy("_month")
    runs = months.withColumn("_run", F.col("_month") - F.row_number().over(order)).groupBy("owner_id", "payee", "amount", "_run").agg(
        F.min("_month").alias("_first"), F.max("_month").alias("_last"), F.count("*").cast("int").alias("months"))
    return runs.where(F.col("months") >= least).select("owner_id", "payee", "amount", month_start("_first").alias("first_month"),
                                                       month_start("_last").alias("last_month"), "months")


def _category() -> Column:
    return F.lower(unicode_trim("Category")).alias("Category")


def budget_variance(signed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spending per holder, month and category beside the budget in force on
    the month's first day: ``owner_id, Year, Month, Category, budget, spent,
    variance, overspent``.  Months are those with ledger rows; a category
    appears with spending or a budget.  A newer budget entry replaces an older
    one, and one without an amount ends the budget."""
    rows = signed.where("Date is not null").withColumn("_month", month_number("Date"))
    amount = F.col("Processed_Amount")
    spending = rows.where(amount < 0).groupBy("owner_id", "_month", _category()).agg(F.sum(-amount).alias("spent"))
    entries = Window.partitionBy("owner_id", "Category").orderBy("effective_from", "budget_id")
    entered = budgets.select("owner_id", _category(), "budget_id", "effective_from", F.col("monthly_amount").try_cast(MONEY_TYPE).alias("budget"))
    spans = entered.withColumn("_until", F.lead("effective_from").over(entries)).where("budget is not null")
    months = rows.select("owner_id", "_month").distinct().withColumn("_day", month_start("_month"))
    in_force = months.join(spans, "owner_id").where("effective_from <= _day and (_until is null or _until > _day)")
    both = spending.join(in_force.select("owner_id", "_month", "Category", "budget"), ["owner_id", "_month", "Category"], "full")
    spent = F.coalesce("spent", F.lit(0)).cast(TOTAL_TYPE)
    return both.select("owner_id", F.year(month_start("_month")).alias("Year"), F.month(month_start("_month")).alias("Month"), "Category", "budget",
                       spent.alias("spent"), (F.col("budget") - spent).cast(TOTAL_TYPE).alias("variance"), (spent > F.col("budget")).alias("overspent"))


def seasonal_patterns(report: DataFrame) -> DataFrame:
    """Trend and season of the monthly ``report`` of each holder: ``owner_id,
    Year, Month, measure, amount, trend, season``.  The trend is the yearly mean
    centred on the month; the season is how the month of that name compares
    with its trend, as the mean ratio over the years."""
    measures = F.array(F.struct(F.lit("income").alias("measure"), F.col("Total_Income").alias("amount")),
                       F.struct(F.lit("spending").alias("measure"), (-F.col("Total_Spending")).cast(TOTAL_TYPE).alias("amount")))
    months = report.select("owner_id", "Year", "Month", F.inline(measures)).withColumn("_at", F.col("Year") * 12 + F.col("Month"))
    own = Window.partitionBy("owner_id", "measure").orderBy("_at")
    around, inner = own.rangeBetween(-6, 6), own.rangeBetween(-5, 5)
    centred = (F.sum("amount").over(around) + F.sum("amount").over(inner)).cast("double") / 24
    trended = months.withColumn("trend", F.when(F.count("*").over(around) == 13, centred))
    same_month = Window.partitionBy("owner_id", "measure", "Month")
    season = F.avg(F.when(F.col("trend") > 0, F.col("amount").cast("double") / F.col("trend"))).over(same_month)
    return trended.select("owner_id", "Year", "Month", "measure", "amount", "trend", season.alias("season"))


def spending_forecast(report: DataFrame, least: int = 3, recent: int = 12) -> DataFrame:
    """Each holder's spending per month beside what was to be expected from
    the months before it, and the month after the last: ``owner_id, Year,
    Month, spent, forecast``.  The forecast is the median of up to ``recent``
    earlier months, which one large purchase doesn't move, without the first
    one, which is seldom whole.  Months with fewer than ``least`` earlier ones
    are left out."""
    months = report.select("owner_id", (F.col("Year") * 12 + F.col("Month") - 1).alias("_at"), (-F.col("Total_Spending")).cast(TOTAL_TYPE).alias("spent"))
    coming = months.groupBy("owner_id").agg((F.max("_at") + 1).alias("_at")).withColumn("spent", F.lit(None).cast(TOTAL_TYPE))
    own = Window.partitionBy("owner_id").orderBy("_at")
    earlier = months.union(coming).withColumn("_earlier", F.row_number().over(own) - 1)
    whole = F.sort_array(F.collect_list(F.when(F.col("_earlier") > 0, F.col("spent"))).over(own.rowsBetween(-recent, -1)))
    middle = [F.get("_whole", F.floor(at).cast("int")) for at in ((F.size("_whole") - 1) / 2, F.size("_whole") / 2)]
    forecast = earlier.withColumn("_whole", whole).withColumn("forecast", ((middle[0] + middle[1]) / 2).cast(TOTAL_TYPE)).where(F.col("_earlier") >= least)
    return forecast.select("owner_id", F.year(month_start("_at")).alias("Year"), F.month(month_start("_at")).alias("Month"), "spent", "forecast")
