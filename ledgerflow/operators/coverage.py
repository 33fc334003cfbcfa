"""Months for which an account has no statement file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import parse_statement_date
from ledgerflow.operators.habits import month_number, month_start


def missing_months(raw: DataFrame) -> DataFrame:
    """``account_id, Year, Month`` of every month between the first and the
    last one that an account's files cover, but that none of them covers.

    A file covers each month with at least a fifth of its lines, the months
    with the most of them, and all months between, so that a few late lines of
    an earlier month don't count as a statement.  Windows run over the distinct
    spans of an account's files, of which its calendar allows only so many."""
    lines = raw.select("account_id", "file_id", "line_no", month_number(parse_statement_date("Date")).alias("_month"))
    months = lines.where("_month is not null").distinct().groupBy("account_id", "file_id", "_month").agg(F.count("*").alias("_lines"))
    file = Window.partitionBy("account_id", "file_id")
    covers = (5 * F.col("_lines") >= F.sum("_lines").over(file)) | (F.col("_lines") == F.max("_lines").over(file))
    covered = months.select("account_id", "file_id", "_month", covers.alias("_covers")).where("_covers")
    spans = covered.groupBy("account_id", "file_id").agg(F.min("_month").alias("_from"), F.max("_month").alias("_to")).drop("file_id").distinct()
    before = Window.partitionBy("account_id").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    holes = spans.withColumn("_reached", F.max("_to").over(before)).where("_from > _reached + 1")
    missing = holes.select("account_id", F.explode(F.sequence(F.col("_reached") + 1, F.col("_from") - 1)).alias("_month"))
    return missing.select("account_id", F.year(month_start("_month")).alias("Year"), F.month(month_start("_month")).alias("Month"))
