"""Data-quality profiles.  Each profile is one aggregation pass over the table
(partial on the map side), followed by a reshape of a result whose size is the
number of columns or groups, never the number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``missing_values`` (null, or NaN in floating columns; an
    empty string is not missing), ``percentage`` of the row count (0-100) and
    ``rank``, 1 for the most missing, ties in table column order."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"),
                               F.col(f"_m{i}").alias("missing_values")) for i, c in enumerate(names)])
    long = counts.select("_rows", F.inline(cells))
    # The window spans one row per column of the table: a proven small bound.
    by_missing = Window.orderBy(F.col("missing_values").desc(), F.col("ordinal"))
    return long.select(
        "column_name", "missing_values",
        F.try_divide(F.col("missing_values") * F.lit(100.0), F.col("_rows")).alias("percentage"),
        F.row_number().over(by_missing).cast("int").alias("rank"))


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: type name, non-null count and the table's row count."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               F.col(f"_n{i}").alias("non_null")) for i, c in enumerate(names)])
    return counts.select(F.inline(cells), F.col("_rows").alias("rows"))


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, nulls ignored: count, mean, sample standard deviation (null
    below two values), minimum and maximum.  Unlike ``describe()`` the result
    keeps numeric types."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"_c{i}"), F.sum(x).alias(f"_s{i}"),
                 F.stddev_samp(x.cast("double")).alias(f"_d{i}"), F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("count"),
        F.try_divide(F.col(f"_s{i}").cast("double"), F.col(f"_c{i}")).alias("mean"),
        F.col(f"_d{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)])
    return one.select(F.inline(cells))
