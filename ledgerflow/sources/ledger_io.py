"""Writing ledgers and reading stored ledgers back.

A ledger is written as a table partitioned by Year and Month.  Rewrites use
dynamic partition overwrite, set on the write itself, so a rewrite replaces
only the months present in the new data; a build from all statements replaces
the whole table.  Before writing, rows are range
partitioned on (Year, Month, holder, Date): Spark samples the key
distribution, so writer tasks get balanced shares however skewed holders or
months are, and each task covers a contiguous run of one or two months, so
the table gets about one file per task plus one per month instead of one
file per task and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY_TYPE
from ledgerflow.schemas import LEDGER_TEXT_SCHEMA

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_ledger(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = ("Year", "Month"), whole: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``; only partitions present in
    ``df`` are replaced, or with ``whole`` the whole table."""
    order = [*partition_by, *[c for c in ("owner_id", "Date") if c in df.columns]]
    spread = df.repartitionByRange(*[F.col(c) for c in order])
    writer = (spread.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
              .partitionBy(*partition_by))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)


def read_ledger_table(spark: SparkSession, path: str) -> DataFrame:
    """A ledger table written by ``write_ledger`` in Parquet."""
    return spark.read.parquet(path)


def read_ledger_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored ledger CSV files, read with the fixed text schema of the
    ledger's header (no type inference), for ``typed_stored_ledger``."""
    return spark.read.schema(LEDGER_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(paths)


def typed_stored_ledger(text: DataFrame) -> DataFrame:
    """Stored ledger text to typed rows.  Header lines left over from
    appending files (Date is the text 'Date') are dropped.  Date reads as
    yyyy-MM-dd, Amount as a plain decimal rounded half up to cents; Type and
    Category stay verbatim, so the text 'None' stays text."""
    return (text.filter(F.col("Date").isNull() | (F.col("Date") != "Date"))
                .select(F.col("owner_id").cast("bigint").alias("owner_id"),
                        F.try_to_date("Date", "yyyy-MM-dd").alias("Date"),
                        "Description",
                        F.col("Amount").try_cast(MONEY_TYPE).alias("Amount"),
                        "Type", "Category",
                        F.col("Year").cast("int").alias("Year"),
                        F.col("Month").cast("int").alias("Month")))


def stored_ledger_text(df: DataFrame) -> DataFrame:
    """Project a landed ledger table onto the fixed text schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_TEXT_SCHEMA.fields])
