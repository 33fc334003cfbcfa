"""Statement CSV files, as people saved them, to statement rows and ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.ledger import stage_statements, written_ledger
from ledgerflow.schemas import BANK_COLUMNS, CARD_COLUMNS
from ledgerflow.session import run_folder
from ledgerflow.sources import tables
from ledgerflow.sources.statements import absent_columns, file_records

MISSING_COLUMN = "missing_column"


def file_checks(files: DataFrame, out: str) -> DataFrame:
    """Write the statement columns that each file lacks to the table
    ``absent_columns`` in ``out``.  Returns the files without a Date column,
    which give no rows, in the form of quarantined cells."""
    lacking = files.select("file_id", "account_id", "owner_id", "kind", absent_columns(F.col("content"), F.col("kind")).alias("absent"))
    lacking.where(F.size("absent") > 0).write.mode("overwrite").parquet(f"{out}/absent_columns")
    undated = files.sparkSession.read.schema(lacking.schema).parquet(f"{out}/absent_columns").where(F.array_contains("absent", "Date"))
    return undated.select(F.when(F.col("kind") == "banking", "bank").otherwise("card").alias("source"), "file_id",
                          F.lit(None).cast("int").alias("line_no"), "account_id", F.lit("Date").alias("column_name"),
                          F.lit(MISSING_COLUMN).alias("reason"), F.lit(None).cast("string").alias("value"))


def import_statement_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every record of every statement file as text, found by the names in the
    file's header.  The tables ``absent_columns`` and ``quarantine`` (files
    without a Date column) are in ``out``, or in a new folder of the shared one."""
    out = out or run_folder(spark, "statement-files")
    files = tables.statement_files(spark, root)
    file_checks(files, out).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = file_records(files, list(dict.fromkeys(BANK_COLUMNS + CARD_COLUMNS)))

    def own(name: str) -> Column:
        kinds = [kind for kind, columns in (("banking", BANK_COLUMNS), ("credit", CARD_COLUMNS)) if name in columns]
        return F.when(F.col("kind").isin(kinds), F.col(name)).alias(name)

    return rows.select("file_id", "line_no", "account_id", "owner_id", "kind",
                       *map(own, [*BANK_COLUMNS, "Category", "Merchant", "Amount"]))


def ledger_from_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Statement files to every holder's daily ledger.  The tables ``ledger``
    (partitioned by Year and Month), ``quarantine`` and ``absent_columns`` are in
    ``out``, or in a new folder of the shared one."""
    out = out or run_folder(spark, "ledger-from-files")
    files = tables.statement_files(spark, root)
    bank, card = (file_records(files.where(F.col("kind") == kind), columns)
                  for kind, columns in (("banking", BANK_COLUMNS), ("credit", CARD_COLUMNS)))
    typed = stage_statements(bank, card, out, rejected=file_checks(files, out))
    return written_ledger(*typed, tables.accounts(spark, root), out)
