"""The project's landed tables, stored as Parquet under one folder.

Each reader selects only the columns its callers need, so Catalyst prunes the
scan; filters placed later are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import LANDED_SCHEMAS

def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table from ``root``, read with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(root, name))


def bank_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_rows")


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_rows")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def statement_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_pages")


def summary_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "summary_pages")


def ledger_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_exports")


def linked_bank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bank lines of holders whose cards are in ``linked_card_rows``."""
    return read_table(spark, root, "linked_bank_rows")


def linked_card_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "linked_card_rows")


def statement_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_files")


def budgets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "budgets")
