"""Ordered listings of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.order import number_rows, top_rows
from ledgerflow.plans.ledger import build_typed_ledger, staged_inputs
from ledgerflow.session import run_folder

# Stable order within a day: type, description, amount, category.  Text
# compares by Unicode code point (Spark compares UTF-8 bytes).
DAY_ORDER = ["Date", "Type", "Description", "Amount", "Category"]


def _ledger(spark: SparkSession, root: str, keys=("owner_id",)) -> DataFrame:
    return build_typed_ledger(*staged_inputs(spark, root, run_folder(spark, "listing")), keys)


def sort_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every holder's ledger in (owner, date, tie order), numbered from 1."""
    listed = number_rows(_ledger(spark, root), ["owner_id", *DAY_ORDER])
    return listed.select("pos", "owner_id", "Date", "Description", "Amount", "Type", "Category", "Year", "Month",
                         "is_gap")


def ledger_head(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the single-holder ledger in date order."""
    head = top_rows(_ledger(spark, root, ()), DAY_ORDER, 5)
    return head.select("pos", "Date", "Description", "Amount", "Type", "Category", "Year", "Month", "is_gap")
