"""Jobs that write tables and read them back: in the folder ``out``, or in a
new one of the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.plans.ledger import build_typed_ledger, staged_inputs
from ledgerflow.schemas import BANK_EXPORT_SCHEMA, CARD_EXPORT_SCHEMA
from ledgerflow.session import run_folder
from ledgerflow.sources import tables
from ledgerflow.sources.ledger_io import write_ledger as write_ledger_table
from ledgerflow.sources.statements import (
    CSV_READ,
    as_statement_text,
    read_written_statements,
    with_account_key,
    write_statement_csv,
)


def write_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every holder's ledger partitioned by Year and Month and return
    the rows per written partition, counted from the table read back."""
    out = out or run_folder(spark, "write-ledger")
    write_ledger_table(build_typed_ledger(*staged_inputs(spark, root, out)), f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger").groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("rows"))


def _written_schema(kind: str) -> T.StructType:
    """Columns of a written statement file: lineage, statement columns, name."""
    base = BANK_EXPORT_SCHEMA if kind == "bank" else CARD_EXPORT_SCHEMA
    return T.StructType(base.fields + [T.StructField("account_name", T.StringType(), True)])


def write_statements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write raw bank and card rows as CSV with a header, partitioned by the
    account's kind and storage key (credit apart from banking), and return
    the rows per account counted from the files read back.  Rows keep
    account_id and account_name, since keys of different accounts collide."""
    out = out or run_folder(spark, "statements")
    accounts = tables.accounts(spark, root)
    back = []
    for kind, rows in (("bank", tables.bank_rows(spark, root)), ("card", tables.card_rows(spark, root))):
        schema = _written_schema(kind)
        keyed = with_account_key(as_statement_text(rows, kind), accounts)
        write_statement_csv(keyed.select(*schema.fieldNames(), "kind", "account_key"), out,
                            partition_by=("kind", "account_key"))
    for kind, folder in (("bank", "banking"), ("card", "credit")):
        back.append(read_written_statements(spark, out, folder, _written_schema(kind)))
    written = back[0].select("account_id", "account_name", "kind", "account_key").unionByName(
        back[1].select("account_id", "account_name", "kind", "account_key"))
    return (written.groupBy("kind", "account_key", "account_id", "account_name")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select("kind", "account_key", "account_id", "account_name", "rows"))


def statement_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the bank export rows as CSV with a header to a fresh folder and
    read the folder back with the fixed schema."""
    out = out or run_folder(spark, "round-trip")
    text = as_statement_text(tables.bank_rows(spark, root), "bank")
    write_statement_csv(text, f"{out}/bank")
    return spark.read.schema(BANK_EXPORT_SCHEMA).options(**CSV_READ).csv(f"{out}/bank")
