"""Refresh and streaming jobs over the ledger store.

* ``refresh_ledger`` takes in every export file not yet recorded (optionally
  only those exported before a cut-off) as one batch of the store.
* ``cash_flow_stream`` reads bank and card statement rows as file streams and
  feeds each micro-batch to the store through ``foreachBatch``; the stream's
  batch id is the store's batch number, so a micro-batch replayed after a
  restart overwrites its own partitions.  The store keeps the ledger and the
  monthly report current, late lines and re-exports included.
* ``statement_stream`` ingests bank rows into a clean, deduplicated statement
  table and a quarantine table.  A micro-batch is compared with the stored
  rows of its own months, so no row is dropped for being late, and no stream
  state grows with the rows seen.

Both streams take in all files that have arrived since the last micro-batch at
once, as each micro-batch rebuilds the months that it touches: the cost then
follows the rows, not the number of files they were written in.
``files_per_trigger`` divides a backlog into smaller micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.schemas import BANK_COLUMNS, CARD_COLUMNS
from ledgerflow.session import run_folder
from ledgerflow.sources import tables
from ledgerflow.streaming.store import LedgerStore

_LINEAGE = ["file_id", "line_no", "account_id", "owner_id", "exported_at"]


def refresh_ledger(store: LedgerStore, bank: DataFrame, card: DataFrame, accounts: DataFrame,
                   exported_before: dt.datetime | None = None) -> bool:
    """Take in the export files not yet recorded.  Returns False when there
    were none (the store is then unchanged)."""
    if exported_before is not None:
        cut = F.lit(exported_before).cast("timestamp_ntz")
        bank = bank.filter(F.col("exported_at") < cut)
        card = card.filter(F.col("exported_at") < cut)
    return store.ingest(store.new_rows(bank, "bank"), store.new_rows(card, "card"), accounts, store.next_batch())


def incremental_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes of a fresh store: first the files exported before
    2023-07-01, then all files; returns the ledger table after the second."""
    store = LedgerStore(spark, run_folder(spark, "ledger-store"))
    bank, card, accounts = tables.bank_rows(spark, root), tables.card_rows(spark, root), tables.accounts(spark, root)
    refresh_ledger(store, bank, card, accounts, dt.datetime(2023, 7, 1))
    refresh_ledger(store, bank, card, accounts)
    return store.ledger()


def compact_ledger_store(spark: SparkSession, root: str) -> DataFrame:
    """A store of the files exported before 2023-07-01 is compacted, and the
    new store takes in the other files; returns its ledger table."""
    folder = run_folder(spark, "compacted-store")
    store = LedgerStore(spark, f"{folder}/first")
    bank, card, accounts = tables.bank_rows(spark, root), tables.card_rows(spark, root), tables.accounts(spark, root)
    refresh_ledger(store, bank, card, accounts, dt.datetime(2023, 7, 1))
    compacted = store.compacted(f"{folder}/compacted")
    refresh_ledger(compacted, bank, card, accounts)
    return compacted.ledger()


# Streams --------------------------------------------------------------------

_WIDE = ["source", *_LINEAGE, *BANK_COLUMNS, "Category", "Merchant", "Amount"]


def _wide(rows: DataFrame, source: str) -> DataFrame:
    cols = []
    for c in _WIDE:
        if c == "source":
            cols.append(F.lit(source).alias("source"))
        elif c in rows.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return rows.select(*cols)


def _bank_part(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("source") == "bank").select(*_LINEAGE, *BANK_COLUMNS)


def _card_part(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("source") == "card").select(*_LINEAGE, *CARD_COLUMNS)


def _arriving(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None) -> DataFrame:
    """The rows of the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def cash_flow_stream(spark: SparkSession, bank_dir: str, card_dir: str, accounts: DataFrame, store_root: str,
                     checkpoint: str, files_per_trigger: int | None = None):
    """Start the stream that keeps the store's ledger and monthly report
    current.  Returns the started query; with ``availableNow`` it stops once
    every file present has been taken in."""
    schema_bank = spark.read.parquet(bank_dir).schema
    schema_card = spark.read.parquet(card_dir).schema
    bank = _arriving(spark, bank_dir, schema_bank, files_per_trigger)
    card = _arriving(spark, card_dir, schema_card, files_per_trigger)
    store = LedgerStore(spark, store_root)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.ingest(_bank_part(batch), _card_part(batch), accounts, batch_id)

    return (_wide(bank, "bank").unionByName(_wide(card, "card"))
            .writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def statement_stream(spark: SparkSession, bank_dir: str, accounts: DataFrame, store_root: str, checkpoint: str,
                     files_per_trigger: int | None = None):
    """Start the ingest of bank rows into the store's distinct statement rows
    and its quarantine.  Returns the started query."""
    stream = _arriving(spark, bank_dir, spark.read.parquet(bank_dir).schema, files_per_trigger)
    store = LedgerStore(spark, store_root)
    return (stream.writeStream.foreachBatch(lambda rows, batch: store.ingest_statements(rows, accounts, batch))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
